"""Structured Streaming jobs. Each writes its output to a warehouse table and resumes from its checkpoint."""
