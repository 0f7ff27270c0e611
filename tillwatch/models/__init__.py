"""Parameters, scoring and training for the two models.

A model is stored as a plain table with one row per parameter, and scores rows with column expressions.
"""
