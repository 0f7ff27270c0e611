"""Return-fraud and product-defect analytics for retail transactions, on Apache Spark."""

__version__ = "0.1.0"
