"""Retail sales and promotion analytics on Apache Spark."""

__version__ = "0.1.0"
