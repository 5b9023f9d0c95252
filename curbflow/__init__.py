"""Batch and streaming analytics for a taxi fleet's ride and fare feeds, on PySpark."""

__version__ = "0.1.0"
