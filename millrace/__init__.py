"""Batch and streaming analytics for operational event feeds and database change logs, on Spark."""

__version__ = "0.1.0"
