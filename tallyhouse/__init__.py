"""Retail banking analytics on Apache Spark: data warehouse, reporting, data mining and streaming."""

__version__ = "0.1.0"
