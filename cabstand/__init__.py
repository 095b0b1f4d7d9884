"""Incremental ingestion, data quality checks and reporting for taxi trip records on Spark."""

__version__ = "0.1.0"
