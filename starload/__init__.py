"""Dimensional ETL on Spark: from versioned exports of competition results to a star schema."""

__version__ = "0.2.0"
