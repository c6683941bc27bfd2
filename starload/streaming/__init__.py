"""Structured Streaming jobs that incrementally update stored tables.

Data can arrive arbitrarily late, so there are no watermarks and state never expires. This
unbounded state is kept in the store's Parquet tables instead of Spark's state store. That way it
uses no executor storage, is committed atomically with the output, and is joined with the same
skew handling as in batch jobs.
"""
