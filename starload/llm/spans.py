"""Word spans as zero-based offsets, with `start` inclusive and `end` exclusive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def empty_spans() -> Column:
    return F.expr("CAST(array() AS array<struct<start: long, end: long>>)")


def merge_spans(spans: DataFrame, *key_cols: str) -> DataFrame:
    """Merge overlapping or adjacent (start, end) spans within each document.

    Returns the document's `key_cols`, `spans` as a sorted array, and their word count `n_covered`.
    """
    window_spec = Window.partitionBy(*key_cols).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("opens", F.col("start") > prev_max_end)
        .withColumn("span_no", F.count_if("opens").over(window_spec))
        .groupBy(*key_cols, "span_no")
        .agg(
            F.min("start").cast("long").alias("start"),
            F.max("end").cast("long").alias("end"),
        )
        .groupBy(*key_cols)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans"),
            F.sum(F.col("end") - F.col("start")).alias("n_covered"),
        )
    )
