"""Window operations that avoid sorting all rows of a key in a single task.

The ordering has two parts: `chunk_by` splits a key's rows into consecutive chunks of manageable
size, and `order_by` sorts the rows of a chunk. One window runs within each chunk, and a second
runs over one summary row per chunk to handle chunk boundaries. Values must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def consecutive_pairs(
    df: DataFrame,
    key: str,
    chunk_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Return the (earlier, later) values of each pair of consecutive rows within a key."""
    chunk_window = Window.partitionBy(key, *chunk_by).orderBy(*order_by)
    key_window = Window.partitionBy(key).orderBy(*chunk_by)
    sort_key = F.struct(*order_by)
    boundaries = df.groupBy(key, *chunk_by).agg(
        F.min_by(value_col, sort_key).alias("opening"),
        F.max_by(value_col, sort_key).alias("closing"),
    )
    intra_chunk = df.select(F.lag(value_col).over(chunk_window), value_col)
    cross_chunk = boundaries.select(F.lag("closing").over(key_window), "opening")
    return (
        intra_chunk.union(cross_chunk)
        .toDF("earlier", "later")
        .filter("earlier IS NOT NULL")
    )


def number_runs(
    df: DataFrame,
    key: str,
    chunk_by: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
) -> DataFrame:
    """Number each key's runs of consecutive equal values, starting at 1 (gaps and islands).

    Returns one row per run and chunk it spans: `key`, the `chunk_by` columns, `value_col`, run_no
    and n_rows. Group by `key` and run_no to get complete runs.
    """
    chunk_keys = [key, *chunk_by]
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(*order_by)
    key_window = Window.partitionBy(key).orderBy(*chunk_by)
    local_runs = (
        df.withColumn(
            "starts", ~F.lag(value_col).over(chunk_window).eqNullSafe(F.col(value_col))
        )
        .withColumn("local_no", F.count_if("starts").over(chunk_window))
        .groupBy(*chunk_keys, "local_no", value_col)
        .agg(F.expr("count(*) AS n_rows"))
    )
    continues_run = (
        F.lag("closing").over(key_window).eqNullSafe(F.col("opening")).cast("int")
    )
    offsets = (
        local_runs.groupBy(*chunk_keys)
        .agg(
            F.min_by(value_col, "local_no").alias("opening"),
            F.max_by(value_col, "local_no").alias("closing"),
            F.expr("max(local_no) AS n_runs"),
        )
        .withColumn("n_new_runs", F.col("n_runs") - continues_run)
        .select(
            *chunk_keys,
            (F.sum("n_new_runs").over(key_window) - F.col("n_runs")).alias("before")
        )
    )
    joined = local_runs.join(offsets, chunk_keys)
    return joined.select(
        *chunk_keys, value_col, F.expr("before + local_no AS run_no"), "n_rows"
    )


def value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each key's distinct integer values with their ascending rank, as in SQL RANK().

    Rows are aggregated by value first, so ties add no cost to the ranking.
    """
    chunk_window = Window.partitionBy(*keys, "stretch").orderBy(value_col)
    key_window = Window.partitionBy(*keys).orderBy("stretch")
    counts = (
        df.groupBy(*keys, value_col)
        .count()
        .withColumn("stretch", F.shiftright(value_col, 16))
    )
    chunks = counts.groupBy(*keys, "stretch").agg(F.expr("sum(count) AS n"))
    chunks = chunks.withColumn("before", F.sum("n").over(key_window) - F.col("n"))
    rank = F.col("before") + F.sum("count").over(chunk_window) - F.col("count") + 1
    return counts.join(chunks, [*keys, "stretch"]).select(
        *keys, value_col, rank.alias(output_col)
    )
