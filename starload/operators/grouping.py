"""Group counts and deduplication.

These operators use partial (map-side) aggregation before the shuffle. Window functions would give
the same results, but send every row of a group to a single task.
"""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.operators.columns import drop_null_rows, quoted, union_all
from starload.operators.skew import skew_join


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of `columns`, treating nulls as equal."""
    return df.select(*columns).distinct()


def count_by_grain(
    df: DataFrame, keys: Sequence[str], output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows grouped by `by` and `keys`, excluding rows with a null in `keys`."""
    return (
        drop_null_rows(df, keys)
        .groupBy(*by, *keys)
        .agg(F.expr("count(*)").alias(output_col))
    )


def row_counts(spark: SparkSession, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return (name, n_rows) for each DataFrame, including empty ones, in a single job."""
    names = spark.createDataFrame(pa.table({"name": pa.array(list(dfs), pa.string())}))
    zeros = names.selectExpr("name", "0 AS n")
    ones = (
        df.select(F.lit(name), F.lit(1)).toDF("name", "n") for name, df in dfs.items()
    )
    return union_all([zeros, *ones]).groupBy("name").agg(F.expr("sum(n) AS n_rows"))


def with_group_size(
    df: DataFrame, keys: Sequence[str], output_col: str, *, salt_by: Sequence[str]
) -> DataFrame:
    """Add the group's row count to each row, dropping rows with a null key.

    `salt_by` lists the columns used to salt large groups; they should vary within a group.
    """
    valid_df = drop_null_rows(df, keys)
    return skew_join(
        valid_df, count_by_grain(valid_df, keys, output_col), keys, salt_by=salt_by
    )


def _one_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    fields = ", ".join(quoted(name) for name in df.columns if name not in keys)
    agg_expr = F.expr(
        f"{agg_func}(struct({fields}), struct({', '.join(map(quoted, order_by))})) AS _kept"
    )
    return df.groupBy(*keys).agg(agg_expr).select(*keys, "_kept.*")


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by`. Null keys compare equal."""
    return _one_row_per_key(df, keys, order_by, "min_by")


def keep_last(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Deduplicate on `keys`, keeping the last row by `order_by`. Null keys compare equal."""
    return _one_row_per_key(df, keys, order_by, "max_by")
