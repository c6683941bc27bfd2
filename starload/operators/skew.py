"""Mitigation for data skew caused by hot keys or very large rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fits_broadcast(df: DataFrame) -> bool:
    """Tell whether the frame's estimated size is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rebalance partitions by `keys` before expensive per-row work.

    Rows read from a few files, or exploded from one huge row, would otherwise go to a few tasks.
    """
    return df.hint("rebalance", *keys)


def salt_buckets_for_key(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the current key's salt bucket count: how many shuffle partitions it fills in `df`.

    Only keys that exceed one average-sized partition are stored, so the lookup map has fewer
    entries than there are partitions.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_hash = F.xxhash64(*keys)
    counts = df.groupBy(key_hash.alias("key_hash")).count()
    n_rows = counts.selectExpr("sum(count)").scalar()
    hot_keys = (
        counts.select(
            "key_hash", F.ceil(F.col("count") * n_partitions / n_rows).alias("slices")
        )
        .filter("slices > 1")
        .selectExpr("map_from_entries(collect_list(struct(key_hash, slices)))")
    )
    return F.coalesce(F.try_element_at(hot_keys.scalar(), key_hash), F.lit(1))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    salt_by: Sequence[str],
    measured_on: DataFrame | None = None,
) -> DataFrame:
    """Join on `keys`, handling skewed join keys in `left`.

    If `right` is within the broadcast threshold, a plain join lets Spark broadcast it. Otherwise,
    left rows with a hot key are salted by hashing their `salt_by` columns, and only the right rows
    with those keys are replicated, once per salt bucket. If given, `measured_on` is used to detect
    hot keys; it should have the same skew as `left` and be cheaper to read.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would repeat the unmatched rows of the right side"
        )
    if fits_broadcast(right):
        return left.join(right, list(keys), how)
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        raise TypeError(f"both sides must have the same types in {list(keys)}")
    n_buckets = salt_buckets_for_key(left if measured_on is None else measured_on, keys)
    salted = left.withColumn("_salt", F.pmod(F.xxhash64(*salt_by), n_buckets))
    replicated = right.withColumn("_salt", F.sequence(F.lit(0), n_buckets - 1))
    replicated = replicated.withColumn("_salt", F.explode_outer("_salt"))
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")
