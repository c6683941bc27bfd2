"""Left joins to lookup tables.

No broadcast hints are used: Spark broadcasts a lookup table when it is small enough, and otherwise
shuffles both sides and splits skewed partitions at runtime.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], *, null_safe: bool = False
) -> DataFrame:
    """Add the parent's other columns: null without a match, once per match if there are several.

    A null key matches nothing unless `null_safe` is set.
    """
    if not null_safe:
        return df.join(lookup_df, list(keys), "left")
    aliases = {key: f"_parent_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return df.join(lookup_df.withColumnsRenamed(aliases), conditions, "left").drop(
        *aliases.values()
    )


def flatten_hierarchy(
    df: DataFrame, levels: Iterable[tuple[DataFrame, Sequence[str]]]
) -> DataFrame:
    """Left join each (parent_df, keys) level in order. A level may supply the next one's keys."""
    for parent_df, keys in levels:
        df = lookup_join(df, parent_df, keys)
    return df


def translate(
    df: DataFrame, key_col: str, lookup_df: DataFrame, output_col: str
) -> DataFrame:
    """Add `output_col` by exact match of `key_col` against a (lookup_key, lookup_value) table."""
    entries = lookup_df.select("lookup_key", "lookup_value").toDF(key_col, output_col)
    return lookup_join(df, entries, [key_col])
