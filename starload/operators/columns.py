"""Helpers for renaming, selecting, casting and null-checking columns."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote and escape a column name for use in a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, allowing name swaps. Unmapped columns are unchanged."""
    return df.toDF(*(mapping.get(name, name) for name in df.columns))


def project_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select the given columns in order, filling missing ones with nulls of the given type."""
    existing_columns = set(df.columns)
    return df.select(
        *(
            (
                quoted(name)
                if name in existing_columns
                else F.lit(None).cast(dtype).alias(name)
            )
            for name, dtype in column_types.items()
        )
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns, matching by name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def cast_columns(
    df: DataFrame, dtype: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Cast the given columns (all by default) to `dtype`."""
    names = df.columns if columns is None else columns
    return df.withColumns({name: F.col(quoted(name)).cast(dtype) for name in names})


def drop_null_rows(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of the given columns (all by default).

    Equivalent to `DataFrame.dropna`, whose predicate cannot be pushed down to the file scan.
    """
    column_types = dict(df.dtypes)
    conditions = ["true"]
    for name in column_types if columns is None else columns:
        conditions.append(f"{quoted(name)} IS NOT NULL")
        if column_types[name] in ("float", "double"):
            conditions.append(f"NOT isnan({quoted(name)})")
    return df.filter(" AND ".join(conditions))
