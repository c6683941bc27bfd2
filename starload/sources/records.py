"""Parse lines into typed records. Shared by the file, archive and text readers.

Lines from all tables are first projected to a common schema, with the required fields as strings
in numbered columns. This lets one scan serve several tables whose files share a DataFrame or archive.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.functions import delimited
from starload.manifest import SourceTable
from starload.storage.scratch import materialize_parts

_FIELD_PREFIX = "_field_"


def locate_columns(
    df: DataFrame, tables: Sequence[SourceTable], file_name_col: str, header: Column
) -> DataFrame:
    """Keep rows whose `file_name_col` matches a table's file, and add table_no and positions."""
    file_names = [table.file_name for table in tables]
    table_no = F.array_position(F.lit(file_names), F.col(file_name_col)).cast("int") - 1
    required_headers = F.get(F.lit([table.headers for table in tables]), table_no)
    positions = delimited.header_positions(
        header, required_headers, tables[0].separator
    )
    matched_df = df.filter(F.col(file_name_col).isin(file_names))
    return matched_df.withColumns({"table_no": table_no, "positions": positions})


def select_fields(
    lines: DataFrame, tables: Sequence[SourceTable], *, multiline: bool = False
) -> DataFrame:
    """Replace the line and positions columns with the fields at those positions.

    Each line is split only up to its last required field, and missing fields are null. With
    `multiline`, quoted fields may contain line breaks.
    """
    indices = range(max(len(table.columns) for table in tables))
    fields = F.col("fields")
    positions = F.col("positions")
    split = delimited.split_fields(
        "line", tables[0].separator, limit=F.array_max(positions) + 2
    )
    if multiline:
        split = delimited.split_multiline_fields("line", tables[0].separator)
    selected = [F.get(fields, F.get(positions, i)) for i in indices]
    # Use a generator to block predicate pushdown. A filter pushed through a plain projection would
    # split the line again for every column it references.
    values = F.inline(F.array(F.struct(*selected))).alias(
        *(f"{_FIELD_PREFIX}{i}" for i in indices)
    )
    return (
        lines.withColumn("fields", split)
        .select("*", values)
        .drop("line", "positions", "fields")
    )


def to_typed_records(fields: DataFrame, table: SourceTable) -> DataFrame:
    """Convert one table's extracted fields to its named, typed columns."""
    passthrough_cols = [
        name
        for name in fields.columns
        if not name.startswith((_FIELD_PREFIX, "table_no"))
    ]
    typed_cols = [
        delimited.parse_typed_value(f"{_FIELD_PREFIX}{i}", column.dtype).alias(
            column.name
        )
        for i, column in enumerate(table.columns)
    ]
    return fields.select(*passthrough_cols, *typed_cols)


def records_by_table(
    fields: DataFrame, tables: Sequence[SourceTable]
) -> list[DataFrame]:
    """Materialize the extracted fields once and return each table's typed records."""
    partitions = materialize_parts(fields, "table_no", len(tables))
    return [
        to_typed_records(partition, table)
        for partition, table in zip(partitions, tables)
    ]
