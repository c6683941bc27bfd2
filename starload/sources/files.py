"""Extracted exports as a table with one (file_id, feed, export_no, file_name, body) row per file."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.functions import delimited, lines, paths
from starload.manifest import SourceTable
from starload.operators.grouping import keep_last
from starload.operators.skew import fits_broadcast, spread
from starload.sources.records import (
    locate_columns,
    select_fields,
    records_by_table,
    to_typed_records,
)
from starload.storage.folder import Folder
from starload.storage.scratch import materialize

_LINES_PER_BLOCK = 1000


def read_whole_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return path, modificationTime and content for files up to 2 GB, including empty files."""
    files = spark.read.format("binaryFile").load(pattern).drop("length")
    if empty_files := Folder(spark, pattern).empty_files():
        empty_files_df = spark.createDataFrame(
            empty_files, "path string, millis bigint"
        )
        files = files.union(
            empty_files_df.selectExpr("path", "timestamp_millis(millis)", "X''")
        )
    return files


def fingerprint_files(spark: SparkSession, locations: Sequence[str]) -> str:
    """Hash the path, size and mtime of all files under `locations` without reading contents."""
    files = spark.read.load(list(locations), "binaryFile", recursiveFileLookup=True)
    digest = (
        "lower(hex(coalesce(bit_xor(xxhash64(path, length, modificationTime)), 0)))"
    )
    return files.selectExpr(digest).first()[0]


def read_export_folders(spark: SparkSession, location: str) -> DataFrame:
    """Read `<location>/<feed>/<export_no>/<file>`, for files of up to 2 GB."""
    return read_whole_files(spark, f"{location}/*/[0-9]*/*").selectExpr(
        "xxhash64(path) AS file_id",
        "split_part(path, '/', -3) AS feed",
        "int(split_part(path, '/', -2)) AS export_no",
        "split_part(path, '/', -1) AS file_name",
        "string(content) AS body",
    )


def filter_archive_members(
    listing: DataFrame, tables: Sequence[SourceTable]
) -> DataFrame:
    """Drop table files whose stem doesn't end with a required table name; keep all other files."""
    stem = paths.stem("file_name")
    is_table = paths.extension("file_name").isin(
        sorted({table.extension for table in tables})
    )
    is_required = F.exists(
        F.lit([table.name for table in tables]), lambda name: stem.endswith(name)
    )
    return listing.filter(~is_table | is_required)


def line_counts(files: DataFrame) -> DataFrame:
    """Replace each file's body with n_lines, its physical line count."""
    return files.withColumn("n_lines", lines.line_count("body")).drop("body")


def expected_files(tables: Sequence[SourceTable]) -> Column:
    """Return the tables as a literal array of (source_table, file_name, headers) structs."""
    entries = [
        F.struct(F.lit(t.name), F.lit(t.file_name), F.lit(t.headers)) for t in tables
    ]
    schema = "array<struct<source_table:string,file_name:string,headers:array<string>>>"
    return F.array(*entries).cast(schema)


def list_exports(
    files: DataFrame, tables: Sequence[SourceTable], *, newest_only: bool = False
) -> DataFrame:
    """Find each table's file in every export, or in each feed's latest, without reading bodies.

    Returns feed, export_no, source_table, its required headers, and file_id (null if missing).
    """
    file_id = F.col("file_id")
    file_name = F.col("file_name")
    file_ids = F.array(
        *(F.max(F.when(file_name == table.file_name, file_id)) for table in tables)
    )
    exports = files.groupBy("feed", "export_no").agg(file_ids.alias("file_ids"))
    if newest_only:
        exports = keep_last(exports, ["feed"], ["export_no"])
    return exports.select("*", F.posexplode(expected_files(tables))).selectExpr(
        "feed",
        "export_no",
        "col.source_table",
        "col.headers",
        "file_ids[pos] AS file_id",
    )


def inspect_exports(
    files: DataFrame, tables: Sequence[SourceTable], selected: DataFrame | None = None
) -> DataFrame:
    """Validate and profile the files listed by `list_exports`, or only its `selected` rows.

    Returns feed, export_no, source_table, file_id, n_lines, n_records, missing_columns and status:
    'no_file', 'no_column' or 'ok'. n_records is null unless the status is 'ok'. No statistics are
    computed for unselected files.
    """
    bodies = files.filter(
        F.col("file_name").isin([table.file_name for table in tables])
    )
    if selected is None:
        expected = list_exports(files, tables)
    else:
        expected = selected
        bodies = with_bodies(selected.select("file_id"), bodies)
    file_stats = bodies.select(
        "file_id",
        lines.first_line("body").alias("header"),
        lines.line_count("body").alias("n_lines"),
        lines.filled_line_count("body").alias("n_filled"),
    )
    missing = delimited.missing_headers("header", "headers", tables[0].separator)
    return (
        expected.join(file_stats, "file_id", "left")
        .withColumn("missing_columns", missing)
        .selectExpr(
            "feed",
            "export_no",
            "source_table",
            "file_id",
            "n_lines",
            "CASE WHEN missing_columns IS NULL THEN n_filled - 1 END AS n_records",
            "missing_columns",
            """CASE WHEN file_id IS NULL THEN 'no_file'
                    WHEN missing_columns IS NOT NULL THEN 'no_column'
                    ELSE 'ok' END AS status""",
        )
    )


def with_bodies(selected: DataFrame, files: DataFrame) -> DataFrame:
    """Join file_name and body onto `selected` by file_id, for use with `read_records`.

    The join is hinted because Spark estimates the bodies from their compressed size and might
    broadcast them. The bodies aren't shuffled if `selected` is small enough to broadcast.
    """
    if not fits_broadcast(selected):
        selected = materialize(selected)
    strategy = "broadcast" if fits_broadcast(selected) else "shuffle_hash"
    return files.select("file_id", "file_name", "body").join(
        selected.hint(strategy), "file_id"
    )


def _extract_fields(
    files: DataFrame, tables: Sequence[SourceTable], after_line: str | None
) -> DataFrame:
    """Extract the required fields, splitting files into line blocks to parallelize large ones."""
    passthrough_cols = [*files.drop("file_name", "body").columns, "table_no"]
    with_positions = locate_columns(
        files, tables, "file_name", lines.first_line("body")
    )
    by_line = after_line is not None
    text = lines.strip_byte_order_mark("body")
    exploded_blocks = F.posexplode(
        lines.split_line_blocks(text, _LINES_PER_BLOCK, keep_empty=by_line)
    )
    # The header has ordinal 0 when numbering records, and line_no >= 1 when numbering lines.
    number_col = "ordinal"
    first_number = 0
    skip_through = F.lit(0)
    if by_line:
        number_col, first_number = "line_no", 1
        skip_through = F.greatest(F.col(after_line), lines.first_line_no("body"))
    blocks = (
        with_positions.withColumn("passed", skip_through)
        .select(
            *passthrough_cols,
            "positions",
            "passed",
            exploded_blocks.alias("block_no", "block"),
        )
        .withColumn("start", F.expr(f"block_no * {_LINES_PER_BLOCK}L + {first_number}"))
        .filter(
            f"array_min(positions) >= 0 AND start + {_LINES_PER_BLOCK - 1} > passed"
        )
    )
    exploded_lines = F.posexplode(lines.split_lines("block", keep_empty=by_line)).alias(
        "index", "line"
    )
    numbered = (
        spread(blocks, "file_id", "start")
        .select("*", exploded_lines)
        .filter("start + index > passed AND line != ''")
        .selectExpr(
            *passthrough_cols, f"start + index AS {number_col}", "line", "positions"
        )
    )
    return select_fields(numbered, tables)


def read_records(
    files: DataFrame, table: SourceTable, *, after_line: str | None = None
) -> DataFrame:
    """Parse one source table's files into typed records, matching columns by header name.

    Each record has its file's columns (except file_name and body), the required columns, and
    ordinal, its 1-based record number. A file missing a required column yields no records.

    `after_line` names a column of `files` with the number of physical lines to skip unparsed.
    If set, records have line_no, their 1-based physical line number, instead of ordinal.
    """
    return to_typed_records(_extract_fields(files, [table], after_line), table)


def read_all_records(
    files: DataFrame, tables: Sequence[SourceTable], *, after_line: str | None = None
) -> list[DataFrame]:
    """Like `read_records`, but parse multiple tables in a single scan of the files."""
    return records_by_table(_extract_fields(files, tables, after_line), tables)
