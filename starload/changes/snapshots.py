"""Comparison of a feed's successive exports, each of which is a full snapshot.

Export order is derived from the file listing, which holds only a few numbers per export. File
bodies are joined only on file id, so a feed's text is never shuffled into a single task.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starload.changes.state import stored_line_counts
from starload.functions import lines
from starload.manifest import SourceTable
from starload.sources.files import (
    inspect_exports,
    list_exports,
    read_records,
    with_bodies,
)
from starload.storage.scratch import materialize

_LINES_PER_HASH = 64


def export_order_window() -> WindowSpec:
    """Return a window over each feed's exports, oldest first. Expects one row per export."""
    return Window.partitionBy("feed").orderBy("export_no")


def filter_new_exports(df: DataFrame, processed_exports: DataFrame) -> DataFrame:
    """Keep rows whose export_no is above their feed's high-water mark in `processed_exports`."""
    high_water_marks = processed_exports.groupBy("feed").agg(
        F.expr("max(export_no) AS reached")
    )
    joined = df.join(high_water_marks, "feed", "left")
    return joined.filter("reached IS NULL OR export_no > reached").drop("reached")


def list_readable_snapshots(
    files: DataFrame, table: SourceTable, processed_exports: DataFrame | None = None
) -> DataFrame:
    """List (feed, export_no, file_id, n_records) for the table's files with all required columns.

    Exports up to and including a feed's latest in `processed_exports` are skipped.
    """
    pending = (
        None
        if processed_exports is None
        else filter_new_exports(list_exports(files, [table]), processed_exports)
    )
    readable = inspect_exports(files, [table], pending).filter("status = 'ok'")
    return readable.select("feed", "export_no", "file_id", "n_records")


def read_snapshot_records(files: DataFrame, table: SourceTable) -> DataFrame:
    """Read the table's records, adding the feed's next readable snapshot as next_export_no."""
    snapshots = list_readable_snapshots(files, table).drop("n_records")
    with_next_export = snapshots.withColumn(
        "next_export_no", F.lead("export_no").over(export_order_window())
    )
    return read_records(with_bodies(with_next_export, files), table)


def read_unloaded_records(
    files: DataFrame, load_history: DataFrame, table: SourceTable
) -> DataFrame:
    """Read the records after the stored line offset in each feed's latest export."""
    latest_exports = list_exports(files, [table], newest_only=True)
    offsets = latest_exports.join(
        stored_line_counts(load_history), ["feed", "source_table"], "left"
    )
    offsets = offsets.selectExpr(
        "feed", "file_id", "coalesce(stored_lines, 0) AS stored_lines"
    )
    records = read_records(
        with_bodies(offsets, files), table, after_line="stored_lines"
    )
    return records.select("feed", "line_no", *table.column_names)


def _split_hash_blocks(body: str) -> Column:
    return lines.split_line_blocks(
        lines.normalize_line_endings(body), _LINES_PER_HASH, keep_empty=True
    )


def _pair_with_previous_files(table_files: DataFrame) -> DataFrame:
    """Pair each file with its previous version and find the first block of lines that differs."""
    version_window = Window.partitionBy("feed", "file_name").orderBy("export_no")
    hashes = F.transform(_split_hash_blocks("body"), lambda block: F.xxhash64(block))
    digests = table_files.select("file_id", lines.line_count("body"), hashes)
    digests = materialize(digests.toDF("file_id", "n_lines", "hashes"))
    hash_matches = F.zip_with("old", "new", lambda old, new: old == new)
    return (
        table_files.groupBy("feed", "export_no", "file_name")
        .agg(F.expr("max(file_id) AS new_id"))
        .withColumn("old_id", F.lag("new_id").over(version_window))
        .withColumn("previous_export_no", F.lag("export_no").over(version_window))
        .join(digests.toDF("old_id", "old_lines", "old"), "old_id")
        .join(digests.toDF("new_id", "new_lines", "new"), "new_id")
        .withColumn("block_no", F.array_position(hash_matches, False))
        .drop("old", "new")
    )


def _find_first_differences(file_pairs: DataFrame, table_files: DataFrame) -> DataFrame:
    """Find each file pair's first differing line, comparing only the first mismatched block."""
    mismatched_blocks = file_pairs.filter("block_no > 0").selectExpr(
        "new_id",
        "int(block_no) AS block_no",
        "explode(array(old_id, new_id)) AS file_id",
    )
    block = F.element_at(_split_hash_blocks("body"), F.col("block_no"))
    line_in_block = lines.first_difference("old", "new")
    return (
        with_bodies(mismatched_blocks, table_files)
        .select(
            "new_id",
            "block_no",
            F.expr("file_id = new_id AS is_new"),
            block.alias("block"),
        )
        .groupBy("new_id", "block_no")
        .agg(
            F.expr("min_by(block, is_new) AS old"),
            F.expr("max_by(block, is_new) AS new"),
        )
        .select("new_id", (line_in_block + (F.col("block_no") - 1) * _LINES_PER_HASH))
        .toDF("new_id", "first_difference")
    )


def check_append_only(files: DataFrame, extension: str = ".tsv") -> DataFrame:
    """Compare each table file, line by line, with the previous file of the same feed and name.

    Loading by line offset is safe only when the status is 'unchanged' or 'appended', not 'shrunk'
    or 'rewritten'. The joins between file versions carry line block hashes rather than text.
    """
    table_files = files.filter(F.col("file_name").endswith(extension))
    file_pairs = materialize(_pair_with_previous_files(table_files))
    return file_pairs.join(
        _find_first_differences(file_pairs, table_files), "new_id", "left"
    ).selectExpr(
        "feed",
        "export_no",
        "file_name",
        "previous_export_no",
        "old_lines",
        "new_lines",
        "first_difference",
        """CASE WHEN new_lines < old_lines THEN 'shrunk'
                WHEN first_difference IS NOT NULL THEN 'rewritten'
                WHEN new_lines = old_lines THEN 'unchanged'
                ELSE 'appended' END AS status""",
    )


def diff_snapshot_records(files: DataFrame, table: SourceTable) -> DataFrame:
    """Return the records whose occurrence count differs from the previous snapshot.

    Each record counts as new in its own snapshot and as old in the next, so a single aggregation
    compares all snapshots without a self-join.
    """
    stacked_records = read_snapshot_records(files, table).selectExpr(
        "feed",
        "stack(2, export_no, true, next_export_no, false) AS (compared_in, is_new)",
        *table.column_names,
    )
    return (
        stacked_records.filter("compared_in IS NOT NULL")
        .groupBy("feed", F.expr("compared_in AS export_no"), *table.column_names)
        .agg(
            F.expr("count_if(NOT is_new) AS old_count"),
            F.expr("count_if(is_new) AS new_count"),
        )
        .filter("old_count != new_count")
    )
