"""Read export files of any size stored as plain text.

A path is either a single file or a folder of consecutive part files, of which only the first has
a header. Spark splits files by byte range, so a large file is read by many tasks. Multiple files
are read in a single plan, keyed by table_no.
"""

import re
from collections.abc import Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession, Window
from pyspark.sql import functions as F

from starload.errors import MissingColumnsError, SourceError
from starload.functions import delimited
from starload.manifest import SourceTable
from starload.operators.columns import union_all
from starload.session import map_concurrently
from starload.sources.quoting import join_quoted_lines
from starload.sources.records import select_fields, records_by_table, to_typed_records
from starload.storage.folder import Folder
from starload.storage.scratch import materialize

_SPLIT_KEY = ["table_no", "piece", "start"]
_PADDED_DIGITS = 20


def _natural_sort_key(name: str) -> str:
    """Zero-pad the numbers in a name so that 'part-9' sorts before 'part-10'."""
    return re.sub(
        "[0-9]+", lambda match: match[0].zfill(_PADDED_DIGITS)[-_PADDED_DIGITS:], name
    )


def _natural_sort_key_column() -> Column:
    """Return the equivalent of `_natural_sort_key` as an expression on the piece column."""
    padded = F.regexp_replace("piece", "[0-9]+", "0" * _PADDED_DIGITS + "$0")
    return F.regexp_replace(padded, f"[0-9]*([0-9]{{{_PADDED_DIGITS}}})", "$1")


def _lookup_by_table(values: Sequence) -> Column:
    return F.get(F.lit(list(values)), F.col("table_no"))


def _read_physical_lines(
    spark: SparkSession, path: str, table_no: int = 0
) -> DataFrame:
    """Return table_no, piece (file name), start (split offset), line and end (LF, CRLF or CR)."""
    return (
        spark.read.text(path, lineSep="\n")
        .selectExpr(
            f"{table_no} AS table_no",
            "_metadata.file_name AS piece",
            "_metadata.file_block_start AS start",
            r"endswith(value, '\r') AS has_cr",
            "if(has_cr, left(value, length(value) - 1), value) AS text",
        )
        .withColumn(
            "lines", F.expr(r"if(contains(text, '\r'), split(text, '\r'), array(text))")
        )
        # The arrays are never empty, but a non-outer explode would recompute each one to check.
        .selectExpr("*", "posexplode_outer(lines) AS (index, line)")
        .withColumn(
            "end",
            F.expr(r"if(index < size(lines) - 1, '\r', if(has_cr, '\r\n', '\n'))"),
        )
        .select(*_SPLIT_KEY, "line", "end")
    )


def _header_positions(lines: DataFrame, path: str, table: SourceTable) -> list[int]:
    """Return the positions of the required columns in the file's first non-empty line."""
    part_files = sorted(
        (file.rpartition("/")[2] for file in lines.inputFiles()), key=_natural_sort_key
    )
    positions_col = delimited.header_positions(
        "line", F.lit(table.headers), table.separator
    )
    for part_file in part_files:
        first_split = lines.filter(F.col("piece") == part_file).filter(
            "start = 0 AND line != ''"
        )
        for (positions,) in first_split.select(positions_col).take(1):
            if missing := [
                name for name, position in zip(table.headers, positions) if position < 0
            ]:
                raise MissingColumnsError(path, missing)
            return positions
    raise MissingColumnsError(path, table.headers)


def _compute_split_offsets(lines: DataFrame, *agg_exprs: str) -> DataFrame:
    """Return one row per split with `n`, its line count, and `before`, the preceding line count."""
    window = Window.partitionBy("table_no").orderBy(
        _natural_sort_key_column(), "piece", "start"
    )
    splits = lines.groupBy(*_SPLIT_KEY).agg(*map(F.expr, ("count(*) AS n", *agg_exprs)))
    return splits.withColumn("before", F.sum("n").over(window) - F.col("n"))


class _FileStats(NamedTuple):
    """Per-file line counts and the splits left to process.

    `due` lists the pending splits, which have lines beyond the skipped ones. `files` has one row
    per file with table_no, n_lines and n_due, the number of lines in its pending splits.
    """

    files: list[Row]
    due: DataFrame


def _compute_file_stats(lines: DataFrame, skip_lines: Sequence[int]) -> _FileStats:
    splits = materialize(_compute_split_offsets(lines))
    is_pending = F.col("before") + F.col("n") > _lookup_by_table(skip_lines)
    n_pending = F.sum(F.when(is_pending, F.col("n")).otherwise(0)).alias("n_due")
    files = (
        splits.groupBy("table_no").agg(F.expr("sum(n) AS n_lines"), n_pending).collect()
    )
    return _FileStats(files, splits.filter(is_pending).select(_SPLIT_KEY))


def _with_line_numbers(
    lines: DataFrame, n_tables: int, stats: _FileStats | None
) -> DataFrame:
    """Add a 1-based line_no and header_no, the number of the first non-empty line read.

    If `stats` is given, each file is read from its first pending split. IDs are consecutive within
    a split, so one offset per split converts them to line numbers without sorting the lines. The
    IDs are materialized because another scan might split the files differently.
    """
    skipped, n_expected = [0] * n_tables, 0
    if stats is not None:
        for table_no, n_lines, n_pending in stats.files:
            skipped[table_no], n_expected = n_lines - n_pending, n_expected + n_pending
        # Use a semi join; a filter would recompute the part file's sort key for every line.
        lines = lines.join(stats.due, _SPLIT_KEY, "left_semi")
    observation = Observation()
    with_ids = lines.withColumn("id", F.monotonically_increasing_id())
    with_ids = materialize(with_ids.observe(observation, F.expr("count(*) AS n_lines")))
    if stats is not None and n_expected and observation.get["n_lines"] != n_expected:
        raise SourceError(
            "the files, or their splits, changed while they were read; try again"
        )

    offset = F.col("before") + _lookup_by_table(skipped) - F.col("first_id") + 1
    header_no = F.min(F.col("first_filled") + F.col("offset")).over(
        Window.partitionBy("table_no")
    )
    offsets = (
        _compute_split_offsets(
            with_ids,
            "min(id) AS first_id",
            "min(id) FILTER (WHERE line != '') AS first_filled",
        )
        .withColumn("offset", offset)
        .select(*_SPLIT_KEY, "offset", header_no.alias("header_no"))
    )
    with_offsets = with_ids.join(materialize(offsets), _SPLIT_KEY)
    return with_offsets.selectExpr(
        "table_no", "id + offset AS line_no", "header_no", "line", "end"
    )


def read_text_records(
    spark: SparkSession, path: str, table: SourceTable, skip_records: int = 0
) -> DataFrame:
    """Read a file with one record per line, adding ordinal and skipping the first `skip_records`.

    Skipped records are never parsed, and splits containing only skipped records are just counted.
    Raises `MissingColumnsError` if a required column is missing.
    """
    lines = _read_physical_lines(spark, path).filter("line != ''")
    positions = F.lit(_header_positions(lines, path, table)).alias("positions")
    stats = _compute_file_stats(lines, [skip_records + 1]) if skip_records else None
    numbered = _with_line_numbers(lines, 1, stats)
    records = numbered.select(F.expr("line_no - 1 AS ordinal"), "line", positions)
    return to_typed_records(
        select_fields(records.filter(f"ordinal > {skip_records}"), [table]), table
    )


class TextFiles:
    """Reader for the source table files in a folder, with support for multiline quoted fields.

    All mappings are keyed by table name. `problems` gives the reason a file is unreadable: it is
    missing or lacks a required column. `after_lines` gives the number of physical lines to skip
    unparsed, which must include the header and end on a record boundary.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Sequence[SourceTable],
        after_lines: Mapping[str, int] | None = None,
    ):
        self._tables = tables
        self._passed = [(after_lines or {}).get(table.name, 0) for table in tables]
        self._lines: dict[int, DataFrame] = {}
        self._positions = [[0] for _ in tables]

        def inspect_file(table_no: int) -> str | None:
            table = tables[table_no]
            if not Folder(spark, folder).has(table.file_name):
                return f"{table.file_name} is absent"
            lines = _read_physical_lines(spark, f"{folder}/{table.file_name}", table_no)
            self._lines[table_no] = lines
            try:
                self._positions[table_no] = _header_positions(
                    lines, table.file_name, table
                )
            except MissingColumnsError as error:
                return str(error)
            return None

        problems = map_concurrently(spark, inspect_file, range(len(tables)))
        self.problems = {
            table.name: problem for table, problem in zip(tables, problems) if problem
        }

    @cached_property
    def _measured(self) -> _FileStats:
        return _compute_file_stats(union_all(self._lines.values()), self._passed)

    def line_counts(self) -> dict[str, int]:
        """Count each file's physical lines, including header and empty lines; 0 if missing."""
        counts = (
            {row.table_no: row.n_lines for row in self._measured.files}
            if self._lines
            else {}
        )
        return {
            table.name: counts.get(table_no, 0)
            for table_no, table in enumerate(self._tables)
        }

    def records(self, but: Sequence[str] = ()) -> dict[str, DataFrame]:
        """Parse readable files, excluding tables in `but`. line_no is each record's first line."""
        excluded = {*but, *self.problems}
        table_nos = [
            table_no
            for table_no, table in enumerate(self._tables)
            if table.name not in excluded
        ]
        if not table_nos:
            return {}
        stats = None
        if any(self._passed):
            files = [row for row in self._measured.files if row.table_no in table_nos]
            stats = self._measured._replace(files=files)
        lines = _with_line_numbers(
            union_all(self._lines[n] for n in table_nos), len(self._tables), stats
        )
        skip_through = F.coalesce(
            F.nullifzero(_lookup_by_table(self._passed)), "header_no"
        )
        lines = lines.filter(F.col("line_no") > skip_through)
        single_line_df, multiline_df = (
            df.withColumn("positions", _lookup_by_table(self._positions))
            for df in join_quoted_lines(lines, self._tables[0].separator)
        )
        fields = select_fields(single_line_df, self._tables)
        fields = fields.union(select_fields(multiline_df, self._tables, multiline=True))
        records = records_by_table(fields, self._tables)
        return {
            self._tables[table_no].name: records[table_no] for table_no in table_nos
        }
