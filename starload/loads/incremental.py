"""Incremental loading of numbered exports, in order.

In the source tables, export_no is the first export that contained the row. A result may arrive
before its competition, and a competition may be listed again later, so each batch adds the joins

    new results x all competitions  +  old results x new competitions.

Old results are never rescanned: each batch stores its counts in `RESULT_COUNTS`, and later batches
read only the buckets for their new competitions. Each dimension is built from the rows added since
its last accepted batch.
"""

from collections import Counter
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starload.loads.checked import Outcome, append_all_checked
from starload.loads.full import EXPORT_REPORT, EXPORT_VERSION, record_export
from starload.manifest import MANIFEST
from starload.operators.columns import project_columns, union_all
from starload.plans import facts
from starload.plans.schema import (
    ATTENDANCE,
    DIMENSIONS,
    GRAIN,
    LOCALIZATION,
    MEASURE,
    NATIONALITY,
    PUZZLE,
)
from starload.plans.star import build_table
from starload.sources.export import Export
from starload.storage.scratch import materialize
from starload.storage.store import Load, Snapshot, Store
from starload.storage.table import Table

_BATCH = {"export_no": "int"}

# The same five-column key may appear in several batches; its rows sum to the full load's fact row.
BATCHED_ATTENDANCE = ATTENDANCE.tagged(_BATCH)
BATCHED_STAR = (*(table.tagged(_BATCH) for table in DIMENSIONS), BATCHED_ATTENDANCE)
RESULT_COUNTS = Table(
    "result_counts",
    {
        **_BATCH,
        "Competition_id": "string",
        "Puzzle_id": "string",
        "Nationality_id": "string",
        "n_results": "bigint",
    },
    bucket_by="Competition_id",
)

_SOURCE_COUNTS = "source_counts"
_GEOGRAPHY = "geography"
_APPEND_ONLY_SOURCES = (MANIFEST.results.name, MANIFEST.competitions.name)
# These are built from full-snapshot source tables, so only a run's first batch can add rows.
_FULL_SCAN_DIMENSIONS = (PUZZLE.name, NATIONALITY.name)


def list_export_numbers(*tables: DataFrame) -> list[int]:
    """Return the distinct export numbers across the tables, in ascending order."""
    numbers = union_all(table.select("export_no") for table in tables).distinct()
    return sorted(row.export_no for row in numbers.collect())


def _is_after(export_no: int | None) -> Column:
    return F.lit(True) if export_no is None else F.col("export_no") > export_no


class Backlog:
    """The rows to add for all pending exports, computed in a single pass.

    Each pending export is one batch. If `last` is set, all exports up to it form a single batch.
    """

    def __init__(
        self,
        snapshot: Snapshot,
        source: Export,
        last: int | None = None,
        *,
        conformed: bool = False,
    ):
        self._stored = snapshot
        self._conformed = conformed
        self._source = source if last is None else source.as_of(last)
        self._is_new = _is_after(snapshot.position(EXPORT_VERSION))
        self._census = self._take_census()
        pending_exports = sorted({row.export_no for row in self._census} - {None})
        self.batches = pending_exports if last is None else [last]
        self._built: dict[str, DataFrame] = {}

    def _take_census(self) -> list[Row]:
        """Collect new row counts, affected buckets and geography hashes by table and export."""

        def select_stats_columns(name: str, df: DataFrame) -> DataFrame:
            columns = {
                "export_no": F.lit(None),
                "bucket": F.lit(None),
                "row_hash": F.lit(0),
            }
            if name in _APPEND_ONLY_SOURCES:
                df, columns["export_no"] = df.filter(self._is_new), F.col("export_no")
            if name == MANIFEST.competitions.name:
                columns["bucket"] = self._stored.bucket(
                    RESULT_COUNTS, F.col("competition_id")
                )
            if name in (MANIFEST.countries.name, MANIFEST.continents.name):
                columns["row_hash"] = F.hash(F.to_json(F.struct("*")))
            return df.select(F.lit(name), *columns.values()).toDF("name", *columns)

        tables = self._source.source_tables()
        return (
            union_all(map(select_stats_columns, tables, tables.values()))
            .groupBy("name", "export_no")
            .agg(
                F.expr("count(*) AS n_rows"),
                F.expr("collect_set(bucket) AS buckets"),
                F.expr("sum(row_hash) AS fingerprint"),
            )
            .collect()
        )

    @property
    def geography(self) -> int:
        """A fingerprint of the countries and continents, which all localization rows depend on."""
        return sum(row.fingerprint for row in self._census)

    def source_counts(self, export_no: int) -> dict[str, int]:
        """Return the row count of each source table as of `export_no`."""
        previous_counts = self._stored.position(_SOURCE_COUNTS) or {}
        counts = Counter(dict.fromkeys(self._source.source_tables(), 0))
        counts.update(
            {name: previous_counts.get(name, 0) for name in _APPEND_ONLY_SOURCES}
        )
        for row in self._census:
            if row.export_no is None or row.export_no <= export_no:
                counts[row.name] += row.n_rows
        return dict(counts)

    def rows(self, table: Table) -> DataFrame:
        """Return a table's candidate rows for all batches, with export_no identifying the batch."""
        if table.name not in self._built:
            df = self._build(table)
            is_reused = (
                len(self.batches) > 1 and table.name not in _FULL_SCAN_DIMENSIONS
            )
            should_materialize = is_reused or table is RESULT_COUNTS
            self._built[table.name] = materialize(df) if should_materialize else df
        return self._built[table.name]

    def _in_batches(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "export_no", F.greatest("export_no", F.lit(self.batches[0]))
        )

    def _build(self, table: Table) -> DataFrame:
        source = self._source
        if table is RESULT_COUNTS:
            new_results = self._in_batches(source.results.filter(self._is_new))
            return self._stored.by_bucket(
                table, facts.count_results(new_results, by=["export_no"])
            )
        if table is BATCHED_ATTENDANCE:
            return self._facts()
        if table.name in _FULL_SCAN_DIMENSIONS:
            df = build_table(source, table.name, conformed=self._conformed)
            return df.withColumn("export_no", F.lit(self.batches[0]))

        watermark = self._stored.position(table.name)
        if (
            table.name == LOCALIZATION.name
            and self._stored.position(_GEOGRAPHY) != self.geography
        ):
            watermark = None
        exploded_batches = F.explode(F.lit(self.batches))
        batched_source = replace(
            source,
            competitions=self._in_batches(
                source.competitions.filter(_is_after(watermark))
            ),
            countries=source.countries.withColumn("export_no", exploded_batches),
            continents=source.continents.withColumn("export_no", exploded_batches),
            scope=("export_no",),
        )
        return build_table(batched_source, table.name, conformed=self._conformed)

    def _facts(self) -> DataFrame:
        buckets = {bucket for row in self._census for bucket in row.buckets}
        new_counts = RESULT_COUNTS.conform(self.rows(RESULT_COUNTS))
        counts = self._stored.read(RESULT_COUNTS, buckets).union(new_counts)
        competitions = self._source.competitions.withColumnRenamed(
            "export_no", "listed_in"
        )
        joined = facts.join_counts(
            counts, facts.count_competitions(competitions, by=["listed_in"])
        )
        joined = joined.withColumn("export_no", F.greatest("export_no", "listed_in"))
        grouped = self._in_batches(joined.filter(self._is_new)).groupBy(
            "export_no", *GRAIN
        )
        return grouped.agg(F.sum(MEASURE).alias(MEASURE))


@dataclass(frozen=True)
class UncommittedBatch:
    """A batch that has been written but is not visible to readers until `record` commits it."""

    load: Load
    backlog: Backlog
    export_no: int
    outcome: Outcome

    def record(self) -> None:
        counts = self.backlog.source_counts(self.export_no)
        record_export(self.load, self.export_no, self.outcome.report, counts)
        self.load.advance(_SOURCE_COUNTS, counts)
        self.load.advance(_GEOGRAPHY, self.backlog.geography)
        for table in BATCHED_STAR:
            if table.name not in self.outcome.rejected:
                self.load.advance(table.name, self.export_no)
        self.load.commit()


def write_batch(
    store: Store,
    source: Export,
    export_no: int,
    *,
    conformed: bool = False,
    backlog: Backlog | None = None,
) -> UncommittedBatch | None:
    """Write the new rows for `export_no` without committing. Return None if it is already loaded.

    Pass a `backlog` for the same source to avoid rereading it; its batches must be written in order.
    """
    store.create(*BATCHED_STAR, RESULT_COUNTS)
    load = store.begin()
    if load.has_reached(EXPORT_VERSION, export_no):
        return None
    backlog = backlog or Backlog(
        store.snapshot(), source, export_no, conformed=conformed
    )

    def prepare_new_rows(table: Table) -> DataFrame | None:
        if table.name in _FULL_SCAN_DIMENSIONS and load.has_reached(
            table.name, backlog.batches[0]
        ):
            return None
        in_batch = _is_after(load.position(table.name)) & ~_is_after(export_no)
        if table is BATCHED_ATTENDANCE:
            load.append(
                RESULT_COUNTS,
                backlog.rows(RESULT_COUNTS).filter(in_batch),
                arranged=True,
            )
        return (
            backlog.rows(table)
            .filter(in_batch)
            .withColumn("export_no", F.lit(export_no))
        )

    outcome = append_all_checked(
        load, BATCHED_STAR, prepare_new_rows, stored_keys="skip"
    )
    return UncommittedBatch(load, backlog, export_no, outcome)


def load_export(
    store: Store, source: Export, export_no: int, *, conformed: bool = False
) -> bool:
    """Load one export incrementally and return whether it was new."""
    batch = write_batch(store, source, export_no, conformed=conformed)
    if batch:
        batch.record()
    return batch is not None


def load_new_exports(
    store: Store, source: Export, *, conformed: bool = False
) -> list[int]:
    """Load each pending export in its own commit, oldest first, and return the export numbers."""
    backlog = Backlog(store.snapshot(), source, conformed=conformed)
    for export_no in backlog.batches:
        write_batch(store, source, export_no, backlog=backlog).record()
    return backlog.batches


def batch_summary(snapshot: Snapshot) -> DataFrame:
    """Return status and rows_added (counted from stored rows) per committed export and table."""
    rows = union_all(
        snapshot.read(table).selectExpr("export_no", f"'{table.name}' AS table_name")
        for table in BATCHED_STAR
    )
    counts = rows.groupBy("export_no", "table_name").agg(
        F.expr("count(*) AS rows_added")
    )
    statuses = (
        snapshot.read(EXPORT_REPORT)
        .filter("table_name IS NOT NULL")
        .selectExpr("CAST(version AS int) AS export_no", "table_name", "status")
    )
    return statuses.join(counts, ["export_no", "table_name"], "left").fillna(
        0, "rows_added"
    )


def read_stored_rows(snapshot: Snapshot) -> DataFrame:
    """Union all six tables with a leading table_name column, filling missing columns with null."""
    columns = {
        name: dtype for table in BATCHED_STAR for name, dtype in table.columns.items()
    }
    leading_columns = {
        name: columns[name]
        for name in (*_BATCH, *PUZZLE.columns, *LOCALIZATION.columns)
    }
    return union_all(
        project_columns(snapshot.read(table), leading_columns | columns).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in BATCHED_STAR
    )
