"""Keep each feed's facts in sync when publishers may modify previously loaded rows.

The export log stores the counts of loaded results and competitions, plus their fingerprint. If the
same number of leading records in a new export matches that fingerprint, only the remaining records
are appended. Otherwise the feed's facts are rebuilt. Previous exports don't need to be reread.

Pending exports of all feeds are evaluated in a single pass. Facts that a later rebuild in the same
pass would discard are never written.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starload.changes.snapshots import filter_new_exports, export_order_window
from starload.loads.tails import ATTENDANCE_BY_FEED
from starload.manifest import MANIFEST, Manifest, SourceTable
from starload.operators.columns import quoted, union_all
from starload.operators.grouping import keep_last
from starload.operators.skew import skew_join
from starload.plans.facts import count_competitions, count_results, join_counts
from starload.plans.schema import GRAIN, MEASURE
from starload.sources.files import (
    inspect_exports,
    list_exports,
    read_all_records,
    with_bodies,
)
from starload.storage.scratch import materialize
from starload.storage.store import Store
from starload.storage.table import Table

_EXPORT_KEY = ["feed", "export_no"]

# A feed's fact totals and source record state after an export. Skipped exports don't change them.
_FEED_STATE_COLUMNS = (
    "fact_rows",
    "participants",
    "n_results",
    "n_competitions",
    "fingerprint",
)
EXPORT_LOG = Table(
    "export_log",
    {
        "feed": "string",
        "export_no": "int",
        "action": "string",
        **dict.fromkeys(_FEED_STATE_COLUMNS, "bigint"),
    },
)


def _previous_value(column: str) -> Column:
    """Return the column's value from the feed's previous non-skipped export."""
    preceding_window = export_order_window().rowsBetween(Window.unboundedPreceding, -1)
    return F.last(column, ignorenulls=True).over(preceding_window)


def _build_timeline(
    files: DataFrame, export_log: DataFrame, manifest: Manifest
) -> DataFrame:
    """Return each feed's latest logged export (with a null is_readable) and its pending exports.

    Each readable export includes the ids and record counts of its two files. n_old_results and
    n_old_competitions hold the counts from the previous readable export.
    """
    is_readable = F.expr("every(status = 'ok')")

    def get_source_value(source: SourceTable, column: str) -> Column:
        source_value = F.when(F.col("source_table") == source.name, F.col(column))
        return F.when(is_readable, F.max(source_value))

    sources = [manifest.results, manifest.competitions]
    return (
        inspect_exports(
            files, sources, filter_new_exports(list_exports(files, sources), export_log)
        )
        .groupBy(*_EXPORT_KEY)
        .agg(
            is_readable.alias("is_readable"),
            get_source_value(manifest.results, "file_id").alias("results_id"),
            get_source_value(manifest.results, "n_records").alias("n_results"),
            get_source_value(manifest.competitions, "file_id").alias("competitions_id"),
            get_source_value(manifest.competitions, "n_records").alias(
                "n_competitions"
            ),
        )
        .unionByName(
            keep_last(export_log, ["feed"], ["export_no"]), allowMissingColumns=True
        )
        .withColumn("n_old_results", F.zeroifnull(_previous_value("n_results")))
        .withColumn(
            "n_old_competitions", F.zeroifnull(_previous_value("n_competitions"))
        )
    )


def _read_pending_records(
    files: DataFrame, timeline: DataFrame, manifest: Manifest
) -> list[DataFrame]:
    """Read pending results and competitions; is_old flags records presumed already loaded."""
    pending_files = timeline.selectExpr(
        *_EXPORT_KEY,
        """stack(2, results_id, n_old_results, competitions_id, n_old_competitions)
           AS (file_id, n_old)""",
    )

    def add_change_detection_columns(
        records: DataFrame, source: SourceTable
    ) -> DataFrame:
        # xxhash64 ignores nulls, so pair each value with a null flag to preserve its position.
        hash_inputs = ", ".join(
            f"{name} IS NULL, {name}" for name in map(quoted, source.column_names)
        )
        record_hash = f"xxhash64(ordinal, {hash_inputs}) AS record_hash"
        return records.selectExpr("*", "ordinal <= n_old AS is_old", record_hash)

    sources = [manifest.results, manifest.competitions]
    return list(
        map(
            add_change_detection_columns,
            read_all_records(with_bodies(pending_files, files), sources),
            sources,
        )
    )


def _facts(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Aggregate each export's facts: the full measure (total) and the new-record delta (added)."""
    listings = competitions.withColumnRenamed("is_old", "was_listed")
    joined_counts = join_counts(
        count_results(results, by=[*_EXPORT_KEY, "is_old"]),
        count_competitions(listings, by=[*_EXPORT_KEY, "was_listed"]),
        _EXPORT_KEY,
    )
    return joined_counts.groupBy(*_EXPORT_KEY, *GRAIN).agg(
        F.expr(f"sum({MEASURE}) AS total"),
        F.expr(f"sum({MEASURE}) FILTER (WHERE NOT (is_old AND was_listed)) AS added"),
    )


def _measured(
    timeline: DataFrame, records: list[DataFrame], facts: DataFrame
) -> DataFrame:
    """Add the fingerprint, fact totals and old_part (the old records' hash) to readable exports."""
    hashes = union_all(
        df.select(*_EXPORT_KEY, "is_old", "record_hash") for df in records
    )
    fingerprints = hashes.groupBy(*_EXPORT_KEY).agg(
        F.expr("bit_xor(record_hash) AS own_fingerprint"),
        F.expr("bit_xor(record_hash) FILTER (WHERE is_old) AS old_part"),
    )
    fact_totals = facts.groupBy(*_EXPORT_KEY).agg(
        F.expr("count(*) AS own_fact_rows"), F.expr("sum(total) AS own_participants")
    )
    state_columns = {
        name: F.expr(f"if(is_readable, coalesce(own_{name}, 0), {name})")
        for name in ("fingerprint", "fact_rows", "participants")
    }
    return (
        timeline.join(fingerprints, _EXPORT_KEY, "left")
        .join(fact_totals, _EXPORT_KEY, "left")
        .withColumns(state_columns)
    )


def _build_log_entries(export_stats: DataFrame) -> DataFrame:
    """Determine each pending export's action and forward-fill the state over skipped exports."""
    previous_fingerprint = _previous_value("fingerprint")
    action = (
        F.when(~F.col("is_readable"), "skipped")
        .when(previous_fingerprint.isNull(), "initial")
        .when(F.col("fingerprint") == previous_fingerprint, "unchanged")
        .when(F.zeroifnull("old_part") == previous_fingerprint, "append")
        .otherwise("rebuild")
    )
    filled_state = {
        name: F.last(name, ignorenulls=True).over(export_order_window())
        for name in _FEED_STATE_COLUMNS
    }
    entries = export_stats.withColumns({"action": action, **filled_state})
    return entries.filter("is_readable IS NOT NULL").fillna(
        0, ["fact_rows", "participants"]
    )


def sync_facts(store: Store, files: DataFrame, manifest: Manifest = MANIFEST) -> None:
    """Sync each feed's Attendance facts to its latest readable export, logging every export.

    The logged action is 'skipped' if the results or competitions file is unreadable, 'initial' for
    a feed's first readable export, and otherwise 'unchanged', 'append' or 'rebuild'.
    """
    with store.begin() as load:
        timeline = materialize(_build_timeline(files, load.read(EXPORT_LOG), manifest))
        records = _read_pending_records(files, timeline, manifest)
        facts = materialize(_facts(*records))
        entries = load.append(
            EXPORT_LOG, _build_log_entries(_measured(timeline, records, facts))
        )

        full_loads = entries.filter("action IN ('initial', 'rebuild')")
        full_loads = full_loads.groupBy("feed").agg(F.expr("max(export_no) AS restart"))
        measure_to_load = F.expr("""CASE WHEN export_no = restart THEN total
                    WHEN export_no > restart OR restart IS NULL THEN added END""")
        facts = skew_join(
            facts, full_loads, ["feed"], "left", salt_by=GRAIN
        ).withColumn(MEASURE, measure_to_load)
        load.delete(
            ATTENDANCE_BY_FEED, entries.filter("action = 'rebuild'").select("feed")
        )
        load.append(ATTENDANCE_BY_FEED, facts.filter(f"{MEASURE} IS NOT NULL"))
