"""Load jobs that run on the input tables in a directory.

Each job starts from an empty store in the cluster's shared directory and returns the stored data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.loads import full, incremental, merges, rebuild, staging
from starload.loads.tails import load_tails
from starload.manifest import MANIFEST
from starload.plans.facts import attendance_by_export
from starload.sources.export import (
    read_checked_export,
    read_demonyms,
    read_parsed_export,
)
from starload.sources.tables import read_table, read_tables
from starload.storage.database import configured_database
from starload.storage.scratch import materialize
from starload.storage.store import Store


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full load of the parsed export and return the per-table summary."""
    export = read_checked_export(spark, data_dir, read_demonyms(spark, data_dir))
    store = Store.fresh(spark, "full-load")
    full.load_full_export(store, export, version=data_dir)
    return full.latest_load_summary(store.snapshot())


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the exports incrementally and return the fact rows added by each one."""
    store = Store.fresh(spark, "incremental-load")
    incremental.load_new_exports(store, read_parsed_export(spark, data_dir))
    return store.read(incremental.BATCHED_ATTENDANCE)


def incremental_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate recovery from an interrupted load and summarize the rows added by each export.

    The first run writes the last export's tables but stops before committing the batch. The load
    is then rerun twice, each time with only the warehouse location.
    """
    source = read_parsed_export(spark, data_dir)
    store = Store.fresh(spark, "recovery-drill")
    backlog = incremental.Backlog(store.snapshot(), source)
    for export_no in backlog.batches:
        batch = incremental.write_batch(store, source, export_no, backlog=backlog)
        if export_no != backlog.batches[-1]:
            batch.record()
    for _ in range(2):
        incremental.load_new_exports(Store(spark, store.location), source)
    return incremental.batch_summary(store.snapshot())


def feed_tail_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the new result lines of each extracted feed and return the appended fact rows."""
    files, history = read_tables(spark, data_dir, "export_files", "load_history")
    return load_tails(Store.fresh(spark, "tail-load"), files, history)


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the fact table and return each export's load action and resulting fact totals."""
    store = Store.fresh(spark, "rebuild")
    rebuild.sync_facts(store, read_table(spark, data_dir, "export_files"))
    export_log = store.read(rebuild.EXPORT_LOG)
    return export_log.select("feed", "export_no", "action", "fact_rows", "participants")


def localization_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each export's new places into the Localization dimension and return the dimension."""
    competitions = read_table(spark, data_dir, "competitions")
    geography = read_tables(spark, data_dir, "countries", "continents")
    store = Store.fresh(spark, "place-merge")
    for export_no in incremental.list_export_numbers(competitions):
        merges.merge_places(store, competitions, *geography, export_no)
    return store.read(merges.MERGED_LOCALIZATION)


def attendance_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each export's counts into the fact table and return it, one row per grain key."""
    results, competitions = read_tables(spark, data_dir, "results", "competitions")
    batches = materialize(attendance_by_export(results, competitions))
    store = Store.fresh(spark, "attendance-merge")
    for export_no in incremental.list_export_numbers(batches):
        merges.merge_attendance(
            store, batches.filter(F.col("export_no") == export_no), export_no
        )
    return store.read(merges.MERGED_ATTENDANCE)


def archive_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all valid archives and return the numbered lines of every member file."""
    archives = read_table(spark, data_dir, "export_archives")
    return staging.expand_archives(Store.fresh(spark, "expand"), archives)


def tsv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed records of every extracted competitions file."""
    files = read_table(spark, data_dir, "export_files")
    source = MANIFEST.competitions
    records = staging.scan_files(Store.fresh(spark, "scan"), files, source)
    return records.select("file_id", "ordinal", *source.column_names)


def multi_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all extracted exports and return the ingest report, one row per source file."""
    store = Store.fresh(spark, "ingest")
    staging.ingest_exports(store, read_table(spark, data_dir, "export_files"))
    return store.read(staging.INGEST_REPORT)
