"""Change detection queries over a directory of input tables. Any writes go to a new store."""

from pyspark.sql import DataFrame, SparkSession

from starload.changes import competitions, snapshots
from starload.manifest import MANIFEST
from starload.sources.tables import read_table, read_tables
from starload.storage.store import Store


def append_only_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each table file's changes since the previous export are append-only."""
    return snapshots.check_append_only(read_table(spark, data_dir, "export_files"))


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results added or removed by each export, ignoring line order."""
    return snapshots.diff_snapshot_records(
        read_table(spark, data_dir, "export_files"), MANIFEST.results
    )


def competition_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all exports and return the current row for each feed and competition."""
    store = Store.fresh(spark, "current-competitions")
    competitions.upsert_competitions(store, read_table(spark, data_dir, "export_files"))
    return store.read(competitions.CURRENT_COMPETITIONS)


def competition_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each competition with the export range in which it was valid."""
    store = Store.fresh(spark, "competition-history")
    competitions.write_competition_history(
        store, read_table(spark, data_dir, "export_files")
    )
    return store.read(competitions.COMPETITION_HISTORY)
