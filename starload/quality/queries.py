"""Data quality queries over the input tables in a directory. Writes go to a fresh store."""

from pyspark.sql import DataFrame, SparkSession

from starload.manifest import MANIFEST
from starload.plans.dimensions import host_places, localization_dimension
from starload.quality import accounting, audits, gate
from starload.sources.export import read_parsed_export
from starload.sources.tables import read_table, read_tables
from starload.storage.store import Store


def constraint_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each export's new competitions passed constraint validation."""
    store = Store.fresh(spark, "gate")
    gate.validate_and_load_new_records(
        store, read_table(spark, data_dir, "export_files")
    )
    return store.read(gate.BATCH_VERDICTS).drop("n_records")


def rejected_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the results excluded from the fact table, with rejection reasons."""
    store = Store.fresh(spark, "quarantine")
    accounting.quarantine_results(
        store, *read_tables(spark, data_dir, "results", "competitions")
    )
    quarantined = store.read(accounting.QUARANTINE)
    return quarantined.select("row_id", "export_no", "competition_id", "reason")


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's results that were rejected, loaded on time or loaded late."""
    return accounting.reconcile_exports(
        *read_tables(spark, data_dir, "results", "competitions")
    )


def place_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the place spellings that map to the same Localization key."""
    tables = read_tables(spark, data_dir, "competitions", "countries", "continents")
    return audits.find_spelling_collisions(host_places(*tables))


def place_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster Localization rows whose keys differ by typos, as candidates for merging."""
    tables = read_tables(spark, data_dir, "competitions", "countries", "continents")
    return audits.cluster_misspelt_places(localization_dimension(*tables))


def person_reference_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the competitors and nationalities in results with no match in the persons table."""
    return audits.find_unmatched_competitors(
        *read_tables(spark, data_dir, "results", "persons")
    )
