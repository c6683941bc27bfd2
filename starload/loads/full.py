"""Full load of a single export into the star schema."""

from collections.abc import Mapping, Sequence
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.errors import WarehouseError
from starload.loads.checked import LOAD_REPORT, append_all_checked
from starload.operators.columns import union_all
from starload.operators.grouping import row_counts
from starload.plans.schema import MEASURE
from starload.plans.targets import STANDARD_TARGETS, Target
from starload.session import run_concurrently
from starload.sources.export import Export
from starload.storage.store import Load, Snapshot, Store
from starload.storage.table import Table

Mode = Literal["append", "replace"] | None

EXPORT_VERSION = "export_version"
_LOADED_VERSIONS = "held_versions"

# Each load appends one row per warehouse table, plus one with status 'read' per source_table.
EXPORT_REPORT = LOAD_REPORT.tagged({"version": "string", "source_table": "string"})


def record_export(
    load: Load, version: int | str, report: DataFrame, n_rows: Mapping[str, int]
) -> None:
    """Record an export's version, load report and source row counts as part of `load`."""
    counts = pa.table({"source_table": list(n_rows), "n_rows": list(n_rows.values())})
    counts_df = load.spark.createDataFrame(counts)
    counts_df = counts_df.selectExpr(
        "*", "'read' AS status", f"{load.number} AS load_no"
    )
    rows = report.unionByName(counts_df, allowMissingColumns=True).withColumn(
        "version", F.lit(version)
    )
    load.append(EXPORT_REPORT, rows.coalesce(1))
    load.advance(EXPORT_VERSION, version)


def source_counts(snapshot: Snapshot) -> DataFrame:
    """Return version, source_table and n_rows for all loaded exports."""
    counts_df = snapshot.read(EXPORT_REPORT).filter("status = 'read'")
    return counts_df.select("version", "source_table", "n_rows")


def needs_load(snapshot: Snapshot, version: str, mode: Mode) -> bool:
    """Return whether loading `version` would change the warehouse.

    `mode` is required if only other versions are loaded, because appending a newer snapshot of the
    same data would double-count its results.
    """
    loaded_versions = snapshot.position(_LOADED_VERSIONS) or []
    if mode == "replace":
        return loaded_versions != [version]
    if loaded_versions and version not in loaded_versions and mode is None:
        raise WarehouseError(
            f"version {loaded_versions[-1]} is loaded; set the mode to append or replace"
        )
    return version not in loaded_versions


def write_full_export(
    load: Load,
    export: Export,
    version: str,
    *,
    mode: Mode = None,
    conformed: bool = False,
    targets: Sequence[Target] = STANDARD_TARGETS,
) -> dict[str, int]:
    """Write an export to `load` and return its source row counts. Check `needs_load` first."""
    targets_by_name = {target.table.name: target for target in targets}
    tables = [target.table for target in targets]
    loaded_versions = load.position(_LOADED_VERSIONS) or []
    if mode == "replace":
        loaded_versions = []
        for table in tables:
            load.truncate(table)

    def build_rows(table: Table) -> DataFrame:
        return targets_by_name[table.name].rows(export, conformed=conformed)

    outcome, counts = run_concurrently(
        load.spark,
        lambda: append_all_checked(load, tables, build_rows),
        lambda: dict(row_counts(load.spark, export.source_tables()).collect()),
    )
    record_export(load, version, outcome.report, counts)
    load.advance(_LOADED_VERSIONS, [*loaded_versions, version])
    return counts


def load_full_export(
    store: Store,
    export: Export,
    version: str,
    *,
    mode: Mode = None,
    conformed: bool = False,
    targets: Sequence[Target] = STANDARD_TARGETS,
) -> bool:
    """Load the export's six tables if `needs_load` is true, and return whether they were loaded."""
    store.create(*(target.table for target in targets))
    with store.begin() as load:
        if should_load := needs_load(load, version, mode):
            write_full_export(
                load, export, version, mode=mode, conformed=conformed, targets=targets
            )
    return should_load


def latest_load_summary(
    snapshot: Snapshot, targets: Sequence[Target] = STANDARD_TARGETS
) -> DataFrame:
    """Return each table's row count and status from the latest load, plus its current totals."""
    latest = (
        snapshot.read(EXPORT_REPORT)
        .groupBy("table_name")
        .agg(
            F.expr("max_by(n_rows, load_no) AS rows_built"),
            F.expr("max_by(status, load_no) AS status"),
        )
    )

    def compute_totals(target: Target) -> DataFrame:
        total = (
            F.zeroifnull(F.sum(target.stored_name(MEASURE)))
            if target.is_fact
            else F.lit(None)
        )
        return snapshot.read(target.table).select(
            F.lit(target.table.name).alias("table_name"),
            F.expr("count(*) AS rows_stored"),
            total.cast("bigint").alias("participants"),
        )

    return latest.join(union_all(map(compute_totals, targets)), "table_name")
