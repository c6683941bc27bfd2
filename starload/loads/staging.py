"""Read landed files and archives, and record the unreadable ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.manifest import MANIFEST, SourceTable
from starload.operators.columns import quoted, union_all
from starload.session import map_concurrently
from starload.sources.archives import block_lines, open_archives
from starload.sources.files import inspect_exports, read_all_records, read_records
from starload.storage.store import Store
from starload.storage.table import Table

_EXPORT_COLUMNS = {"feed": "string", "export_no": "int"}

UNREADABLE_ARCHIVES = Table(
    "unreadable_archives",
    {"archive_id": "bigint", "feed": "string", "url": "string", "damage": "string"},
)
UNREADABLE_FILES = Table(
    "unreadable_files",
    {
        **_EXPORT_COLUMNS,
        "source_table": "string",
        "file_id": "bigint",
        "missing_columns": "string",
    },
)
INGEST_REPORT = Table(
    "ingest_report",
    {
        **_EXPORT_COLUMNS,
        "source_table": "string",
        "status": "string",
        "missing_columns": "string",
        "n_records": "bigint",
        "n_complete": "bigint",
    },
)


def staging_table(source: SourceTable) -> Table:
    """Return the staging table that holds a source table's typed records from all exports."""
    lineage_columns = {**_EXPORT_COLUMNS, "file_id": "bigint", "ordinal": "bigint"}
    return Table(f"staged_{source.name}", {**lineage_columns, **source.column_types})


def expand_archives(store: Store, archives: DataFrame) -> DataFrame:
    """Return all lines of the valid archives; record corrupt ones in `UNREADABLE_ARCHIVES`."""
    opened_archives = open_archives(
        archives.select("archive_id", "feed", "url", "payload")
    )
    with store.begin() as load:
        load.overwrite(
            UNREADABLE_ARCHIVES, opened_archives.findings.filter("damage IS NOT NULL")
        )
    valid_archives = opened_archives.findings.filter("damage IS NULL")
    return block_lines(opened_archives.blocks_of(valid_archives).drop("feed", "url"))


def scan_files(store: Store, files: DataFrame, source: SourceTable) -> DataFrame:
    """Return a source table's records; log files with missing columns in `UNREADABLE_FILES`."""
    with store.begin() as load:
        file_statuses = inspect_exports(files, [source])
        load.overwrite(UNREADABLE_FILES, file_statuses.filter("status = 'no_column'"))
    return read_records(files, source)


def ingest_exports(
    store: Store, files: DataFrame, sources: Sequence[SourceTable] = MANIFEST
) -> None:
    """Append new exports to the staging tables and write one report row per file."""
    with store.begin() as load:
        new_files = files.join(
            load.read(INGEST_REPORT), list(_EXPORT_COLUMNS), "left_anti"
        )
        records = dict(zip(sources, read_all_records(new_files, sources)))

        def stage_source(source: SourceTable) -> DataFrame:
            staged = load.append(staging_table(source), records[source])
            columns_sql = ", ".join(map(quoted, source.column_names))
            return staged.groupBy("file_id").agg(
                F.expr(f"count({columns_sql}) AS n_complete")
            )

        complete_counts = union_all(map_concurrently(load.spark, stage_source, sources))
        report = inspect_exports(new_files, sources).join(
            complete_counts, "file_id", "left"
        )
        n_complete = F.expr("CASE WHEN status = 'ok' THEN coalesce(n_complete, 0) END")
        load.append(INGEST_REPORT, report.withColumn("n_complete", n_complete))
