"""Full and incremental loads of a single feed's export from text files of any size."""

from collections.abc import Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.errors import WarehouseError
from starload.loads import full, incremental
from starload.manifest import MANIFEST, Manifest
from starload.operators.grouping import row_counts
from starload.plans.targets import STANDARD_TARGETS, Target
from starload.sources.export import Export
from starload.sources.text import TextFiles
from starload.storage.store import Store

# Key of the store position that maps each source table name to its file's physical line count.
LINE_COUNTS = "line_counts"

_FULL_REPORT_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "n_lines": pa.int64(),
        "n_rows": pa.int64(),
        "status": pa.string(),
        "rows_stored": pa.int64(),
        "participants": pa.int64(),
        "problem": pa.string(),
    }
)
_TAIL_REPORT_SCHEMA = pa.schema(
    {
        "name": pa.string(),
        "status": pa.string(),
        "n_lines": pa.int64(),
        "stored_lines": pa.int64(),
        "problem": pa.string(),
    }
)


def _create_dataframe(
    spark: SparkSession, rows: list[dict], schema: pa.Schema
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def load_text_export(
    store: Store,
    export_dir: str,
    demonyms: DataFrame,
    version: str,
    manifest: Manifest = MANIFEST,
    *,
    mode: full.Mode = None,
    conformed: bool = False,
    targets: Sequence[Target] = STANDARD_TARGETS,
) -> DataFrame:
    """Load the six files like `full.load_full_export` and return a report row per file and table.

    File rows have n_lines, n_rows and the status 'read', or 'unreadable' with the error in problem.
    Table rows have n_rows (rows built), the status 'loaded' or 'rejected', rows_stored and, for the
    fact table, participants. If any file is unreadable, nothing is loaded and all tables are
    'skipped'.
    """
    spark = store.spark
    files = TextFiles(store.spark, export_dir, manifest)
    records = files.records()
    n_lines = files.line_counts()
    store.create(*(target.table for target in targets))
    with store.begin() as load:
        if not files.problems and full.needs_load(load, version, mode):
            export = Export.of_records(list(records.values()), demonyms)
            write_options = {"mode": mode, "conformed": conformed, "targets": targets}
            n_rows = full.write_full_export(load, export, version, **write_options)
            load.advance(LINE_COUNTS, n_lines)
        else:
            n_rows = dict(row_counts(spark, records).collect())

    report = [
        {
            "name": table.file_name,
            "n_lines": n_lines[table.name],
            "n_rows": n_rows.get(table.name),
            "status": "unreadable" if table.name in files.problems else "read",
            "problem": files.problems.get(table.name),
        }
        for table in manifest
    ]
    if files.problems:
        skipped_tables = [
            {"name": target.table.name, "status": "skipped"} for target in targets
        ]
        return _create_dataframe(spark, report + skipped_tables, _FULL_REPORT_SCHEMA)
    table_summary = full.latest_load_summary(load, targets)
    table_summary = table_summary.withColumnsRenamed(
        {"table_name": "name", "rows_built": "n_rows"}
    )
    return _create_dataframe(spark, report, _FULL_REPORT_SCHEMA).unionByName(
        table_summary, allowMissingColumns=True
    )


def _growth_status(n_lines: int, stored_lines: int) -> str:
    if n_lines == stored_lines:
        return "unchanged"
    return "grown" if n_lines > stored_lines else "shrunk"


def load_text_tail(
    store: Store,
    export_dir: str,
    demonyms: DataFrame,
    manifest: Manifest = MANIFEST,
    *,
    export_no: int | None = None,
    conformed: bool = False,
) -> DataFrame:
    """Load the records after the stored line counts as one `starload.loads.incremental` batch.

    `export_no` defaults to the next export number. Previously loaded results are counted but not
    parsed. Returns one row per file, with the status 'grown', 'unchanged', 'shrunk' or
    'unreadable', and one per table, with 'loaded', 'rejected' or 'skipped'. The export is skipped
    and nothing changes if no file has grown, or if any file has shrunk or is unreadable.
    """
    spark = store.spark
    snapshot = store.snapshot()
    results_name = manifest.results.name
    stored_lines = snapshot.position(LINE_COUNTS) or {
        table.name: 0 for table in manifest
    }
    loaded_version = snapshot.position(full.EXPORT_VERSION)
    store.create(*incremental.BATCHED_STAR)
    if loaded_version is not None and not snapshot.position(LINE_COUNTS):
        raise WarehouseError(
            "the warehouse wasn't loaded from text, so it has no line counts"
        )
    files = TextFiles(
        spark,
        export_dir,
        manifest,
        after_lines={results_name: stored_lines[results_name]},
    )
    report = [
        {
            "name": table.file_name,
            "status": (
                "unreadable"
                if name in files.problems
                else _growth_status(n_lines, stored_lines[name])
            ),
            "n_lines": n_lines,
            "stored_lines": stored_lines[name],
            "problem": files.problems.get(name),
        }
        for table, (name, n_lines) in zip(manifest, files.line_counts().items())
    ]

    table_statuses = {table.name: "skipped" for table in incremental.BATCHED_STAR}
    if {file["status"] for file in report} - {"unchanged"} == {"grown"}:
        export_no = (loaded_version or 0) + 1 if export_no is None else export_no
        records = files.records(but=[manifest.persons.name])
        export = Export.of_records(
            [records.get(table.name) for table in manifest], demonyms
        )
        is_new = F.col("row_id") > stored_lines[manifest.competitions.name]
        export = replace(
            export,
            results=export.results.withColumn("export_no", F.lit(export_no)),
            competitions=export.competitions.withColumn(
                "export_no", F.when(is_new, export_no).otherwise(loaded_version)
            ),
        )
        batch = incremental.write_batch(store, export, export_no, conformed=conformed)
        if batch is None:
            raise WarehouseError(
                f"the files have grown, but export {export_no} is already loaded"
            )
        batch.load.advance(LINE_COUNTS, files.line_counts())
        batch.record()
        rejected_tables = batch.outcome.rejected
        table_statuses = {
            name: "rejected" if name in rejected_tables else "loaded"
            for name in table_statuses
        }
    report += [
        {"name": name, "status": status} for name, status in table_statuses.items()
    ]
    return _create_dataframe(spark, report, _TAIL_REPORT_SCHEMA)
