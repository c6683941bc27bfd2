"""Load extracted feeds incrementally, using their stored line counts as offsets.

This is the cheapest way to stay up to date, but it assumes the files are append-only. If
publishers modify existing lines, use `starload.loads.rebuild`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.changes import state
from starload.manifest import MANIFEST, Manifest
from starload.plans.facts import attendance
from starload.plans.schema import ATTENDANCE
from starload.sources.files import read_all_records, with_bodies
from starload.storage.store import Store
from starload.storage.table import Table

# Each load appends its own rows, so readers must sum the measure by feed and the five grain keys.
ATTENDANCE_BY_FEED = ATTENDANCE.scoped({"feed": "string"}).bucketed("feed")

# Per-file status for each run, including shrunk, absent and unreadable files.
FILE_REPORT = Table(
    "file_report",
    {
        "load_no": "bigint",
        "feed": "string",
        "export_no": "int",
        "source_table": "string",
        "file_id": "bigint",
        "n_lines": "bigint",
        "stored_lines": "bigint",
        "status": "string",
        "missing_columns": "string",
    },
)


def load_tails(
    store: Store,
    files: DataFrame,
    history: DataFrame | None = None,
    manifest: Manifest = MANIFEST,
) -> DataFrame:
    """Load the new result lines of each feed's latest export and return the appended fact rows.

    New results are joined to all of the export's competitions, old and new. A feed missing either
    file or a required column is reported but not loaded. `history` is a legacy system's load state.
    """
    with store.begin() as load:
        sources = [manifest.results, manifest.competitions]
        file_report = state.compare_line_counts(
            files, state.all_entries(load, history), sources
        )
        file_report = load.append(
            FILE_REPORT, file_report.withColumn("load_no", F.lit(load.number))
        )
        unreadable_files = file_report.filter(
            "status = 'absent' OR missing_columns IS NOT NULL"
        )
        readable_files = file_report.join(
            unreadable_files.select("feed"), "feed", "left_anti"
        )
        grown_files = readable_files.filter("status = 'grown'")

        is_results = F.col("source_table") == manifest.results.name
        files_to_load = readable_files.join(
            grown_files.filter(is_results).select("feed"), "feed", "left_semi"
        )
        offset = F.when(is_results, F.col("stored_lines")).otherwise(0).alias("offset")
        file_contents = with_bodies(
            files_to_load.select("feed", "file_id", offset), files
        )
        results, competitions = read_all_records(
            file_contents, sources, after_line="offset"
        )
        appended_facts = load.append(
            ATTENDANCE_BY_FEED, attendance(results, competitions, ["feed"])
        )
        state.record(load, grown_files.withColumnRenamed("export_no", "used_version"))
    return appended_facts
