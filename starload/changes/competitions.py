"""Competitions as a slowly changing dimension: current values (Type 1) or full history (Type 2).

Listings are deduplicated to one per competition and export before any window function is applied.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.changes.snapshots import filter_new_exports, read_snapshot_records
from starload.manifest import MANIFEST, SourceTable
from starload.operators.grouping import keep_first
from starload.session import run_concurrently
from starload.sources.files import list_exports, read_records, with_bodies
from starload.storage.scratch import materialize
from starload.storage.store import Store
from starload.storage.table import Table

_KEY = ("feed", "competition_id")
_ATTRIBUTES = {
    name: dtype
    for name, dtype in MANIFEST.competitions.column_types.items()
    if name not in _KEY
}

CURRENT_COMPETITIONS = Table(
    "current_competitions",
    {
        **dict.fromkeys(_KEY, "string"),
        **_ATTRIBUTES,
        "first_export_no": "int",
        "last_export_no": "int",
        "n_updates": "int",
    },
    key=_KEY,
    bucket_by="feed",
)
APPLIED_EXPORTS = Table("applied_exports", {"feed": "string", "export_no": "int"})
SKIPPED_LISTINGS = Table(
    "skipped_listings",
    {
        **dict.fromkeys(_KEY, "string"),
        "export_no": "int",
        "ordinal": "bigint",
        "reason": "string",
    },
)
COMPETITION_HISTORY = Table(
    "competition_history",
    {
        **dict.fromkeys(_KEY, "string"),
        "valid_from": "int",
        "valid_to": "int",
        **_ATTRIBUTES,
    },
    key=(*_KEY, "valid_from"),
)


def _deduplicate_listings(records: DataFrame) -> DataFrame:
    records_with_id = records.filter("competition_id IS NOT NULL")
    return keep_first(records_with_id, [*_KEY, "export_no"], ["ordinal"])


def _merge_listings_in_order(rows: DataFrame) -> DataFrame:
    """Merge each competition's stored row and its newer listings into one row."""
    attributes = F.struct(*_ATTRIBUTES)
    previous_attributes = F.lag(attributes).over(
        Window.partitionBy(*_KEY).orderBy("last_export_no")
    )
    return (
        rows.withColumn("is_update", previous_attributes != attributes)
        .groupBy(*_KEY)
        .agg(
            F.max_by(attributes, "last_export_no").alias("latest"),
            F.expr("min(first_export_no) AS first_export_no"),
            F.expr("max(last_export_no) AS last_export_no"),
            F.expr("sum(n_updates) + count_if(is_update) AS n_updates"),
        )
        .select("*", "latest.*")
    )


def upsert_competitions(
    store: Store, files: DataFrame, source: SourceTable = MANIFEST.competitions
) -> None:
    """Upsert each feed's new exports into `CURRENT_COMPETITIONS`. Rows are never deleted.

    Records with a null id, and later duplicates of an id within a file, are written to
    `SKIPPED_LISTINGS` instead. All pending exports are applied in one pass.
    """
    with store.begin() as load:
        pending = filter_new_exports(
            list_exports(files, [source]), load.read(APPLIED_EXPORTS)
        )
        pending = with_bodies(pending.select("feed", "export_no", "file_id"), files)
        records = materialize(read_records(pending, source))
        listings = _deduplicate_listings(records)
        skipped = records.join(
            listings, ["file_id", "ordinal"], "left_anti"
        ).withColumn(
            "reason", F.expr("if(competition_id IS NULL, 'null_id', 'repeated_id')")
        )
        applied = records.groupBy("feed").agg(F.expr("max(export_no) AS export_no"))
        changes = listings.selectExpr(
            "*",
            "export_no AS first_export_no",
            "export_no AS last_export_no",
            "0 AS n_updates",
        )
        run_concurrently(
            load.spark,
            partial(
                load.merge, CURRENT_COMPETITIONS, changes, _merge_listings_in_order
            ),
            partial(load.append, SKIPPED_LISTINGS, skipped),
            partial(load.append, APPLIED_EXPORTS, applied),
        )


def competition_versions(
    files: DataFrame, source: SourceTable = MANIFEST.competitions
) -> DataFrame:
    """Return one row per run of consecutive snapshots in which a competition is unchanged.

    valid_from is the run's first export. valid_to is the export in which the competition changed
    or was removed, or null for the current version.
    """
    window = Window.partitionBy(*_KEY).orderBy("export_no")
    attributes = F.struct(*_ATTRIBUTES)
    is_consecutive = F.lag("next_export_no").over(window).eqNullSafe(F.col("export_no"))
    is_same_version = is_consecutive & F.lag(attributes).over(window).eqNullSafe(
        attributes
    )
    return (
        _deduplicate_listings(read_snapshot_records(files, source))
        .withColumn("starts_at", F.when(~is_same_version, F.col("export_no")))
        .withColumn("valid_from", F.max("starts_at").over(window))
        .groupBy(*_KEY, "valid_from", *_ATTRIBUTES)
        .agg(F.expr("max_by(next_export_no, export_no) AS valid_to"))
    )


def write_competition_history(
    store: Store, files: DataFrame, source: SourceTable = MANIFEST.competitions
) -> None:
    """Overwrite `COMPETITION_HISTORY` with the history derived from `files`."""
    with store.begin() as load:
        load.overwrite(COMPETITION_HISTORY, competition_versions(files, source))
