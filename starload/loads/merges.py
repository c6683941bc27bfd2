"""Merging exports into tables that keep one row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.plans.dimensions import localization_dimension
from starload.plans.schema import ATTENDANCE, GRAIN, LOCALIZATION, MEASURE
from starload.storage.store import Store
from starload.storage.table import Table

MERGED_LOCALIZATION = Table(
    LOCALIZATION.name,
    {**LOCALIZATION.columns, "export_no": "int"},
    key=LOCALIZATION.key,
)
MERGED_ATTENDANCE = Table(
    ATTENDANCE.name,
    {
        **ATTENDANCE.columns,
        "first_export_no": "int",
        "last_export_no": "int",
        "n_batches": "int",
    },
    key=GRAIN,
    bucket_by="Competition_id",
)


def merge_places(
    store: Store,
    competitions: DataFrame,
    countries: DataFrame,
    continents: DataFrame,
    export_no: int,
) -> None:
    """Insert localization rows with new keys as of `export_no`. Existing rows are never updated."""
    with store.begin() as load:
        if load.has_reached(MERGED_LOCALIZATION.name, export_no):
            return
        published = competitions.filter(F.col("export_no") <= export_no)
        places = localization_dimension(published, countries, continents)
        new_places = places.join(load.read(MERGED_LOCALIZATION), "Id", "left_anti")
        load.append(
            MERGED_LOCALIZATION, new_places.withColumn("export_no", F.lit(export_no))
        )
        load.advance(MERGED_LOCALIZATION.name, export_no)


def merge_attendance(store: Store, batch: DataFrame, export_no: int) -> None:
    """Upsert one export's facts, adding to the stored counts. Already merged exports are skipped."""
    with store.begin() as load:
        if load.has_reached(MERGED_ATTENDANCE.name, export_no):
            return
        export_col = F.lit(export_no)
        updates = batch.withColumns(
            {
                "first_export_no": export_col,
                "last_export_no": export_col,
                "n_batches": F.lit(1),
            }
        )
        aggregations = {
            MEASURE: F.sum(MEASURE),
            "first_export_no": F.min("first_export_no"),
            "last_export_no": F.max("last_export_no"),
            "n_batches": F.sum("n_batches"),
        }
        load.upsert(MERGED_ATTENDANCE, updates, aggregations)
        load.advance(MERGED_ATTENDANCE.name, export_no)
