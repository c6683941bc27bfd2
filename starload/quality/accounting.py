"""Reconciliation of results with the fact table: loaded on time, loaded late or rejected."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.manifest import MANIFEST
from starload.operators.columns import drop_null_rows
from starload.operators.skew import skew_join
from starload.plans.dimensions import DATE_PARTS
from starload.storage.store import Store
from starload.storage.table import Table

QUARANTINE = Table(
    "quarantined_results",
    {
        "row_id": "bigint",
        "export_no": "int",
        **MANIFEST.results.column_types,
        "reason": "string",
    },
)

_PLACE = ("city_name", "country_id")


def find_rejected_results(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Return the results excluded from the fact table, with the first matching rejection reason."""
    competition_counts = competitions.groupBy("competition_id").agg(
        F.expr(f"count({', '.join(_PLACE)}) AS n_placed"),
        F.expr(f"count({', '.join(_PLACE + DATE_PARTS)}) AS n_placed_and_dated"),
    )
    reason = """CASE WHEN competition_id IS NULL THEN 'no_competition_id'
                     WHEN n_placed IS NULL THEN 'unknown_competition'
                     WHEN event_id IS NULL THEN 'no_puzzle'
                     WHEN person_country_id IS NULL THEN 'no_nationality'
                     WHEN n_placed = 0 THEN 'no_place'
                     WHEN n_placed_and_dated = 0 THEN 'no_date' END AS reason"""
    joined = skew_join(
        results, competition_counts, ["competition_id"], "left", salt_by=["row_id"]
    )
    return joined.selectExpr(*results.columns, reason).filter("reason IS NOT NULL")


def quarantine_results(
    store: Store, results: DataFrame, competitions: DataFrame
) -> None:
    """Overwrite `QUARANTINE` with the currently rejected results, releasing any now valid."""
    with store.begin() as load:
        load.overwrite(QUARANTINE, find_rejected_results(results, competitions))


def reconcile_exports(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Count each export's results as n_rejected, n_on_time or n_waited (late-arriving competition).

    `participants` is their contribution to the fact table. A result counts more than once if its
    competition id is duplicated.
    """
    competition_matches = (
        drop_null_rows(competitions, [*_PLACE, *DATE_PARTS])
        .groupBy(F.expr("competition_id AS sought"))
        .agg(F.expr("count(*) AS n_partners"), F.expr("min(export_no) AS first_listed"))
    )
    join_key = "if(event_id IS NULL OR person_country_id IS NULL, NULL, competition_id)"
    return (
        results.groupBy("export_no", F.expr(f"{join_key} AS sought"))
        .agg(F.expr("count(*) AS n"))
        .join(competition_matches, "sought", "left")
        .groupBy("export_no")
        .agg(
            F.expr("sum(n) AS n_results"),
            F.expr("sum(if(first_listed IS NULL, n, 0)) AS n_rejected"),
            F.expr("sum(if(first_listed <= export_no, n, 0)) AS n_on_time"),
            F.expr("sum(if(first_listed > export_no, n, 0)) AS n_waited"),
            F.expr("sum(n * coalesce(n_partners, 0)) AS participants"),
        )
    )
