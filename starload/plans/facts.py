"""The Attendance fact table: result counts per competition, puzzle and nationality.

The measure is the row count of results joined to competitions, computed without a row-level join.
Each side is pre-aggregated by its own keys and the counts are multiplied. Regardless of its result
count, a competition enters the join with one row per puzzle and nationality, and the place and date
keys are computed once per competition instead of once per result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.keys import date_key, place_key
from starload.operators.columns import drop_null_rows, rename_columns
from starload.operators.grouping import count_by_grain
from starload.operators.skew import skew_join
from starload.plans.dimensions import DATE_PARTS
from starload.plans.schema import GRAIN, MEASURE

# Source columns for each key that can be part of the fact grain.
_RESULT_KEYS = {
    "competition_id": "Competition_id",
    "event_id": "Puzzle_id",
    "person_country_id": "Nationality_id",
}
_COMPETITION_KEYS = {
    "Localization_id": ("city_name", "country_id"),
    "Time_id": DATE_PARTS,
    "Country_id": ("country_id",),
}


def with_place_and_date_keys(competitions: DataFrame) -> DataFrame:
    """Add the Localization_id and Time_id foreign keys in the format used by the fact table."""
    return competitions.withColumns(
        {
            "Localization_id": place_key("city_name", "country_id"),
            "Time_id": date_key(*DATE_PARTS),
        }
    )


def count_results(
    results: DataFrame, grain: Sequence[str] = GRAIN, by: Sequence[str] = ()
) -> DataFrame:
    """Count results as n_results, grouped by competition, the result keys in `grain`, and `by`.

    Rows with a null key are excluded; the `by` columns may be null.
    """
    keys = [key for key in _RESULT_KEYS.values() if key in ("Competition_id", *grain)]
    return count_by_grain(rename_columns(results, _RESULT_KEYS), keys, "n_results", by)


def count_competitions(
    competitions: DataFrame, grain: Sequence[str] = GRAIN, by: Sequence[str] = ()
) -> DataFrame:
    """Count competition rows as n_listings, grouped by id, their keys in `grain`, and `by`.

    The count exceeds 1 only when an export contains duplicate rows for a competition.
    """
    keys = [key for key in _COMPETITION_KEYS if key in grain]
    source_cols = [column for key in keys for column in _COMPETITION_KEYS[key]]
    keyed = with_place_and_date_keys(
        drop_null_rows(competitions, ["competition_id", *source_cols])
    )
    renamed = rename_columns(
        keyed, {"competition_id": "Competition_id", "country_id": "Country_id"}
    )
    return renamed.groupBy(*by, "Competition_id", *keys).agg(
        F.expr("count(*) AS n_listings")
    )


def join_counts(
    result_counts: DataFrame, competition_counts: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Join the pre-aggregated counts and add the measure, n_results * n_listings."""
    joined = result_counts.join(competition_counts, [*scope, "Competition_id"])
    return joined.selectExpr("*", f"n_results * n_listings AS {MEASURE}")


def attendance(
    results: DataFrame,
    competitions: DataFrame,
    scope: Sequence[str] = (),
    grain: Sequence[str] = GRAIN,
) -> DataFrame:
    """Return one row per combination of the `grain` keys, with Number_of_participants.

    The measure counts results rather than distinct persons, so it is additive across loads. Results
    with no matching competition or with a null key are excluded.
    """
    facts = join_counts(
        count_results(results, grain, scope),
        count_competitions(competitions, grain, scope),
        scope,
    )
    if "Competition_id" in grain:
        return facts.selectExpr(*scope, *grain, MEASURE)
    return facts.groupBy(*scope, *grain).agg(F.sum(MEASURE).alias(MEASURE))


def attendance_by_export(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Aggregate attendance by export_no, the first export with both result and competition."""
    result_counts = count_results(results, by=["export_no"])
    listings = competitions.withColumnRenamed("export_no", "listed_in")
    return (
        join_counts(result_counts, count_competitions(listings, by=["listed_in"]))
        .groupBy(F.expr("greatest(export_no, listed_in) AS export_no"), *GRAIN)
        .agg(F.sum(MEASURE).alias(MEASURE))
    )


def enriched_results(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Enrich each result with its competition's name, place and date, or nulls if unmatched."""
    result_cols = [
        "row_id",
        "competition_id",
        "event_id",
        "person_id",
        "person_country_id",
    ]
    attributes = ["competition_name", "city_name", "country_id", *reversed(DATE_PARTS)]
    lookup_df = competitions.selectExpr(
        "competition_id", "row_id AS competition_row_id", *attributes
    )
    joined = skew_join(
        results, lookup_df, ["competition_id"], "left", salt_by=["row_id"]
    )
    return joined.selectExpr(*result_cols, "competition_row_id", *attributes)
