"""Competitor reports, built from results because the fact table has no person-level data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.operators.columns import drop_null_rows
from starload.operators.grouping import count_by_grain, keep_first
from starload.operators.sequences import number_runs, value_ranks
from starload.operators.skew import skew_join
from starload.plans.careers import competition_dates, competition_years
from starload.storage.scratch import materialize

# Results for each person and day are sorted in chunks of at most 2 ** 20 row ids.
_CHUNK_BITS = 20


def _join_competition_times(results: DataFrame, times: DataFrame) -> DataFrame:
    return skew_join(results, times, ["competition_id"], salt_by=["row_id"])


def _get_current_person_records(persons: DataFrame, column: str) -> DataFrame:
    """Return each person_id with `column` from their current record (lowest subid)."""
    current_value = F.expr(f"min_by({column}, struct(subid IS NULL, subid, row_id))")
    return persons.groupBy("person_id").agg(current_value.alias(column))


def participation_by_gender(
    results: DataFrame, competitions: DataFrame, persons: DataFrame
) -> DataFrame:
    """Count results and competitors by year, puzzle and gender from the current person record."""
    genders = _get_current_person_records(persons, "gender")
    dated_results = _join_competition_times(results, competition_years(competitions))
    year_event_window = Window.partitionBy("date_year", "event_id")
    return (
        count_by_grain(dated_results, ["person_id", "date_year", "event_id"], "n")
        .join(genders, "person_id", "left")
        .groupBy("date_year", "event_id", "gender")
        .agg(F.expr("sum(n) AS n_results"), F.expr("count(*) AS n_persons"))
        .withColumn(
            "person_share",
            F.col("n_persons") / F.sum("n_persons").over(year_event_window),
        )
    )


def retention_by_cohort(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Return yearly active counts and retention for competitor cohorts by first active year."""
    cohort_window = Window.partitionBy("cohort_year")
    return (
        _join_competition_times(
            results.filter("person_id IS NOT NULL"), competition_years(competitions)
        )
        .select("person_id", "date_year")
        .distinct()
        .withColumn(
            "cohort_year", F.min("date_year").over(Window.partitionBy("person_id"))
        )
        .groupBy("cohort_year", F.expr("date_year AS active_year"))
        .agg(F.expr("count(*) AS n_active"))
        # The whole cohort is active in its first year, so max(n_active) is the cohort size.
        .withColumn("cohort_size", F.max("n_active").over(cohort_window))
        .selectExpr("*", "n_active / cohort_size AS retention")
    )


def nationality_spells(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Return each competitor's contiguous nationality periods, numbered chronologically."""
    valid_results = drop_null_rows(results, ["person_id", "person_country_id"])
    dated_results = _join_competition_times(
        valid_results, competition_dates(competitions)
    ).selectExpr(
        "person_id",
        "start_date",
        f"shiftright(row_id, {_CHUNK_BITS}) AS stretch",
        "row_id",
        "person_country_id AS country_id",
    )
    return (
        number_runs(
            dated_results,
            "person_id",
            ["start_date", "stretch"],
            ["row_id"],
            "country_id",
        )
        .groupBy("person_id", F.expr("int(run_no) AS spell_no"), "country_id")
        .agg(
            F.expr("min(start_date) AS first_date"),
            F.expr("max(start_date) AS last_date"),
            F.expr("sum(n_rows) AS n_results"),
        )
    )


def personal_best_ranks(
    results: DataFrame, persons: DataFrame, countries: DataFrame
) -> DataFrame:
    """Rank each competitor's best single and average per puzzle by world, continent and country.

    Only positive values count, lower is better, and ties share a rank. A regional rank is null if
    the region can't be determined from the competitor's current record.
    """
    unpivot_expr = "stack(2, 'single', best, 'average', average) AS (kind, best_value)"
    continent_lookup = keep_first(countries, ["country_id"], ["row_id"])
    continent_lookup = materialize(
        continent_lookup.select("country_id", "continent_id")
    )
    min_exprs = (
        f"min({name}) FILTER (WHERE {name} > 0) AS {name}"
        for name in ("best", "average")
    )
    personal_bests = materialize(
        drop_null_rows(results, ["person_id", "event_id"])
        .groupBy("person_id", "event_id")
        .agg(*map(F.expr, min_exprs))
        .join(_get_current_person_records(persons, "country_id"), "person_id", "left")
        .selectExpr("person_id", "event_id", unpivot_expr, "country_id")
        .filter("best_value IS NOT NULL")
    )
    enriched = skew_join(
        personal_bests, continent_lookup, ["country_id"], "left", salt_by=["person_id"]
    )
    ranked = enriched
    rank_scopes = {
        "world_rank": [],
        "continent_rank": ["continent_id"],
        "country_rank": ["country_id"],
    }
    for rank_column, region_columns in rank_scopes.items():
        partition_columns = ["event_id", "kind", *region_columns]
        ranks = materialize(
            value_ranks(enriched, partition_columns, "best_value", rank_column)
        )
        join_keys = [*partition_columns, "best_value"]
        ranked = skew_join(
            ranked,
            ranks,
            join_keys,
            "left",
            salt_by=["person_id"],
            measured_on=enriched,
        )
    return ranked.select(*personal_bests.columns, "continent_id", *rank_scopes)
