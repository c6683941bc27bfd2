"""Attendance reports. `facts` is the Attendance table, freshly built or read from a store.

Window functions run over aggregates, such as one row per puzzle and month, never over fact rows.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.functions.keys import key_month, key_year
from starload.operators.grouping import keep_first
from starload.operators.skew import skew_join
from starload.plans.facts import (
    attendance,
    count_competitions,
    count_results,
    join_counts,
)
from starload.plans.schema import ATTENDANCE, FOREIGN_KEYS, GRAIN, HOST_GRAIN, MEASURE
from starload.storage.table import Table

# For each fact foreign key, maps dimension column names to output label names.
_LABELS = {
    "Competition_id": {"Name": "competition_name"},
    "Puzzle_id": {"Name": "puzzle_name"},
    "Localization_id": {"City": "city", "Country": "country", "Continent": "continent"},
    "Nationality_id": {"Name": "demonym", "Continent": "nationality_continent"},
    "Time_id": {"Date_year": "date_year", "Date_month": "date_month"},
}
WIDE_ATTENDANCE = Table(
    "attendance_wide",
    {
        **ATTENDANCE.columns,
        **{
            label: FOREIGN_KEYS[key].columns[column]
            for key, labels in _LABELS.items()
            for column, label in labels.items()
        },
    },
)

_PARTICIPANTS = f"sum({MEASURE}) AS participants"


def with_year(facts: DataFrame) -> DataFrame:
    """Add a date_year column extracted from Time_id."""
    return facts.withColumn("date_year", key_year("Time_id"))


def with_labels(facts: DataFrame, dimensions: Mapping[str, DataFrame]) -> DataFrame:
    """Left join labels from the given dimensions. Ids must be unique; orphaned keys get nulls."""
    labelled = facts
    for key, labels in _LABELS.items():
        if (dimension := dimensions.get(FOREIGN_KEYS[key].name)) is not None:
            lookup = dimension.select("Id", *labels).toDF(key, *labels.values())
            labelled = skew_join(
                labelled, lookup, [key], "left", salt_by=GRAIN, measured_on=facts
            )
    return labelled


def geographic_totals(facts: DataFrame, localization: DataFrame) -> DataFrame:
    """Roll up attendance at depth 0 (grand total), 1 (continent), 2 (country) and 3 (city)."""
    totals = facts.groupBy("Localization_id", "Competition_id").agg(
        F.sum(MEASURE).alias(MEASURE)
    )
    places = localization.selectExpr(
        "Id AS Localization_id",
        "Continent AS continent",
        "Country AS country",
        "City AS city",
    )
    return (
        skew_join(
            totals, places, ["Localization_id"], "left", salt_by=["Competition_id"]
        )
        .rollup("continent", "country", "city")
        .agg(
            F.expr("3 - bit_count(grouping_id()) AS depth"),
            F.expr(_PARTICIPANTS),
            F.expr("count(DISTINCT Competition_id) AS n_competitions"),
        )
        .select(
            "depth", "continent", "country", "city", "participants", "n_competitions"
        )
    )


def cube_totals(facts: DataFrame) -> DataFrame:
    """Aggregate attendance over a cube of year, puzzle and nationality; null marks a subtotal."""
    return (
        with_year(facts)
        .cube("date_year", "Puzzle_id", "Nationality_id")
        .agg(
            F.expr(_PARTICIPANTS),
            F.expr("count(DISTINCT Competition_id) AS n_competitions"),
            F.expr("count(DISTINCT Localization_id) AS n_places"),
        )
    )


def monthly_trend(facts: DataFrame) -> DataFrame:
    """Return gap-filled monthly attendance per puzzle with trailing 12-month and running totals."""
    year = key_year("Time_id")
    month = key_month("Time_id")
    puzzle_window = Window.partitionBy("Puzzle_id").orderBy("month_no")
    active_months = (
        facts.filter(year.between(1, 9999) & month.between(1, 12))
        .groupBy("Puzzle_id", (year * 12 + month - 1).alias("month_no"))
        .agg(F.expr(_PARTICIPANTS))
        .withColumn("next_active", F.lead("month_no").over(puzzle_window))
    )
    all_months = active_months.selectExpr(
        "Puzzle_id",
        "participants",
        "posexplode(sequence(month_no, coalesce(next_active - 1, month_no))) AS (gap, month_no)",
    ).withColumn("participants", F.expr("if(gap = 0, participants, 0)"))
    return all_months.select(
        "Puzzle_id",
        F.expr("int(month_no DIV 12) AS date_year"),
        F.expr("pmod(month_no, 12) + 1 AS date_month"),
        "participants",
        F.sum("participants")
        .over(puzzle_window.rowsBetween(-11, 0))
        .alias("trailing_12"),
        F.sum("participants").over(puzzle_window).alias("running_total"),
    )


def nationality_growth(facts: DataFrame) -> DataFrame:
    """Return yearly attendance per nationality with its share, rank and year-over-year growth."""
    year_window = Window.partitionBy("date_year")
    nationality_window = Window.partitionBy("Nationality_id").orderBy(
        F.col("date_year").cast("bigint")
    )
    previous_year_total = F.sum("participants").over(
        nationality_window.rangeBetween(-1, -1)
    )
    return (
        with_year(facts)
        .groupBy("Nationality_id", "date_year")
        .agg(F.expr(_PARTICIPANTS))
        .withColumn(
            "share", F.col("participants") / F.sum("participants").over(year_window)
        )
        .withColumn(
            "year_rank", F.rank().over(year_window.orderBy(F.desc("participants")))
        )
        .withColumn("previous_participants", F.coalesce(previous_year_total, F.lit(0)))
        .selectExpr(
            "*",
            "try_divide(participants - previous_participants, previous_participants) AS growth",
        )
    )


def top_competitions_by_attendance(
    facts: DataFrame, competitions: DataFrame, k: int = 10
) -> DataFrame:
    """Return each year's top `k` competitions, with names from a dimension with unique Ids."""
    rank_window = Window.partitionBy("date_year").orderBy(
        F.desc("participants"), "Competition_id"
    )
    names = competitions.selectExpr("Id AS Competition_id", "Name AS competition_name")
    metric_columns = ["participants", "n_puzzles", "n_nationalities"]
    return (
        with_year(facts)
        .groupBy("date_year", "Competition_id")
        .agg(
            F.expr(_PARTICIPANTS),
            F.expr("count(DISTINCT Puzzle_id) AS n_puzzles"),
            F.expr("count(DISTINCT Nationality_id) AS n_nationalities"),
        )
        # Spark applies the rank limit per task before the shuffle, so no task gets a whole year.
        .withColumn("year_rank", F.row_number().over(rank_window))
        .filter(F.col("year_rank") <= k)
        .join(names, "Competition_id", "left")
        .select(
            "date_year",
            "year_rank",
            "Competition_id",
            "competition_name",
            *metric_columns,
        )
    )


def home_and_foreign_attendance(
    results: DataFrame, competitions: DataFrame
) -> DataFrame:
    """Split each host country's yearly attendance into home, foreign and unknown nationality."""
    joined = join_counts(
        count_results(results, HOST_GRAIN, by=["Nationality_id"]),
        count_competitions(competitions, HOST_GRAIN),
    )
    return (
        with_year(joined)
        .groupBy("Country_id", "date_year")
        .agg(
            F.expr(f"sum(if(Nationality_id = Country_id, {MEASURE}, 0)) AS n_home"),
            F.expr(f"sum(if(Nationality_id != Country_id, {MEASURE}, 0)) AS n_foreign"),
            F.expr(f"sum(if(Nationality_id IS NULL, {MEASURE}, 0)) AS n_unknown"),
            F.expr(
                "count(DISTINCT nullif(Nationality_id, Country_id)) AS n_foreign_countries"
            ),
        )
        .selectExpr("*", "try_divide(n_home, n_home + n_foreign) AS home_share")
    )


def flows_between_continents(
    results: DataFrame,
    competitions: DataFrame,
    countries: DataFrame,
    continents: DataFrame,
) -> DataFrame:
    """Return yearly attendance from each competitor continent to each host continent."""
    continent_lookup = (
        keep_first(countries, ["country_id"], ["row_id"])
        .join(keep_first(continents, ["continent_id"], ["row_id"]), "continent_id")
        .select("country_id", "continent_name")
    )
    origin_window = Window.partitionBy("date_year", "from_continent")
    return (
        with_year(attendance(results, competitions, grain=(*GRAIN, "Country_id")))
        .groupBy("date_year", "Nationality_id", "Country_id")
        .agg(F.sum(MEASURE).alias(MEASURE))
        .join(
            continent_lookup.toDF("Nationality_id", "from_continent"),
            "Nationality_id",
            "left",
        )
        .join(continent_lookup.toDF("Country_id", "to_continent"), "Country_id", "left")
        .groupBy("date_year", "from_continent", "to_continent")
        .agg(F.expr(_PARTICIPANTS))
        .withColumn(
            "share", F.col("participants") / F.sum("participants").over(origin_window)
        )
    )


def head_counts(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Return fact rows with n_persons (distinct competitors) and n_anonymous (null person_id)."""
    result_counts = (
        count_results(results, by=["person_id"])
        .groupBy("Competition_id", "Puzzle_id", "Nationality_id")
        .agg(
            F.expr("sum(n_results) AS n_results"),
            F.expr("count(person_id) AS n_persons"),
            F.expr("sum(if(person_id IS NULL, n_results, 0)) AS n_unnamed"),
        )
    )
    joined = join_counts(result_counts, count_competitions(competitions))
    return joined.selectExpr(
        *GRAIN, MEASURE, "n_persons", "n_unnamed * n_listings AS n_anonymous"
    )
