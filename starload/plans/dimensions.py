"""Builders for the five dimension tables.

`scope` lists columns common to all inputs, such as the feed. They are included in every join and
grouping key, so one plan can build the dimensions of any number of exports independently.

Facts reference a country by id, while the Localization and Nationality dimensions are keyed by
country name, so facts are orphaned wherever the two differ. `conformed=True` keys them by id.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.keys import date_key, place_key, suffix_label
from starload.manifest import MANIFEST
from starload.operators.columns import drop_null_rows
from starload.operators.grouping import distinct_rows, keep_first
from starload.operators.lookups import translate

# A continent's adjective is its name plus this suffix, unless listed in IRREGULAR_ADJECTIVES.
ADJECTIVE_SUFFIX = "n"
IRREGULAR_ADJECTIVES = {"Multiple Continents": "Multiple"}

DATE_PARTS = ("start_day", "start_month", "start_year")
PLACE_ORDER = ("competition_row", "country_row", "continent_row")


def _build_label_dimension(
    df: DataFrame, key_col: str, label_col: str, scope: Sequence[str], unique: bool
) -> DataFrame:
    labels = df.selectExpr(*scope, f"{key_col} AS Id", f"{label_col} AS Name", "row_id")
    return (keep_first(labels, [*scope, "Id"], ["row_id"]) if unique else labels).drop(
        "row_id"
    )


def competition_dimension(
    competitions: DataFrame, scope: Sequence[str] = (), *, unique: bool = False
) -> DataFrame:
    """Return Id and Name for competitions with a non-null id, name, place and date.

    Duplicate Ids are left for the load to reject. Set `unique` to keep only the first row per Id.
    """
    valid_df = drop_null_rows(competitions, MANIFEST.competitions.column_names)
    return _build_label_dimension(
        valid_df, "competition_id", "competition_name", scope, unique
    )


def puzzle_dimension(
    puzzle_events: DataFrame, scope: Sequence[str] = (), *, unique: bool = False
) -> DataFrame:
    """Return puzzles with a non-null Id and Name. `unique` keeps only the first row per Id."""
    valid_df = drop_null_rows(puzzle_events, MANIFEST.puzzle_events.column_names)
    return _build_label_dimension(valid_df, "event_id", "event_name", scope, unique)


def time_dimension(competitions: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return one row per distinct competition start date, including invalid calendar dates."""
    dates = distinct_rows(
        drop_null_rows(competitions, DATE_PARTS), [*scope, *DATE_PARTS]
    )
    keyed = dates.select(*scope, date_key(*DATE_PARTS), *DATE_PARTS)
    return keyed.toDF(*scope, "Id", "Date_day", "Date_month", "Date_year")


def _named_countries(
    countries: DataFrame, continents: DataFrame, scope: Sequence[str]
) -> DataFrame:
    """Inner join countries to continents, dropping rows where either name is null."""
    countries = countries.selectExpr(
        *scope,
        "continent_id",
        "country_id",
        "country_name AS Country",
        "row_id AS country_row",
    )
    continents = continents.selectExpr(
        *scope, "continent_id", "continent_name AS Continent", "row_id AS continent_row"
    )
    joined = countries.join(continents, [*scope, "continent_id"])
    return drop_null_rows(joined, ["Country", "Continent"])


def host_places(
    competitions: DataFrame,
    countries: DataFrame,
    continents: DataFrame,
    scope: Sequence[str] = (),
    *,
    conformed: bool = False,
) -> DataFrame:
    """Return candidate rows for the Localization dimension, before deduplication on Id.

    Rows have Id, City, Country, Continent, country_id, n_competitions and the `PLACE_ORDER`
    columns. Competitions are aggregated first, so joins and keys are computed only once per place.
    """
    places = (
        drop_null_rows(competitions, ["city_name", "country_id"])
        .groupBy(*scope, F.expr("city_name AS City"), "country_id")
        .agg(
            F.expr("min(row_id) AS competition_row"),
            F.expr("count(*) AS n_competitions"),
        )
    )
    joined = places.join(
        _named_countries(countries, continents, scope), [*scope, "country_id"]
    )
    return joined.withColumn(
        "Id", place_key("City", "country_id" if conformed else "Country")
    )


def localization_dimension(
    competitions: DataFrame,
    countries: DataFrame,
    continents: DataFrame,
    scope: Sequence[str] = (),
    *,
    conformed: bool = False,
) -> DataFrame:
    """Return one row per place key, keeping the first spelling in file order."""
    places = host_places(
        competitions, countries, continents, scope, conformed=conformed
    )
    places = places.selectExpr(
        *scope, "Id", "City", "Country", "Continent", *PLACE_ORDER
    )
    return keep_first(places, [*scope, "Id"], PLACE_ORDER).drop(*PLACE_ORDER)


def nationalities(
    countries: DataFrame,
    continents: DataFrame,
    demonyms: DataFrame,
    scope: Sequence[str] = (),
    *,
    conformed: bool = False,
    unique: bool = False,
) -> DataFrame:
    """Return Id, Name (the demonym, or null), Continent (as an adjective) and Country.

    The first three columns form the Nationality dimension. Duplicate Ids are left for the load to
    reject. Set `unique` or `conformed` to keep only the first row per Id.
    """
    order_by = ["country_row", "continent_row"]
    keyed = _named_countries(countries, continents, scope).select(
        *scope,
        F.col("country_id" if conformed else "Country").alias("Id"),
        suffix_label("Continent", ADJECTIVE_SUFFIX, IRREGULAR_ADJECTIVES).alias(
            "Continent"
        ),
        "Country",
        *order_by,
    )
    if unique or conformed:
        keyed = keep_first(keyed.filter("Id IS NOT NULL"), [*scope, "Id"], order_by)
    enriched = translate(keyed, "Id", demonyms, "Name")
    return enriched.selectExpr(*scope, "Id", "Name", "Continent", "Country")
