"""Queries that build the warehouse tables from the parsed export in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starload.plans import dimensions, facts
from starload.plans.schema import HOST_GRAIN
from starload.sources.export import read_demonyms
from starload.sources.tables import read_table, read_tables


def dim_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Competitions dimension from rows with no nulls in the manifest columns."""
    return dimensions.competition_dimension(read_table(spark, data_dir, "competitions"))


def dim_puzzle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Puzzle dimension from events with a non-null id and name."""
    return dimensions.puzzle_dimension(read_table(spark, data_dir, "puzzle_events"))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Time dimension from distinct competition start dates."""
    return dimensions.time_dimension(read_table(spark, data_dir, "competitions"))


def dim_localization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Localization dimension: host cities with their country and continent."""
    tables = read_tables(spark, data_dir, "competitions", "countries", "continents")
    return dimensions.localization_dimension(*tables)


def dim_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Nationality dimension: countries with their demonym and continent adjective."""
    geo_tables = read_tables(spark, data_dir, "countries", "continents")
    return dimensions.nationalities(*geo_tables, read_demonyms(spark, data_dir)).drop(
        "Country"
    )


def conformed_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the Localization and Nationality dimensions, keyed by country id to match the facts."""
    competitions = read_table(spark, data_dir, "competitions")
    geo_tables = read_tables(spark, data_dir, "countries", "continents")
    places = dimensions.localization_dimension(
        competitions, *geo_tables, conformed=True
    )
    nationalities = dimensions.nationalities(
        *geo_tables, read_demonyms(spark, data_dir), conformed=True
    )
    combined = places.selectExpr(
        "'Localization'", "Id", "City", "Country", "Continent"
    ).union(
        nationalities.selectExpr("'Nationality'", "Id", "Name", "Country", "Continent")
    )
    return combined.toDF("table_name", "Id", "label", "country", "continent")


def fact_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Attendance fact: results per competition, place, puzzle, nationality and date."""
    return facts.attendance(*read_tables(spark, data_dir, "results", "competitions"))


def fact_attendance_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate attendance by host country instead of nationality, including null nationalities."""
    results, competitions = read_tables(spark, data_dir, "results", "competitions")
    return facts.attendance(results, competitions, grain=HOST_GRAIN)


def fact_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each result with its competition's name, place and date."""
    return facts.enriched_results(
        *read_tables(spark, data_dir, "results", "competitions")
    )
