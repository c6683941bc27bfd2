"""Queries that apply the column functions to a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from starload.functions import keys
from starload.operators.lookups import flatten_hierarchy
from starload.plans.dimensions import ADJECTIVE_SUFFIX, DATE_PARTS, IRREGULAR_ADJECTIVES
from starload.sources.tables import read_table, read_tables


def competition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name slug, place key and date key for each competition."""
    return read_table(spark, data_dir, "competitions").select(
        "row_id",
        keys.slugify("competition_name").alias("name_slug"),
        keys.place_key("city_name", "country_id").alias("place_key"),
        keys.date_key(*DATE_PARTS).alias("date_key"),
    )


def competitor_slugs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name slug for each competitor record."""
    slug = keys.slugify("person_name").alias("name_slug")
    return read_table(spark, data_dir, "persons").select("row_id", "person_name", slug)


def host_place_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each competition's place key with the city and country it is derived from."""
    key = keys.place_key("city_name", "country_id").alias("place_key")
    competitions = read_table(spark, data_dir, "competitions")
    return competitions.select("row_id", "city_name", "country_id", key)


def start_date_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each competition's date key and its calendar date (null if invalid)."""
    return read_table(spark, data_dir, "competitions").select(
        "row_id",
        keys.date_key(*DATE_PARTS).alias("date_key"),
        keys.calendar_date(*DATE_PARTS).alias("start_date"),
    )


def competitor_continent_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the continent adjective for each competitor record."""
    persons, *parents = read_tables(
        spark, data_dir, "persons", "countries", "continents"
    )
    countries, continents = (parent.drop("row_id") for parent in parents)
    lookup_joins = [(countries, ["country_id"]), (continents, ["continent_id"])]
    label = keys.suffix_label("continent_name", ADJECTIVE_SUFFIX, IRREGULAR_ADJECTIVES)
    return flatten_hierarchy(persons, lookup_joins).select(
        "row_id", "continent_name", label.alias("label")
    )
