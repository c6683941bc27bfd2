"""Queries that apply the generic operators to the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starload.manifest import MANIFEST
from starload.operators import columns, grouping, lookups
from starload.sources.export import read_demonyms
from starload.sources.tables import read_table, read_tables

_RESULT_GROUP = ["competition_id", "event_id", "person_country_id"]


def _read_projected_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = {"row_id": "bigint", **MANIFEST.competitions.column_types}
    return columns.project_columns(read_table(spark, data_dir, "competitions"), schema)


def results_under_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return results with the manifest columns renamed to their export file headers."""
    headers = {column.name: column.header for column in MANIFEST.results.columns}
    return columns.rename_columns(read_table(spark, data_dir, "results"), headers)


def competitor_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union competitor records and results on a common schema, with nulls for missing columns."""
    schema = {
        "person_id": "string",
        "row_id": "bigint",
        "subid": "int",
        "competition_id": "string",
    }
    persons, results = read_tables(spark, data_dir, "persons", "results")
    return columns.project_columns(persons, schema).union(
        columns.project_columns(results, schema)
    )


def complete_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return competitions with no nulls in the projected columns."""
    return columns.drop_null_rows(_read_projected_competitions(spark, data_dir))


def competitions_as_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the projected competition columns cast to string."""
    return columns.cast_columns(_read_projected_competitions(spark, data_dir), "string")


def distinct_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of the results' manifest columns."""
    results = read_table(spark, data_dir, "results")
    return grouping.distinct_rows(results, MANIFEST.results.column_names)


def result_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count results per competition, puzzle and nationality."""
    return grouping.count_by_grain(
        read_table(spark, data_dir, "results"), _RESULT_GROUP, "n_results"
    )


def group_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each result with the size of its (competition, puzzle, nationality) group."""
    results = read_table(spark, data_dir, "results").select("row_id", *_RESULT_GROUP)
    with_sizes = grouping.with_group_size(
        results, _RESULT_GROUP, "group_size", salt_by=["row_id"]
    )
    return with_sizes.select(*results.columns, "group_size")


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate results by competition, puzzle and person, keeping the first in file order."""
    keys = ["competition_id", "event_id", "person_id"]
    value_cols = ["row_id", "export_no", "round_type_id", "person_country_id"]
    results = read_table(spark, data_dir, "results").select(*keys, *value_cols)
    return grouping.keep_first(results, keys, ["row_id"])


def competitor_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each competitor record with its country's name and continent."""
    persons, countries = read_tables(spark, data_dir, "persons", "countries")
    joined = lookups.lookup_join(persons, countries.drop("row_id"), ["country_id"])
    return joined.select(
        "row_id", "person_id", "country_id", "country_name", "continent_id"
    )


def hierarchy_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich competitions with country and continent, null from the first unmatched level on."""
    competitions, *parents = read_tables(
        spark, data_dir, "competitions", "countries", "continents"
    )
    countries, continents = (parent.drop("row_id") for parent in parents)
    levels = [(countries, ["country_id"]), (continents, ["continent_id"])]
    return lookups.flatten_hierarchy(competitions, levels).select(
        "row_id",
        "competition_id",
        "city_name",
        "country_id",
        "country_name",
        "continent_id",
        "continent_name",
    )


def dictionary_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each competitor record with its country's demonym."""
    persons = read_table(spark, data_dir, "persons")
    enriched = lookups.translate(
        persons, "country_id", read_demonyms(spark, data_dir), "demonym"
    )
    return enriched.select("row_id", "person_id", "country_id", "demonym")
