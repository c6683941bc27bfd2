"""Read-only audits of the star schema and of referential integrity between sources."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.keys import calendar_date
from starload.operators.columns import union_all
from starload.operators.graphs import with_clusters
from starload.operators.skew import skew_join
from starload.operators.typos import find_one_edit_edges
from starload.plans.dimensions import PLACE_ORDER
from starload.plans.schema import (
    ATTENDANCE,
    DECLARED_LENGTHS,
    FOREIGN_KEYS,
    MEASURE,
    TIME,
)
from starload.storage.scratch import materialize


def find_orphaned_keys(star: Mapping[str, DataFrame]) -> DataFrame:
    """Return fact foreign keys missing from their dimension, with row and participant counts."""
    fact_keys = (
        star[ATTENDANCE.name]
        .unpivot(MEASURE, list(FOREIGN_KEYS), "fk", "key_value")
        .groupBy("fk", "key_value")
        .agg(F.expr("count(*) AS n_rows"), F.sum(MEASURE).alias("participants"))
    )
    dimension_keys = union_all(
        star[dimension.name].selectExpr(f"'{column}' AS fk", "Id AS key_value")
        for column, dimension in FOREIGN_KEYS.items()
    )
    return fact_keys.join(dimension_keys, ["fk", "key_value"], "left_anti")


def _find_length_violations(df: DataFrame, table_name: str) -> DataFrame:
    max_lengths = DECLARED_LENGTHS[table_name]
    too_long = df.selectExpr(
        *(
            f"CASE WHEN length({name}) > {max_length} THEN {name} END AS {name}"
            for name, max_length in max_lengths.items()
        )
    )
    unpivoted = too_long.unpivot([], list(max_lengths), "column_name", "bad_value")
    return unpivoted.selectExpr(
        "*", f"'{table_name}' AS table_name", "'too_long' AS problem"
    )


def find_invalid_values(star: Mapping[str, DataFrame]) -> DataFrame:
    """Return values a strict database would reject: over-length strings and invalid dates."""
    invalid_dates = star[TIME.name].filter(
        calendar_date("Date_day", "Date_month", "Date_year").isNull()
    )
    date_violations = invalid_dates.selectExpr(
        f"'{TIME.name}' AS table_name",
        "'Id' AS column_name",
        "'not_a_date' AS problem",
        "Id AS bad_value",
    )
    return (
        union_all(
            [
                date_violations,
                *(
                    _find_length_violations(star[table], table)
                    for table in DECLARED_LENGTHS
                ),
            ]
        )
        .filter("bad_value IS NOT NULL")
        .groupBy("table_name", "column_name", "problem", "bad_value")
        .agg(F.expr("count(*) AS n_rows"))
    )


def find_spelling_collisions(places: DataFrame) -> DataFrame:
    """Return spellings in `host_places` that share a key, flagging the one the dimension keeps."""
    spelling_columns = ["Id", "City", "Country", "Continent"]
    # Duplicate country or continent rows fan out a place, so avoid double-counting competitions.
    spellings = materialize(
        places.groupBy(*spelling_columns, "country_id", F.expr("n_competitions AS n"))
        .agg(F.min(F.struct(*PLACE_ORDER)).alias("position"))
        .groupBy(*spelling_columns)
        .agg(F.expr("sum(n) AS n_competitions"), F.expr("min(position) AS position"))
    )
    key_stats = spellings.groupBy("Id").agg(
        F.expr("min(position) AS kept"), F.expr("count(*) AS n")
    )
    collisions = skew_join(
        spellings, key_stats.filter("n > 1"), ["Id"], salt_by=spelling_columns
    )
    return collisions.selectExpr(
        *spelling_columns, "n_competitions", "position = kept AS is_kept"
    )


def cluster_misspelt_places(localization: DataFrame) -> DataFrame:
    """Cluster each country's places whose keys are connected by single-character typos."""
    # Use a hash as the node id to avoid replicating the full key once per character.
    places = materialize(
        localization.selectExpr("unhex(md5(Id)) AS place", "Id", "Country")
    )
    edges = find_one_edit_edges(places, node="place", text="Id", within="Country")
    return with_clusters(places, edges, node="place", label="Id").drop("place")


def find_unmatched_competitors(results: DataFrame, persons: DataFrame) -> DataFrame:
    """Return the competitor and nationality pairs in `results` that have no match in `persons`."""
    references = (
        results.filter("person_id IS NOT NULL")
        .groupBy("person_id", "person_country_id")
        .agg(F.expr("count(*) AS n_results"), F.expr("min(row_id) AS first_row_id"))
    )
    person_ids = persons.selectExpr("person_id", "true AS is_known").distinct()
    nationalities = persons.selectExpr(
        "person_id", "country_id AS person_country_id", "true AS is_backed"
    )
    problem = """CASE WHEN is_known IS NULL THEN 'unknown_person'
                      WHEN person_country_id IS NOT NULL THEN 'unknown_nationality'
                 END AS problem"""
    return (
        references.join(
            nationalities.distinct(), ["person_id", "person_country_id"], "left"
        )
        .filter("is_backed IS NULL")
        .join(person_ids, "person_id", "left")
        .selectExpr(
            "person_id", "person_country_id", problem, "n_results", "first_row_id"
        )
        .filter("problem IS NOT NULL")
    )
