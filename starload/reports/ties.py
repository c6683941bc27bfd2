"""Co-occurrence and graph reports linking puzzles, competitions and places by shared competitors."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.keys import place_key
from starload.operators.columns import drop_null_rows
from starload.operators.graphs import page_rank, with_clusters
from starload.operators.overlap import find_linking_pairs, most_similar_sets
from starload.operators.sequences import consecutive_pairs
from starload.operators.skew import skew_join
from starload.plans.careers import competition_years, first_listings
from starload.plans.dimensions import DATE_PARTS
from starload.storage.scratch import materialize

_PARTICIPATION_KEY = ["competition_id", "person_id"]


def _distinct_participations(results: DataFrame) -> DataFrame:
    return drop_null_rows(results.select(*_PARTICIPATION_KEY)).distinct()


def _participations_with_details(results: DataFrame, details: DataFrame) -> DataFrame:
    """Inner join the distinct participations to `details` on competition_id."""
    return skew_join(
        _distinct_participations(results),
        details,
        ["competition_id"],
        salt_by=["person_id"],
        measured_on=results,
    )


def compute_puzzle_cooccurrence(results: DataFrame) -> DataFrame:
    """Return the count and lift of each puzzle pair entered by one competitor at one competition.

    To avoid a self-join, participations are aggregated into distinct puzzle sets, and those into
    distinct suffixes: a puzzle and the puzzles that follow it in the sorted set.
    """
    puzzle_sets = materialize(
        drop_null_rows(results, [*_PARTICIPATION_KEY, "event_id"])
        .groupBy(*_PARTICIPATION_KEY)
        .agg(F.expr("sort_array(collect_set(event_id)) AS puzzles"))
        .groupBy("puzzles")
        .agg(F.expr("count(*) AS n"))
    )
    suffixes = (
        puzzle_sets.selectExpr(
            "n", "puzzles", "posexplode(puzzles) AS (index, event_a)"
        )
        .groupBy("event_a", F.expr("slice(puzzles, index + 2, size(puzzles)) AS later"))
        .agg(F.expr("sum(n) AS n"))
    )
    puzzle_counts = (
        puzzle_sets.selectExpr("explode(puzzles) AS puzzle", "n")
        .groupBy("puzzle")
        .sum("n")
    )
    n_participations = puzzle_sets.selectExpr("double(sum(n))").scalar()
    return (
        suffixes.selectExpr("event_a", "explode(later) AS event_b", "n")
        .groupBy("event_a", "event_b")
        .agg(F.expr("sum(n) AS n_both"))
        .join(puzzle_counts.toDF("event_a", "n_a"), "event_a")
        .join(puzzle_counts.toDF("event_b", "n_b"), "event_b")
        .select("event_a", "event_b", "n_both", "n_a", "n_b")
        .withColumn(
            "lift", F.col("n_both") * n_participations / F.expr("double(n_a) * n_b")
        )
    )


def find_similar_competitions(results: DataFrame, k: int = 5) -> DataFrame:
    """Return the `k` competitions most similar to each competition by competitor overlap."""
    similar = most_similar_sets(_distinct_participations(results), k)
    return similar.withColumnsRenamed({"id": "competition_id", "rank": "overlap_rank"})


def yearly_circuits(
    results: DataFrame, competitions: DataFrame, min_shared: int = 3
) -> DataFrame:
    """Cluster each year's competitions, linking those sharing at least `min_shared` competitors."""
    years = competition_years(competitions)
    # Include the year in the member key so that edges never cross years.
    members = _participations_with_details(results, years).selectExpr(
        "competition_id", "concat(date_year, ' ', person_id) AS member"
    )
    edges = find_linking_pairs(members, min_shared)
    return with_clusters(
        years, edges, node="competition_id", label="competition_id"
    ).selectExpr(
        "competition_id",
        "date_year",
        "cluster_id AS circuit_id",
        "cluster_size AS circuit_size",
    )


def rank_host_places(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Score places by PageRank over competitor transitions between consecutive competitions."""
    valid_competitions = drop_null_rows(
        first_listings(competitions, "city_name", "country_id", *DATE_PARTS)
    )
    node_id = place_key("city_name", "country_id").alias("node")
    places = valid_competitions.select("competition_id", *DATE_PARTS, node_id)
    participations = materialize(_participations_with_details(results, places))
    transitions = consecutive_pairs(
        participations, "person_id", DATE_PARTS[::-1], ["competition_id"], "node"
    )
    edges = transitions.filter("earlier != later").groupBy("earlier", "later").count()
    edges = materialize(edges.toDF("source", "target", "weight"))
    arrivals = edges.groupBy(F.expr("target AS node")).agg(
        F.expr("sum(weight) AS n_arrivals")
    )
    return (
        page_rank(materialize(participations.select("node").distinct()), edges)
        .join(arrivals, "node", "left")
        .selectExpr(
            "node AS Localization_id", "coalesce(n_arrivals, 0) AS n_arrivals", "score"
        )
    )
