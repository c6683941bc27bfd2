"""Segment competitors with k-means by their distribution of results across puzzles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.grouping import count_by_grain
from starload.storage.scratch import materialize

_PROFILES_PER_TASK = 200_000
_MIN_TASKS = 8
_MAX_STARTS = 20
_N_DEDICATED_FEATURES = 256
_N_SHARED_FEATURES = 64


def _build_profiles(results: DataFrame) -> DataFrame:
    """Return person_id, n_results and profile (each puzzle's share of results, in a fixed order).

    The most frequent puzzles each get a dedicated feature. Any overflow, e.g. from hundreds of
    malformed ids, is hashed into shared features so every result counts and profiles stay small.
    """
    counts = materialize(count_by_grain(results, ["person_id", "event_id"], "n"))
    puzzle_counts = (
        counts.groupBy("event_id")
        .agg(F.sum("n").alias("n"))
        .orderBy(F.desc("n"), "event_id")
    )
    top_puzzles = [
        row.event_id for row in puzzle_counts.take(_N_DEDICATED_FEATURES + 1)
    ]
    n_features = (
        len(top_puzzles)
        if len(top_puzzles) <= _N_DEDICATED_FEATURES
        else _N_DEDICATED_FEATURES + _N_SHARED_FEATURES
    )
    vocabulary = F.lit(sorted(top_puzzles[:_N_DEDICATED_FEATURES])).cast(
        "array<string>"
    )
    dedicated_index = F.nullifzero(F.array_position(vocabulary, F.col("event_id")))
    hashed_index = (
        _N_DEDICATED_FEATURES + 1 + F.pmod(F.xxhash64("event_id"), _N_SHARED_FEATURES)
    )
    shares = F.transform(
        F.array_repeat(F.lit(0), n_features),
        lambda _, index: F.zeroifnull(F.try_element_at("played", index + 1))
        / F.col("n_results"),
    )
    person_counts = materialize(
        counts.groupBy(
            "person_id",
            F.coalesce(dedicated_index, hashed_index).cast("int").alias("axis"),
        )
        .agg(F.sum("n").alias("n"))
        .groupBy("person_id")
        .agg(
            F.expr("sum(n) AS n_results"),
            F.expr("map_from_entries(collect_list(struct(axis, n))) AS played"),
        )
    )
    return person_counts.select("person_id", "n_results", shares.alias("profile"))


def _with_vectors(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.col("profile")))


def _fit_kmeans(profile_counts: DataFrame, n_profiles: int, k: int) -> KMeansModel:
    """Fit k-means on distinct profiles weighted by person count; retry if a cluster is empty."""
    # Initial centroids are sampled, so partition and sort deterministically for reproducibility.
    partitioned = profile_counts.repartition(
        max(n_profiles // _PROFILES_PER_TASK, _MIN_TASKS), "profile"
    )
    training_data = _with_vectors(partitioned.sortWithinPartitions("profile"))
    for seed in range(_MAX_STARTS):
        estimator = KMeans(k=k, seed=seed, weightCol="count", maxIter=200, tol=1e-3)
        model = estimator.setPredictionCol("segment").fit(training_data)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return model
    raise RuntimeError(f"k-means left a segment empty in each of {_MAX_STARTS} starts")


def segment_competitors(results: DataFrame, n_segments: int = 4) -> DataFrame:
    """Return person_id, n_results and a zero-based segment; identical profiles share a segment."""
    profiles = _build_profiles(results)
    profile_counts = materialize(profiles.groupBy("profile").count())
    n_profiles = profile_counts.count()
    if n_profiles < 2:
        return profiles.selectExpr("person_id", "n_results", "0 AS segment")
    model = _fit_kmeans(profile_counts, n_profiles, min(n_segments, n_profiles))
    return model.transform(_with_vectors(profiles)).select(
        "person_id", "n_results", "segment"
    )
