"""Evaluate the models on held-out data and check for target leakage."""

from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest

from starload import plain_sql
from starload.models import queries
from starload.models.forecast import forecast_latest_year
from starload.models.returning import predict_returns
from starload.models.segments import _build_profiles, segment_competitors
from starload.plans.facts import attendance
from starload.plans.schema import GRAIN, MEASURE
from starload.sources.tables import read_tables
from tests.helpers import to_multiset, make_df, run_sql

ATTENDANCE_BY_COMPETITION = f"""
    SELECT competition_id, count(*), max(start_year) = max(max(start_year)) OVER ()
    FROM ({plain_sql.statement("counted_results")}) GROUP BY competition_id
"""
DATED_RESULTS = f"""
    SELECT results.row_id, person_id, start_date,
           min(start_date) OVER (PARTITION BY person_id) AS debut, max(start_date) OVER () AS latest
    FROM results JOIN ({plain_sql.statement("first_listings")}) USING (competition_id)
    WHERE person_id IS NOT NULL AND start_date IS NOT NULL
"""
RECENT_NEWCOMERS = f"FROM ({DATED_RESULTS}) WHERE latest - debut BETWEEN 365 AND 729"
OUTCOMES = f"""
    SELECT person_id, debut, bool_or(start_date - debut BETWEEN 1 AND 365)
    {RECENT_NEWCOMERS} GROUP BY ALL
"""


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def test_forecast_outperforms_median_baseline(spark, large_dir):
    _, totals = run_sql(large_dir, ATTENDANCE_BY_COMPETITION)
    forecast = queries.attendance_forecast(spark, large_dir).collect()
    assert to_multiset(row[:2] for row in forecast) == to_multiset(
        row[:2] for row in totals if row[2]
    )
    actual, predicted = np.log([row[1:] for row in forecast]).T
    baseline = np.log(
        np.median([total for _, total, is_latest in totals if not is_latest])
    )
    assert np.abs(predicted - actual).mean() < 0.8 * np.abs(baseline - actual).mean()


def test_forecast_is_independent_of_held_out_counts_and_partitioning(spark, odd_dir):
    results, competitions = read_tables(spark, odd_dir, "results", "competitions")
    facts = attendance(results, competitions)
    forecast = dict(forecast_latest_year(facts, competitions).drop("actual").collect())
    assert forecast and all(0 < value < np.inf for value in forecast.values())
    factor = facts.Competition_id.isin(list(forecast)).cast("int") * 8 + 1
    inflated = facts.withColumn(MEASURE, facts[MEASURE] * factor).repartition(5, *GRAIN)
    assert (
        dict(forecast_latest_year(inflated, competitions).drop("actual").collect())
        == forecast
    )


def build_results_and_competitions(spark, years, attendees):
    """Build results and competitions DataFrames from each competition's year and attendees."""
    competitions = [
        (n, 1, f"c{n}", "Open", "x", "y", year, 1, 1) for n, year in enumerate(years)
    ]
    entries = [
        (f"c{n}", person) for n, persons in enumerate(attendees) for person in persons
    ]
    results = [
        (n, 1, competition, "cube", "r", person, "y")
        for n, (competition, person) in enumerate(entries)
    ]
    return make_df(spark, results, "results"), make_df(
        spark, competitions, "competitions"
    )


@pytest.mark.parametrize(
    "years, predicted",
    [([2024, 2024], None), ([2023, 2024], pytest.approx(2, rel=1e-4))],
)
def test_forecast_handles_minimal_or_empty_training_data(spark, years, predicted):
    results, competitions = build_results_and_competitions(spark, years, ["ab", "c"])
    forecast = forecast_latest_year(attendance(results, competitions), competitions)
    assert max(forecast.collect()) == ("c1", 1, predicted)


def test_return_model_ranks_returning_newcomers_higher(spark, large_dir):
    scored = queries.newcomer_return_model(spark, large_dir).collect()
    assert to_multiset(row[:3] for row in scored) == to_multiset(
        run_sql(large_dir, OUTCOMES)[1]
    )
    positive_scores = np.array([row.probability for row in scored if row.returned])
    negative_scores = np.array([row.probability for row in scored if not row.returned])
    assert np.greater.outer(positive_scores, negative_scores).mean() > 0.65


def test_return_probabilities_ignore_post_debut_results(spark, sample_dir):
    results, competitions = read_tables(spark, sample_dir, "results", "competitions")
    post_debut_filter = "start_date > debut AND start_date < latest"
    _, post_debut_ids = run_sql(
        sample_dir, f"SELECT row_id {RECENT_NEWCOMERS} AND {post_debut_filter}"
    )
    censored = results.join(
        make_df(spark, post_debut_ids, "row_id bigint"), "row_id", "left_anti"
    )
    full_scores, censored_scores = (
        predict_returns(df, competitions) for df in (results, censored)
    )
    assert to_multiset(full_scores.drop("probability")) != to_multiset(
        censored_scores.drop("probability")
    )
    assert sorted(full_scores.drop("returned").collect()) == sorted(
        censored_scores.drop("returned").collect()
    )


@pytest.mark.parametrize(
    "visits, probability",
    [
        (["", "", "b", "b"], 0.5),
        (["a", "", "b", "b"], 0.0),
        (["a", "a", "b", "b"], 1.0),
    ],
)
def test_return_model_handles_minimal_or_empty_training_data(
    spark, visits, probability
):
    scored = predict_returns(
        *build_results_and_competitions(spark, [2017, 2018, 2021, 2022], visits)
    )
    assert scored.drop("debut_date").collect() == [("b", True, probability)]


def test_dates_before_1582_use_proleptic_gregorian_calendar(spark):
    scored = predict_returns(
        *build_results_and_competitions(spark, [1, 1499, 1500], ["a", "b", "b"])
    )
    assert scored.collect() == [("b", date(1499, 1, 1), True, 0.0)]


def validate_segments_and_get_unexplained_variance(spark, data_dir):
    """Validate segments against competitor profiles and return the unexplained variance ratio."""
    results = pd.read_parquet(
        f"{data_dir}/results.parquet", columns=["person_id", "event_id"]
    )
    counts = pd.crosstab(results.person_id, results.event_id)
    assignments = (
        queries.competitor_segments(spark, data_dir).toPandas().set_index("person_id")
    )
    assert assignments.n_results.to_dict() == counts.sum(axis=1).to_dict()
    profiles = counts.div(counts.sum(axis=1), axis=0).loc[assignments.index].to_numpy()
    segments = assignments.segment.to_numpy()
    assert set(segments) == {0, 1, 2, 3}
    assert len(set(zip(map(tuple, profiles), segments))) == len(
        set(map(tuple, profiles))
    )
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(4)]
    )
    distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() > 0.97
    total_sum_of_squares = ((profiles - profiles.mean(axis=0)) ** 2).sum()
    return ((profiles - centroids[segments]) ** 2).sum() / total_sum_of_squares


def test_segments_reduce_unexplained_variance(spark, large_dir, odd_dir):
    assert validate_segments_and_get_unexplained_variance(spark, large_dir) < 0.8
    assert validate_segments_and_get_unexplained_variance(spark, odd_dir) < 1


def test_segments_are_independent_of_partitioning(spark, sample_dir, many_tasks):
    (results,) = read_tables(spark, sample_dir, "results")
    assert to_multiset(segment_competitors(results)) == to_multiset(
        segment_competitors(results.repartition(7))
    )


@pytest.mark.parametrize(
    "mixes", [["a"], ["a", "b"], ["a", "a" * 99 + "b", "a" * 98 + "b", "c"]]
)
def test_few_distinct_profiles_get_separate_segments(spark, mixes):
    rows = [(f"p{n}", puzzle) for n, mix in enumerate(mixes * 2) for puzzle in mix]
    segments = segment_competitors(
        make_df(spark, rows, "person_id string, event_id string")
    )
    assert to_multiset(segments.select("segment")) == {
        (segment,): 2 for segment in range(len(mixes))
    }


def test_forecast_learns_from_high_cardinality_features(spark):
    names = ["".join(letters) for letters in product("abcdef", repeat=3)]
    name_years = [(name, year) for name in names for year in range(2019, 2025)]
    competitions = [
        (n, 1, f"c{n}", name, "x", "y", year, 1, 1)
        for n, (name, year) in enumerate(name_years)
    ]
    facts = [
        (f"c{n}", "cube", f"1_1_{year}", 1000 if names.index(name) % 2 else 10)
        for n, (name, year) in enumerate(name_years)
    ]
    schema = (
        f"Competition_id string, Puzzle_id string, Time_id string, {MEASURE} bigint"
    )
    forecast = forecast_latest_year(
        make_df(spark, facts, schema), make_df(spark, competitions, "competitions")
    )
    assert (
        forecast.where("if(actual > 100, predicted > 150, predicted < 70)").count()
        > 180
    )


def test_malformed_puzzle_ids_are_counted_and_profile_size_stays_bounded(spark):
    event_id_expr = (
        "if(id % 10 = 0, concat('garbled', id), string(id DIV 100 % 4)) AS event_id"
    )
    results = spark.range(20_000).selectExpr("id DIV 100 AS person_id", event_id_expr)
    assert len(_build_profiles(results).first().profile) == 320
    segments = segment_competitors(results).selectExpr(
        "person_id % 4", "n_results", "segment"
    )
    assert sorted(row[1:] for row in segments.distinct().collect()) == [
        (100, n) for n in range(4)
    ]
