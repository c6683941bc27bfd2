"""Predict from a newcomer's debut whether they will compete again within a year.

The logistic regression features capture participation, round progression, and performance relative
to earlier newcomers in the same puzzles.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.models.linear import fit_linear_score
from starload.operators.skew import skew_join
from starload.plans.careers import competition_dates
from starload.storage.scratch import materialize

_DAYS_PER_YEAR = 365
_L2_REG_PARAM = 0.001


def _aggregate_debuts(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Aggregate each person's debut-day results by puzzle, adding `returned` and `last_date`.

    Logarithms are summed as integer thousandths so the sums are independent of row order. Results
    are pre-aggregated by day and puzzle, so window partitions don't grow with the raw result count.
    """
    valid_results = results.filter("person_id IS NOT NULL")
    daily_totals = (
        skew_join(
            valid_results,
            competition_dates(competitions),
            ["competition_id"],
            salt_by=["row_id"],
        )
        .groupBy("person_id", "start_date", "event_id")
        .agg(
            F.expr("count(*) AS n_results"),
            F.expr("count_if(best > 0) AS n_solved"),
            F.expr("sum(bigint(1000 * ln(best))) AS log_best"),
        )
    )
    person_window = Window.partitionBy("person_id")
    is_return = F.datediff("start_date", "debut_date").between(1, _DAYS_PER_YEAR)
    return (
        daily_totals.withColumn("debut_date", F.min("start_date").over(person_window))
        .withColumn("last_date", F.max("start_date").over(person_window))
        .withColumn("returned", F.max(is_return).over(person_window))
        .filter("start_date = debut_date")
    )


def _with_features(debuts: DataFrame, training_debuts: DataFrame) -> DataFrame:
    """Return one feature row per person in `debuts`, using `training_debuts` as the baseline."""
    baselines = training_debuts.groupBy("event_id").agg(
        F.expr("bigint(try_divide(sum(log_best), sum(n_solved))) AS usual")
    )
    features = """array(
        ln(sum(n_results)),
        count(event_id),
        ln(max(n_results)),
        sum(n_solved) / sum(n_results),
        coalesce(try_divide(sum(log_best - n_solved * usual), 1000 * sum(n_solved)), 0)
    ) AS features"""
    debuts_with_baselines = skew_join(
        debuts, materialize(baselines), ["event_id"], "left", salt_by=["person_id"]
    )
    return debuts_with_baselines.groupBy("person_id", "debut_date", "returned").agg(
        F.expr(features)
    )


def predict_returns(results: DataFrame, competitions: DataFrame) -> DataFrame:
    """Score the latest one-year newcomer cohort with known outcomes, training on all earlier ones.

    Returns person_id, debut_date, returned and probability (0.5 if there is no training data).
    """
    debuts = materialize(_aggregate_debuts(results, competitions))
    latest_day = debuts.agg(F.unix_date(F.max("last_date"))).first()[0]
    days_since_debut = F.lit(latest_day) - F.unix_date("debut_date")
    is_holdout = days_since_debut.between(_DAYS_PER_YEAR, 2 * _DAYS_PER_YEAR - 1)
    is_training = days_since_debut >= 2 * _DAYS_PER_YEAR

    person_features = materialize(
        _with_features(
            debuts.filter(days_since_debut >= _DAYS_PER_YEAR),
            debuts.filter(is_training),
        )
    )
    training_data = person_features.filter(is_training).withColumn(
        "label", F.col("returned").cast("double")
    )
    probability = F.lit(0.5)
    if not training_data.isEmpty():
        estimator = LogisticRegression(
            family="binomial", regParam=_L2_REG_PARAM, tol=1e-4
        )
        probability = 1 / (1 + F.exp(-fit_linear_score(estimator, training_data)))
    holdout_data = person_features.filter(is_holdout)
    return holdout_data.select(
        "person_id", "debut_date", "returned", probability.alias("probability")
    )
