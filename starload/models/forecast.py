"""Forecast a competition's attendance from the information available when it is announced.

A ridge regression predicts log attendance from the number of puzzles and categorical features:
name tokens such as 'Final', the host country and the puzzles held. Categorical features are hashed
into one sparse vector, and L2 regularization keeps the weights of rare features small.
"""

from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.functions.keys import key_year
from starload.models.linear import fit_linear_score
from starload.plans.careers import first_listings
from starload.plans.schema import MEASURE
from starload.storage.scratch import materialize

_N_TRAIT_BUCKETS = 1024
_RIDGE = 0.005
_MAX_LOG_ATTENDANCE = 40.0


def _build_competition_attributes(
    facts: DataFrame, competitions: DataFrame
) -> DataFrame:
    """Return Competition_id, actual, year, n_puzzles, log_puzzles and traits."""
    totals = facts.groupBy("Competition_id").agg(
        F.sum(MEASURE).alias("actual"),
        F.max(key_year("Time_id")).alias("year"),
        F.expr("collect_set(concat('puzzle ', Puzzle_id)) AS puzzles"),
    )
    listing_attributes = first_listings(
        competitions, "competition_name", "country_id"
    ).selectExpr(
        "competition_id AS Competition_id",
        r"regexp_extract_all(coalesce(competition_name, ''), r'\p{L}+', 0) AS words",
        "concat_ws(' ', 'hosted in', country_id) AS host",
    )
    return totals.join(listing_attributes, "Competition_id").selectExpr(
        "Competition_id",
        "actual",
        "year",
        "size(puzzles) AS n_puzzles",
        "ln(n_puzzles) AS log_puzzles",
        "array_distinct(concat(words, array(host), puzzles)) AS traits",
    )


def _with_features(dataset: DataFrame) -> DataFrame:
    hashing_tf = HashingTF(
        inputCol="traits", outputCol="hashed", numFeatures=_N_TRAIT_BUCKETS
    )
    input_columns = ["n_puzzles", "log_puzzles", "hashed"]
    assembler = VectorAssembler(inputCols=input_columns, outputCol="features")
    return assembler.transform(hashing_tf.transform(dataset))


def forecast_latest_year(facts: DataFrame, competitions: DataFrame) -> DataFrame:
    """Train on all prior years and return (Competition_id, actual, predicted) for the latest year.

    predicted is null if there is no prior year.
    """
    dataset = materialize(_build_competition_attributes(facts, competitions))
    first_year, latest_year = dataset.agg(F.min("year"), F.max("year")).first()
    is_holdout = F.col("year") == F.lit(latest_year)
    predicted = F.lit(None).cast("double")
    if first_year != latest_year:
        dataset = _with_features(dataset)
        training_data = dataset.filter(~is_holdout).withColumn("label", F.log("actual"))
        score = fit_linear_score(
            LinearRegression(regParam=_RIDGE, standardization=False), training_data
        )
        predicted = F.exp(
            F.least(F.greatest(score, F.lit(0.0)), F.lit(_MAX_LOG_ATTENDANCE))
        )
    holdout_data = dataset.filter(is_holdout)
    return holdout_data.select("Competition_id", "actual", predicted.alias("predicted"))
