"""Fit linear models with deterministic scores."""

from pyspark.ml import Predictor
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Distributed floating-point sums vary slightly between runs, so round weights for reproducibility.
_WEIGHT_DIGITS = 5


def fit_linear_score(estimator: Predictor, training_data: DataFrame) -> Column:
    """Fit on (features, label) rows and return the linear score. Features are arrays or vectors."""
    feature_vector = feature_array = F.col("features")
    if dict(training_data.dtypes)["features"] == "vector":
        feature_array = vector_to_array(feature_vector)
    else:
        feature_vector = array_to_vector(feature_array)
    model = estimator.fit(
        training_data.select(feature_vector.alias("features"), "label")
    )
    weights = F.lit(model.coefficients.toArray().round(_WEIGHT_DIGITS))
    terms = F.zip_with(feature_array, weights, lambda feature, weight: feature * weight)
    intercept = F.lit(round(model.intercept, _WEIGHT_DIGITS))
    return F.aggregate(terms, intercept, lambda acc, term: acc + term)
