"""Jobs that train and apply the models on the parsed export in a directory."""

from pyspark.sql import DataFrame, SparkSession

from starload.models.forecast import forecast_latest_year
from starload.models.returning import predict_returns
from starload.models.segments import segment_competitors
from starload.plans.facts import attendance
from starload.sources.tables import read_table, read_tables


def attendance_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual and predicted attendance for the latest year's competitions."""
    results, competitions = read_tables(spark, data_dir, "results", "competitions")
    return forecast_latest_year(attendance(results, competitions), competitions)


def newcomer_return_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recent newcomer's one-year retention probability and actual outcome."""
    return predict_returns(*read_tables(spark, data_dir, "results", "competitions"))


def competitor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster competitors into four segments by their distribution of results across puzzles."""
    return segment_competitors(read_table(spark, data_dir, "results"))
