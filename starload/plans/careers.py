"""Competition date lookups for competitors' results. Duplicate ids resolve to their first row."""

from pyspark.sql import DataFrame

from starload.functions.keys import calendar_date
from starload.operators.grouping import keep_first
from starload.plans.dimensions import DATE_PARTS


def first_listings(competitions: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate on competition_id, keeping `columns` from the first row in file order."""
    valid_df = competitions.filter("competition_id IS NOT NULL")
    valid_df = valid_df.select("competition_id", "row_id", *columns)
    return keep_first(valid_df, ["competition_id"], ["row_id"]).drop("row_id")


def competition_years(competitions: DataFrame) -> DataFrame:
    """Return (competition_id, date_year) for competitions with a non-null start year."""
    years = first_listings(competitions, "start_year").toDF(
        "competition_id", "date_year"
    )
    return years.filter("date_year IS NOT NULL")


def competition_dates(competitions: DataFrame) -> DataFrame:
    """Return (competition_id, start_date) for competitions with a valid start date."""
    dates = first_listings(competitions, *DATE_PARTS).select(
        "competition_id", calendar_date(*DATE_PARTS).alias("start_date")
    )
    return dates.filter("start_date IS NOT NULL")
