"""Report queries over the parsed export in a directory. Writes go to a fresh store."""

from pyspark.sql import DataFrame, SparkSession

from starload.manifest import MANIFEST
from starload.plans.dimensions import competition_dimension, localization_dimension
from starload.plans.queries import fact_attendance
from starload.plans.schema import ATTENDANCE, DIMENSIONS
from starload.reports import attendance, competitors, estimates, ties
from starload.session import map_concurrently
from starload.sources.export import read_parsed_export
from starload.sources.tables import read_table, read_tables
from starload.storage.scratch import materialize
from starload.storage.store import Store


def attendance_geo_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance by host continent, country and city, with subtotals."""
    tables = read_tables(spark, data_dir, "competitions", "countries", "continents")
    places = materialize(localization_dimension(*tables, conformed=True))
    return attendance.geographic_totals(fact_attendance(spark, data_dir), places)


def attendance_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return attendance by year, puzzle and nationality, with all subtotals."""
    return attendance.cube_totals(fact_attendance(spark, data_dir))


def attendance_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled monthly attendance per puzzle with trailing 12-month and running totals."""
    return attendance.monthly_trend(fact_attendance(spark, data_dir))


def nationality_yearly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly attendance per nationality with its share, rank and year-over-year growth."""
    return attendance.nationality_growth(fact_attendance(spark, data_dir))


def top_competitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's top ten competitions by attendance."""
    names = competition_dimension(
        read_table(spark, data_dir, "competitions"), unique=True
    )
    return attendance.top_competitions_by_attendance(
        fact_attendance(spark, data_dir), names
    )


def home_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host country's yearly attendance by home, foreign and unknown nationality."""
    return attendance.home_and_foreign_attendance(
        *read_tables(spark, data_dir, "results", "competitions")
    )


def continent_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly attendance from each competitor continent to each host continent."""
    tables = read_tables(
        spark, data_dir, "results", "competitions", "countries", "continents"
    )
    return attendance.flows_between_continents(*tables)


def distinct_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact rows with distinct competitor counts alongside the measure (a result count)."""
    return attendance.head_counts(
        *read_tables(spark, data_dir, "results", "competitions")
    )


def gender_participation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count competitors and results by year, puzzle and gender."""
    tables = read_tables(spark, data_dir, "results", "competitions", "persons")
    return competitors.participation_by_gender(*tables)


def competitor_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each competitor's best single and average per puzzle by world, continent and country."""
    tables = read_tables(spark, data_dir, "results", "persons", "countries")
    return competitors.personal_best_ranks(*tables)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly retention for competitor cohorts by first active year."""
    return competitors.retention_by_cohort(
        *read_tables(spark, data_dir, "results", "competitions")
    )


def nationality_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which each competitor represented each country."""
    return competitors.nationality_spells(
        *read_tables(spark, data_dir, "results", "competitions")
    )


def puzzle_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of puzzles that competitors enter together at a competition."""
    return ties.compute_puzzle_cooccurrence(read_table(spark, data_dir, "results"))


def competition_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five competitions most similar to each competition by competitor overlap."""
    return ties.find_similar_competitions(read_table(spark, data_dir, "results"))


def competition_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each year's circuits: clusters of competitions connected by shared competitors."""
    return ties.yearly_circuits(
        *read_tables(spark, data_dir, "results", "competitions")
    )


def host_place_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score host places by PageRank over competitor transitions between places."""
    return ties.rank_host_places(
        *read_tables(spark, data_dir, "results", "competitions")
    )


def approx_competitor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct competitors per puzzle and nationality from per-export sketches."""
    store = Store.fresh(spark, "sketches")
    estimates.sketch_new_exports(store, read_table(spark, data_dir, "results"))
    return estimates.estimate_competitors(store.read(estimates.COMPETITOR_SKETCHES))


def approx_field_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of attendance per competition for each puzzle and year."""
    return estimates.field_size_quantiles(fact_attendance(spark, data_dir))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find competitions, puzzles, competitors and nationalities in about 1% or more of results."""
    results = read_table(spark, data_dir, "results")
    return estimates.find_heavy_hitters(results, MANIFEST.results.column_names)
