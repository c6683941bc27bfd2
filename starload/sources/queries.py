"""Queries that apply the source readers to the input tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.manifest import MANIFEST
from starload.sources import files, lookups
from starload.sources.tables import read_table


def member_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the extracted files, excluding tables that aren't in the manifest."""
    return files.filter_archive_members(
        read_table(spark, data_dir, "export_files").drop("body"), MANIFEST
    )


def file_line_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the physical lines in each extracted file."""
    return files.line_counts(read_table(spark, data_dir, "export_files"))


def lookup_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of every JSON lookup file."""
    return lookups.lookup_entries(read_table(spark, data_dir, "lookup_files"))
