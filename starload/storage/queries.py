"""Queries that build tables from the parsed export, write them to storage and read them back."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starload.errors import WarehouseError
from starload.operators.columns import union_all
from starload.plans import dimensions, facts
from starload.plans.schema import ATTENDANCE, GRAIN, LOCALIZATION, STAR, TIME
from starload.sources.tables import read_table, read_tables
from starload.storage.database import configured_database
from starload.storage.scratch import materialize
from starload.storage.store import Store


def created_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the Time dimension, create the star schema, and count each table's columns and rows."""
    store = Store.fresh(spark, "schema")
    with store.begin() as load:
        load.append(
            TIME, dimensions.time_dimension(read_table(spark, data_dir, "competitions"))
        )
    store.create(*STAR)
    snapshot = store.snapshot()
    return union_all(
        snapshot.read(table).select(
            F.lit(table.name).alias("table_name"),
            F.lit(len(table.columns)).alias("n_columns"),
            F.expr("count(*) AS n_rows"),
        )
        for table in snapshot.tables()
    )


def appended_attendance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the Attendance fact with its columns reordered, then read it back."""
    results, competitions = read_tables(spark, data_dir, "results", "competitions")
    store = Store.fresh(spark, "append")
    with store.begin() as load:
        load.append(
            ATTENDANCE, facts.attendance(results, competitions, grain=sorted(GRAIN))
        )
    return store.read(ATTENDANCE)


def delivered_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the Localization dimension to the relational database, then read it back."""
    source_dfs = read_tables(spark, data_dir, "competitions", "countries", "continents")
    with configured_database(spark) as database:
        database.create(LOCALIZATION)
        if not database.append(
            LOCALIZATION, dimensions.localization_dimension(*source_dfs)
        ):
            raise WarehouseError(
                f"the database rejects the rows of {LOCALIZATION.name}"
            )
        return materialize(database.read(LOCALIZATION))
