"""Queries that run the streaming jobs on a folder of input tables read as file streams.

Each starts from an empty store, processes all available data, and returns the stored output.
"""

from pyspark.sql import DataFrame, SparkSession
from starload.sources.export import read_demonyms
from starload.sources.tables import read_table, stream_table
from starload.storage.store import Store
from starload.streaming import jobs


def stream_attendance_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Attendance fact incrementally from a stream of results."""
    store = Store.fresh(spark, "attendance-stream")
    results = stream_table(spark, data_dir, "results")
    competitions = read_table(spark, data_dir, "competitions")
    jobs.start_attendance_upsert(store, results, competitions).awaitTermination()
    return store.read(jobs.LIVE_ATTENDANCE)


def stream_late_parent_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the results and competitions streams, allowing late data on either side."""
    store = Store.fresh(spark, "match-stream")
    streams = [
        stream_table(spark, data_dir, name) for name in ("results", "competitions")
    ]
    jobs.start_result_matching(store, *streams).awaitTermination()
    return store.read(jobs.MATCHED_RESULTS)


def stream_version_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the versions listed on each feed's download pages, flagging the current one."""
    store = Store.fresh(spark, "version-stream")
    jobs.start_version_tracking(
        store, stream_table(spark, data_dir, "index_pages")
    ).awaitTermination()
    return jobs.read_offered_versions(store.snapshot())


def stream_head_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct competitors and entries per competition from a stream of results."""
    store = Store.fresh(spark, "head-count-stream")
    results = stream_table(spark, data_dir, "results")
    jobs.start_head_count_upsert(store, results).awaitTermination()
    return store.read(jobs.HEAD_COUNTS)
