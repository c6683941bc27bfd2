"""Check that streaming output matches batch SQL despite out-of-order data, restarts and replays."""

import os
import random
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starload import plain_sql
from starload.sources.tables import read_table, stream_table
from starload.storage.store import Load, Store
from starload.streaming import jobs
from tests.helpers import make_arrow_table, to_multiset, run_sql


class LandingZone:
    """A folder of input tables. Each delivery adds one file with an earlier mtime than the last."""

    def __init__(self, spark, folder):
        self._spark = spark
        self._folder = folder

    def deliver(self, table_name, rows):
        table_dir = Path(self._folder, f"{table_name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        file_index = len(list(table_dir.iterdir()))
        mtime = datetime(2024 - file_index, 1, 1).timestamp()
        pq.write_table(make_arrow_table(rows, table_name), table_dir / ".incoming")
        os.utime(table_dir / ".incoming", (mtime, mtime))
        (table_dir / ".incoming").rename(table_dir / f"{file_index}.parquet")

    def stream(self, table_name):
        """Stream the table with one file per micro-batch."""
        return stream_table(
            self._spark, str(self._folder), table_name, max_bytes_per_batch=1
        )


@pytest.fixture
def landing(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    return LandingZone(spark, tmp_path / "landing")


def run_until_failure(start_query, *, committed):
    """Run a stream, failing its next micro-batch just before or just after the load commits."""
    original_advance = Load.advance

    def advance_and_fail(load, source, position):
        original_advance(load, source, position)
        if committed:
            load.commit()
        raise OSError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Load, "advance", advance_and_fail)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            start_query().awaitTermination()


def run_with_restarts(start_query, landing, batches):
    """Deliver and process three batches, injecting pre- and post-commit failures on the second."""
    for batch_index, batch in enumerate(batches):
        for table_name, rows in batch.items():
            landing.deliver(table_name, rows)
        if batch_index == 1:
            run_until_failure(start_query, committed=False)
            run_until_failure(start_query, committed=True)
        else:
            start_query().awaitTermination()


def split_into_three_batches(tables, *names):
    shuffled = {
        name: random.Random(2).sample(tables[name], len(tables[name])) for name in names
    }
    return [
        {name: rows[offset::3] for name, rows in shuffled.items()}
        for offset in range(3)
    ]


def run_reference_sql(data_dir, query_name):
    return to_multiset(run_sql(data_dir, plain_sql.statement(query_name))[1])


def test_unmatched_rows_on_both_join_sides_survive_restarts(
    store, landing, odd_dir, odd_tables
):
    def start_query():
        streams = landing.stream("results"), landing.stream("competitions")
        return jobs.start_result_matching(store, *streams)

    run_with_restarts(
        start_query,
        landing,
        split_into_three_batches(odd_tables, "results", "competitions"),
    )
    assert to_multiset(store.read(jobs.MATCHED_RESULTS)) == run_reference_sql(
        odd_dir, "stream_late_parent_join"
    )


def test_versions_follow_fetch_order_not_arrival_order(
    store, landing, odd_dir, odd_tables
):
    def start_query():
        return jobs.start_version_tracking(store, landing.stream("index_pages"))

    run_with_restarts(
        start_query, landing, split_into_three_batches(odd_tables, "index_pages")
    )
    assert to_multiset(
        jobs.read_offered_versions(store.snapshot())
    ) == run_reference_sql(odd_dir, "stream_version_watch")


def test_restore_without_checkpoint_raises(store, landing, odd_tables, tmp_path):
    first_batch, second_batch, _ = split_into_three_batches(odd_tables, "index_pages")
    landing.deliver("index_pages", first_batch["index_pages"])
    jobs.start_version_tracking(store, landing.stream("index_pages")).awaitTermination()
    ignore_checkpoints = shutil.ignore_patterns("_streams")
    shutil.copytree(store.location, tmp_path / "restored", ignore=ignore_checkpoints)
    landing.deliver("index_pages", second_batch["index_pages"])
    restored_store = Store(store.spark, str(tmp_path / "restored"))
    with pytest.raises(StreamingQueryException, match="doesn't belong to these tables"):
        jobs.start_version_tracking(
            restored_store, landing.stream("index_pages")
        ).awaitTermination()


def test_stream_with_trigger_interval_keeps_running(
    store, landing, odd_dir, odd_tables
):
    first_batch, *remaining_batches = split_into_three_batches(
        odd_tables, "index_pages"
    )
    landing.deliver("index_pages", first_batch["index_pages"])
    query = jobs.start_version_tracking(
        store, landing.stream("index_pages"), interval="1 second"
    )
    try:
        for batch in remaining_batches:
            query.processAllAvailable()
            landing.deliver("index_pages", batch["index_pages"])
        # The first call may return based on a file listing that began before the last file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_multiset(
        jobs.read_offered_versions(store.snapshot())
    ) == run_reference_sql(odd_dir, "stream_version_watch")


def test_head_counts_ignore_redelivered_rows(store, landing, odd_dir, odd_tables):
    def start_query():
        return jobs.start_head_count_upsert(store, landing.stream("results"))

    first_batch, second_batch, _ = split_into_three_batches(odd_tables, "results")
    run_with_restarts(
        start_query,
        landing,
        [first_batch, second_batch, {"results": odd_tables["results"]}],
    )
    assert to_multiset(store.read(jobs.HEAD_COUNTS)) == run_reference_sql(
        odd_dir, "stream_head_counts"
    )
