"""An exactly-once streaming sink that writes to a store."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starload.errors import WarehouseError
from starload.storage.folder import Folder
from starload.storage.scratch import scratch_scope
from starload.storage.store import Load, Store


def _is_replay(load: Load, name: str, query_id: str, batch_id: int) -> bool:
    """Return True for the last committed batch and False for the next one; raise for any other."""
    committed = load.position(name) or {"query_id": query_id, "batch_id": -1}
    if committed["query_id"] != query_id or batch_id - committed["batch_id"] not in (
        0,
        1,
    ):
        raise WarehouseError(
            f"the checkpoint of the stream {name} doesn't belong to these tables"
        )
    return batch_id == committed["batch_id"]


def start_loading(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Load, DataFrame], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that runs `process_batch` on a stateless stream, one load per micro-batch.

    The query processes all available data and stops, unless given a trigger `interval` such as
    '5 minutes'. Spark replays a batch if it stops before checkpointing its completion. The batch
    ID is committed atomically with the data, so replays are detected and skipped.

    The checkpoint is kept inside the store. Losing it or restoring it separately from the tables
    raises an error, because its batch IDs would no longer match the committed data.
    """
    checkpoint, batch_store = f"{store.location}/_streams/{name}", None

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Micro-batches run in the query's cloned SparkSession.
        nonlocal batch_store
        batch_store = batch_store or Store(batch_df.sparkSession, store.location)
        query_id = json.loads(
            Folder(batch_df.sparkSession, checkpoint).read("metadata")
        )["id"]
        with scratch_scope(batch_df.sparkSession), batch_store.begin() as load:
            if not _is_replay(load, name, query_id, batch_id):
                process_batch(load, batch_df)
                load.advance(name, {"query_id": query_id, "batch_id": batch_id})

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.foreachBatch(load_batch).trigger(**trigger)
    return writer.option("checkpointLocation", checkpoint).start()
