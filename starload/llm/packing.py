"""Pack tokenized documents into training sequences with little padding.

`split_into_pieces` encodes documents and builds a packing plan from their length histogram,
`place_pieces` joins the plan's patterns back to the pieces by rank, and `assemble_sequences`
concatenates the token ids. Only the histogram, one row per length, is collected to the driver.

Token ids are stored in binary columns as contiguous little-endian unsigned 32-bit integers.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starload.llm.arrays import pack_binary, unpack_binary
from starload.llm.patterns import PackingPlan, plan_packing
from starload.llm.staging import limit_arrow_batch_size
from starload.llm.vocabulary import ID_TYPE, Encoder, Vocabulary, get_task_encoder
from starload.llm.words import in_chunks
from starload.storage.scratch import materialize

_ID_BYTES = ID_TYPE.itemsize
_ENCODING_BYTES = 4 << 20
_SLOT_COLUMNS = (
    "length first_rank n_ranks per_sequence first_sequence first_offset".split()
)


def _encode(
    encode: Encoder, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in in_chunks(batches, _ENCODING_BYTES):
        ids, bounds = unpack_binary(encode(chunk["text"]), ID_TYPE)
        ids = np.insert(ids, bounds[1:], end_id)
        bounds = bounds + np.arange(len(bounds))
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "doc_tokens": np.diff(bounds),
                "ids": pack_binary(ids, bounds),
            }
        )
        # Arrow's memory pool retains freed memory, which would soon exceed the memory in use.
        pa.default_memory_pool().release_unused()


def split_into_pieces(
    docs: DataFrame,
    vocabulary: Vocabulary,
    *,
    end_id: int,
    capacity: int = 2048,
    max_padding: float = 0.01,
) -> tuple[DataFrame, PackingPlan]:
    """Encode each row's full text, append `end_id`, and split the token ids into pieces.

    Return the pieces (doc_id, start, length, ids, doc_tokens) and their packing plan. Each token
    belongs to exactly one piece. See `plan_packing` for where documents are split.

    A null or empty text encodes to just `end_id`. Duplicate rows and rows with a null id are packed
    like any other row. Empty input gives no pieces.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    encode = partial(_encode, get_task_encoder(docs.sparkSession, vocabulary), end_id)
    texts = docs.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "make_valid_utf8(text) AS text"
    )
    with limit_arrow_batch_size(docs.sparkSession):
        encoded = materialize(
            texts.mapInArrow(encode, "doc_id long, doc_tokens long, ids binary")
        )

    histogram = (
        encoded.groupBy(F.expr(f"doc_tokens % {capacity} AS remainder"))
        .agg(
            F.expr("count(*) AS n_docs"),
            F.expr(f"sum(doc_tokens DIV {capacity}) AS n_full"),
        )
        .collect()
    )
    remainders = {row.remainder: row.n_docs for row in histogram}
    plan = plan_packing(
        sum(row.n_full for row in histogram), remainders, capacity, max_padding
    )

    n_full = f"(doc_tokens DIV {capacity})"
    n_pieces = f"{n_full} + ceil(doc_tokens % {capacity} / {plan.stride})"
    start = f"piece_no * {plan.stride} + least(piece_no, {n_full}) * {capacity - plan.stride}"
    length = (
        f"if(piece_no < {n_full}, {capacity}, least({plan.stride}, doc_tokens - start))"
    )
    ids = f"substring(ids, int(start * {_ID_BYTES} + 1), int(length * {_ID_BYTES}))"
    pieces = (
        encoded.selectExpr("*", f"explode(sequence(0L, {n_pieces} - 1)) AS piece_no")
        .withColumn("start", F.expr(start))
        .withColumn("length", F.expr(length))
        .selectExpr("doc_id", "start", "length", f"{ids} AS ids", "doc_tokens")
    )
    return pieces, plan


def _build_slots(spark: SparkSession, plan: PackingPlan) -> DataFrame:
    """Return one row per run of each pattern, with the rank range of the pieces assigned to it.

    Each length adds at most two patterns, and a pattern has fewer than sqrt(2 * capacity) runs, so
    a capacity of 2,048 gives fewer than 260,000 rows regardless of corpus size.
    """
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern in plan.patterns:
        offset = 0
        for length, n_pieces in pattern.runs:
            n_ranks = n_pieces * pattern.count
            rows.append(
                (length, next_rank[length], n_ranks, n_pieces, sequence_id, offset)
            )
            next_rank[length] += n_ranks
            offset += length * n_pieces
        sequence_id += pattern.count
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))


def place_pieces(pieces: DataFrame, plan: PackingPlan) -> DataFrame:
    """Assign each piece a sequence_id and offset, both contiguous from 0.

    `pieces` must be the full set that `plan` was built for. Columns other than doc_id, start and
    length are passed through. Most pieces may share one length, so ranking is salted to avoid skew:
    pieces are ranked within slices, then offset by the cumulative size of the preceding slices.
    """
    spark = pieces.sparkSession
    n_slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = pieces.drop("sequence_id", "offset").select(
        "length",
        F.pmod(F.xxhash64("doc_id", "start"), F.lit(n_slices)).alias("slice"),
        F.struct("*").alias("piece"),
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("slice"))
    slice_sizes = salted.groupBy("length", "slice").count()
    slice_offsets = slice_sizes.withColumn("before", running_total - F.col("count"))
    slice_window = Window.partitionBy("length", "slice").orderBy("piece")
    ranked = salted.join(slice_offsets, ["length", "slice"]).withColumn(
        "rank", F.col("before") + F.row_number().over(slice_window) - 1
    )
    return (
        ranked.join(F.broadcast(_build_slots(spark, plan)), "length")
        .filter("rank >= first_rank AND rank < first_rank + n_ranks")
        .selectExpr(
            "piece.*",
            "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
            "first_offset + (rank - first_rank) % per_sequence * length AS offset",
        )
    )


def assemble_sequences(
    placed_pieces: DataFrame, capacity: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's sequence_id, n_tokens, ids, and ordered piece doc_ids and offsets.

    Token ids are padded to `capacity`, unless n_tokens is a power of two.
    """
    pad_hex = np.array([pad_id], ID_TYPE).tobytes().hex()
    padded_length = f"if(bit_count(n_tokens) = 1, n_tokens, {capacity})"
    concatenated_ids = "aggregate(pieces.ids, X'', (ids, more) -> concat(ids, more))"
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(
            F.expr("sum(length) AS n_tokens"),
            F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"),
        )
        .selectExpr(
            "sequence_id",
            "n_tokens",
            f"rpad({concatenated_ids}, int({padded_length} * {_ID_BYTES}), X'{pad_hex}') AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
