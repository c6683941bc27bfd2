"""Process a corpus in bounded-size blocks, each with access to corpus-wide key counts.

Joining counts to every word or shingle would shuffle one row per occurrence and send all rows of a
hot key to one task. Instead, each block looks up each distinct key once, and partial counts are
combined by tree aggregation, so every task has a bounded fan-in.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.arrays import (
    lengths_to_bounds,
    search_sorted_keys,
    pack_binary,
    run_bounds,
    unpack_binary,
)
from starload.storage.scratch import materialize

BLOCK_BYTES = 4 << 20

CountLookup = Callable[[np.ndarray], np.ndarray]

_PARTIAL_COUNTS_SCHEMA = "block long, bucket long, tags binary, counts binary"
_TAG_BITS = np.uint64(32)
# Maximum number of blocks whose partial counts one task aggregates (tens of megabytes).
_FAN_IN = 1 << 20
# Duplicate rows that exceed this fraction of a block are distributed round-robin.
_SKEW_FRACTION = 1 / 8


@dataclass(frozen=True)
class Blocks:
    """`rows` has a block column; `partition_into_blocks` adds doc_id, text_hash, text and copy_no.

    Rows with the same id and text share a block and have copy_no 0, unless they would cause skew.
    In that case they are numbered from 0 and distributed round-robin across blocks.
    """

    rows: DataFrame
    count: int


def _add_copy_numbers(rows: DataFrame) -> DataFrame:
    """Add copy_no to duplicates by counting them before the shuffle and re-expanding in chunks."""
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        rows.groupBy(*rows.columns)
        .agg(F.expr("count(*) AS n"), F.expr("ceil(sqrt(count(*))) AS run"))
        .withColumn("first", F.expr("explode(sequence(0L, n - 1, run))"))
        .repartition(n_partitions, "key", "first")
        .selectExpr(
            *rows.columns,
            "explode(sequence(first, least(first + run, n) - 1)) AS copy_no",
        )
    )


def partition_into_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> Blocks:
    """Partition rows into blocks of about `block_bytes`, regardless of layout or duplicates."""
    rows = docs.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )
    rows = rows.withColumn("key", F.xxhash64("doc_id", "text_hash"))
    key_stats = rows.groupBy("key").agg(
        F.expr("count(*) AS n"),
        F.expr("sum(coalesce(octet_length(text), 0) + 32) AS n_bytes"),
    )
    is_skewed = (F.col("n") > 1) & (F.col("n_bytes") > block_bytes * _SKEW_FRACTION)
    n_bytes, n_skewed_keys = key_stats.agg(
        F.sum("n_bytes"), F.count_if(is_skewed)
    ).first()

    numbered = rows.selectExpr("*", "0L AS copy_no")
    if n_skewed_keys:
        skewed_keys = materialize(key_stats.filter(is_skewed).select("key"))
        skewed_rows = _add_copy_numbers(rows.join(skewed_keys, "key", "left_semi"))
        numbered = numbered.join(skewed_keys, "key", "left_anti").unionByName(
            skewed_rows
        )
    n_blocks = (n_bytes or 0) // block_bytes + 1
    block_expr = f"(pmod(key, {n_blocks}) + copy_no) % {n_blocks} AS block"
    return Blocks(
        numbered.selectExpr(block_expr, "doc_id", "text_hash", "text", "copy_no"),
        n_blocks,
    )


def _hashes_to_slots(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map each hash to a slot: a bucket number in the high bits and a tag in the low bits.

    The bucket count scales with the key count, so the collision rate is independent of corpus size.
    """
    return (keys >> _TAG_BITS) % np.uint64(n_buckets) << _TAG_BITS | keys.astype(
        np.uint32
    )


def _count_block_keys(block: int, slots: np.ndarray) -> pa.Table:
    """Count a block's keys and return one row of partial counts per bucket."""
    slots, counts = np.unique(slots, return_counts=True)
    buckets = (slots >> _TAG_BITS).astype(np.int64)
    bounds = run_bounds(buckets)
    return pa.table(
        {
            "block": np.full(len(bounds) - 1, block),
            "bucket": buckets[bounds[:-1]],
            "tags": pack_binary(slots.astype(np.uint32), bounds),
            "counts": pack_binary(counts.astype(np.uint32), bounds),
        }
    )


def _sum_partial_counts(tallies: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one bucket's distinct tags, their totals, and each input tag's index into them."""
    tags, inverse = np.unique(
        unpack_binary(tallies["tags"], np.uint32)[0], return_inverse=True
    )
    totals = np.bincount(inverse, unpack_binary(tallies["counts"], np.uint32)[0])
    return tags, np.minimum(totals, np.iinfo(np.uint32).max).astype(np.uint32), inverse


def _with_totals(tallies: pa.Table, totals: np.ndarray) -> pa.Table:
    """Replace partial counts with totals, keeping only tags that occur more than once."""
    tags, bounds = unpack_binary(tallies["tags"], np.uint32)
    is_repeated = totals > 1
    bounds = lengths_to_bounds(is_repeated)[bounds]
    result = tallies.select(["block", "bucket"])
    result = result.append_column("tags", pack_binary(tags[is_repeated], bounds))
    result = result.append_column("counts", pack_binary(totals[is_repeated], bounds))
    return result.filter(np.diff(bounds) > 0)


def _resolve_bucket_totals(tallies: pa.Table) -> pa.Table:
    _, totals, inverse = _sum_partial_counts(tallies)
    return _with_totals(tallies, totals[inverse])


def _combine_group_counts(tallies: pa.Table) -> pa.Table:
    """Merge a block group's partial counts into one row, using the group id as its block id."""
    tags, totals, _ = _sum_partial_counts(tallies)
    bounds = np.array([0, len(tags)])
    columns = (
        tallies["team"][:1],
        tallies["bucket"][:1],
        pack_binary(tags, bounds),
        pack_binary(totals, bounds),
    )
    return pa.table(list(columns), ["block", "bucket", "tags", "counts"])


def _distribute_group_totals(tallies: pa.Table, team_answer: pa.Table) -> pa.Table:
    block_tags, group_tags = (
        unpack_binary(table["tags"], np.uint32)[0] for table in (tallies, team_answer)
    )
    totals = np.append(unpack_binary(team_answer["counts"], np.uint32)[0], np.uint32(1))
    return _with_totals(tallies, totals[search_sorted_keys(block_tags, group_tags)])


def _answers(tallies: DataFrame, n_blocks: int) -> DataFrame:
    """Return corpus-wide totals for each block's tags, omitting tags that occur only once."""
    if n_blocks <= _FAN_IN:
        return tallies.groupBy("bucket").applyInArrow(
            _resolve_bucket_totals, _PARTIAL_COUNTS_SCHEMA
        )
    groups = tallies.withColumn("team", F.expr(f"block DIV {_FAN_IN}")).groupBy(
        "team", "bucket"
    )
    group_totals = _answers(
        groups.applyInArrow(_combine_group_counts, _PARTIAL_COUNTS_SCHEMA),
        -(-n_blocks // _FAN_IN),
    )
    return groups.cogroup(group_totals.groupBy("block", "bucket")).applyInArrow(
        _distribute_group_totals, _PARTIAL_COUNTS_SCHEMA
    )


def _build_count_lookup(totals: pa.Table, n_buckets: int) -> CountLookup:
    totals = totals.sort_by("bucket")
    tags, bounds = unpack_binary(totals["tags"], np.uint32)
    buckets = np.repeat(totals["bucket"].to_numpy().astype(np.uint64), np.diff(bounds))
    repeated_slots = buckets << _TAG_BITS | tags
    counts = np.append(
        unpack_binary(totals["counts"], np.uint32)[0].astype(np.int64), 1
    )
    return lambda keys: counts[
        search_sorted_keys(_hashes_to_slots(keys, n_buckets), repeated_slots)
    ]


def map_with_counts(
    blocks: Blocks,
    extract_keys: Callable[[pa.Table], np.ndarray],
    transform: Callable[[pa.Table, CountLookup], pa.Table],
    schema: str,
    n_buckets: int | None = None,
) -> DataFrame:
    """Count the 64-bit hashes from `extract_keys` across all blocks, then transform each block.

    `transform` receives the block and a count lookup for that block's own keys. Counts are
    consistent across blocks and never underestimated; about one in 10,000 is overestimated.

    Each block sends one row to each of `n_buckets` buckets, which defaults to the number of blocks.
    The default suits one key per word; use fewer buckets when there are fewer keys.
    """
    n_buckets = n_buckets or blocks.count

    def count_keys(block: pa.Table) -> pa.Table:
        return _count_block_keys(
            block["block"][0].as_py(), _hashes_to_slots(extract_keys(block), n_buckets)
        )

    def transform_block(block: pa.Table, totals: pa.Table) -> pa.Table:
        return transform(block, _build_count_lookup(totals, n_buckets))

    grouped = blocks.rows.groupBy("block")
    totals = _answers(
        grouped.applyInArrow(count_keys, _PARTIAL_COUNTS_SCHEMA), blocks.count
    )
    return grouped.cogroup(totals.groupBy("block")).applyInArrow(
        transform_block, schema
    )
