"""A corpus tokenized once and dictionary-encoded per block, with bulk token lookups.

A token is a 64-bit hash, and its code is its rank among the distinct tokens of its block. Distinct
tokens are shuffled as packed binary, one row per block and hash range (bucket). Each block looks up
a token only once, however frequent it is, and the row count never exceeds the number of lookups.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.group import GroupedData

from starload.llm.arrays import (
    lengths_to_bounds,
    search_sorted_keys,
    list_array,
    pack_binary,
    run_bounds,
    unpack_binary,
)
from starload.llm.blocks import partition_into_blocks
from starload.llm.staging import keeps_only_result
from starload.llm.words import slice_by_size, split_words

_END_TOKEN_HASH = np.uint64(xxhash.xxh3_64_intdigest(b""))
# Approximate maximum number of lookup table tokens per bucket.
_BUCKET_TOKENS = 1 << 19

_ENCODED_SCHEMA = (
    "block long, part long, doc_ids array<long>, lengths binary, codes binary, "
    "bucket long, tokens binary, counts binary"
)


@dataclass(frozen=True)
class EncodedCorpus:
    """`texts` has a few rows per block (see `read_texts`); `tallies` has bucketed token counts."""

    texts: DataFrame
    tallies: DataFrame
    n_blocks: int
    n_buckets: int


def group_by_block(rows: DataFrame, n_blocks: int) -> GroupedData:
    """Group rows by block, with one partition per block."""
    casted = rows.withColumn("block", F.col("block").cast("int"))
    return casted.repartitionById(n_blocks, "block").groupBy("block")


def _tokenize(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vocabulary, each token's index into it, and the token count of each text."""
    words = split_words(texts)
    vocab = np.append(words.spelling_hashes(), _END_TOKEN_HASH).view(np.int64)
    return (
        vocab,
        np.insert(words.codes, words.bounds[1:], len(vocab) - 1),
        words.counts + 1,
    )


def _build_text_row(
    part: int, doc_ids: pa.Array, lengths: np.ndarray, codes: np.ndarray
) -> pa.Table:
    # Store the codes as byte planes (byte stream split), since the high bytes compress well.
    planes = codes.astype(np.int32).view(np.uint8).reshape(len(codes), -1).T.copy()
    return pa.table(
        {
            "part": [part],
            "doc_ids": list_array(doc_ids, np.array([0, len(doc_ids)])),
            "lengths": [lengths.tobytes()],
            "codes": [planes.tobytes()],
        }
    )


def _build_count_rows(
    tokens: np.ndarray, counts: np.ndarray, n_buckets: int
) -> pa.Table:
    buckets = ((tokens >> 32) + 2**31) * n_buckets >> 32
    bounds = run_bounds(buckets)
    columns = (
        buckets[bounds[:-1]],
        pack_binary(tokens, bounds),
        pack_binary(counts, bounds),
    )
    return pa.table(list(columns), ["bucket", "tokens", "counts"])


def _encode_block(block: pa.Table, n_buckets: int) -> pa.Table:
    """Return a block's encoded texts, sorted by text hash for determinism, and its token counts."""
    order = pc.sort_indices(block["text_hash"])
    parts = [
        order[rows]
        for rows in slice_by_size(pc.binary_length(block["text"]).take(order))
    ]
    vocabs, indices, lengths = zip(
        *(_tokenize(block["text"].take(rows)) for rows in parts)
    )
    tokens, ranks = np.unique(np.concatenate(vocabs), return_inverse=True)
    counts = np.bincount(ranks, np.concatenate(list(map(np.bincount, indices)))).astype(
        np.int64
    )

    tables = []
    starts = lengths_to_bounds(list(map(len, vocabs)))
    for part, rows in enumerate(parts):
        doc_ids = block["doc_id"].take(rows)
        codes = ranks[starts[part] :].take(indices[part])
        tables.append(
            _build_text_row(part, doc_ids.combine_chunks(), lengths[part], codes)
        )
    tables.append(_build_count_rows(tokens, counts, n_buckets))
    encoded = pa.concat_tables(tables, promote_options="default")
    return encoded.add_column(
        0, "block", [np.full(len(encoded), block["block"][0].as_py())]
    )


@keeps_only_result
def _encode_blocks(rows: DataFrame, n_blocks: int, n_buckets: int) -> DataFrame:
    return group_by_block(rows, n_blocks).applyInArrow(
        lambda block: _encode_block(block, n_buckets), _ENCODED_SCHEMA
    )


def encode(docs: DataFrame, block_bytes: int, n_known: int = 0) -> EncodedCorpus:
    """Encode each text's words plus an end token, for lookup in a table of `n_known` tokens."""
    blocks = partition_into_blocks(docs, block_bytes)
    n_buckets = max(blocks.count, n_known // _BUCKET_TOKENS + 1)
    rows = _encode_blocks(blocks.rows, blocks.count, n_buckets)
    texts = rows.filter("part IS NOT NULL").select(
        "block", "part", "doc_ids", "lengths", "codes"
    )
    partial_counts = rows.filter("bucket IS NOT NULL").select(
        "block", "bucket", "tokens", "counts"
    )
    return EncodedCorpus(texts, partial_counts, blocks.count, n_buckets)


def read_texts(texts: pa.Table) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Yield the document ids, lengths in tokens and codes of one block's texts, in batches."""
    for row in pc.sort_indices(texts["part"]).to_pylist():
        lengths = np.frombuffer(texts["lengths"][row].as_buffer(), np.int64)
        planes = np.frombuffer(texts["codes"][row].as_buffer(), np.uint8).reshape(
            -1, lengths.sum()
        )
        codes = np.stack(planes, axis=1).view(np.int32).reshape(-1)
        yield texts["doc_ids"][row].values, lengths, codes.astype(np.intp)


def _sum_token_counts(tallies: pa.Table) -> pa.Table:
    tokens, inverse = np.unique(
        unpack_binary(tallies["tokens"], np.int64)[0], return_inverse=True
    )
    counts = np.bincount(inverse, unpack_binary(tallies["counts"], np.int64)[0])
    return pa.table({"token": tokens, "n": counts.astype(np.int64)})


@keeps_only_result
def total_counts(tallies: DataFrame) -> DataFrame:
    """Return each distinct token and its corpus-wide count as (token, n)."""
    return tallies.groupBy("bucket").applyInArrow(
        _sum_token_counts, "token long, n long"
    )


def lookup_tokens(
    corpus: EncodedCorpus, table: DataFrame, **defaults: int
) -> DataFrame:
    """Look up each block's tokens in `table`; `defaults` maps long columns to fallback values."""

    def lookup_bucket(requests: pa.Table, entries: pa.Table) -> pa.Table:
        (tokens, bounds), keys = (
            unpack_binary(requests["tokens"], np.int64),
            entries["token"].to_numpy(),
        )
        order = np.argsort(keys)
        indices = np.append(order, len(keys)).take(
            search_sorted_keys(tokens, keys.take(order))
        )
        for name, default in defaults.items():
            values = np.append(entries[name].to_numpy(), default)
            requests = requests.append_column(
                name, pack_binary(values.take(indices), bounds)
            )
        return requests

    bucket_expr = f"shiftright((shiftright(token, 32) + {2**31}) * {corpus.n_buckets}, 32) AS bucket"
    entries = table.selectExpr(bucket_expr, "token", *defaults).groupBy("bucket")
    schema = "block long, bucket long, " + ", ".join(
        f"{n} binary" for n in ("tokens", *defaults)
    )
    requests = corpus.tallies.drop("counts").groupBy("bucket")
    return requests.cogroup(entries).applyInArrow(lookup_bucket, schema)


def read_lookup_results(results: pa.Table, *names: str) -> list[np.ndarray]:
    """Unpack named columns (e.g. `tokens`) of a block's `lookup_tokens` output, indexed by code."""
    order = pc.sort_indices(results["bucket"])
    return [unpack_binary(results[name].take(order), np.int64)[0] for name in names]
