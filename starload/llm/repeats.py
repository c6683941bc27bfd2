"""Passage-level deduplication using a sparse suffix array.

A word is a duplicate if it is covered by a window of `min_words` words that also starts earlier: in
a document with a lower id, or at a lower offset in the same one. The first occurrence is kept.
Words are split on ASCII whitespace, ASCII-lowercased, and compared by 32-bit hash.

1. Sample suffixes at minimizer positions (see `suffixes`) whose anchor n-gram is not unique.
2. Within each block, mark a suffix as a duplicate if all its windows match an earlier suffix. Even
   a passage or document repeated in a third of the corpus leaves one set of suffixes per block.
3. Bucket the remaining suffixes by anchor n-gram, then sort, compare and extend the matches.
4. Split suffixes with hot anchor n-grams into separately sorted slices. Compare each slice's first
   occurrences with the other slices by fingerprint so that no duplicate is missed. Fingerprints are
   counted in packed form first, and only those found in multiple buckets are expanded into rows.
"""

from collections.abc import Iterator
from dataclasses import replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.arrays import (
    RollingHasher,
    lengths_to_bounds,
    mix_hash,
    pack_binary,
    concat_ranges,
    run_bounds,
    unpack_binary,
)
from starload.llm.blocks import (
    BLOCK_BYTES,
    Blocks,
    CountLookup,
    partition_into_blocks,
    map_with_counts,
)
from starload.llm.bloom import split_by_hashes
from starload.llm.spans import merge_spans, empty_spans
from starload.llm.staging import keeps_only_result
from starload.llm.suffixes import choose_anchors, match_windows, words_per_anchor
from starload.llm.words import split_words, slice_texts
from starload.operators.skew import skew_join
from starload.storage.scratch import materialize

_DOCUMENT_KEY = ["doc_id", "text_hash"]
_SPAN_COLUMNS = [*_DOCUMENT_KEY, "start", "end"]
_SPAN_SCHEMA = "doc_id long, text_hash long, start long, end long"
_SUFFIXES_SCHEMA = f"{_SPAN_SCHEMA}, is_repeat boolean, gram long, n_alike long, lead long, tags binary"
_MATCHES_SCHEMA = f"{_SPAN_SCHEMA}, is_repeat boolean, fingerprint long"
_TAG_BYTES = 4
# Approximate limit on identical suffixes per slice (about 1-2 MB).
_EQUAL_ROWS = 4096


def _deduplicate_documents(block: pa.Table) -> pa.Table:
    """Drop rows with a null id, then sort and deduplicate by document key."""
    block = block.drop_null().sort_by([(name, "ascending") for name in _DOCUMENT_KEY])
    keys = np.column_stack([block[name].to_numpy() for name in _DOCUMENT_KEY])
    is_first = np.ones(len(keys), bool)
    is_first[1:] = (keys[1:] != keys[:-1]).any(axis=1)
    return block.filter(is_first)


def _anchor_grams(min_words: int, block: pa.Table) -> np.ndarray:
    words = split_words(_deduplicate_documents(block)["text"])
    return choose_anchors(words, words.hashes(), min_words).grams


def _find_candidate_suffixes(
    min_words: int, block: pa.Table, count_of: CountLookup
) -> pa.Table:
    """Return candidate suffixes for matching, omitting the word hashes of known duplicates."""
    block = _deduplicate_documents(block)
    words = split_words(block["text"])
    hashes = words.hashes()
    anchors = choose_anchors(words, hashes, min_words)
    counts = count_of(anchors.grams)
    ngrams, positions, starts, ends, counts = (
        arr[counts > 1] for arr in (*anchors, counts)
    )

    is_repeat = np.ones(len(starts), bool)
    is_repeat[
        np.unique(RollingHasher(hashes)(starts, ends - starts), return_index=True)[1]
    ] = False
    # Merge overlapping duplicates; otherwise a text of one repeated word would emit a row per word.
    merge_mask = np.zeros(len(starts) + 1, bool)
    merge_mask[1:-1] = is_repeat[:-1] & is_repeat[1:] & (starts[1:] < ends[:-1])
    ends = ends[~merge_mask[1:]]
    ngrams, positions, starts, counts, is_repeat = (
        arr[~merge_mask[:-1]] for arr in (ngrams, positions, starts, counts, is_repeat)
    )
    lengths = np.where(is_repeat, 0, ends - starts)
    doc_indices = np.searchsorted(words.bounds, positions, side="right") - 1
    return pa.table(
        {
            **{name: block[name].take(doc_indices) for name in _DOCUMENT_KEY},
            "start": starts - words.bounds[doc_indices],
            "end": ends - words.bounds[doc_indices],
            "is_repeat": is_repeat,
            "gram": ngrams.view(np.int64),
            "n_alike": counts,
            "lead": positions - starts,
            "tags": pack_binary(
                hashes.astype(np.uint32)[concat_ranges(starts, lengths)],
                lengths_to_bounds(lengths),
            ),
        }
    )


def _cross_bucket_fingerprints(min_words: int, bucket: pa.Table) -> np.ndarray:
    """Return the distinct fingerprints of windows that may also occur in other buckets."""
    hashes, bounds = unpack_binary(
        bucket["tags"].filter(bucket["n_slices"].to_numpy() > 1), np.uint32
    )
    starts = concat_ranges(bounds[:-1], np.diff(bounds) - min_words + 1)
    fingerprints = np.sort(RollingHasher(mix_hash(hashes))(starts, min_words))
    return fingerprints[run_bounds(fingerprints)[:-1]]


def _find_matches(min_words: int, bucket: pa.Table, count_of: CountLookup) -> pa.Table:
    """Return each suffix's duplicate span, plus its unmatched windows found in other buckets."""
    bucket = bucket.sort_by([(name, "ascending") for name in _SPAN_COLUMNS])
    hashes, bounds = unpack_binary(bucket["tags"], np.uint32)
    matches = match_windows(hashes, bounds, bucket["lead"].to_numpy(), min_words)
    rows, offsets, is_repeat = map(np.concatenate, zip(*matches))

    # Every window of a suffix contains its anchor, so duplicate windows form one contiguous span.
    min_offsets = np.full(len(bucket), min_words)
    max_offsets = np.full(len(bucket), -1)
    np.minimum.at(min_offsets, rows[is_repeat], offsets[is_repeat])
    np.maximum.at(max_offsets, rows[is_repeat], offsets[is_repeat])
    repeat_rows = np.flatnonzero(max_offsets >= 0)

    is_unresolved = ~is_repeat & (bucket["n_slices"].to_numpy() > 1)[rows]
    rows, offsets = rows[is_unresolved], offsets[is_unresolved]
    fingerprints = RollingHasher(mix_hash(hashes))(bounds[rows] + offsets, min_words)
    is_shared = count_of(fingerprints) > 1
    rows, offsets, fingerprints = (
        arr[is_shared] for arr in (rows, offsets, fingerprints)
    )
    output_rows = np.append(repeat_rows, rows)
    starts = bucket["start"].to_numpy()[output_rows]
    return pa.table(
        {
            **{name: bucket[name].take(output_rows) for name in _DOCUMENT_KEY},
            "start": starts + np.append(min_offsets[repeat_rows], offsets),
            "end": starts + np.append(max_offsets[repeat_rows], offsets) + min_words,
            "is_repeat": np.arange(len(output_rows)) < len(repeat_rows),
            "fingerprint": np.append(
                np.zeros_like(repeat_rows), fingerprints.view(np.int64)
            ),
        }
    )


def _bucket_suffixes(suffixes: DataFrame, slice_rows: int, n_blocks: int) -> Blocks:
    """Hash-partition suffixes by anchor n-gram, co-locating identical ones (one per block)."""
    salt = F.pmod(F.xxhash64(*_SPAN_COLUMNS), F.lit(n_blocks // _EQUAL_ROWS + 1))
    slice_id = F.pmod(F.xxhash64("tags", salt), F.col("n_slices"))
    sliced = suffixes.withColumn("n_slices", F.ceil(F.col("n_alike") / slice_rows))
    bucket = F.pmod(F.xxhash64("gram", slice_id), F.lit(n_blocks)).alias("block")
    return Blocks(
        sliced.select(bucket, *_SPAN_COLUMNS, "n_slices", "lead", "tags"), n_blocks
    )


def _repeats_across_slices(windows: DataFrame) -> DataFrame:
    """Return all but the first occurrence of each window. The input is distinct within a slice."""
    position = F.struct(*_SPAN_COLUMNS)
    by_fingerprint = windows.groupBy("fingerprint")
    first_seen = by_fingerprint.agg(
        F.min(position).alias("first"), F.expr("count(*) AS n")
    )
    joined = skew_join(
        windows,
        materialize(first_seen.filter("n > 1")),
        ["fingerprint"],
        salt_by=_SPAN_COLUMNS,
    )
    return joined.filter(position > F.col("first"))


@keeps_only_result
def repeated_spans(
    docs: DataFrame,
    min_words: int = 50,
    *,
    slice_rows: int = 256,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return doc_id, text_hash (`xxhash64`), spans and n_covered for documents with duplicate text.

    Suffixes that share an anchor n-gram are sorted in slices of about `slice_rows` rows. Neither
    `slice_rows` nor `block_bytes` affects the result.
    """
    if min_words < 1:
        raise ValueError("a passage has at least one word")
    blocks = partition_into_blocks(docs, block_bytes)
    blocks = replace(blocks, rows=blocks.rows.filter("copy_no = 0"))
    suffixes = materialize(
        map_with_counts(
            blocks,
            partial(_anchor_grams, min_words),
            partial(_find_candidate_suffixes, min_words),
            _SUFFIXES_SCHEMA,
            n_buckets=blocks.count // words_per_anchor(min_words) + 1,
        )
    )
    buckets = _bucket_suffixes(
        suffixes.filter("NOT is_repeat"), slice_rows, blocks.count
    )
    window_count_expr = F.sum(F.col("end") - F.col("start") - min_words + 1)
    (n_windows,) = buckets.rows.filter("n_slices > 1").agg(window_count_expr).first()
    matches = materialize(
        map_with_counts(
            buckets,
            partial(_cross_bucket_fingerprints, min_words),
            partial(_find_matches, min_words),
            _MATCHES_SCHEMA,
            n_buckets=(n_windows or 0) * _TAG_BYTES // block_bytes + 1,
        )
    )
    spans = (
        suffixes.filter("is_repeat")
        .select(_SPAN_COLUMNS)
        .union(matches.filter("is_repeat").select(_SPAN_COLUMNS))
        .union(
            _repeats_across_slices(matches.filter("NOT is_repeat")).select(
                _SPAN_COLUMNS
            )
        )
    )
    return merge_spans(spans, *_DOCUMENT_KEY)


def _iter_texts_without_spans(texts: pa.Array, spans: pa.Array) -> Iterator[bytes]:
    words = split_words(texts, fold_case=False)
    for i, (text, doc_spans) in enumerate(
        zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist())
    ):
        offsets = np.append(
            words.starts[words.bounds[i] : words.bounds[i + 1]], len(text)
        )
        bounds = [
            0,
            *(offsets[pos] for span in doc_spans for pos in span.values()),
            len(text),
        ]
        yield b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    chunks = (
        _iter_texts_without_spans(texts[rows], spans[rows])
        for rows in slice_texts(texts)
    )
    cleaned_texts = [text for chunk in chunks for text in chunk]
    return pa.array(cleaned_texts, pa.binary())


def remove_repeated_spans(
    docs: DataFrame, min_words: int = 50, **kwargs: int
) -> DataFrame:
    """Remove all duplicate spans and their trailing whitespace from `text`.

    Returns, for each row: doc_id, the remaining text, n_removed_words, the removed `spans`, and
    the input row as the struct `original`. `kwargs` are forwarded to `repeated_spans`.

    Null, short and duplicate-free texts are unchanged, as are rows with a null id, which are
    excluded from matching. A fully duplicated text becomes blank. Duplicate rows count as one
    document and all receive its result; different texts with the same id are ordered by hash.
    Empty input returns an empty result.
    """
    spans = repeated_spans(docs, min_words, **kwargs)
    rows = docs.selectExpr(
        "doc_id", "xxhash64(text) AS text_hash", "struct(*) AS original"
    )
    # The spans are too large to broadcast, so prefilter and shuffle only the rows that may match.
    key_expr = "xxhash64(CAST(doc_id AS long))"
    candidates, unmatched = split_by_hashes(rows, key_expr, spans.selectExpr(key_expr))
    rows = candidates.join(spans, _DOCUMENT_KEY, "left").unionByName(
        unmatched, allowMissingColumns=True
    )
    text = F.col("original.text")
    has_spans = F.col("spans").isNotNull()
    spans_to_remove = F.coalesce("spans", empty_spans())
    # Texts without spans stay in the JVM. asNondeterministic stops filters from rerunning the UDF.
    remove_spans_udf = F.arrow_udf(_remove_spans, "binary").asNondeterministic()
    cleaned_text = remove_spans_udf(
        F.when(has_spans, text).otherwise(""), spans_to_remove
    )
    return rows.select(
        "doc_id",
        F.when(has_spans, cleaned_text.cast("string")).otherwise(text).alias("text"),
        F.coalesce("n_covered", F.lit(0)).alias("n_removed_words"),
        spans_to_remove.alias("spans"),
        "original",
    )
