"""Detect benchmark contamination in a corpus with a prefix-filtered set join.

Each window of an item is a set of shingles, sorted by ascending corpus frequency. A document that
contains the window must contain one of the first few shingles, the *prefix*; an exact match must
contain the first. Only prefixes are joined with the documents' shingles. A shingle's offsets in the
window and the document give a candidate span, which must lie within the document and is verified
word by word.

The benchmark can be any size: it stays distributed, and only its Bloom filters go to every task.
Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.arrays import (
    RollingHasher,
    lengths_to_bounds,
    list_array,
    concat_ranges,
)
from starload.llm.bloom import BloomFilter, build_bloom_filter
from starload.llm.spans import merge_spans, empty_spans
from starload.llm.staging import keeps_only_result, limit_arrow_batch_size
from starload.llm.words import NOT_ALPHANUMERIC, Words, in_chunks, split_words
from starload.operators.skew import skew_join
from starload.storage.scratch import materialize

Batches = Iterable[pa.RecordBatch]

_ITEMS_SCHEMA = "item_id string, words array<binary>, shingles array<long>"
_PROBED_SCHEMA = (
    "doc_id long, text_hash long, n_words long, nearby array<binary>, "
    "probes array<struct<shingle: long, position: long, first: long, first_nearby: long>>"
)


def _tokenize_items(shingle_words: int, batches: Batches) -> Iterator[pa.RecordBatch]:
    for chunk in in_chunks(batches):
        words = split_words(chunk["text"], NOT_ALPHANUMERIC)
        lengths = words.counts.clip(1, shingle_words)
        starts, n_shingles = words.windows(lengths)
        shingles = RollingHasher(words.hashes())(starts, np.repeat(lengths, n_shingles))
        word_bytes = words.spellings.take(words.codes).cast(pa.binary())
        yield pa.record_batch(
            {
                "item_id": chunk["item_id"],
                "words": list_array(word_bytes, words.bounds),
                "shingles": list_array(
                    shingles.view(np.int64), lengths_to_bounds(n_shingles)
                ),
            }
        )


def _build_item_windows(
    benchmark: DataFrame, window_words: int, shingle_words: int
) -> DataFrame:
    """Return item_id, window (a digest), words and shingles for each window of each item."""
    items = benchmark.selectExpr("CAST(item_id AS string) AS item_id", "text")
    return (
        items.mapInArrow(partial(_tokenize_items, shingle_words), _ITEMS_SCHEMA)
        .filter("size(words) > 0")
        .withColumn(
            "n_windows", F.greatest(F.size("words") - window_words + 1, F.lit(1))
        )
        .selectExpr("*", "explode(sequence(1, n_windows)) AS at")
        .selectExpr(
            "item_id",
            f"slice(words, at, {window_words}) AS words",
            f"slice(shingles, at, {window_words - shingle_words + 1}) AS shingles",
        )
        .selectExpr(
            "*", "unhex(md5(array_join(CAST(words AS array<string>), ' '))) AS window"
        )
    )


def _filter_shingles(
    words: Words, sizes: Sequence[int], wanted: BloomFilter
) -> tuple[np.ndarray, np.ndarray]:
    """Return positions and hashes of shingles that pass the Bloom filter, sorted by position."""
    hasher = RollingHasher(words.hashes())
    candidates = [np.zeros((2, 0), np.int64)]
    for size in sizes:
        starts, _ = words.windows(size)
        shingles = hasher(starts, size)
        hits = wanted.may_hold(shingles)
        candidates.append(np.stack([starts[hits], shingles[hits].view(np.int64)]))
    positions, shingles = np.hstack(candidates)
    order = np.argsort(positions, kind="stable")
    return positions[order], shingles[order]


def _count_shingles(
    sizes: Sequence[int], wanted: BloomFilter, batches: Batches
) -> Iterator[pa.RecordBatch]:
    for chunk in in_chunks(batches):
        _, shingles = _filter_shingles(
            split_words(chunk["text"], NOT_ALPHANUMERIC), sizes, wanted
        )
        yield pa.record_batch(
            list(np.unique(shingles, return_counts=True)), ["shingle", "n"]
        )


def _probe_documents(
    sizes: Sequence[int], wanted: BloomFilter, window_words: int, batches: Batches
) -> Iterator[pa.RecordBatch]:
    """Yield each document's prefix shingles and their context words, storing overlaps only once.

    A shingle's context starts at `first` in the document and at `first_nearby` in `nearby`.
    """
    for chunk in in_chunks(batches):
        words = split_words(chunk["text"], NOT_ALPHANUMERIC)
        positions, shingles = _filter_shingles(words, sizes, wanted)
        rows = np.searchsorted(words.bounds, positions, side="right") - 1
        doc_starts = words.bounds[rows]
        starts = np.maximum(positions - window_words + 1, doc_starts)
        ends = np.minimum(positions + window_words, words.bounds[rows + 1])
        disjoint_starts = np.maximum(starts, np.append(0, ends[:-1]))
        is_context = np.zeros(len(words.codes), bool)
        is_context[concat_ranges(disjoint_starts, ends - disjoint_starts)] = True
        context_words = words.spellings.take(words.codes[is_context]).cast(pa.binary())
        offsets = lengths_to_bounds(is_context)
        probes = pa.StructArray.from_arrays(
            [
                shingles,
                positions - doc_starts,
                starts - doc_starts,
                offsets[starts] - offsets[doc_starts],
            ],
            ["shingle", "position", "first", "first_nearby"],
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "text_hash": chunk["text_hash"],
                "n_words": words.counts,
                "nearby": list_array(context_words, offsets[words.bounds]),
                "probes": list_array(probes, np.searchsorted(positions, words.bounds)),
            }
        )


def _select_prefix_shingles(
    windows: DataFrame, counts: DataFrame, shingle_words: int, max_mismatches: int
) -> DataFrame:
    """Return window, words, tolerance, shingle and offset for the prefix shingles of each window.

    A mismatched word affects at most `shingle_words` shingles, which determines the prefix length.
    """
    shingles = windows.selectExpr("window", "posexplode(shingles) AS (offset, shingle)")
    ranked_shingles = (
        skew_join(shingles, counts, ["shingle"], "left", salt_by=["window"])
        .groupBy("window")
        .agg(
            F.expr("sort_array(collect_list(struct(n, shingle, offset))) AS by_rarity")
        )
    )
    tolerance = (
        f"int(least({max_mismatches}, (size(by_rarity) - 1) DIV {shingle_words}))"
    )
    return (
        windows.join(ranked_shingles, "window")
        .selectExpr(
            "window",
            "words",
            f"{tolerance} AS tolerance",
            f"inline(slice(by_rarity, 1, {tolerance} * {shingle_words} + 1))",
        )
        .filter("n IS NOT NULL")
        .drop("n")
    )


def _find_occurrences(
    probed: DataFrame, prefixes: DataFrame, window_words: int
) -> DataFrame:
    """Return row_no, window, start and end for each occurrence of a window in a document."""
    context = F.expr(f"slice(nearby, int(first_nearby + 1), {2 * window_words - 1})")
    probes = probed.select("row_no", "n_words", "nearby", F.inline("probes"))
    probes = probes.withColumn("context", context).drop("nearby")
    candidate = "slice(context, int(start - first + 1), size(words))"
    n_mismatches = f"size(filter(zip_with({candidate}, words, (a, b) -> a != b), differs -> differs))"
    return (
        skew_join(probes, prefixes, ["shingle"], salt_by=["row_no", "position"])
        .selectExpr(
            "*", "position - offset AS start", "position - offset + size(words) AS end"
        )
        .filter(
            f"if(start >= 0 AND end <= n_words, {n_mismatches} <= tolerance, false)"
        )
        .select("row_no", "window", "start", "end")
    )


@keeps_only_result
def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    *,
    shingle_words: int = 3,
    max_mismatches: int = 0,
) -> DataFrame:
    """Find the windows of `benchmark` (item_id, text) in each row of `docs`.

    A window is `window_words` consecutive words of an item, or all words of a shorter item. A match
    allows up to `max_mismatches` word substitutions, capped so at least one shingle stays intact.

    Returns for each row: doc_id, text_hash (`xxhash64`), n_words, spans (matched word ranges),
    n_hit (matched word count) and item_ids (sorted ids of the matched items, as strings).

    Rows are matched on text alone, including duplicates and rows with a null id. Null text has no
    words, and an item without words has no windows. Items with a null id still match but are left
    out of item_ids. An empty benchmark gives no matches, and empty `docs` gives an empty result.
    """
    if window_words < 1 or shingle_words < 1 or max_mismatches < 0:
        raise ValueError(
            "windows and shingles need a word, and mismatches can't be negative"
        )
    shingle_words = min(shingle_words, window_words)
    texts = docs.selectExpr(
        "CAST(doc_id AS long) AS doc_id", "xxhash64(text) AS text_hash", "text"
    )
    item_windows = materialize(
        _build_item_windows(benchmark, window_words, shingle_words)
    )
    windows = item_windows.drop("item_id").distinct()
    sizes = item_windows.selectExpr(
        f"collect_set(least(size(words), {shingle_words}))"
    ).first()[0]

    benchmark_filter = build_bloom_filter(item_windows.select(F.explode("shingles")))
    counts = (
        texts.select("text")
        .mapInArrow(
            partial(_count_shingles, sizes, benchmark_filter), "shingle long, n long"
        )
        .groupBy("shingle")
        .agg(F.sum("n").alias("n"))
    )
    with limit_arrow_batch_size(docs.sparkSession):
        prefixes = materialize(
            _select_prefix_shingles(windows, counts, shingle_words, max_mismatches)
        )
        probe = partial(
            _probe_documents,
            sizes,
            build_bloom_filter(prefixes.select("shingle")),
            window_words,
        )
        probed = texts.mapInArrow(probe, _PROBED_SCHEMA)
        probed = materialize(
            probed.withColumn("row_no", F.monotonically_increasing_id())
        )
    occurrences = materialize(_find_occurrences(probed, prefixes, window_words))

    matched_windows = occurrences.select("row_no", "window").distinct()
    window_to_item = item_windows.select("window", "item_id").distinct()
    matched_items = (
        skew_join(matched_windows, window_to_item, ["window"], salt_by=["row_no"])
        .groupBy("row_no")
        .agg(F.sort_array(F.collect_set("item_id")).alias("item_ids"))
    )
    hits = merge_spans(occurrences, "row_no").join(matched_items, "row_no")
    return probed.join(hits, "row_no", "left").select(
        "doc_id",
        "text_hash",
        "n_words",
        F.coalesce("n_covered", F.lit(0)).alias("n_hit"),
        F.coalesce("spans", empty_spans()).alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )
