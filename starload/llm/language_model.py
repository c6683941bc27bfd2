"""Train a hashed maximum-entropy language model on a corpus, and score texts with it.

Texts are tokenized on ASCII whitespace, with A to Z lower-cased and an end token appended. Tokens
are identified by 64-bit hashes, including in histories. The vocabulary stays in a DataFrame, where
each block of texts looks up the tokens it uses. Only the weights and the tree (see `maxent`) are
sent to every task. The tree has one entry per distinct count: at most about sqrt(2n) for n tokens.

Every training token has its own leaf, and one extra leaf covers all out-of-vocabulary words.
Additive smoothing adds 0.5 to each leaf's count, so probabilities sum to 1.
"""

from contextvars import copy_context
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starload.llm.arrays import (
    aligned_empty,
    lengths_to_bounds,
    parent_indices,
    pack_binary,
    unpack_binary,
)
from starload.llm.coded import (
    EncodedCorpus,
    group_by_block,
    encode,
    lookup_tokens,
    read_lookup_results,
    read_texts,
    total_counts,
)
from starload.llm.maxent import (
    BRANCHES,
    N_FEATURES,
    Tokens,
    SoftmaxTree,
    run_sgd,
    history_hashes,
    unit_log10_probs,
)
from starload.llm.staging import keeps_only_result, eager_shuffle_cleanup
from starload.storage.scratch import materialize, scratch_scope

_SMOOTHING = 0.5

_UPDATES_SCHEMA = "block long, shard long, support binary, visits binary, change binary"
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
_MIN_HASH_BITS = 16
_MIN_SHARDS = 64
_SHARD_ROWS = 4096
# Split each update so it can be fetched a few files at a time, even if one task produced all of it.
_UPDATE_FILES = 16
_FAN_IN = 128
_SLICE_TOKENS = 4096


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. `counts` has `n_distinct` rows of (token, n, leaf); `n_tokens` is sum(n)."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    tree: SoftmaxTree
    weights: np.ndarray


class _Vocabulary:
    """The leaves and paths of one block's tokens, indexed by token code."""

    def __init__(self, known: pa.Table, tree: SoftmaxTree):
        hashes, self.leaves = read_lookup_results(known, "tokens", "leaf")
        self._symbols, self.paths = hashes.astype(np.uint32), tree.paths(self.leaves)

    def tokens(self, lengths: np.ndarray, codes: np.ndarray) -> Tokens:
        return Tokens(
            codes, history_hashes(self._symbols.take(codes), lengths_to_bounds(lengths))
        )


@keeps_only_result
def _assign_leaves(counts: DataFrame, runs: pa.Table) -> DataFrame:
    """Assign each token a leaf by its rank among tokens with the same count.

    Ranking is salted into slices to avoid skew, because half of all tokens may share one count.
    """
    spark = counts.sparkSession
    salted = counts.join(F.broadcast(spark.createDataFrame(runs)), "n").withColumn(
        "slice", F.expr(f"pmod(token, size DIV {_SLICE_TOKENS} + 1)")
    )
    offset = F.sum("count").over(Window.partitionBy("n").orderBy("slice")) - F.col(
        "count"
    )
    slice_offsets = (
        salted.groupBy("n", "slice")
        .count()
        .select("n", "slice", offset.alias("before"))
    )
    rank_in_slice = (
        F.row_number().over(Window.partitionBy("n", "slice").orderBy("token")) - 1
    )
    leaf = F.col("start") + (F.col("before") + rank_in_slice) * F.col("width")
    return salted.join(slice_offsets, ["n", "slice"]).select(
        "token", "n", leaf.alias("leaf")
    )


def _build_update_rows(
    block: int,
    shards: np.ndarray,
    support: np.ndarray,
    visits: np.ndarray,
    change: np.ndarray,
) -> pa.Table:
    """Serialize an update as one row per shard.

    `visits` and `change` are averages over blocks, and `support` is the sum of their visit counts.
    """
    bounds = np.arange(len(shards) + 1) * (len(visits) // len(shards))
    return pa.table(
        {
            "block": np.full(len(shards), block),
            "shard": shards,
            "support": pack_binary(support.astype(np.float32), bounds),
            "visits": pack_binary(visits.astype(np.float32), bounds),
            "change": pack_binary(
                change.astype(np.float16).reshape(-1), bounds * BRANCHES
            ),
        }
    )


def _read_update(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    support, visits = (
        unpack_binary(rows[name], np.float32)[0] for name in ("support", "visits")
    )
    change = unpack_binary(rows["change"], np.float16)[0].astype(np.float32)
    return support, visits, change.reshape(-1, BRANCHES)


def _aligned_copy(array: np.ndarray) -> np.ndarray:
    copy = aligned_empty(array.shape, array.dtype)
    copy[:] = array
    return copy


def _run_block_sgd(
    state: Broadcast, vocabulary: _Vocabulary, block: pa.Table
) -> tuple[np.ndarray, np.ndarray]:
    """Run SGD on one block from the broadcast weights, shuffling tokens deterministically."""
    weights = _aligned_copy(state.value[0])
    visits = state.value[1].copy()
    rng = np.random.default_rng(0)
    for _, lengths, codes in read_texts(block):
        # int32 counts stay in the CPU cache. Paths are shorter than BRANCHES, so the bound is safe.
        fits_int32 = int(visits.max()) + BRANCHES * len(codes) < 2**31
        visits = visits.astype(np.int32 if fits_int32 else np.int64, copy=False)
        tokens = vocabulary.tokens(lengths, codes).take(rng.permutation(len(codes)))
        run_sgd(weights, visits, vocabulary.paths, tokens)
    return weights, visits


def _train_block(
    state: Broadcast, tree: SoftmaxTree, block: pa.Table, known: pa.Table
) -> pa.Table:
    """Train on one block and return its deltas from the broadcast weights and visit counts."""
    # Workers are reused, and Arrow's memory pool retains memory freed by their earlier tasks.
    pa.default_memory_pool().release_unused()
    weights, visits = _run_block_sgd(state, _Vocabulary(known, tree), block)
    weights -= state.value[0]
    visits -= state.value[1]
    shards = np.arange(max(len(visits) // _SHARD_ROWS, _MIN_SHARDS))
    update = _build_update_rows(
        block["block"][0].as_py(), shards, visits, visits, weights
    )
    # Emit small batches so the executor never has to buffer the whole table of deltas.
    return pa.Table.from_batches(update.to_batches(max_chunksize=8))


def _average_updates(updates: pa.Table) -> pa.Table:
    """Average one shard's deltas and visit counts, weighted per row by `support`.

    An averaged delta is only as large as one block's, so it must decay the learning rate only as
    much as one block would.
    """
    support, visits, changes = _read_update(updates.sort_by("block"))
    support = support.reshape(len(updates), -1)
    total_support = support.sum(axis=0)
    fractions = support / np.maximum(total_support, 1)
    visits = (fractions * visits.reshape(fractions.shape)).sum(axis=0)
    change = np.einsum(
        "ur,urb->rb", fractions, changes.reshape(*fractions.shape, BRANCHES)
    )
    shard = updates["shard"].to_numpy()[:1]
    return _build_update_rows(
        updates["team"][0].as_py(), shard, total_support, visits, change
    )


def _apply_update(weights: np.ndarray, visits: np.ndarray, update: DataFrame) -> None:
    """Apply an update in place, one shard at a time, to avoid holding a second weight table."""
    for row in update.select("shard", "visits", "change").toLocalIterator():
        new_visits = np.frombuffer(row.visits, np.float32).round().astype(np.int64)
        shard_rows = slice(
            row.shard * len(new_visits), (row.shard + 1) * len(new_visits)
        )
        weights[shard_rows] += np.frombuffer(row.change, np.float16).reshape(
            -1, BRANCHES
        )
        visits[shard_rows] += new_visits


def _fit_weights(
    corpus: EncodedCorpus,
    known: DataFrame,
    tree: SoftmaxTree,
    n_rows: int,
    n_steps: int,
) -> np.ndarray:
    """Train for one epoch, averaging the updates from a subset of the blocks at each step."""
    spark = known.sparkSession
    weights = np.zeros((n_rows, BRANCHES), np.float32)
    visits = np.zeros(n_rows, np.int64)
    for step in range(min(n_steps, corpus.n_blocks)):
        state = spark.sparkContext.broadcast((weights, visits))
        n_updates = len(range(step, corpus.n_blocks, n_steps))
        step_filter, block_index = f"block % {n_steps} = {step}", F.expr(
            f"block DIV {n_steps}"
        )
        texts, tokens = (
            group_by_block(
                df.filter(step_filter).withColumn("block", block_index), n_updates
            )
            for df in (corpus.texts, known)
        )
        updates = texts.cogroup(tokens).applyInArrow(
            lambda block, lookup: _train_block(state, tree, block, lookup),
            _UPDATES_SCHEMA,
        )
        # Use tree aggregation so that no task averages more than _FAN_IN updates.
        while n_updates > 1:
            groups = updates.withColumn("team", F.expr(f"block DIV {_FAN_IN}"))
            updates = groups.groupBy("team", "shard").applyInArrow(
                _average_updates, _UPDATES_SCHEMA
            )
            n_updates = -(-n_updates // _FAN_IN)
        with scratch_scope(spark), eager_shuffle_cleanup(spark):
            update = materialize(
                updates.drop("support").repartition(_UPDATE_FILES, "shard")
            )
            state.destroy(blocking=True)
            _apply_update(weights, visits, update)
    return weights


def train_language_model(
    docs: DataFrame,
    *,
    hash_bits: int | None = None,
    max_hash_bits: int = 18,
    n_steps: int = 3,
    block_bytes: int = 16 << 20,
) -> LanguageModel:
    """Count and train on every token of every row. A null text contributes only an end token.

    Each feature has 2 ** `hash_bits` weight rows. The default is one row per training token,
    from 2 ** 16 up to 2 ** `max_hash_bits`. This caps the size of the broadcast weights: 64 MiB
    for 18 bits, doubling with each extra bit. Tasks run gradient descent on blocks of
    `block_bytes`, and their updates are averaged `n_steps` times over one pass of the corpus.
    The model is independent of input partitioning and task retries.
    Duplicate rows count each time. With empty input, every token maps to the out-of-vocabulary
    leaf, which has probability 1.
    """
    if N_FEATURES << (max_hash_bits if hash_bits is None else hash_bits) < _MIN_SHARDS:
        raise ValueError("too few rows of weights")
    spark = docs.sparkSession
    outer_context = copy_context()
    with scratch_scope(spark):
        corpus = encode(docs, block_bytes)
        counts = total_counts(corpus.tallies)
        histogram = sorted(counts.groupBy("n").count().collect(), reverse=True)
        frequencies, sizes = np.array([*histogram, (0, 1)], np.int64).T
        tree = SoftmaxTree(frequencies + _SMOOTHING, sizes)
        runs = {
            "n": frequencies,
            "size": sizes,
            "start": tree.starts[:-1],
            "width": tree.widths,
        }
        # The model references this table, so it must outlive the scratch scope.
        counts = outer_context.run(_assign_leaves, counts, pa.table(runs))
        n_tokens = int(frequencies @ sizes)
        n_distinct = int(sizes.sum()) - 1

        if hash_bits is None:
            hash_bits = min(max(n_tokens.bit_length(), _MIN_HASH_BITS), max_hash_bits)
        with eager_shuffle_cleanup(spark):
            known = materialize(lookup_tokens(corpus, counts, leaf=tree.last_leaf))
        weights = _fit_weights(corpus, known, tree, N_FEATURES << hash_bits, n_steps)
    return LanguageModel(counts, n_tokens, n_distinct, tree, weights)


def _score_block(
    weights: Broadcast, tree: SoftmaxTree, mass: float, block: pa.Table, known: pa.Table
) -> pa.Table:
    pa.default_memory_pool().release_unused()
    vocabulary, batches = _Vocabulary(known, tree), []
    local_weights, (counts,) = _aligned_copy(weights.value), read_lookup_results(
        known, "n"
    )
    is_known = counts > 0
    base_scores = np.log10(counts + _SMOOTHING) - np.log10(mass)
    sort_keys = (vocabulary.leaves // (tree.last_leaf // 2**16 + 1)).astype(np.uint16)
    for doc_ids, lengths, codes in read_texts(block):
        # Sort by tree position for cache locality: nearby leaves read many of the same weights.
        order = np.argsort(sort_keys.take(codes), kind="stable")
        scores = np.empty(len(codes))
        tokens = vocabulary.tokens(lengths, codes).take(order)
        scores[order] = unit_log10_probs(local_weights, vocabulary.paths, tokens)
        sum_by_doc = partial(np.bincount, parent_indices(lengths))
        columns = {
            "doc_id": doc_ids,
            "n_tokens": lengths,
            "n_known": sum_by_doc(is_known.take(codes)).astype(np.int64),
            "base_score": sum_by_doc(base_scores.take(codes)),
            "score": sum_by_doc(scores),
        }
        batches.append(pa.record_batch(columns))
    return pa.Table.from_batches(batches)


def score_texts(
    docs: DataFrame, model: LanguageModel, *, block_bytes: int = 16 << 20
) -> DataFrame:
    """Return doc_id, n_tokens, n_known (seen in training), base_score and score for each row.

    Both scores are log10 probabilities of the whole text: base_score uses only smoothed unigram
    counts, and score uses the full model. Each block looks up each of its tokens' counts once.

    A null or blank text is scored as a single end token. Each row is scored independently by its
    text, including duplicates and rows with a null id. Empty input gives an empty result. Scores
    are materialized eagerly to shared storage, so the result doesn't keep a copy of the weights in
    any process's memory.
    """
    spark = docs.sparkSession
    outer_context = copy_context()
    mass = model.n_tokens + _SMOOTHING * (model.n_distinct + 1)
    with scratch_scope(spark), eager_shuffle_cleanup(spark):
        corpus = encode(docs, block_bytes, model.n_distinct)
        known = lookup_tokens(corpus, model.counts, n=0, leaf=model.tree.last_leaf)
        cogrouped = group_by_block(corpus.texts, corpus.n_blocks).cogroup(
            group_by_block(known, corpus.n_blocks)
        )
        weights = spark.sparkContext.broadcast(model.weights)
        score = partial(_score_block, weights, model.tree, mass)
        try:
            scores = cogrouped.applyInArrow(
                lambda block, lookup: score(block, lookup), _SCORES_SCHEMA
            )
            return outer_context.run(materialize, scores)
        finally:
            weights.destroy(blocking=True)
