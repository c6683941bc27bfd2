import tracemalloc
from collections import Counter
from math import isfinite, log10
from pathlib import Path
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm import coded, language_model, maxent
from starload.llm.language_model import score_texts, train_language_model
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words, tokenize_words


def generate_lagged_text(rng, n_words, lag):
    """Generate text in which most words are determined by the word `lag` positions earlier."""
    word_ids = [rng.randrange(40) for _ in range(lag)]
    while len(word_ids) < n_words:
        successor = (word_ids[-lag] * 7 + 1) % 40
        word_ids.append(successor if rng.random() < 0.8 else rng.randrange(40))
    return " ".join(f"w{word_id}" for word_id in word_ids)


@pytest.mark.parametrize(
    "sizes", [[1], [16], [17], [1] * 3841, [1, 3, 40, 5000, 70_000, 1]]
)
def test_probabilities_sum_to_one_for_any_history(sizes):
    rng = np.random.default_rng(0)
    weights = rng.normal(size=(1024, maxent.BRANCHES)).astype(np.float32)
    tree = maxent.SoftmaxTree(np.geomspace(1e6, 0.5, len(sizes)), np.array(sizes))
    leaves = np.concatenate(
        list(map(np.arange, tree.starts, tree.starts[1:], tree.widths))
    )
    units = np.arange(sum(sizes))
    history = np.repeat(rng.integers(0, 2**32, (4, 1), np.uint32), len(units), axis=1)
    log_probs = maxent.unit_log10_probs(
        weights, tree.paths(leaves), maxent.Tokens(units, history)
    )
    assert (10**log_probs).sum() == pytest.approx(1, abs=1e-4)


def test_building_paths_for_large_vocabulary_has_bounded_memory_overhead():
    tree = maxent.SoftmaxTree(np.array([1e4, 1.5, 0.5]), np.array([1000, 3_000_000, 1]))
    leaves = tree.starts[1] + tree.widths[1] * np.arange(0, 3_000_000, 10)
    tracemalloc.start()
    try:
        paths = tree.paths(leaves)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 3 * sum(array.nbytes for array in paths)


def test_sgd_batch_accumulates_all_updates_per_weight_row():
    rng = np.random.default_rng(1)
    weights = rng.normal(size=(256, maxent.BRANCHES)).astype(np.float32)
    tree = maxent.SoftmaxTree(np.array([2.0]), np.array([100]))
    paths = tree.paths(np.arange(100) * tree.widths[0])
    histories = rng.integers(0, 2**32, (4, 300), np.uint32)
    tokens = maxent.Tokens(rng.integers(0, 100, 300), histories)
    choices = maxent._Choices(weights, paths, tokens)
    gradient = choices.odds / choices.totals[:, None]
    gradient.reshape(-1)[choices.taken] -= 1
    counts = np.bincount(choices.rows.reshape(-1), minlength=len(weights))
    expected = weights.copy()
    visits = np.full(len(weights), 6)
    for rows in choices.rows:
        np.add.at(expected, rows, gradient * (-0.5 / (6 + 0.5 * counts[rows]))[:, None])
    maxent.run_sgd(weights, visits, paths, tokens)
    assert np.allclose(weights, expected, atol=1e-5) and np.array_equal(
        visits, 6 + counts
    )


def test_precomputing_visit_counts_does_not_change_sgd_updates():
    rng = np.random.default_rng(2)
    tree = maxent.SoftmaxTree(np.array([500.0, 2.0]), np.array([3, 700]))
    leaves = np.concatenate(
        list(map(np.arange, tree.starts, tree.starts[1:], tree.widths))
    )
    paths = tree.paths(leaves)
    histories = rng.integers(0, 2**32, (4, 40_000), np.uint32)
    tokens = maxent.Tokens(rng.integers(0, len(leaves), 40_000), histories)
    weights = np.zeros((2, 4096, maxent.BRANCHES), np.float32)
    visits = np.zeros((2, 4096), int)
    maxent.run_sgd(weights[0], visits[0], paths, tokens)
    for _, batch in tokens.batches():
        maxent.run_sgd(weights[1], visits[1], paths, batch)
    assert weights.any() and np.array_equal(*weights) and np.array_equal(*visits)


def test_learns_rare_words_as_context_and_target(spark):
    common_text = " ".join(f"w{word_id}" for word_id in range(5000))
    # Context words share a suffix and targets are equally rare, so only whole words distinguish them.
    matched = [f"{n}cue {gap}{n}answer" for n, gap in enumerate(["", "a ", "a b "] * 2)]
    mismatched = [
        f"{n}cue {gap}{(n + 3) % 6}answer"
        for n, gap in enumerate(["", "a ", "a b "] * 2)
    ]
    model = train_language_model(
        documents(spark, enumerate([common_text] * 40 + matched * 30))
    )
    scored = (
        score_texts(documents(spark, enumerate(matched + mismatched)), model)
        .sort("doc_id")
        .collect()
    )
    for matched_row, mismatched_row in zip(scored, scored[len(matched) :]):
        assert matched_row.base_score == pytest.approx(mismatched_row.base_score)
        assert matched_row.score > mismatched_row.score + 0.2


def test_each_token_has_a_unique_leaf(spark, monkeypatch, no_broadcasts):
    monkeypatch.setattr(language_model, "_SLICE_TOKENS", 100)
    words = [f"w{word_id}" for word_id in range(6000)]
    model = train_language_model(
        documents(spark, [(1, " ".join(words + words[:500] * 40))])
    )
    starts = model.tree.starts
    widths = model.tree.widths
    leaves = [*sorted(row.leaf for row in model.counts.collect()), model.tree.last_leaf]
    assert len(leaves) == len(words) + 2
    assert leaves == [
        leaf
        for leaf_range in map(range, starts, starts[1:], widths)
        for leaf in leaf_range
    ]


def test_counts_and_base_scores_match_brute_force(spark, no_broadcasts):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, n)) for n in (5, 300, 80_000)),
        "ka " * 20_000,
    ]
    rows = list(enumerate(texts))
    train_rows = [*rows[::2], rows[0], rows[11], (None, "no id")]
    rows += [rows[3], (None, "no id")]
    model = train_language_model(documents(spark, train_rows), block_bytes=200_000)
    scored = score_texts(documents(spark, rows), model, block_bytes=100_000).collect()

    counts = Counter(
        token for _, text in train_rows for token in [*tokenize_words(text), None]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    assert (model.n_tokens, model.n_distinct) == (counts.total(), len(counts))
    assert len(scored) == len(rows)
    for row in scored:
        token_counts = [
            counts[token] for token in [*tokenize_words(dict(rows)[row.doc_id]), None]
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            sum(log10((n + 0.5) / smoothed_total) for n in token_counts)
        )
        assert isfinite(row.score) and row.score < 0

    model.weights[:] = 0
    for row in score_texts(documents(spark, rows), model).collect():
        assert row.score == pytest.approx(row.base_score, rel=1e-5)


@pytest.mark.parametrize("distance", [1, 3])
def test_learns_bigram_and_skip_gram_dependencies(spark, monkeypatch, distance):
    monkeypatch.setattr(language_model, "_FAN_IN", 2)
    rng = Random(distance)
    rows = [(n, generate_lagged_text(rng, 300, distance)) for n in range(420)]
    model = train_language_model(
        documents(spark, rows[20:]), hash_bits=12, block_bytes=60_000
    )
    for row in score_texts(documents(spark, rows[:20]), model).collect():
        assert row.score > 0.75 * row.base_score


def test_weight_table_grows_with_corpus_up_to_max_hash_bits(spark):
    def count_rows_per_feature(n_words, **options):
        model = train_language_model(
            documents(spark, [(1, "ka " * n_words)]), **options
        )
        return len(model.weights) // maxent.N_FEATURES

    assert count_rows_per_feature(100_000) == 1 << 17
    assert count_rows_per_feature(600_000, max_hash_bits=19) == 1 << 19


def test_driver_holds_only_one_copy_of_weights(spark, monkeypatch):
    memory_peaks = []
    fit = language_model._fit_weights

    def fit_and_trace_memory(*args):
        tracemalloc.start()
        try:
            return fit(*args)
        finally:
            memory_peaks.append(tracemalloc.get_traced_memory()[1])
            tracemalloc.stop()

    monkeypatch.setattr(language_model, "_fit_weights", fit_and_trace_memory)
    docs = documents(spark, [(1, generate_lagged_text(Random(2), 100, 1))])
    weights = train_language_model(docs, hash_bits=17).weights
    assert weights.any() and memory_peaks[0] < 1.5 * weights.nbytes


def test_scoring_releases_weight_broadcasts(spark, monkeypatch):
    broadcasts = []
    original_broadcast = spark.sparkContext.broadcast

    def record_broadcast(value):
        broadcasts.append(original_broadcast(value))
        return broadcasts[-1]

    monkeypatch.setattr(spark.sparkContext, "broadcast", record_broadcast)
    docs = documents(spark, [(1, "a b a b")])
    scored = score_texts(docs, train_language_model(docs, hash_bits=10))
    assert broadcasts and not any(
        Path(broadcast._path).exists() for broadcast in broadcasts
    )
    assert scored.first().n_known == 5


def test_extra_training_steps_do_not_rescan_input(spark):
    def count_reads(n_steps):
        reads = spark.sparkContext.accumulator(0)
        counting_udf = F.udf(lambda text: reads.add(1) or text)
        docs = documents(spark, [(n, f"a w{n}") for n in range(30)])
        docs = docs.withColumn("text", counting_udf("text"))
        train_language_model(docs, hash_bits=10, n_steps=n_steps, block_bytes=400)
        return reads.value

    assert count_reads(3) == count_reads(1) > 0


def test_scores_short_text_against_multi_bucket_vocabulary(spark, monkeypatch):
    monkeypatch.setattr(coded, "_BUCKET_TOKENS", 10)
    text = " ".join(f"w{word_id}" for word_id in range(300))
    model = train_language_model(documents(spark, [(1, f"{text} w7")]), hash_bits=10)
    (row,) = score_texts(documents(spark, [(None, "w7 new")]), model).collect()
    assert (row.doc_id, row.n_tokens, row.n_known) == (None, 3, 2)
    assert row.base_score == pytest.approx(sum(log10(n / 453) for n in (2.5, 0.5, 1.5)))


def test_more_blocks_per_step_do_not_reduce_later_learning_rates(spark, monkeypatch):
    monkeypatch.setattr(language_model, "_FAN_IN", 3)
    text = generate_lagged_text(Random(0), 1000, 1)

    def train_weights(n_copies):
        # Each copy gets its own block and the tree is unchanged, so a step's block updates are equal.
        monkeypatch.setattr(language_model, "_SMOOTHING", n_copies / 2)
        docs = documents(spark, [(1, text)] * n_copies)
        return train_language_model(
            docs, hash_bits=10, block_bytes=len(text) + 50
        ).weights

    few_block_weights = train_weights(3)
    many_block_weights = train_weights(24)
    assert few_block_weights.any() and np.allclose(
        few_block_weights, many_block_weights, atol=0.01
    )


def test_model_does_not_depend_on_partitioning(spark):
    rng = Random(5)
    docs = documents(
        spark, [(n, generate_lagged_text(rng, 100, 1)) for n in range(100)]
    )
    first, second = (
        train_language_model(
            docs.repartition(n), hash_bits=10, block_bytes=6000
        ).weights
        for n in (1, 7)
    )
    assert np.array_equal(first, second) and first.any()


def test_empty_tables(spark):
    model = train_language_model(documents(spark, []))
    assert score_texts(documents(spark, []), model).collect() == []
    assert tuple(score_texts(documents(spark, [(1, "a b")]), model).first()) == (
        1,
        3,
        0,
        0,
        0,
    )
