from random import Random

import pytest

from starload.llm import blocks, bloom, repeats
from starload.llm.repeats import remove_repeated_spans
from starload.storage.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    covered_positions,
    documents,
    generate_words,
    find_repeated_positions,
    tokenize_words,
)


def generate_overlapping_texts(seed, min_words):
    """Return (doc_id, text) rows mixing random words with overlapping slices of shared passages."""
    rng = Random(seed)
    passages = [generate_words(rng, 3 * min_words) for _ in range(3)] + [
        ["la", "li"] * 2 * min_words
    ]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(120):
        words = []
        for _ in range(rng.randint(1, 4)):
            start = rng.randrange(2 * min_words)
            length = min_words + rng.randint(-2, 6)
            words += generate_words(rng, rng.randint(0, 9))
            words += rng.choice(passages)[start : start + length]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    rng.shuffle(texts)
    return list(enumerate(texts, start=-3))


def assert_matches_brute_force(spark, rows, min_words, **tuning):
    repeated_positions = find_repeated_positions(rows, min_words)
    results = remove_repeated_spans(
        documents(spark, rows), min_words, **tuning
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        removed_positions, words = repeated_positions[row.doc_id], tokenize_words(
            row.original.text
        )
        assert covered_positions(
            row.spans
        ) == removed_positions and row.n_removed_words == len(removed_positions)
        assert tokenize_words(row.text) == [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        assert removed_positions or row.text == row.original.text


@pytest.mark.parametrize(
    "min_words, tuning",
    [
        (50, {}),
        (50, {"slice_rows": 3, "block_bytes": 8000}),
        (7, {"block_bytes": 2000}),
        (1, {"slice_rows": 2, "block_bytes": 2000}),
    ],
)
def test_repeated_spans_match_brute_force(spark, no_broadcasts, min_words, tuning):
    assert_matches_brute_force(
        spark, generate_overlapping_texts(len(tuning), min_words), min_words, **tuning
    )


def test_handles_one_sided_suffix_matches_with_two_word_vocabulary(spark):
    rng = Random(4)
    rows = [(doc_id, " ".join(rng.choices("ab", k=60))) for doc_id in range(60)]
    assert_matches_brute_force(spark, rows, 13, block_bytes=1500, slice_rows=150)


def spy_on_input_row_counts(monkeypatch, module, func_name):
    """Patch a function and return a list that records the input row count of each call."""
    row_counts = []
    original = getattr(module, func_name)

    def spy(df, *args):
        row_counts.append(df.count())
        return original(df, *args)

    monkeypatch.setattr(module, func_name, spy)
    return row_counts


def test_common_line_in_unique_contexts_does_not_emit_row_per_window(
    spark, monkeypatch
):
    window_counts = spy_on_input_row_counts(
        monkeypatch, repeats, "_repeats_across_slices"
    )
    rng = Random(7)
    common_line = generate_words(rng, 45)
    texts = [
        [
            *generate_words(rng, 40),
            f"a{i}",
            *common_line,
            f"z{i}",
            *generate_words(rng, 40),
        ]
        for i in range(300)
    ]
    texts.append(texts[0][20:70])
    assert_matches_brute_force(
        spark, list(enumerate(map(" ".join, texts))), 50, block_bytes=50_000
    )
    assert window_counts[0] < len(texts)


def test_avoids_all_to_all_exchange_between_blocks(spark, monkeypatch):
    row_counts = spy_on_input_row_counts(monkeypatch, blocks, "_answers")
    rng = Random(8)
    rows = [(doc_id, " ".join(generate_words(rng, 400))) for doc_id in range(200)]
    n_blocks = blocks.partition_into_blocks(documents(spark, rows), 15_000).count
    assert_matches_brute_force(spark, rows, 50, block_bytes=15_000)
    assert n_blocks > 20 and sum(row_counts) < n_blocks**2 / 10


def test_single_repeated_word_does_not_emit_row_per_word(spark, monkeypatch):
    span_counts = spy_on_input_row_counts(monkeypatch, repeats, "merge_spans")
    assert_matches_brute_force(spark, [(1, "again " * 3000), (2, "again " * 3000)], 50)
    assert span_counts[0] < 10


def shuffled_bytes(plan):
    node_bytes = (
        plan.metrics().apply("dataSize").value() if plan.nodeName() == "Exchange" else 0
    )
    children = plan.children()
    return node_bytes + sum(
        shuffled_bytes(children.apply(i)) for i in range(children.size())
    )


def test_span_removal_does_not_shuffle_texts_without_repeats(
    spark, configure, no_broadcasts
):
    configure({"spark.sql.adaptive.enabled": "false"})
    rng = Random(9)
    texts = [" ".join(generate_words(rng, 400)) for _ in range(200)]
    result_df = remove_repeated_spans(
        materialize(documents(spark, enumerate(texts + texts[:10])))
    )
    assert (
        sorted(row.n_removed_words for row in result_df.collect())
        == [0] * 200 + [400] * 10
    )
    n_bytes = shuffled_bytes(result_df._jdf.queryExecution().executedPlan())
    assert 0 < n_bytes < sum(map(len, texts)) / 5


def test_saturated_bloom_filter_does_not_change_results(
    spark, monkeypatch, no_broadcasts
):
    monkeypatch.setattr(bloom, "_MAX_JOINED_CELLS", 4)
    assert_matches_brute_force(
        spark, [*generate_overlapping_texts(3, 50), (None, "no id")], 50
    )


def test_handles_edge_case_rows_and_very_long_texts(spark):
    rng = Random(5)
    passage = " ".join(generate_words(rng, 50))
    long_text = " ".join(generate_words(rng, 100_000))
    rows = [
        (None, passage),
        (1, passage),
        (1, passage),
        (2, passage.upper()),
        (3, passage.split(" ", 1)[1]),
        (4, f"{long_text} {passage} end"),
        (5, "again " * 30_000),
    ]
    assert_matches_brute_force(spark, rows, 50)


def test_row_duplicated_across_blocks_does_not_match_itself(spark):
    passage = " ".join(generate_words(Random(6), 60))
    rows = [(1, passage), (2, f"before {passage} after"), (None, passage)] * 40
    assert_matches_brute_force(spark, rows, 50, block_bytes=8000)


def test_preserves_bytes_outside_removed_spans(spark):
    rows = [(1, "a b c"), (2, "  É\tx\nA  b\nc \n Y  z\n"), (2, "other words here")]
    texts = {
        row.text for row in remove_repeated_spans(documents(spark, rows), 3).collect()
    }
    assert texts == {"a b c", "  É\tx\nY  z\n", "other words here"}


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "")]])
def test_handles_empty_and_null_input(spark, rows):
    assert_matches_brute_force(spark, rows, 50)
