from random import Random

import pytest

from starload.llm import decontamination
from starload.llm.decontamination import find_contamination
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import (
    ALPHANUMERIC,
    EDGE_CASE_TEXTS,
    covered_positions,
    documents,
    apply_random_edits,
    make_long_documents,
    generate_words,
    make_batch_size_guard,
    sliding_windows,
    with_conflicting_columns,
    tokenize_words,
)


def brute_force(text, items, max_mismatches):
    words = tokenize_words(text, ALPHANUMERIC)
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = tokenize_words(item_text, ALPHANUMERIC)
        size = min(len(item_words), 10)
        tolerance = min(max_mismatches, max(size - 3, 0) // 3)
        item_ngrams = set(sliding_windows(item_words, size))
        for start, ngram in enumerate(sliding_windows(words, size) if size else []):
            fuzzy_matches = (
                sum(a != b for a, b in zip(ngram, other)) <= tolerance
                for other in item_ngrams
            )
            if ngram in item_ngrams or tolerance and any(fuzzy_matches):
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        frozenset(hit_positions),
        tuple(sorted(map(str, item_ids - {None}))),
    )


def assert_matches_brute_force(spark, rows, items, max_mismatches=0):
    benchmark = with_conflicting_columns(
        make_df(spark, items, "item_id bigint, text string")
    )
    result = find_contamination(
        documents(spark, rows), benchmark, max_mismatches=max_mismatches
    )
    assert to_multiset(
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            frozenset(covered_positions(row.spans)),
            tuple(row.item_ids),
        )
        for row in result.collect()
    ) == to_multiset(
        (doc_id, *brute_force(text, items, max_mismatches)) for doc_id, text in rows
    )


@pytest.mark.parametrize("max_mismatches", [0, 2])
def test_hits_match_brute_force(spark, no_broadcasts, max_mismatches):
    rng = Random(max_mismatches)
    passages = [generate_words(rng, n) for n in (1, 2, 3, 4, 9, 10, 11, 25, 40)] + [
        ["ka"] * 12
    ]
    items = list(enumerate(map(" ".join, passages + passages[-3:])))
    items += [(None, "one"), (50, None), (51, "?!"), (52, "éa É"), items[7]]
    texts = list(EDGE_CASE_TEXTS)
    for _ in range(80):
        passage = apply_random_edits(rng, rng.choice(passages), rng.randint(0, 2))
        words = generate_words(rng, rng.randint(0, 6)) + passage[rng.randint(0, 1) :]
        texts.append(
            rng.choice([" ", ", ", "-\n"]).join(words * rng.randint(1, 2)).title()
        )
    rows = list(enumerate(texts))
    rows += [rows[20], (None, texts[21]), (22, "another text under one id")]
    assert_matches_brute_force(spark, rows, items, max_mismatches)


def test_detects_shared_suffix_of_long_text_and_long_item(spark):
    rng = Random(7)
    item_words = generate_words(rng, 5000)
    rows = [
        (1, " ".join(generate_words(rng, 100_000) + item_words[-10:])),
        (2, " ".join(item_words[-9:])),
    ]
    assert_matches_brute_force(spark, rows, [(1, " ".join(item_words))])


def test_long_text_with_a_match_at_every_position(spark):
    assert_matches_brute_force(
        spark, [(1, "ab " * 100_000)], [(1, "ab " * 30), (2, "ab")]
    )


def test_searches_untruncated_texts_in_bounded_batches(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "in_chunks", make_batch_size_guard(4 << 20))
    benchmark = make_df(spark, [(1, "word for word")], "item_id bigint, text string")
    result = find_contamination(make_long_documents(spark, 1000, 2000), benchmark)
    assert result.groupBy("n_words", "n_hit").count().collect() == [(2000, 0, 1000)]


@pytest.mark.parametrize("rows, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, rows, items):
    assert_matches_brute_force(spark, rows, items)
