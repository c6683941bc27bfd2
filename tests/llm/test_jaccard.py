from collections import Counter
from itertools import combinations, product
from random import Random

import numpy as np
import pytest

from starload.llm import jaccard
from starload.llm.arrays import mix_hash
from starload.llm.jaccard import SimilarityConfig, jaccard_join, near_duplicate_groups
from starload.llm.signatures import PrefixScheme
from tests.helpers import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_components,
    documents,
    apply_random_edits,
    find_similar_pairs,
    generate_words,
    compute_shingles,
)


def generate_near_duplicates(seed):
    """Generate texts by lightly editing earlier ones, so that many pairs are near the threshold."""
    rng, texts = Random(seed), []
    for n_words in (3, 6, 9, 14, 30, 60, 60, 130, 260):
        variants = [generate_words(rng, n_words)]
        for _ in range(25):
            parent = rng.choice(variants)
            variants.append(
                apply_random_edits(rng, parent, rng.randint(0, 2 + n_words // 30))
            )
        texts += map(" ".join, variants)
    texts += EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    return list(enumerate(texts, start=-5))


def expected_groups(rows, size=5, threshold_pct=80):
    components = find_components(rows, size, threshold_pct)
    return to_multiset(
        (doc_id, len(compute_shingles(text, size)), components[doc_id])
        for doc_id, text in rows
    )


@pytest.mark.parametrize(
    "percent, limits",
    [
        *product([30, 50, 80, 95, 100], [(1, 2), (3, 9), (32, 1024), (5,), ()]),
        *product([65, 80, 100], [(2, 4, 8)]),
    ],
)
def test_similar_sets_share_a_signature_within_size_bounds(percent, limits):
    rng = Random(percent)
    scheme = PrefixScheme(percent, limits)
    for size in (1, 2, 3, 5, 8, 16, 33, 70):
        universe = mix_hash(np.arange(size + size // 3 + 1) + 1000 * size).tolist()
        sizes = (rng.randint(size, len(universe)) for _ in range(12))
        sets = [set(rng.sample(universe, n_tokens)) for n_tokens in sizes]
        counts = Counter(token for tokens in sets for token in tokens)
        prefixes = [
            scheme.signatures(
                np.array(tokens, np.uint64), np.array([counts[t] for t in tokens])
            )
            for tokens in map(sorted, sets)
        ]
        for (x, x_prefix), (y, y_prefix) in combinations(zip(sets, prefixes), 2):
            (x_sigs, x_max_sizes), (y_sigs, y_max_sizes) = x_prefix, y_prefix
            if 100 * len(x & y) >= percent * len(x | y):
                assert set(x_sigs[x_max_sizes >= len(y)]) & set(
                    y_sigs[y_max_sizes >= len(x)]
                )


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(2, 65, class_limits=(2, 8), block_bytes=9000),
    ],
)
def test_groups_match_brute_force(spark, no_broadcasts, similarity):
    rows = generate_near_duplicates(similarity.percent)
    groups = near_duplicate_groups(documents(spark, rows), similarity)
    assert to_multiset(groups) == expected_groups(
        rows, similarity.shingle_words, similarity.percent
    )


def test_pairs_and_members_cover_all_similar_pairs(spark):
    rows = generate_near_duplicates(1)
    pairs, members = jaccard_join(
        documents(spark, rows), SimilarityConfig(class_limits=(3, 10))
    )
    representatives = dict(members.collect())
    edges = {(pair.doc_id, pair.other_id) for pair in pairs.collect()}
    actual = {
        (a, b)
        for (a, x), (b, y) in combinations(sorted(representatives.items()), 2)
        if x == y or (min(x, y), max(x, y)) in edges
    }
    assert actual == find_similar_pairs(rows)


def test_handles_edge_cases_exact_threshold_and_long_texts(spark):
    rng = Random(2)
    short_doc = list("abcdefghi")
    other_doc = generate_words(rng, 40)
    long_doc = generate_words(rng, 150_000)
    rows = [
        (1, short_doc),
        (2, short_doc[:8]),
        (3, short_doc[:7]),
        (None, short_doc),
        (4, other_doc),
        (4, other_doc),
        (5, other_doc),
        (5, short_doc),
        (6, long_doc),
        (7, apply_random_edits(rng, long_doc, 300)),
        (8, long_doc[:100_000]),
    ]
    rows = [(doc_id, " ".join(words)) for doc_id, words in rows]
    groups = near_duplicate_groups(documents(spark, rows)).collect()
    assert to_multiset(groups) == expected_groups(rows)
    assert {(2, 4, 1), (3, 3, 3), (None, 5, None), (4, 36, 1)} <= set(
        map(tuple, groups)
    )


def test_duplicate_rows_across_blocks_produce_one_pair(spark):
    rng = Random(6)
    words = generate_words(rng, 60)
    text = " ".join(words)
    near_duplicate = " ".join([*words, "more"])
    rows = [
        (1, text),
        (2, near_duplicate),
        (3, " ".join(generate_words(rng, 60))),
        (None, text),
    ] * 40 + [(4, text)]
    docs = documents(spark, rows)
    similarity = SimilarityConfig(block_bytes=8000)
    assert to_multiset(near_duplicate_groups(docs, similarity)) == expected_groups(rows)
    assert [pair[:2] for pair in jaccard_join(docs, similarity).pairs.collect()] == [
        (1, 2)
    ]


def test_frequent_tokens_are_indexed_in_combinations_only():
    scheme = PrefixScheme(80, (32, 1024))
    tokens = np.sort(mix_hash(np.arange(200)))
    for count, is_single_token in ((32, True), (33, False), (5000, False)):
        signatures, _ = scheme.signatures(tokens, np.full(200, count))
        assert set(np.isin(signatures, tokens)) == {is_single_token}


@pytest.fixture
def verified(monkeypatch):
    """Record the number of candidate pairs verified at each step."""
    pair_counts, materialize = [], jaccard.materialize

    def materialize_and_count(df):
        df = materialize(df)
        if df.columns == ["doc_id", "other_id"]:
            pair_counts.append(df.count())
        return df

    monkeypatch.setattr(jaccard, "materialize", materialize_and_count)
    return pair_counts


def test_documents_just_below_threshold_are_not_compared_with_whole_cluster(
    spark, verified
):
    rng = Random(4)
    base = generate_words(rng, 150)
    rows = [(n, " ".join(apply_random_edits(rng, base, n % 7))) for n in range(8000)]
    assert (
        near_duplicate_groups(documents(spark, rows))
        .filter("doc_id = component_id")
        .count()
        > 99
    )
    assert sum(verified) < 25 * len(rows)


def test_large_cluster_avoids_all_pairs_verification(spark, verified):
    rng = Random(3)
    base = generate_words(rng, 150)
    rows = [(n, " ".join(apply_random_edits(rng, base, n % 3))) for n in range(1500)]
    groups = near_duplicate_groups(documents(spark, rows))
    assert {row.component_id for row in groups.collect()} == {0}
    assert 0 < sum(verified) < 10 * len(rows)


def test_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).collect() == []
