import random
from collections import Counter, defaultdict
from itertools import combinations, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from starload.operators import (
    columns,
    graphs,
    grouping,
    lookups,
    overlap,
    sequences,
    spanning,
    typos,
)
from starload.operators.skew import skew_join, salt_buckets_for_key
from starload.storage.table import Table
from tests import brute_force
from tests.helpers import make_arrow_table, to_multiset, make_df


def test_rename_swaps_columns_and_projection_fills_missing_with_null(spark):
    swapped = columns.rename_columns(
        make_df(spark, [(1, 2)], "a int, b int"), {"a": "b", "b": "a.x"}
    )
    projected = columns.project_columns(
        swapped, {"a.x": "int", "c": "string", "b": "int"}
    )
    assert projected.dtypes == [("a.x", "int"), ("c", "string"), ("b", "int")]
    assert columns.cast_columns(projected, "string", ["a.x"]).collect() == [
        ("2", None, 1)
    ]


def test_drop_null_rows_drops_nan_but_keeps_empty_strings(spark):
    df = make_df(
        spark,
        [("", 1.0), (None, 1.0), ("a", float("nan")), ("b", None)],
        "t string, x double",
    )
    assert columns.drop_null_rows(df).collect() == [("", 1.0)]
    assert columns.drop_null_rows(df, ["t"]).count() == 3


def test_keep_first_and_keep_last_preserve_entire_rows(spark):
    df = make_df(
        spark,
        [(None, 2, "late"), (None, 1, None), ("k", 3, "x")],
        "k string, n int, v string",
    )
    assert to_multiset(grouping.keep_first(df, ["k"], ["n"])) == to_multiset(
        [(None, 1, None), ("k", 3, "x")]
    )
    assert to_multiset(grouping.keep_last(df, ["k"], ["n"])) == to_multiset(
        [(None, 2, "late"), ("k", 3, "x")]
    )


def test_lookup_join_matches_null_keys_only_when_null_safe(spark):
    df = make_df(spark, [(None,), ("a",), ("A",)], "k string")
    lookup_df = make_df(spark, [(None, 0), ("a", 1), ("a", 2)], "k string, v int")
    non_null_key_rows = [("a", 1), ("a", 2), ("A", None)]
    assert to_multiset(lookups.lookup_join(df, lookup_df, ["k"])) == to_multiset(
        [(None, None), *non_null_key_rows]
    )
    assert to_multiset(
        lookups.lookup_join(df, lookup_df, ["k"], null_safe=True)
    ) == to_multiset([(None, 0), *non_null_key_rows])


@pytest.fixture
def skewed_sides(spark):
    """Return join inputs where a third of left rows share a hot key and a third have a null key."""
    key_expr = "CASE pmod(id, 3) WHEN 0 THEN 7L WHEN 1 THEN pmod(id, 500) END AS k"
    right = spark.range(600).selectExpr("pmod(id, 400) AS k", "id AS v")
    return spark.range(9000).selectExpr("id", key_expr), right


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed_sides, no_broadcasts, how):
    left, right = skewed_sides
    assert to_multiset(
        skew_join(left, right, ["k"], how, salt_by=["id"])
    ) == to_multiset(left.join(right, "k", how))


def test_salted_join_splits_only_hot_keys(skewed_sides, no_broadcasts, many_tasks):
    joined = skew_join(*skewed_sides, ["k"], "left", salt_by=["id"])
    partitions_per_key = Counter(
        key for key, _ in set(joined.select("k", F.spark_partition_id()).collect())
    )
    assert {
        key for key, n_partitions in partitions_per_key.items() if n_partitions > 1
    } == {7, None}


def test_salting_does_not_limit_number_of_hot_keys(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1000"})
    df = spark.range(3000, numPartitions=1).selectExpr("id % 300 AS k")
    assert df.select(salt_buckets_for_key(df, ["k"])).distinct().collect() == [(4,)]


def test_salted_join_rejects_full_join_and_mismatched_key_types(
    skewed_sides, no_broadcasts
):
    left, right = skewed_sides
    with pytest.raises(ValueError):
        skew_join(left, right, ["k"], "full", salt_by=["id"])
    with pytest.raises(TypeError):
        skew_join(left, right.selectExpr("int(k) AS k"), ["k"], salt_by=["id"])


@pytest.fixture
def histories(spark):
    """Return each key's ordered values and an equivalent DataFrame split into small chunks."""
    rng = random.Random(3)
    values = {
        key: rng.choices("aaab", k=length) for key, length in enumerate([1, 2, 9, 300])
    }
    rows = [
        (key, n // 4, n, value) for key in values for n, value in enumerate(values[key])
    ]
    return values, make_df(
        spark, rng.sample(rows, len(rows)), "key int, chunk int, n int, v string"
    )


def test_consecutive_pairs_span_chunk_boundaries(histories):
    values, df = histories
    expected = [pair for history in values.values() for pair in pairwise(history)]
    assert to_multiset(
        sequences.consecutive_pairs(df, "key", ["chunk"], ["n"], "v")
    ) == to_multiset(expected)


def test_runs_span_chunk_boundaries(histories):
    values, df = histories
    partial_runs = sequences.number_runs(df, "key", ["chunk"], ["n"], "v")
    assert to_multiset(
        partial_runs.groupBy("key", "run_no", "v").sum("n_rows")
    ) == to_multiset(
        (key, run_no, value, len(list(run)))
        for key, history in values.items()
        for run_no, (value, run) in enumerate(groupby(history), 1)
    )


def test_connected_components_handle_long_chains_and_hubs_across_partitions(
    spark, many_tasks
):
    rng = random.Random(5)
    nodes = [
        f"{rng.choice('aZé🎲ｚ')}{number}" for number in rng.sample(range(1500), 1500)
    ]
    edges = [*pairwise(nodes[:700]), *((nodes[700], leaf) for leaf in nodes[700:1200])]
    edges += [tuple(rng.sample(nodes[1200:], 2)) for _ in range(150)]
    clustered = graphs.with_clusters(
        make_df(spark, zip(nodes), "id string"),
        make_df(spark, rng.sample(edges, len(edges)), "a string, b string").repartition(
            8
        ),
        node="id",
        label="id",
    )
    actual = {node: (min_node, size) for node, min_node, size in clustered.collect()}
    assert actual == brute_force.find_components(nodes, edges)


def test_batched_edge_merge_preserves_components_and_one_parent_per_batch():
    rng = random.Random(6)
    edges = sorted((rng.randrange(40, 60), rng.randrange(40)) for _ in range(50))
    batches = make_arrow_table(edges, "node int, parent int").to_batches(
        max_chunksize=3
    )
    merged = pa.Table.from_batches(spanning.link_to_local_roots(batches, max_links=7))
    merged_edges = list(zip(*merged.to_pydict().values()))
    assert brute_force.find_components(
        range(60), merged_edges
    ) == brute_force.find_components(range(60), edges)
    assert max(Counter(node for node, _ in merged_edges if node >= 40).values()) == 1


@pytest.mark.parametrize("slice_edges", [1, 100])
def test_page_rank_redistributes_dangling_node_scores(
    spark, no_broadcasts, slice_edges
):
    weights = {("a", "b"): 3, ("a", "c"): 1, ("b", "a"): 2, ("d", "c"): 5}
    edges = [(*pair, weight) for pair, weight in weights.items()]
    scores = graphs.page_rank(
        make_df(spark, zip("abcde"), "node string"),
        make_df(spark, edges, "source string, target string, weight bigint"),
        iterations=7,
        slice_edges=slice_edges,
    )
    assert dict(scores.collect()) == pytest.approx(
        brute_force.page_rank("abcde", weights, 7)
    )


def test_one_edit_edges_match_brute_force_components(spark):
    rng = random.Random(7)
    words = {"".join(rng.choices("ab🎲$", k=rng.randint(3, 8))) for _ in range(250)}
    words |= {"", "a", "x" * 3000, "x" * 1500 + "y" + "x" * 1500, "x" * 2998}
    records = list(
        enumerate(
            (word, rng.choice("PPQ") if "x" not in word else "P")
            for word in sorted(words)
        )
    )
    matching_pairs = {
        (id_a, id_b)
        for (id_a, (a, zone_a)), (id_b, (b, zone_b)) in combinations(records, 2)
        if zone_a == zone_b
        and abs(len(a) - len(b)) < 2
        and brute_force.is_one_edit_apart(a, b)
    }
    df = make_df(
        spark,
        [(node, *fields) for node, fields in records],
        "id int, word string, zone string",
    )
    edges = {
        tuple(sorted(edge))
        for edge in typos.find_one_edit_edges(df, "id", "word", "zone").collect()
    }
    assert edges <= matching_pairs
    nodes = range(len(records))
    assert brute_force.find_components(nodes, edges) == brute_force.find_components(
        nodes, matching_pairs
    )


@pytest.fixture
def crowded_sets(spark):
    """Return sets with skewed member frequencies and many duplicates, and their memberships."""
    rng = random.Random(11)
    sets = defaultdict(set)
    for member, degree in enumerate([90, 60, 40, 25, 12, 12, 8] + [4, 2, 1] * 25):
        for number in rng.sample(range(90), degree):
            sets[f"s{number}"].add(f"m{member}")
    sets |= {f"copy{number}": {"m0", "m1", "x", "y", "z"} for number in range(30)}
    sets["alone"] = {"nobody"}
    rows = [
        (name, member) for name, members in sets.items() for member in sorted(members)
    ]
    return sets, make_df(spark, rows + rows[:50], "name string, person string")


@pytest.mark.parametrize("max_listed", [1, 10, 1000])
def test_most_similar_sets_are_exact_for_any_frequency_threshold(
    crowded_sets, max_listed
):
    sets, memberships = crowded_sets
    expected = []
    for name, members in sets.items():
        candidates = [
            (
                other_name,
                len(members & other_members),
                len(members & other_members) / len(members | other_members),
            )
            for other_name, other_members in sorted(sets.items())
            if other_name != name and members & other_members
        ]
        top_matches = sorted(candidates, key=lambda entry: -entry[2])[:3]
        expected += [(name, rank, *entry) for rank, entry in enumerate(top_matches, 1)]
    assert to_multiset(
        overlap.most_similar_sets(memberships, 3, max_listed=max_listed)
    ) == to_multiset(expected)


@pytest.mark.parametrize("max_listed", [1, 10, 1000])
def test_linking_pairs_match_brute_force_components(crowded_sets, max_listed):
    sets, memberships = crowded_sets
    matching_pairs = {
        (a, b) for a, b in combinations(sorted(sets), 2) if len(sets[a] & sets[b]) >= 4
    }
    actual = overlap.find_linking_pairs(memberships, 4, max_listed=max_listed).collect()
    edges = {tuple(sorted(edge)) for edge in actual}
    assert edges <= matching_pairs
    assert brute_force.find_components(sets, edges) == brute_force.find_components(
        sets, matching_pairs
    )


def test_member_shared_by_all_sets_yields_linear_pair_count(spark):
    memberships = spark.range(20_000).selectExpr("id", "'everywhere' AS member")
    assert overlap.find_linking_pairs(memberships, 1).count() == 19_999


def test_frequent_members_in_random_sets_yield_few_candidate_pairs(spark, monkeypatch):
    has_member = np.random.default_rng(0).random((1500, 20)) < 0.5
    memberships = make_df(spark, np.argwhere(has_member).tolist(), "id int, member int")
    candidate_counts = []
    original_aggregate = overlap._added_up

    def aggregate_spy(pairs):
        candidate_counts.append(pairs.count())
        return original_aggregate(pairs)

    monkeypatch.setattr(overlap, "_added_up", aggregate_spy)
    overlaps = has_member.astype(int) @ has_member.T
    sizes = overlaps.diagonal().copy()
    np.fill_diagonal(overlaps, 0)
    top_matches = np.argsort(
        -overlaps / (sizes[:, None] + sizes - overlaps), kind="stable"
    )[:, :5]
    actual = overlap.most_similar_sets(memberships, 5).select("id", "rank", "other_id")
    assert to_multiset(actual) == to_multiset(
        (n, rank + 1, top_matches[n, rank]) for n, rank in np.ndindex(top_matches.shape)
    )

    edges = overlap.find_linking_pairs(memberships, 3).collect()
    expected = brute_force.find_components(
        range(1500), np.argwhere(np.triu(overlaps) >= 3).tolist()
    )
    assert brute_force.find_components(range(1500), edges) == expected
    # Enumerating all pairs for each member would produce 5.6 million candidates.
    assert sum(candidate_counts) < 100_000
