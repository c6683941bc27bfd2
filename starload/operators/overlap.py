"""Exact set similarity joins that avoid enumerating all pairs for high-frequency members.

A member that occurs in d sets generates d * (d - 1) / 2 pairs. These are enumerated only when d is
within a fixed threshold, which keeps the pair count linear in the input size. Members above the
threshold (hot members) are handled separately, still with exact results:

* Members are ranked by frequency. The sets containing a hot member m form equivalence classes by
  which higher-ranked members they contain. The top member has one class, the next at most two.
* Let m be the lowest-ranked member shared by sets a and b. Every set in b's class under m contains
  their intersection, so it overlaps a at least as much as b does.
* It is therefore enough to pair a with the few smallest sets of each class, its representatives.

Many different combinations of hot members produce many classes, so a cheaper pass runs first. It
compares each set with a few neighbours in sort orders that cluster similar sets, giving a lower
bound on top-k similarity or an initial set of connected components. A representative is then paired
with a set only if it could improve that result, based on two exact upper bounds on their overlap:
the number of members ranked m or higher, and a 128-bit sketch of those members. These checks take
a few instructions inside a distributed join, but their number is still quadratic when thousands of
classes pass the first bound.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from starload.operators.graphs import connected_components
from starload.operators.grouping import with_group_size
from starload.operators.skew import skew_join
from starload.storage.scratch import materialize

MAX_LISTED_SETS = 500

_N_ORDERS = 4
_SETS_PER_ORDER = 1_000_000
# Upper bound on hot members shared with `other`, assuming `member` is the least frequent of them.
_MAX_SHARED_EXPR = """least(depth, other.depth, (depth + other.depth
    - bit_count(sketch[0] ^ other.sketch[0]) - bit_count(sketch[1] ^ other.sketch[1])) DIV 2)"""


def _fingerprint(member: Column, over: WindowSpec | None = None) -> Column:
    """Aggregate members into a 128-bit set fingerprint, ignoring nulls."""
    halves = [
        F.bit_xor(F.when(member.isNotNull(), F.xxhash64(F.lit(n), member)))
        for n in (1, 2)
    ]
    return F.array(*(half.over(over) if over else half for half in halves))


def _build_postings(memberships: DataFrame, is_hot: Column) -> DataFrame:
    """Return (item, member, n_sets) for members that occur in more than one set.

    `item` is a struct that identifies a set and sorts by size, then id. Its third field, `crowd`,
    is the fingerprint of the set's hot members, or null if it has none.
    """
    rows = materialize(memberships.toDF("id", "member").distinct())
    rows = materialize(with_group_size(rows, ["member"], "n_sets", salt_by=["id"]))
    hot_fingerprint = F.when(
        F.bool_or(is_hot), _fingerprint(F.when(is_hot, F.col("member")))
    )
    sets = rows.groupBy("id").agg(
        F.expr("count(*) AS size"), hot_fingerprint.alias("crowd")
    )
    postings = skew_join(
        rows.filter("n_sets > 1"), materialize(sets), ["id"], salt_by=["member"]
    )
    return postings.selectExpr("struct(size, id, crowd) AS item", "member", "n_sets")


def _enumerate_pairs(infrequent_postings: DataFrame) -> DataFrame:
    return (
        infrequent_postings.groupBy("member")
        .agg(F.expr("sort_array(collect_list(item)) AS items"))
        .selectExpr("items", "posexplode(items) AS (position, large)")
        .selectExpr(
            "explode(slice(items, 1, position)) AS small", "large", "1L AS n_shared"
        )
    )


def _added_up(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("small", "large").agg(F.expr("sum(n_shared) AS n_shared"))


def _as_pairs(rows: DataFrame, other_col: str) -> DataFrame:
    pair_exprs = (
        f"least(item, {other_col}) AS small",
        f"greatest(item, {other_col}) AS large",
    )
    return rows.filter(f"item != {other_col}").selectExpr(*pair_exprs, "0L AS n_shared")


def _select_representatives(postings: DataFrame, n_representatives: int) -> DataFrame:
    size_window = Window.partitionBy("member", "class").orderBy("item")
    ranked = postings.withColumn("place", F.row_number().over(size_window))
    return ranked.filter(F.col("place") <= n_representatives)


def _join_representatives(postings: DataFrame, representatives: DataFrame) -> DataFrame:
    """Join postings to representatives on member, nesting each representative under `other`."""
    others = representatives.select("member", F.struct("*").alias("other"))
    return skew_join(postings, materialize(others), ["member"], salt_by=["item"])


class _Overlaps:
    """Computes overlapping set pairs as (small, large, n_shared), with exact intersection sizes."""

    def __init__(self, memberships: DataFrame, max_listed: int):
        is_hot = F.col("n_sets") > max_listed
        postings = _build_postings(memberships, is_hot)
        self._listed = _enumerate_pairs(postings.filter(~is_hot))
        self._busy = postings.filter(is_hot)
        self.has_busy_members = not self._busy.isEmpty()

    @cached_property
    def postings(self) -> DataFrame:
        """One row per set and hot member, with its class and the depth and sketch for pruning."""
        freq_window = Window.partitionBy("item").orderBy(F.desc("n_sets"), "member")
        bit_expr = "if(pmod(hash(member), 2) = {}, shiftleft(1L, int(pmod(xxhash64(member), 64))), 0)"
        halves = (
            F.bit_xor(F.expr(bit_expr.format(half))).over(freq_window)
            for half in (0, 1)
        )
        hot_postings = self._busy.select(
            "item",
            "member",
            _fingerprint(F.col("member"), over=freq_window).alias("class"),
            F.row_number().over(freq_window).alias("depth"),
            F.array(*halves).alias("sketch"),
        )
        return materialize(hot_postings)

    def first_pairs(self, n_neighbours: int) -> DataFrame:
        """Return all pairs sharing an infrequent member, plus some with similar hot members."""
        if not self.has_busy_members:
            return _added_up(self._listed)
        sets = self.postings.groupBy("item").agg(
            F.expr("max_by(sketch, depth) AS sketch")
        )
        bucket = F.pmod(F.xxhash64("item"), F.lit(sets.count() // _SETS_PER_ORDER + 1))
        rotated = F.expr("transform(sketch, half -> half << turn | half >>> 64 - turn)")
        sketch_window = Window.partitionBy("turn", bucket).orderBy(
            F.when(F.col("turn") % 32 == 0, rotated).otherwise(F.reverse(rotated)),
            "item",
        )
        next_items = (
            F.lead("item", n + 1).over(sketch_window) for n in range(n_neighbours)
        )
        neighbours = (
            sets.withColumn(
                "turn", F.explode(F.lit(list(range(0, 64, 64 // _N_ORDERS))))
            )
            .withColumn("following", F.array(*next_items))
            .select("item", F.explode("following").alias("neighbour"))
        )
        return materialize(
            self.counted(self._listed.union(_as_pairs(neighbours, "neighbour")))
        )

    def counted(self, candidates: DataFrame) -> DataFrame:
        """Add shared hot members to n_shared, counting once per distinct pair of fingerprints."""
        keys = ["small_crowd", "large_crowd"]
        pairs = materialize(_added_up(candidates))
        pairs = pairs.selectExpr(
            "*", "small.crowd AS small_crowd", "large.crowd AS large_crowd"
        )
        distinct_keys = materialize(pairs.select(*keys).distinct())
        members = self._crowd_members
        shared_counts = materialize(
            skew_join(
                distinct_keys,
                members.toDF("small_crowd", "member"),
                keys[:1],
                salt_by=keys,
            )
            .join(
                members.toDF("large_crowd", "member"),
                ["large_crowd", "member"],
                "left_semi",
            )
            .groupBy(*keys)
            .agg(F.expr("count(*) AS n_busy"))
        )
        joined = skew_join(
            pairs, shared_counts, keys, "left", salt_by=["small", "large"]
        )
        total_expr = "n_shared + coalesce(n_busy, 0) AS n_shared"
        return joined.selectExpr("small", "large", total_expr).filter("n_shared > 0")

    @cached_property
    def _crowd_members(self) -> DataFrame:
        return materialize(self.postings.select("item.crowd", "member").distinct())


def _top_k_by_similarity(pairs: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("id").orderBy(F.desc("similarity"), "other_id")
    return (
        pairs.selectExpr(
            "stack(2, small.id, large.id, large.id, small.id) AS (id, other_id)",
            "n_shared",
            "n_shared / (small.size + large.size - n_shared) AS similarity",
        )
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= k)
        .select("id", "rank", "other_id", "n_shared", "similarity")
    )


def most_similar_sets(
    memberships: DataFrame, k: int, *, max_listed: int = MAX_LISTED_SETS
) -> DataFrame:
    """Return the exact top `k` matches for each set by Jaccard similarity.

    `memberships` has two non-null columns: set id and member. Returns id, rank, other_id, n_shared
    and similarity. Ties are broken by ascending other_id.
    """
    overlaps = _Overlaps(memberships, max_listed)
    pairs = overlaps.first_pairs(k)
    if overlaps.has_busy_members:
        lower_bounds = (
            _top_k_by_similarity(pairs, k)
            .filter(F.col("rank") == k)
            .selectExpr("id", "similarity AS floor")
        )
        probes = overlaps.postings.join(
            materialize(lower_bounds), F.expr("item.id = id"), "left"
        )
        probes = materialize(
            probes.fillna(0, "floor").filter("depth / item.size >= floor")
        )
        candidates = (
            _join_representatives(
                probes, _select_representatives(overlaps.postings, k + 1)
            )
            .withColumn("most", F.expr(_MAX_SHARED_EXPR))
            .filter("most / (item.size + other.item.size - most) >= floor")
        )
        new_pairs = _as_pairs(candidates, "other.item").join(
            pairs, ["small", "large"], "left_anti"
        )
        pairs = pairs.union(overlaps.counted(new_pairs))
    return _top_k_by_similarity(pairs, k)


def find_linking_pairs(
    memberships: DataFrame, min_shared: int, *, max_listed: int = MAX_LISTED_SETS
) -> DataFrame:
    """Return pairs of sets with at least `min_shared` common members.

    Transitively connected pairs may be omitted; the result has the same connected components as
    the full edge list. See `most_similar_sets` for the schema of `memberships`.
    """

    def to_edges(pairs: DataFrame) -> DataFrame:
        endpoints = "small.id AS id", "large.id AS other_id"
        return pairs.filter(F.col("n_shared") >= min_shared).selectExpr(*endpoints)

    overlaps = _Overlaps(memberships, max_listed)
    edges = to_edges(overlaps.first_pairs(1))
    if not overlaps.has_busy_members:
        return edges
    postings = (
        overlaps.postings.filter(F.col("depth") >= min_shared)
        .join(connected_components(edges), F.expr("item.id = node"), "left")
        .withColumn("component", F.expr("coalesce(parent, item.id)"))
    )
    # Skip comparisons within each member's largest component; those sets are already connected.
    sizes = postings.groupBy("member", "component").count()
    largest = sizes.groupBy("member").agg(
        F.expr("max(struct(count, component)).component largest")
    )
    postings = materialize(
        skew_join(postings, materialize(largest), ["member"], salt_by=["item"])
    )
    representatives = _select_representatives(postings, 1)
    outside_largest = F.expr("component != largest")
    candidates = (
        _join_representatives(postings.filter(outside_largest), representatives)
        .union(
            _join_representatives(
                postings.filter(~outside_largest),
                representatives.filter(outside_largest),
            )
        )
        .filter(f"component != other.component AND {_MAX_SHARED_EXPR} >= {min_shared}")
    )
    return edges.union(to_edges(overlaps.counted(_as_pairs(candidates, "other.item"))))
