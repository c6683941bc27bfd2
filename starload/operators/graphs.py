"""Join-based connected components and PageRank, materializing each iteration to shared storage."""

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starload.operators import spanning
from starload.operators.skew import skew_join
from starload.storage.scratch import materialize

# Pickle the helper module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(spanning)


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node has at most one parent and every parent is a root."""
    roles = links.selectExpr("stack(2, node, true, parent, false) AS (node, is_child)")
    node_statuses = roles.groupBy("node").agg(
        F.expr("any(is_child) AND count(*) > 1 AS is_unsettled")
    )
    return node_statuses.filter("is_unsettled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, parent) for each non-root node, where parent is its component's minimum id.

    `edges` has two columns of node ids. Each iteration merges components within partitions, then
    uses pointer jumping (linking each node to its grandparent) to halve path lengths. Links are
    merged before the first shuffle, so a high-degree node has at most one link per partition.
    """
    links = edges.toDF("node", "parent")
    schema = links.schema
    links = links.mapInArrow(spanning.link_to_local_roots, schema)
    while True:
        partitioned_links = links.repartition("node").sortWithinPartitions("node")
        links = materialize(
            partitioned_links.mapInArrow(spanning.link_to_local_roots, schema)
        )
        if _is_star_forest(links):
            return links
        grandparents = (
            links.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
        )
        links = skew_join(links, grandparents, ["parent"], "left", salt_by=["node"])
        links = links.selectExpr("node", "coalesce(grandparent, parent) AS parent")


def with_clusters(
    nodes: DataFrame, edges: DataFrame, node: str, label: str
) -> DataFrame:
    """Add cluster_id (the minimum `label` in the node's component) and cluster_size to `nodes`."""
    parents = connected_components(edges).toDF(node, "_root")
    nodes_with_roots = nodes.join(parents, node, "left").withColumn(
        "_root", F.coalesce("_root", node)
    )
    nodes_with_roots = materialize(nodes_with_roots)
    clusters = nodes_with_roots.groupBy("_root").agg(
        F.min(label).alias("cluster_id"), F.expr("count(*) AS cluster_size")
    )
    return skew_join(nodes_with_roots, clusters, ["_root"], salt_by=[node]).drop(
        "_root"
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    *,
    iterations: int = 20,
    damping: float = 0.85,
    slice_edges: int = 100_000,
) -> DataFrame:
    """Run weighted PageRank for a fixed number of iterations and return (node, score).

    `nodes` has the column node, and `edges` has source, target and weight, with one row per pair.
    Scores start uniform and sum to 1. A dangling node's score is redistributed across all nodes.
    To limit skew, a high-degree node's edges are split into slices of about `slice_edges` edges.
    """
    n_nodes = nodes.count()
    if not n_nodes:
        return nodes.selectExpr("node", "CAST(NULL AS double) AS score")
    source_totals = edges.groupBy("source").agg(
        F.expr("sum(weight) AS total"),
        F.expr(f"ceil(count(*) / {slice_edges}) AS n_slices"),
    )
    transitions = skew_join(
        edges, source_totals, ["source"], salt_by=["target"]
    ).selectExpr(
        "source",
        "pmod(xxhash64(target), n_slices) AS slice",
        "target",
        f"{damping!r}D * weight / total AS share",
        "1L AS n_slices",
    )
    # Zero-weight self-loops keep every node and its slice count in each iteration's output.
    self_loops = nodes.join(source_totals, F.expr("source = node"), "left").selectExpr(
        "node", "0L", "node AS target", "0D", "coalesce(n_slices, 1) AS n_slices"
    )
    transitions = materialize(transitions.union(self_loops))
    scores = self_loops.selectExpr("node", "n_slices", f"{1 / n_nodes!r}D AS score")

    # Partition, sort and cache the edges once, so each iteration's join only shuffles the scores.
    transitions = (
        transitions.repartition("source", "slice")
        .sortWithinPartitions("source", "slice")
        .persist()
    )
    try:
        for _ in range(iterations):
            observation = Observation()
            slice_expr = "explode(sequence(0L, n_slices - 1)) AS slice"
            source_scores = scores.selectExpr("node AS source", slice_expr, "score")
            contributions = materialize(
                transitions.join(source_scores, ["source", "slice"])
                .groupBy(F.col("target").alias("node"))
                .agg(
                    F.expr("sum(share * score) AS received"),
                    F.expr("max(n_slices) AS n_slices"),
                )
                .observe(observation, F.expr("sum(received) AS total"))
            )
            # Redistribute the remaining score (teleportation and dangling nodes) uniformly.
            base_score = (1 - observation.get["total"]) / n_nodes
            scores = contributions.selectExpr(
                "node", "n_slices", f"received + {base_score!r}D AS score"
            )
    finally:
        transitions.unpersist()
    return scores.drop("n_slices")
