"""The partition-local step of connected components: contracting edges into star graphs."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_MAX_EDGES = 1 << 20


def _contract_to_stars(edges: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = pa.chunked_array(
        [batch[column] for column in ("node", "parent") for batch in edges]
    )
    nodes = pc.unique(endpoints).sort()
    src, dst = pc.index_in(endpoints, nodes).to_numpy().reshape(2, -1)
    root = np.arange(len(nodes))
    while (roots_differ := root[src] != root[dst]).any():
        src = root[src[roots_differ]]
        dst = root[dst[roots_differ]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    children = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.record_batch(
        [nodes.take(children), nodes.take(root[children])], ["node", "parent"]
    )


def link_to_local_roots(
    batches: Iterable[pa.RecordBatch], max_links: int = _MAX_EDGES
) -> Iterator[pa.RecordBatch]:
    """Rewrite (node, parent) edges so each node points to the minimum node of its local component.

    Edges are contracted in chunks of about `max_links` to bound memory use. The last node's edge is
    carried into the next chunk, so that when input is sorted by node, all its edges are merged.
    """
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= max_links:
            stars = _contract_to_stars(buffer)
            is_last_node = pc.equal(stars["node"], batch["node"][-1])
            yield stars.filter(pc.invert(is_last_node))
            buffer = [stars.filter(is_last_node)]
    if buffer:
        yield _contract_to_stars(buffer)
