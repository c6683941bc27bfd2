"""Exact Jaccard self-join on word shingles, and near-duplicate grouping based on its matches.

1. Count shingles across the corpus. A shingle that occurs once can't be in any intersection, so
   each document is reduced to its size and shared shingles. This step prunes most documents.
2. Deduplicate identical shingle sets, using the document with the smallest id as representative.
3. Index representatives by token-combination prefixes (see `signatures`). Candidates that share a
   signature and pass its size and position filters are verified by set intersection.

Words are split on ASCII whitespace, with A to Z lower-cased. A text shorter than one shingle
yields a single shingle of all its words. Shingles are compared by 64-bit hashes.
"""

from dataclasses import dataclass
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.llm.arrays import RollingHasher, lengths_to_bounds, list_array
from starload.llm.blocks import (
    BLOCK_BYTES,
    CountLookup,
    partition_into_blocks,
    map_with_counts,
)
from starload.llm.signatures import PrefixScheme
from starload.llm.staging import keeps_only_result
from starload.llm.words import split_words
from starload.operators.graphs import connected_components
from starload.operators.skew import skew_join
from starload.storage.scratch import materialize

_SHINGLE_SETS_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, shared array<long>, "
    "prefix array<struct<signature: long, reach: long>>"
)
_SIZE_FILTER = "n_shingles <= other.reach AND other.n_shingles <= reach"


@dataclass(frozen=True)
class SimilarityConfig:
    """Join settings. Documents match if their Jaccard similarity is at least `percent` percent.

    `class_limits` are the count thresholds for the shingle frequency classes in `signatures`.
    Neither `class_limits` nor `block_bytes` affects the results.
    """

    shingle_words: int = 5
    percent: int = 80
    class_limits: tuple[int, ...] = tuple(32**power for power in range(1, 7))
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be 1 to 100 percent"
            )


class JaccardJoinResult(NamedTuple):
    """All matches, with identical shingle sets collapsed to avoid redundant pairs.

    `pairs` has doc_id, other_id (the larger), n_common and similarity for matching representatives.
    `members` has doc_id and representative for each document with an id and at least one word.
    """

    pairs: DataFrame
    members: DataFrame


def _build_shingle_sets(
    texts: pa.ChunkedArray, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of each text, sorted, and their bounds."""
    words = split_words(texts)
    lengths = words.counts.clip(1, shingle_words)
    starts, n_shingles = words.windows(lengths)
    shingles = RollingHasher(words.hashes())(starts, np.repeat(lengths, n_shingles))
    bounds = lengths_to_bounds(n_shingles)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[bounds] = True
    return shingles[is_first[:-1]], lengths_to_bounds(is_first[:-1])[bounds]


def _summarize_shingle_sets(
    similarity: SimilarityConfig, block: pa.Table, count_of: CountLookup
) -> pa.Table:
    """Return one summary row per document.

    Within a block, only the first document of each shingle set that could match gets a prefix.
    """
    scheme = PrefixScheme(similarity.percent, similarity.class_limits)
    block = block.sort_by("doc_id")
    shingles, bounds = _build_shingle_sets(block["text"], similarity.shingle_words)
    counts = count_of(shingles)
    sizes = np.diff(bounds)
    n_shared = np.diff(lengths_to_bounds(counts > 1)[bounds])
    is_eligible = block["doc_id"].is_valid().to_numpy() & (
        block["copy_no"].to_numpy() == 0
    )
    is_candidate = is_eligible & (sizes > 0) & (n_shared >= scheme.least_overlap(sizes))
    digests = [
        xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(bounds.tolist())
    ]

    prefixes = {None: (shingles[:0], sizes[:0])}
    n_signatures = np.zeros_like(sizes)
    for row in np.flatnonzero(is_candidate):
        if digests[row] not in prefixes:
            span = slice(bounds[row], bounds[row + 1])
            prefixes[digests[row]] = prefix = scheme.signatures(
                shingles[span], counts[span]
            )
            n_signatures[row] = len(prefix[0])
    signatures, size_limits = map(np.concatenate, zip(*prefixes.values()))
    entries = pa.StructArray.from_arrays(
        [signatures.view(np.int64), size_limits], ["signature", "reach"]
    )
    shared = shingles[(counts > 1) & np.repeat(n_signatures > 0, sizes)]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "n_shingles": sizes,
            "digest": digests,
            "shared": list_array(
                shared.view(np.int64), lengths_to_bounds(n_shared * (n_signatures > 0))
            ),
            "prefix": list_array(entries, lengths_to_bounds(n_signatures)),
        }
    )


class _SignatureIndex:
    """The corpus's shingle sets, with an inverted index from signatures to representatives."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig):
        self._percent = similarity.percent
        self.sets = materialize(
            map_with_counts(
                partition_into_blocks(docs, similarity.block_bytes),
                lambda block: _build_shingle_sets(
                    block["text"], similarity.shingle_words
                )[0],
                partial(_summarize_shingle_sets, similarity),
                _SHINGLE_SETS_SCHEMA,
            )
        )
        digests = self.sets.filter("doc_id IS NOT NULL AND n_shingles > 0")
        digests = digests.select("doc_id", "digest")
        representatives = digests.groupBy("digest").agg(
            F.min("doc_id").alias("representative")
        )
        self.members = skew_join(
            digests, representatives, ["digest"], salt_by=["doc_id"]
        ).drop("digest")
        self._indexed = materialize(
            self.sets.filter("size(prefix) > 0").join(
                representatives.toDF("digest", "doc_id"),
                ["digest", "doc_id"],
                "left_semi",
            )
        )
        self.postings = materialize(self._useful_postings())

    def _useful_postings(self) -> DataFrame:
        """Return the postings that could pass the size filter with another of the same signature.

        The `other` column holds the signature's pivot: its posting with the largest margin between
        `reach` (the maximum size of a match) and its own size.
        """
        postings = self._indexed.select("doc_id", "n_shingles", F.inline("prefix"))
        signature_stats = (
            postings.groupBy("signature")
            .agg(
                F.expr("count(*) AS n_postings"),
                F.expr("min(n_shingles) AS least_size"),
                F.expr("max(reach) AS most_reach"),
                F.expr(
                    "min(struct(n_shingles - reach, doc_id, n_shingles, reach)) AS other"
                ),
            )
            .filter("n_postings > 1 AND least_size <= most_reach")
        )
        return (
            skew_join(postings, signature_stats, ["signature"], salt_by=["doc_id"])
            .filter("least_size <= reach AND n_shingles <= most_reach")
            .select("signature", "doc_id", "n_shingles", "reach", "other")
        )

    def verified(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate pairs (posting and `other`) that meet the similarity threshold."""
        pairs = candidates.filter(
            f"doc_id != other.doc_id AND {_SIZE_FILTER}"
        ).selectExpr(
            "least(doc_id, other.doc_id) AS doc_id",
            "greatest(doc_id, other.doc_id) AS other_id",
        )
        pairs = materialize(pairs.distinct())
        sets = self._indexed.select("doc_id", "n_shingles", "shared")
        other_sets = sets.toDF("other_id", "other_size", "other_shared")
        joined = skew_join(pairs, sets, ["doc_id"], salt_by=["other_id"])
        joined = skew_join(
            joined, other_sets, ["other_id"], salt_by=["doc_id"], measured_on=pairs
        )
        n_common = F.size(F.array_intersect("shared", "other_shared")).cast("long")
        total_size = F.col("n_shingles") + F.col("other_size")
        similarity = F.col("n_common") / (total_size - F.col("n_common"))
        return (
            joined.withColumn("n_common", n_common)
            .filter(
                F.col("n_common") * (100 + self._percent) >= self._percent * total_size
            )
            .select("doc_id", "other_id", "n_common", similarity.alias("similarity"))
        )


def _join_on_signature(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join two sets of postings on signature, nesting the right side in the `other` struct."""
    right = right.drop("other").select("signature", F.struct("*").alias("other"))
    return skew_join(left.drop("other"), right, ["signature"], salt_by=["doc_id"])


def _with_component(rows: DataFrame, parents: DataFrame) -> DataFrame:
    joined = rows.join(parents.toDF("doc_id", "component_id"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _pair_across_components(postings: DataFrame, parents: DataFrame) -> DataFrame:
    """Pair postings that share a signature but belong to different components.

    Each signature's largest component is on only one side of the join, so it is never self-joined.
    """
    postings = _with_component(postings.drop("other"), parents)
    largest = (
        postings.groupBy("signature", "component_id")
        .count()
        .groupBy("signature")
        .agg(
            F.expr("max(struct(count, component_id)).component_id AS largest"),
            F.expr("count(*) AS n_components"),
        )
        .filter("n_components > 1")
    )
    candidates = materialize(
        skew_join(postings, largest, ["signature"], salt_by=["doc_id"])
    )
    pairs = _join_on_signature(candidates, candidates.filter("component_id != largest"))
    return pairs.filter("component_id = largest OR component_id < other.component_id")


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> JaccardJoinResult:
    """Return all matching pairs of distinct shingle sets, and the documents that have each set.

    n near duplicates yield up to n * (n - 1) / 2 pairs; `near_duplicate_groups` avoids listing
    them. Documents with no words or a null id are excluded. Rows that share an id are treated as
    one document with several texts.
    """
    index = _SignatureIndex(docs, similarity)
    candidates = _join_on_signature(index.postings, index.postings).filter(
        "doc_id < other.doc_id"
    )
    return JaccardJoinResult(index.verified(candidates), index.members.distinct())


@keeps_only_result
def near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's doc_id, n_shingles and component_id (the smallest id in its component).

    Each posting is first verified against its signature's pivot, which connects a cluster of near
    duplicates in linear time. The second pass verifies only cross-component candidates, but does
    so exhaustively, so the groups are the same as with the full join.

    A null or blank text has no shingles and forms a singleton group. A row with a null id matches
    nothing and has no component. Rows that share an id, including duplicate rows, are one document
    that can match on any of its texts. Empty input gives an empty result.
    """
    index = _SignatureIndex(docs, similarity)
    edge_cols = ["doc_id", "other_id"]
    clusters = connected_components(index.verified(index.postings).select(edge_cols))
    cross_edges = index.verified(
        _pair_across_components(index.postings, clusters)
    ).select(edge_cols)
    duplicate_edges = index.members.filter("doc_id != representative")
    parents = connected_components(clusters.union(cross_edges).union(duplicate_edges))
    return _with_component(index.sets.select("doc_id", "n_shingles"), parents)
