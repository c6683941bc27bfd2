"""Prefix filtering with k-wise token signatures: any two similar sets share at least one signature.

Tokens are sorted and partitioned into classes by corpus frequency. The rarest class produces
single-token signatures. Tokens in more frequent classes are hashed into groups, and each
k-combination within a group is a signature, which is far more selective than its individual tokens.
k is 2 for the second class and 3 for later classes.

If another set has none of the signatures built from n tokens of a group, it is missing at least
n - k + 1 of those tokens. The sum over all groups is the prefix's *coverage*. The prefix is
extended until its coverage exceeds the number of tokens a similar set can be missing. See Wang,
Xiao, Qin, Wang, Zhang and Ishikawa, "Local Similarity Search for Unstructured Text", SIGMOD 2016.

A class that is exhausted before reaching that coverage is also indexed by single tokens, so all of
them count towards the next class's coverage. This keeps bounds tight in large near-duplicate
clusters, where distinguishing tokens are also frequent, though far less so than the shared ones.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

from starload.llm.arrays import run_bounds

_MASK = 2**64 - 1
_MAX_COMBINATION_SIZE = 3
_TOKENS_PER_GROUP = 4


@dataclass(frozen=True)
class PrefixScheme:
    """Prefix filter for an inclusive similarity threshold of `percent`.

    `class_limits` holds the inclusive upper bounds of the token frequency classes.
    """

    percent: int
    class_limits: Sequence[int]

    def least_overlap(self, size: int | np.ndarray) -> int | np.ndarray:
        """Return the minimum token overlap between a set of this size and any similar set."""
        return -(-size * self.percent // 100)

    def signatures(
        self, tokens: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a sorted hash set's signatures and each one's reach (maximum candidate set size).

        Any two similar sets share a signature whose reach in each set is at least the other's size.
        Tokens that occur only once in the corpus produce no signature.
        """
        size = len(tokens)
        order = np.argsort(counts, kind="stable")
        tokens, counts = tokens[order], counts[order]
        classes = 1 + np.searchsorted(self.class_limits, counts)
        min_coverage = size - self.least_overlap(size) + 1

        n_single, kwise_sigs = 0, []
        for n_groups in self._group_counts(size):
            for start, end in pairwise(run_bounds(classes).tolist()):
                if (k := min(int(classes[start]), _MAX_COMBINATION_SIZE)) > 1:
                    sigs, coverage = _extend_prefix(
                        tokens[start:end], k, n_groups, start, min_coverage
                    )
                    kwise_sigs += sigs
                    if coverage == min_coverage:
                        break
                n_single = max(n_single, min(end, min_coverage))
                if end >= min_coverage:
                    break

        single_indices = np.flatnonzero(counts[:n_single] > 1)
        signatures, prior_coverage = np.array(kwise_sigs, np.uint64).reshape(-1, 2).T
        max_overlap = size - np.append(single_indices, prior_coverage.astype(np.int64))
        max_candidate_sizes = max_overlap * (100 + self.percent) // self.percent - size
        return np.append(tokens[single_indices], signatures), max_candidate_sizes

    def _group_counts(self, size: int) -> list[int]:
        """Return the per-class group counts for which a set of this size must generate signatures.

        Two sets are matched using the group count for the smaller set's size, rounded down to a
        power of two. The count grows with set size to limit the number of combinations per token.
        """
        powers = range(self.least_overlap(size).bit_length() - 1, size.bit_length())
        return sorted({max((1 << power) // _TOKENS_PER_GROUP, 1) for power in powers})


def _extend_prefix(
    tokens: np.ndarray, k: int, n_groups: int, coverage: int, min_coverage: int
) -> tuple[list[tuple[int, int]], int]:
    """Extend a prefix with one class's tokens until it reaches `min_coverage` or exhausts them.

    Returns the new (signature, preceding coverage) pairs and the final coverage.
    """
    groups, sigs = defaultdict(list), []
    for token in tokens.tolist():
        group = groups[(token >> 32) % n_groups]
        sigs += [
            (sum(combo, token) & _MASK, coverage)
            for combo in combinations(group, k - 1)
        ]
        group.append(token)
        coverage += len(group) >= k
        if coverage == min_coverage:
            break
    return sigs, coverage
