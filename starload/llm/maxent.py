"""Numerical routines for a hashed maximum-entropy language model, on sparse batches of tokens.

The model uses a 16-way hierarchical softmax: a token's probability is that of its class, times that
of its subclass given the class, and so on down to the token itself. Tokens are the leaves of the
tree, ordered by count. Frequent tokens are near the root, so the tree deepens with the vocabulary
while the average path stays short.

Each branch's prior comes from its corpus frequency. Four history features each add a row of 16
weights, looked up by hashing the feature with the node: the last word, the last two words, and
skip-grams for the second and third last. Based on Mikolov et al.,
"Strategies for Training Large Scale Neural Network Language Models", 2011.
"""

from collections.abc import Iterator
from functools import cached_property
from itertools import islice
from typing import NamedTuple

import numpy as np

from starload.llm.arrays import (
    aligned_empty,
    lengths_to_bounds,
    mix_hash,
    parent_indices,
)

BRANCHES = 16
N_FEATURES = 4

_BATCH_TOKENS = 2048
_BATCH_NODES = 4096
# Count visits for this many batches at a time, while one feature's counts are in the CPU cache.
_PREFETCH_BATCHES = 16
_LEARNING_RATE = 0.5
_PRIOR_VISITS = 30
# Damps a row's learning rate by its visits in a batch, so a text repeating a word can't overshoot.
_DAMPING = 0.5


class Tokens(NamedTuple):
    """Model inputs: each token's unit (its index in `Paths`) and its history hash per feature."""

    units: np.ndarray
    histories: np.ndarray

    def take(self, indices: np.ndarray) -> "Tokens":
        return self._make(
            (self.units.take(indices), self.histories.take(indices, axis=1))
        )

    def batches(self) -> Iterator[tuple[slice, "Tokens"]]:
        for start in range(0, len(self.units), _BATCH_TOKENS):
            rows = slice(start, start + _BATCH_TOKENS)
            yield rows, self._make((self.units[rows], self.histories[:, rows]))


def history_hashes(token_hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hash the history features of every token, given the 32-bit hashes of all tokens."""
    lags = [token_hashes]
    for _ in range(3):
        lags.append(np.roll(lags[-1], 1))
        lags[-1][bounds[:-1]] = 0
    _, lag1, lag2, lag3 = lags
    bigram = mix_hash(lag1.astype(np.uint64) << np.uint64(32) | lag2).astype(np.uint32)
    return np.stack([lag1, bigram, lag2, lag3])


class Paths(NamedTuple):
    """Root-to-leaf paths. The path of unit i is choices[bounds[i]:bounds[i + 1]].

    A choice is encoded as 16 * node + branch. Each node has a hash, and a prior probability for
    each branch in `shares`.
    """

    bounds: np.ndarray
    choices: np.ndarray
    hashes: np.ndarray
    shares: np.ndarray


class SoftmaxTree:
    """Hierarchical softmax tree, stored as runs of `sizes` equal-mass leaves by descending mass.

    The base-16 digits of a leaf's id are the branches on its path. Leaf i of run r has the id
    starts[r] + i * widths[r], so the mass of any branch can be computed from the runs alone.
    """

    def __init__(self, masses: np.ndarray, sizes: np.ndarray):
        self._masses_before = np.append(0, np.cumsum(masses * sizes))
        ideal_depths = np.log2(self._masses_before[-1] / masses) / np.log2(BRANCHES)
        # Depths always fit in the tree when rounded up. Round down as many as capacity allows.
        for slack in np.arange(32, -2, -1) / 32:
            self._depths = np.ceil(ideal_depths - slack).clip(1).astype(np.int64)
            self._height = int(self._depths.max())
            self.widths = BRANCHES ** (self._height - self._depths)
            self.starts = lengths_to_bounds(self.widths * sizes)
            if self.starts[-1] <= BRANCHES**self._height:
                break

    @property
    def last_leaf(self) -> int:
        return self.starts[-1] - self.widths[-1]

    def paths(self, leaves: np.ndarray) -> Paths:
        """Build the paths to `leaves` level by level, so working memory doesn't grow with depth."""
        depths = self._depths[np.searchsorted(self.starts, leaves, "right") - 1]
        bounds = lengths_to_bounds(depths)
        choices = np.empty(bounds[-1], np.int32)
        hashes = []
        priors = []
        for level in range(self._height):
            units = np.flatnonzero(depths > level)
            width = BRANCHES ** (self._height - level - 1)
            # A leading 1 keeps node ids unique across levels.
            prefixes = (BRANCHES**self._height + leaves[units]) // width
            nodes, node_indices = np.unique(prefixes // BRANCHES, return_inverse=True)
            node_indices += sum(map(len, hashes))
            choices[bounds[units] + level] = (
                node_indices * BRANCHES + prefixes % BRANCHES
            )
            hashes.append(mix_hash(nodes).astype(np.uint32))
            for batch in np.array_split(nodes, len(nodes) // _BATCH_NODES + 1):
                priors.append(self._shares(batch, width))
        return Paths(bounds, choices, np.concatenate(hashes), np.concatenate(priors))

    def _shares(self, nodes: np.ndarray, width: int) -> np.ndarray:
        bounds = (nodes[:, None] * BRANCHES + np.arange(BRANCHES + 1)) * width
        cum_mass = np.interp(
            bounds - BRANCHES**self._height, self.starts, self._masses_before
        )
        return (np.diff(cum_mass) / (cum_mass[:, -1:] - cum_mass[:, :1])).astype(
            np.float32
        )


def _allocate_workspace(paths: Paths, n_tokens: int) -> np.ndarray:
    """Allocate batch buffers for each feature, the odds and temporaries, with a row per choice."""
    n_choices = n_tokens * np.diff(paths.bounds).max()
    return aligned_empty((N_FEATURES + 2, n_choices, BRANCHES), np.float32)


class _Choices:
    """The branch choices for a batch of tokens, with their unnormalized probabilities (`odds`).

    Weights are read lazily on first access to `odds`. Both are valid until `workspace` is reused.
    """

    def __init__(
        self,
        weights: np.ndarray,
        paths: Paths,
        tokens: Tokens,
        workspace: np.ndarray | None = None,
    ):
        starts = paths.bounds.take(tokens.units)
        depths = paths.bounds.take(tokens.units + 1) - starts
        self.token = parent_indices(depths)
        indices = np.arange(len(self.token))
        choices = paths.choices.take(
            (starts - lengths_to_bounds(depths)[:-1]).take(self.token) + indices
        )
        self._nodes = (choices // BRANCHES).astype(np.intp)
        self.taken = (indices - self._nodes) * BRANCHES + choices

        rows_per_feature = len(weights) // N_FEATURES
        hashes = tokens.histories.take(self.token, axis=1)
        hashes += paths.hashes.take(self._nodes)
        hashes &= rows_per_feature - 1
        hashes += rows_per_feature * np.arange(N_FEATURES, dtype=np.uint32)[:, None]
        self.rows = hashes.astype(np.intp)

        workspace = (
            _allocate_workspace(paths, len(depths)) if workspace is None else workspace
        )
        *self.weights, self._sums, self.spare = workspace[:, : len(indices)]
        self._table, self._shares = weights, paths.shares

    @cached_property
    def odds(self) -> np.ndarray:
        # Indices are always in range; "clip" just avoids the copy `take` makes in its default mode.
        gathered = (
            self._table.take(r, 0, out, "clip")
            for r, out in zip(self.rows, self.weights)
        )
        odds = np.add(next(gathered), next(gathered), out=self._sums)
        for feature_weights in gathered:
            odds += feature_weights
        np.exp(odds.clip(-20, 20, out=odds), out=odds)
        odds *= self._shares.take(self._nodes, 0, self.spare, "clip")
        return odds

    @cached_property
    def totals(self) -> np.ndarray:
        return self.odds @ np.ones(BRANCHES, np.float32)


def unit_log10_probs(weights: np.ndarray, paths: Paths, tokens: Tokens) -> np.ndarray:
    """Return the log10 probability of each token's unit, given its history."""
    scores = np.empty(len(tokens.units))
    workspace = _allocate_workspace(paths, _BATCH_TOKENS)
    for rows, batch in tokens.batches():
        choices = _Choices(weights, paths, batch, workspace)
        branch_probs = choices.odds.take(choices.taken) / choices.totals
        scores[rows] = np.bincount(choices.token, np.log10(branch_probs))
    return scores


def _record_visits(
    visits: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Increment the visit counts of `rows` in place.

    Return each visit's negated learning rate, and the positions of duplicates in `rows` (all but
    the last occurrence of each row).
    """
    old_counts = visits.take(rows)
    np.add.at(visits, rows, visits.dtype.type(1))
    new_counts = visits.take(rows)
    n_visits = new_counts - old_counts
    repeated_positions = np.flatnonzero(n_visits > 1)
    # Temporarily overwrite each repeated row's count with the position of its last occurrence.
    repeated_rows = rows.take(repeated_positions)
    visits[repeated_rows] = repeated_positions
    duplicates = repeated_positions.compress(
        visits.take(repeated_rows) != repeated_positions
    )
    visits[repeated_rows] = new_counts.take(repeated_positions)
    decay = np.sqrt(_PRIOR_VISITS + old_counts.astype(np.float32))
    decay += _DAMPING * n_visits.astype(np.float32)
    return -_LEARNING_RATE / decay, duplicates


def _apply_gradient_step(
    weights: np.ndarray, choices: _Choices, *visit_stats: tuple[np.ndarray, np.ndarray]
) -> None:
    """Apply one batch's gradient step, given the result of `_record_visits` for each feature."""
    row_view = weights.view(f"V{weights[0].nbytes}").reshape(-1)
    pair_view = weights.view(np.complex64).reshape(-1)
    gradient = choices.odds
    gradient /= choices.totals[:, None]
    gradient.reshape(-1)[choices.taken] -= 1
    # With two columns, matmul expands each rate across its row faster than broadcasting does.
    padded_rates = np.zeros((len(gradient), 2), np.float32)
    ones = np.ones((2, BRANCHES), np.float32)
    for rows, old_weights, (rates, duplicates) in reversed(
        list(zip(choices.rows, choices.weights, visit_stats))
    ):
        padded_rates[:, 0] = rates
        steps = np.matmul(padded_rates, ones, out=choices.spare)
        steps *= gradient
        extra_steps = steps.take(duplicates, axis=0).view(pair_view.dtype).T
        # Apply each row's last step in bulk, then scatter-add the rest two columns at a time.
        steps += old_weights
        row_view[rows] = steps.view(row_view.dtype).reshape(-1)
        indices = (
            rows.take(duplicates) * len(extra_steps)
            + np.arange(len(extra_steps))[:, None]
        )
        np.add.at(pair_view, indices.reshape(-1), extra_steps.reshape(-1))


def run_sgd(
    weights: np.ndarray, visits: np.ndarray, paths: Paths, tokens: Tokens
) -> None:
    """Run mini-batch SGD in place. Each weight row's learning rate decays with its `visits`."""
    workspace = _allocate_workspace(paths, _BATCH_TOKENS)
    batches = (
        _Choices(weights, paths, batch, workspace) for _, batch in tokens.batches()
    )
    while prefetched := list(islice(batches, _PREFETCH_BATCHES)):
        visit_stats = [
            [_record_visits(visits, choices.rows[f]) for choices in prefetched]
            for f in range(N_FEATURES)
        ]
        for batch in zip(prefetched, *visit_stats):
            _apply_gradient_step(weights, *batch)
