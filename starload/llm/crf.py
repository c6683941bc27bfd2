"""Batched inference for a linear-chain conditional random field (CRF)."""

from itertools import pairwise

import numpy as np

from starload.llm.arrays import lengths_to_bounds, parent_indices, concat_ranges


class Chains:
    """Sequences split into chains of at most `max_length` items, packed in time-major order.

    Items are ordered by time step, then by descending chain length, so each forward-backward step
    is one matrix product over contiguous rows.
    """

    def __init__(self, bounds: np.ndarray, max_length: int):
        seq_lengths = np.diff(bounds)
        n_chains = -(-seq_lengths // max_length)
        seq_ids = parent_indices(n_chains)
        chain_no = concat_ranges(np.zeros_like(n_chains), n_chains)
        self.starts = (
            bounds[seq_ids] + chain_no * seq_lengths[seq_ids] // n_chains[seq_ids]
        )
        lengths = np.diff(np.append(self.starts, bounds[-1]))
        n_active = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        sorted_starts = self.starts[np.argsort(-lengths, kind="stable")]
        self._order = sorted_starts[
            concat_ranges(np.zeros_like(n_active), n_active)
        ] + parent_indices(n_active)
        self._steps = [
            slice(*step) for step in pairwise(lengths_to_bounds(n_active).tolist())
        ]

    def forward_backward(
        self,
        emissions: np.ndarray,
        transitions: np.ndarray,
        start_potentials: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's marginal label probabilities and the expected transition counts.

        The arguments are potentials, not log-potentials. `emissions` is indexed by (item, label),
        `transitions` by (label, next label), and `start_potentials` by a chain's first label.
        """
        emissions = emissions.take(self._order, axis=0)
        ones = np.ones_like(transitions)
        forward = np.empty_like(emissions)
        backward = np.ones_like(emissions)
        forward_message = start_potentials[None, :]
        for step in self._steps:
            unnormalized = emissions[step] * forward_message[: step.stop - step.start]
            # Normalize each step to avoid underflow and overflow, with one scale for both passes.
            scale = unnormalized @ ones
            forward[step] = unnormalized / scale
            emissions[step] /= scale
            forward_message = forward[step] @ transitions

        transition_weights = np.zeros_like(transitions)
        for step, prev_step in pairwise(reversed(self._steps)):
            prev_rows = slice(prev_step.start, prev_step.start + step.stop - step.start)
            backward_message = emissions[step] * backward[step]
            backward[prev_rows] = backward_message @ transitions.T
            transition_weights += forward[prev_rows].T @ backward_message

        inverse_order = np.empty_like(self._order)
        inverse_order[self._order] = np.arange(len(inverse_order))
        return (forward * backward).take(
            inverse_order, axis=0
        ), transition_weights * transitions


def scores_to_potentials(scores: np.ndarray) -> np.ndarray:
    """Convert scores of shape (labels, items) to positive potentials of shape (items, labels)."""
    shifted = np.maximum(scores - scores.max(axis=0), -30)
    return np.ascontiguousarray(np.exp(shifted).T, np.float32)
