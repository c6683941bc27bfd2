"""Task-local sparse suffix array operations: suffix sampling and sorted suffix comparison.

A *window* is `min_words` consecutive words. Its *anchor* is the start of its minimizer, the n-gram
with the smallest hash. This depends only on the window's contents, so identical windows have the
same anchor offset, and only suffixes that start at anchors need to be kept (about 1 in 18).
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from starload.llm.arrays import RollingHasher, parent_indices, concat_ranges, run_bounds
from starload.llm.words import Words

_POSITION_BITS = np.uint64(32)


class Anchors(NamedTuple):
    """Anchors as word offsets within a batch. Each anchor's windows span [`starts`, `ends`)."""

    grams: np.ndarray
    positions: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _grams_per_window(min_words: int) -> int:
    """Return the number of n-grams in a window.

    Each n-gram is a third of a window: long enough to be rare, short enough to keep anchors sparse.
    """
    return min_words - max(min_words // 3, 1) + 1


def words_per_anchor(min_words: int) -> int:
    """Return the average distance between anchors, in words."""
    return (_grams_per_window(min_words) + 1) // 2


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def choose_anchors(words: Words, hashes: np.ndarray, min_words: int) -> Anchors:
    """Return the anchors of all windows, breaking ties by the leftmost n-gram."""
    width = _grams_per_window(min_words)
    ngram_size = min_words - width + 1
    positions = np.arange(max(len(hashes) - ngram_size + 1, 0))
    ngrams = RollingHasher(hashes)(positions, ngram_size)
    sort_keys = ngrams >> _POSITION_BITS << _POSITION_BITS | positions.view(np.uint64)
    starts, _ = words.windows(min_words)
    minimizers = _sliding_minimum(sort_keys, width)[starts].astype(np.uint32)
    runs = run_bounds(minimizers)
    anchors = minimizers[runs[:-1]].astype(np.int64)
    return Anchors(
        ngrams[anchors], anchors, starts[runs[:-1]], starts[runs[1:] - 1] + min_words
    )


class _SortedRows:
    """Lexicographic ranks of a matrix's rows, with their longest common prefix (LCP) array."""

    def __init__(self, rows: np.ndarray):
        # Append the row index as a tiebreaker so that all rows are distinct.
        rows = np.column_stack([rows, np.arange(len(rows), dtype=rows.dtype)])
        rows = np.ascontiguousarray(rows)
        order = np.argsort(rows.view(f"V{rows.shape[1] * rows.itemsize}").ravel())
        self._rank = np.argsort(order)
        self._common = np.append(
            0, (rows[order[1:]] != rows[order[:-1]]).argmax(axis=1)
        )

    def classes(self, prefix_length: int) -> np.ndarray:
        """Return each row's equivalence class id, based on its first `prefix_length` values."""
        return np.cumsum(self._common < prefix_length)[self._rank]


def match_windows(
    hashes: np.ndarray, bounds: np.ndarray, anchor_offsets: np.ndarray, min_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Flag the windows of each suffix that also occur in an earlier suffix.

    Suffixes must be in corpus order, each given as the word hashes its windows cover, with
    `anchor_offsets` words before the anchor. Sorting them and comparing adjacent rows gives match
    lengths to the right of the anchor; doing the same in reverse gives those to the left. A window
    is a duplicate if a match covers both of its ends. Yields arrays of suffix indices, window
    offsets within the suffix, and duplicate flags.
    """
    width = _grams_per_window(min_words)
    lengths = np.diff(bounds)
    aligned = np.zeros((len(anchor_offsets), width - 1 + min_words), hashes.dtype)
    aligned[
        parent_indices(lengths), concat_ranges(width - 1 - anchor_offsets, lengths)
    ] = hashes
    right = _SortedRows(aligned[:, width - 1 :])
    left = _SortedRows(aligned[:, : width - 1][:, ::-1])
    for n_left in range(width):
        offsets = anchor_offsets - n_left
        rows = np.flatnonzero((offsets >= 0) & (offsets + min_words <= lengths))
        keys = right.classes(min_words - n_left) * (
            len(anchor_offsets) + 1
        ) + left.classes(n_left)
        is_repeat = np.ones(len(rows), bool)
        is_repeat[np.unique(keys[rows], return_index=True)[1]] = False
        yield rows, offsets[rows], is_repeat
