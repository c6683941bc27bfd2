"""Shortest-pack-first histogram packing (SPFHP).

Identical packs are stored as a single *pattern* with a count, so the cost scales with pack capacity
rather than with the number of pieces. See Krell, Kosec, Perez and Fitzgibbon, "Efficient Sequence
Packing without Cross-contamination", 2021.
"""

import heapq
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from math import ceil
from typing import NamedTuple


class Pattern(NamedTuple):
    """`count` identical packs of `used` tokens each. `runs` holds (length, piece count) pairs."""

    used: int
    runs: tuple[tuple[int, int], ...]
    count: int


@dataclass(frozen=True)
class PackingPlan:
    """Packing patterns for documents split by `capacity`, with remainders split by `stride`."""

    capacity: int
    stride: int
    patterns: list[Pattern]

    @property
    def n_sequences(self) -> int:
        return sum(pattern.count for pattern in self.patterns)


def _extend_pattern(
    pattern: Pattern, length: int, n_pieces: int, count: int
) -> Pattern:
    runs = dict(pattern.runs)
    runs[length] = runs.get(length, 0) + n_pieces
    return Pattern(pattern.used + length * n_pieces, tuple(runs.items()), count)


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign each piece, longest first, to the shortest pack, or to a new one if it won't fit."""
    packs: list[Pattern] = []
    for length in sorted(histogram, reverse=True):
        n_pending = histogram[length]
        while n_pending and packs and packs[0].used + length <= capacity:
            shortest = heapq.heappop(packs)
            n_placed = min(n_pending, shortest.count)
            heapq.heappush(packs, _extend_pattern(shortest, length, 1, n_placed))
            if n_placed < shortest.count:
                heapq.heappush(
                    packs, shortest._replace(count=shortest.count - n_placed)
                )
            n_pending -= n_placed
        # No existing pack has room for the remaining pieces, so fill new packs one at a time.
        n_filled, n_leftover = divmod(n_pending, capacity // length)
        for n_pieces, count in ((capacity // length, n_filled), (n_leftover, 1)):
            if n_pieces and count:
                heapq.heappush(
                    packs, _extend_pattern(Pattern(0, (), 0), length, n_pieces, count)
                )
    return sorted(packs, reverse=True)


def plan_packing(
    n_full: int, remainders: Mapping[int, int], capacity: int, max_padding: float
) -> PackingPlan:
    """Build a packing plan for `n_full` full-capacity pieces and a histogram of `remainders`.

    Remainders are left unsplit if the sequence count exceeds the theoretical minimum by at most the
    fraction `max_padding`. Otherwise (e.g. when all are just over half a sequence long), the stride
    is halved until the plan is within that limit.
    """
    n_tokens = n_full * capacity + sum(
        length * count for length, count in remainders.items()
    )
    stride = capacity
    while True:
        histogram = Counter({capacity: n_full})
        for length, count in remainders.items():
            histogram[stride] += length // stride * count
            histogram[length % stride] += count
        del histogram[0]
        plan = PackingPlan(capacity, stride, shortest_pack_first(histogram, capacity))
        if stride == 1 or plan.n_sequences <= ceil(
            n_tokens / capacity * (1 + max_padding)
        ):
            return plan
        stride //= 2
