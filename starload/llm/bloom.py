"""A bounded-size Bloom filter, built with Spark and probed with NumPy or a broadcast join."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# 32 MiB. Beyond capacity the false positive rate rises, but there are no false negatives.
_MAX_CELLS = 1 << 22
# A broadcast join stores each cell as a row, which takes several times the memory.
_MAX_JOINED_CELLS = 1 << 20
# A hash's low bits select its cell; the six bits at each of these offsets select a bit within it.
_BIT_SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class BloomFilter:
    cells: np.ndarray

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return the indices of the unsigned hashes that may be in the set."""
        cells = self.cells[hashes.view(np.int64) & len(self.cells) - 1]
        candidates = np.flatnonzero(cells)
        for shift in _BIT_SHIFTS:
            bits = hashes[candidates] >> np.uint64(shift) & np.uint64(63)
            candidates = candidates[cells[candidates] >> bits & np.uint64(1) == 1]
        return candidates


def _bit_mask_sql(column: str) -> str:
    return " | ".join(
        f"shiftleft(1L, int({column} >> {shift} & 63))" for shift in _BIT_SHIFTS
    )


def _aggregate_cells(hashes: DataFrame, n_cells: int) -> DataFrame:
    return (
        hashes.toDF("hash")
        .groupBy(F.expr(f"hash & {n_cells - 1} AS cell"))
        .agg(F.expr(f"bit_or({_bit_mask_sql('hash')}) AS bits"))
    )


def build_bloom_filter(hashes: DataFrame) -> BloomFilter:
    """Build a Bloom filter from a single-column DataFrame of 64-bit hashes."""
    n_cells = min(1 << (8 * hashes.count()).bit_length(), _MAX_CELLS)
    nonzero_cells = _aggregate_cells(hashes, n_cells).toArrow()
    cells = np.zeros(n_cells, np.int64)
    cells[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return BloomFilter(cells.view(np.uint64))


def split_by_hashes(
    rows: DataFrame, key: str, hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose `key` may be in `hashes` and the rest, without shuffling them.

    `key` is a SQL expression for a 64-bit hash, and `hashes` has a single column of such hashes.
    """
    n_cells = min(1 << (hashes.count() // 4).bit_length(), _MAX_JOINED_CELLS)
    cells = F.broadcast(_aggregate_cells(hashes, n_cells))
    cell = F.expr(f"({key}) & {n_cells - 1}")
    mask = F.expr(_bit_mask_sql(f"({key})"))
    condition = (cells["cell"] == cell) & (cells["bits"].bitwiseAND(mask) == mask)
    return rows.join(cells, condition, "left_semi"), rows.join(
        cells, condition, "left_anti"
    )
