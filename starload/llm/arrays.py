"""NumPy and Arrow helpers for ragged arrays: variable-length lists stored in one flat array.

List offsets are given by `bounds`: list i is values[bounds[i] : bounds[i + 1]].
"""

import numpy as np
import pyarrow as pa

# The odd 64-bit golden ratio constant, its modular inverse, and the SplitMix64 multipliers.
_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 2**64)
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
_CACHE_LINE = 64


def aligned_empty(shape: tuple[int, ...], dtype: type) -> np.ndarray:
    """Allocate a cache-aligned array, so a row the size of a cache line never spans two lines."""
    buffer = np.empty(np.prod(shape) * np.dtype(dtype).itemsize + _CACHE_LINE, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:])
    return bounds


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + length)."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Hash integers to unsigned 64-bit values."""
    hashes = values.astype(np.uint64) + np.uint64(_HASH_BASE)
    for multiplier in _MIX_MULTIPLIERS:
        hashes ^= hashes >> np.uint64(30)
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> np.uint64(31)
    return hashes


class RollingHasher:
    """Computes a position-independent hash of any slice of a hash sequence in constant time."""

    def __init__(self, hashes: np.ndarray):
        powers = np.full(len(hashes), _HASH_BASE, np.uint64).cumprod()
        self._unshift = np.full(
            len(hashes) + 1, _INVERSE_HASH_BASE, np.uint64
        ).cumprod()
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(hashes * powers, out=self._sums[1:])

    def __call__(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return (self._sums[starts + lengths] - self._sums[starts]) * self._unshift[
            starts
        ]


def list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each list into one binary value, which Spark transfers as opaque bytes."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into values and bounds, treating nulls as empty lists."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(memoryview(data)[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def search_sorted_keys(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return each key's index in `sorted_keys`, or `len(sorted_keys)` if it is missing."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64)
    index = np.searchsorted(sorted_keys, keys)
    return np.where(
        sorted_keys.take(index, mode="clip") == keys, index, len(sorted_keys)
    )
