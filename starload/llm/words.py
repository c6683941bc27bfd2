"""Vectorised word splitting for text batches within a task, avoiding a Python object per word."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from starload.llm.arrays import (
    lengths_to_bounds,
    concat_ranges,
    run_bounds,
    unpack_binary,
)

# Three alternative sets of word separator bytes. Non-ASCII characters are never separators.
WHITE_SPACE = b" \t\n\x0b\x0c\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
NOT_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())

CHUNK_BYTES = 1 << 20
_BYTES_PER_ROW = 128


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts, in order.

    Text i contains words bounds[i]:bounds[i + 1]. A word's code is its index into the distinct
    `spellings`, and `starts` and `ends` are its byte offsets within its text.
    """

    spellings: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spelling_hashes(self) -> np.ndarray:
        spellings = self.spellings.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, spellings), np.uint64, len(spellings)
        )

    def hashes(self) -> np.ndarray:
        return self.spelling_hashes()[self.codes]

    def windows(self, size: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of each sliding window of `size` words, and the count per text."""
        n_windows = np.maximum(self.counts - size + 1, 0)
        return concat_ranges(self.bounds[:-1], n_windows), n_windows


def split_words(
    texts: pa.Array | pa.ChunkedArray,
    separators: bytes = WHITE_SPACE,
    *,
    fold_case: bool = True
) -> Words:
    """Split texts on runs of separators, lowercasing ASCII if `fold_case`. Nulls yield no words."""
    data, offsets = unpack_binary(texts, np.uint8)
    data = data.tobytes().lower() if fold_case else data.tobytes()
    in_word = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    buffers = map(
        pa.py_buffer,
        (lengths_to_bounds(ends - starts), data.translate(None, separators)),
    )
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, *buffers])
    encoded = words.dictionary_encode()
    bounds = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(bounds))
    starts -= text_starts
    ends -= text_starts
    return Words(encoded.dictionary, encoded.indices.to_numpy(), starts, ends, bounds)


def slice_by_size(n_bytes: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield the same slices as `slice_texts`, given only the byte length of each text."""
    sizes = n_bytes.fill_null(0).to_numpy() + _BYTES_PER_ROW
    for start, end in pairwise(
        run_bounds(lengths_to_bounds(sizes)[:-1] // max_bytes).tolist()
    ):
        yield slice(start, end)


def slice_texts(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield row slices of about `max_bytes` to bound memory use. A text is never split."""
    return slice_by_size(pc.binary_length(texts), max_bytes)


def in_chunks(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks based on the byte size of their `text` column."""
    for batch in batches:
        for row_slice in slice_texts(batch["text"], max_bytes):
            yield batch[row_slice]
