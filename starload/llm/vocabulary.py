"""Pretrained tokenizers for Spark tasks: `tokenizers` for .json files, `sentencepiece` for .model."""

import hashlib
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from starload.errors import SettingsError
from starload.llm.arrays import lengths_to_bounds, pack_binary, unpack_binary
from starload.llm.words import split_words

# Maps valid UTF-8 texts to their token ids, packed as little-endian uint32.
Encoder = Callable[[pa.Array], pa.Array]

ID_TYPE = np.dtype("<u4")

_LIBRARIES = {".json": tokenizers, ".model": sentencepiece}
_REMEMBERED_BYTES = 48 << 20
_PART_BYTES = 1 << 18
_WORDS_PER_CALL = 500
_WORD_SEPARATOR = "\x01"
# Sample text for detecting whether tokenization depends on context across whitespace.
_PROBE_TEXT = " It's  a\tprobe,\n\nof 12 wörds  . "


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, serialized and sent to tasks; see `load_vocabulary`."""

    kind: str
    content: bytes = field(repr=False)
    by_word: bool = False

    @property
    def digest(self) -> str:
        """The SHA-256 digest of the file type, library version and file contents."""
        version = f"{self.kind} {_LIBRARIES[self.kind].__version__} "
        return hashlib.sha256(version.encode() + self.content).hexdigest()


def _build_library_encoder(
    vocabulary: Vocabulary,
) -> Callable[[list[str]], list[list[int]]]:
    """Return the library's encoder, with special tokens, truncation and padding disabled."""
    if vocabulary.kind == ".model":
        processor = sentencepiece.SentencePieceProcessor(model_proto=vocabulary.content)
        return lambda texts: [processor.encode(text) for text in texts]
    # A task has one core, so stop the library from starting a thread per core on the machine.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = tokenizers.Tokenizer.from_buffer(vocabulary.content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


def _pack_ids(id_lists: Sequence[list[int]]) -> pa.Array:
    bounds = lengths_to_bounds(np.fromiter(map(len, id_lists), np.int64))
    return pack_binary(
        np.fromiter(chain.from_iterable(id_lists), ID_TYPE, bounds[-1]), bounds
    )


class _WordEncoder:
    """Encodes texts word by word, caching the token ids of each distinct word."""

    def __init__(self, vocabulary: Vocabulary):
        self._encode = _build_library_encoder(vocabulary)
        (self._mark,) = self._encode([_WORD_SEPARATOR])
        self._known = pa.schema(
            {"word": pa.large_binary(), "ids": pa.binary()}
        ).empty_table()

    def __call__(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts, fold_case=False)
        ids, bounds = unpack_binary(
            self._look_up(words.spellings).take(words.codes), ID_TYPE
        )
        return pack_binary(ids, bounds[words.bounds])

    def _look_up(self, spellings: pa.Array) -> pa.Array:
        while self._known.nbytes > _REMEMBERED_BYTES:
            # Evict the newer half of the cache, since frequent words tend to be cached first.
            self._known = self._known[: len(self._known) // 2]
        matches = pc.index_in(self._known["word"], spellings)
        hit_idx = matches.drop_null().to_numpy()
        indices = np.full(len(spellings), -1)
        indices[hit_idx] = np.arange(len(hit_idx))
        misses = spellings.filter(indices < 0)
        indices[indices < 0] = len(hit_idx) + np.arange(len(misses))

        texts = misses.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        starts = range(0, len(texts), _WORDS_PER_CALL)
        new_ids = [
            self._encode_words(texts[start : start + _WORDS_PER_CALL])
            for start in starts
        ]
        ids = [*self._known["ids"].filter(matches.is_valid()).chunks, *new_ids]
        if new_ids:
            self._remember(pa.table({"word": misses, "ids": pa.concat_arrays(new_ids)}))
        return pa.chunked_array(ids, pa.binary()).combine_chunks().take(indices)

    def _remember(self, entries: pa.Table) -> None:
        """Append to the cache without copying existing entries, except to compact a small tail."""
        batches = self._known.to_batches()
        small_tail = (
            [batches.pop()] if batches and batches[-1].nbytes < _PART_BYTES else []
        )
        compacted = pa.Table.from_batches(
            [*small_tail, *entries.to_batches()]
        ).combine_chunks()
        self._known = pa.Table.from_batches([*batches, *compacted.to_batches()])

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode words as one delimited text, or separately if the separator has no unique id."""
        if len(self._mark) == 1:
            (ids,) = self._encode([f" {_WORD_SEPARATOR} ".join([*words, ""])])
            ids = np.array(ids, ID_TYPE)
            sep_idx = np.flatnonzero(ids == self._mark[0])
            if len(sep_idx) == len(words):
                return pack_binary(
                    np.delete(ids, sep_idx),
                    np.append(0, sep_idx - np.arange(len(sep_idx))),
                )
        return _pack_ids(self._encode(words))


def _build_encoder(vocabulary: Vocabulary) -> Encoder:
    if vocabulary.by_word:
        return _WordEncoder(vocabulary)
    encode = _build_library_encoder(vocabulary)
    return lambda texts: _pack_ids(encode(texts.fill_null("").to_pylist()))


def load_vocabulary(
    name: str, folder: str | None = None, *, by_word: bool = False
) -> Vocabulary:
    """Read a tokenizer file from `folder`, which defaults to $TOKENIZER_DIR.

    Executors don't need the file. Set `by_word` for a tokenizer that discards whitespace and
    encodes each word independently: it produces the same ids several times faster.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise SettingsError("name the folder of the tokenizers, or set TOKENIZER_DIR")
    path = Path(folder, name)
    if path.suffix not in _LIBRARIES:
        raise SettingsError(f"{name} is neither a .json nor a .model tokenizer")
    vocabulary = Vocabulary(path.suffix, path.read_bytes(), by_word)
    if by_word:
        text_ids, *word_ids = _build_library_encoder(vocabulary)(
            [_PROBE_TEXT, *_PROBE_TEXT.split()]
        )
        if text_ids != list(chain.from_iterable(word_ids)):
            raise SettingsError(
                f"{name} gives other ids when a text is encoded word by word"
            )
    return vocabulary


def get_task_encoder(spark: SparkSession, vocabulary: Vocabulary) -> Encoder:
    """Return an encoder for use in tasks, built lazily once per Python worker."""
    # Workers reuse a broadcast value across tasks, so it serves as a per-worker cache.
    worker_cache = spark.sparkContext.broadcast({})

    def encode(texts: pa.Array) -> pa.Array:
        if not worker_cache.value:
            worker_cache.value["encoder"] = _build_encoder(vocabulary)
        return worker_cache.value["encoder"](texts)

    return encode
