import os
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starload.llm import packing
from starload.llm import vocabulary as vocabularies
from starload.llm.packing import assemble_sequences, split_into_pieces, place_pieces
from starload.llm.patterns import plan_packing, shortest_pack_first
from starload.llm.vocabulary import load_vocabulary, get_task_encoder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_long_documents,
    generate_words,
    make_batch_size_guard,
)

TOKENIZER_FILE = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def library_ids():
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary(TOKENIZER_FILE, by_word=True)


def numbers(ids):
    return np.frombuffer(ids, "<u4").tolist()


@settings(deadline=None)
@given(st.lists(st.integers(1, 20), max_size=60))
def test_patterns_match_sequential_greedy_packing(lengths):
    packs = []
    for length in sorted(lengths, reverse=True):
        if not packs or min(packs) + length > 20:
            packs.append(0)
        packs[packs.index(min(packs))] += length
    patterns = shortest_pack_first(Counter(lengths), 20)
    assert sorted(p.used for p in patterns for _ in range(p.count)) == sorted(packs)
    packed_lengths = [
        length for p in patterns for length, n in p.runs for _ in range(n * p.count)
    ]
    assert sorted(packed_lengths) == sorted(lengths)


@pytest.mark.parametrize("length", [1, 100, 700, 1025, 1500, 2047])
def test_padding_is_bounded_for_equal_length_documents(length):
    plan = plan_packing(0, {length: 10**10}, 2048, 0.01)
    assert plan.n_sequences * 2048 <= 1.0101 * length * 10**10


def test_per_word_encoding_matches_reference_tokenizer(
    spark, vocabulary, library_ids, monkeypatch
):
    monkeypatch.setattr(vocabularies, "_REMEMBERED_BYTES", 3000)
    rng = Random(0)
    encode = get_task_encoder(spark, vocabulary)
    symbols = [*"aesA'1.  \n\t\x01\x1c\x85\u00a0\u0301Σİ漢🙂", "<|endoftext|>", "'ll"]
    for _ in range(30):
        texts = [
            *EDGE_CASE_TEXTS[:7],
            *("".join(rng.choices(symbols, k=30)) for _ in range(9)),
        ]
        if rng.random() < 0.5:
            texts = [text and text.replace("\x01", "") for text in texts]
        encoded = encode(pa.array(texts)).to_pylist()
        assert list(map(numbers, encoded)) == list(map(library_ids, texts))


def test_caches_new_words_without_copying_existing_entries(
    spark, vocabulary, library_ids
):
    encode = get_task_encoder(spark, vocabulary)
    pool = pa.default_memory_pool()
    for start in range(0, 50_000, 5000):
        encode(pa.array([" ".join(f"{n:020}" for n in range(start, start + 5000))]))
    text = f"{49_999:020} unheard {7:020} of {25_000:020}"
    allocated_before = pool.total_bytes_allocated()
    (ids,) = encode(pa.array([text])).to_pylist()
    assert pool.total_bytes_allocated() - allocated_before < 1 << 20
    assert numbers(ids) == library_ids(text)


def test_encodes_untruncated_texts_in_bounded_batches(spark, vocabulary, monkeypatch):
    monkeypatch.setattr(packing, "in_chunks", make_batch_size_guard(4 << 20))
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    pieces, _ = split_into_pieces(
        make_long_documents(spark, 1000, 2000), vocabulary, end_id=1
    )
    n_tokens = dict(pieces.groupBy("doc_id").sum("length").collect())
    assert n_tokens == dict.fromkeys(range(1000), 2001)
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_limit
    )


@pytest.mark.parametrize("capacity, n_words", [(2048, 60_000), (64, 30), (50, 0)])
def test_sequences_contain_each_token_exactly_once(
    spark, vocabulary, library_ids, many_tasks, capacity, n_words
):
    rng = Random(capacity)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(rng, n_words)),
        "a " * (capacity - 1),
        *["a " * 33] * 70,
    ]
    rows = list(
        enumerate(texts + [" ".join(generate_words(rng, n * n)) for n in range(12)])
    )
    rows += [rows[3], (None, "no id")]
    pieces, plan = split_into_pieces(
        documents(spark, rows), vocabulary, end_id=1, capacity=capacity
    )
    placements = place_pieces(pieces, plan)
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(placements, capacity, 7).collect()
    }
    assert sorted(sequences) == list(range(plan.n_sequences))

    actual = Counter()
    used_offsets = defaultdict(list)
    for piece in placements.collect():
        ids = numbers(sequences[piece.sequence_id].ids)[piece.offset :][: piece.length]
        assert ids == numbers(piece.ids)
        actual.update(
            (piece.doc_id, piece.doc_tokens, *entry)
            for entry in enumerate(ids, piece.start)
        )
        used_offsets[piece.sequence_id] += range(
            piece.offset, piece.offset + piece.length
        )
    encoded_docs = [(doc_id, [*library_ids(text), 1]) for doc_id, text in rows]
    assert actual == Counter(
        (doc_id, len(ids), *entry)
        for doc_id, ids in encoded_docs
        for entry in enumerate(ids)
    )
    for sequence_id, row in sequences.items():
        assert (
            sorted(used_offsets[sequence_id]) == list(range(row.n_tokens))
            and row.n_tokens <= capacity
        )
        n_padding = 0 if row.n_tokens.bit_count() == 1 else capacity - row.n_tokens
        assert numbers(row.ids)[row.n_tokens :] == [7] * n_padding
    assert (len(sequences) - 1) * capacity <= 1.01 * actual.total()


def test_empty_input(spark, vocabulary):
    assert (
        place_pieces(
            *split_into_pieces(documents(spark, []), vocabulary, end_id=1)
        ).collect()
        == []
    )
