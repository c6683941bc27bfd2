from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from xxhash import xxh3_64_intdigest

from starload.llm import blocks
from starload.llm.blocks import partition_into_blocks, map_with_counts
from starload.llm.words import split_words
from tests.helpers import to_multiset
from tests.llm.corpus import documents, generate_words


@pytest.mark.parametrize("doc_id, text", [(7, "the same again " * 10), (None, None)])
def test_duplicate_rows_do_not_skew_blocks(spark, no_broadcasts, doc_id, text):
    rng = Random(0)
    rows = [(n, " ".join(generate_words(rng, 10))) for n in range(1000)] + [
        (doc_id, text)
    ] * 2001
    docs = documents(spark, rows)
    partitioned = partition_into_blocks(docs, block_bytes=8000).rows.collect()
    assert to_multiset((row.doc_id, row.text) for row in partitioned) == to_multiset(
        rows
    )
    assert [row.copy_no for row in partitioned if row.text == text].count(0) == 1
    block_sizes = Counter()
    for row in partitioned:
        block_sizes[row.block] += len(row.text or "") + 32
    assert max(block_sizes.values()) < 1.5 * 8000
    assert to_multiset(
        partition_into_blocks(docs.repartition(5), block_bytes=8000).rows
    ) == to_multiset(partitioned)


@pytest.mark.parametrize("fan_in", [3, 1000])
def test_each_block_receives_global_counts_for_its_keys(spark, monkeypatch, fan_in):
    monkeypatch.setattr(blocks, "_FAN_IN", fan_in)
    rng = Random(1)
    texts = [["everywhere", f"only{n}", *generate_words(rng, 1)] for n in range(60)]

    def hash_words(block):
        return split_words(block["text"]).hashes()

    def attach_counts(block, get_counts):
        hashes = hash_words(block)
        return pa.table({"word": hashes.view(np.int64), "n": get_counts(hashes)})

    partitioned = partition_into_blocks(
        documents(spark, enumerate(map(" ".join, texts))), block_bytes=300
    )
    assert partitioned.count > 3 * 3
    actual = map_with_counts(
        partitioned, hash_words, attach_counts, "word long, n long"
    ).collect()
    counts = Counter(
        xxh3_64_intdigest(word.encode()) for words in texts for word in words
    )
    expected = to_multiset(
        (word_hash, counts[word_hash]) for word_hash in counts.elements()
    )
    assert to_multiset((word_hash % 2**64, n) for word_hash, n in actual) == expected
