import os
from random import Random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starload.errors import SettingsError
from starload.llm.token_counts import count_tokens
from starload.llm.vocabulary import load_vocabulary
from tests.helpers import to_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_words

PIECES = "piece_bpe_32k.model"
BYTES = "byte_bpe_50k.json"


def expected_token_counts(tokenizer_name, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokenizer_name)
    texts = [text or "" for _, text in rows]
    if tokenizer_name == PIECES:
        encoded = sentencepiece.SentencePieceProcessor(model_file=path).encode(texts)
    else:
        encoded = Tokenizer.from_file(path).encode_batch(
            texts, add_special_tokens=False
        )
    byte_counts = (len(text.encode()) for text in texts)
    return to_multiset(
        zip((doc_id for doc_id, _ in rows), byte_counts, map(len, encoded))
    )


@pytest.fixture
def cache(tmp_path):
    return str(tmp_path / "cache")


def test_counts_match_each_tokenizer_with_shared_cache(spark, cache, no_broadcasts):
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                " ".join(generate_words(Random(0), 50_000)),
                *["copy"] * 20,
            ]
        )
    )
    rows += [rows[3], (None, "no id"), (None, "no id"), (3, "another text")]
    for tokenizer_name in (PIECES, BYTES):
        counts_df = count_tokens(
            documents(spark, rows), load_vocabulary(tokenizer_name), cache
        )
        assert to_multiset(counts_df) == expected_token_counts(tokenizer_name, rows)
    assert spark.read.parquet(cache).count() == 2 * len(
        {text or "" for _, text in rows}
    )


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, cache):
    vocabulary = load_vocabulary(PIECES)
    # Seed the cache with a fake count to verify that cached texts are not re-encoded.
    cached_df = spark.sql(
        "SELECT unhex(sha2('old', 256)) AS content_digest, 77L AS n_tokens"
    )
    cached_df.union(cached_df).write.parquet(f"{cache}/tokenizer={vocabulary.digest}")
    docs_df = documents(spark, [(1, "old"), (2, "new"), (3, "new")])
    for _ in range(2):
        assert to_multiset(count_tokens(docs_df, vocabulary, cache)) == to_multiset(
            [(1, 3, 77), (2, 3, 1), (3, 3, 1)]
        )
        assert spark.read.parquet(cache).count() == 3


def test_identical_normalised_texts_share_cache_entry(spark, cache):
    docs_df = documents(spark, [(1, "  word "), (2, "word")])
    counts_df = count_tokens(docs_df, load_vocabulary(PIECES), cache, normalise=F.trim)
    assert to_multiset(counts_df) == to_multiset([(1, 4, 1), (2, 4, 1)])
    assert spark.read.parquet(cache).count() == 1


def test_handles_empty_input(spark, cache):
    assert (
        count_tokens(documents(spark, []), load_vocabulary(PIECES), cache).collect()
        == []
    )


def test_rejects_unsupported_tokenizers():
    with pytest.raises(SettingsError, match="word by word"):
        load_vocabulary(BYTES, by_word=True)
    with pytest.raises(SettingsError, match="neither"):
        load_vocabulary("vocabulary.txt")
