import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starload.llm.arrays import RollingHasher, mix_hash
from starload.llm.bloom import build_bloom_filter
from starload.llm.words import NOT_ALPHANUMERIC, WHITE_SPACE, split_words, slice_texts
from tests.helpers import make_df
from tests.llm.corpus import ALPHANUMERIC, NOT_SPACE, tokenize_words

TEXTS = st.lists(
    st.none() | st.text("aZ9 \n\x0b\x1c_.é\u00a0🙂", max_size=12), max_size=6
)


@settings(deadline=None)
@given(
    TEXTS, st.sampled_from([(WHITE_SPACE, NOT_SPACE), (NOT_ALPHANUMERIC, ALPHANUMERIC)])
)
def test_split_words_matches_regex_tokenization(texts, rule):
    separators, pattern = rule
    words = split_words(pa.array(["before", *texts], pa.string())[1:], separators)
    decoded_words = [
        word.decode() for word in words.spellings.take(words.codes).to_pylist()
    ]
    for text, start, end in zip(texts, words.bounds, words.bounds[1:]):
        assert decoded_words[start:end] == tokenize_words(text, pattern)
        for i in range(start, end):
            assert (
                text.encode()[words.starts[i] : words.ends[i]].lower().decode()
                == decoded_words[i]
            )


@settings(deadline=None)
@given(TEXTS, st.integers(1, 400))
def test_slices_cover_each_text_exactly_once(texts, max_bytes):
    slices = slice_texts(pa.array(texts, pa.string()), max_bytes)
    assert [text for row_slice in slices for text in texts[row_slice]] == texts


def test_rolling_hashes_match_only_for_identical_windows():
    values = np.random.default_rng(0).integers(0, 2, 200)
    windows = [
        (start, length) for length in range(1, 20) for start in range(201 - length)
    ]
    hashes = RollingHasher(mix_hash(values))(*np.array(windows).T).tolist()
    contents = [tuple(values[start : start + length]) for start, length in windows]
    assert len(set(hashes)) == len(set(contents)) == len(set(zip(hashes, contents)))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = mix_hash(np.arange(100_000))
    keys_df = make_df(spark, zip(hashes[:2000].view(np.int64).tolist()), "key bigint")
    matched_indices = build_bloom_filter(keys_df).may_hold(hashes).tolist()
    assert matched_indices[:2000] == list(range(2000)) and len(matched_indices) < 2050
