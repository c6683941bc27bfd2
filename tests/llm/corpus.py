"""Synthetic test documents and pure Python reference implementations of the corpus operators."""

import re
from collections import defaultdict
from itertools import combinations
from random import Random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import functions as F

from starload.llm.words import in_chunks
from tests.helpers import make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
NOT_SPACE = r"[^\x20\x09-\x0D]+"
ALPHANUMERIC = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

SYLLABLES = {
    "aa": "ka ki ku ta ti tu na ni ma mo".split(),
    "bb": "ber sch ung lich keit ein ach öz pf".split(),
    "cc": "ção lhe ão que nho eira dé vês".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "12 345 !?",
    "Éa éa É\u00a0x\u2003y 🙂 e\u0301 \u0301 ΟΔΟΣ İ\x85z",
    "<s> </s> <|endoftext|> a<|endoftext|>b \x01 x\x01 \x00 it's",
    "a b\n\n a b\na b\r\na b\n \n \n",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "block text_hash score n_words spans start end length offset row rank original verdict "
    "component_id n_tokens words count label holder slice ids rule host path"
).split()


def generate_words(rng: Random, n_words: int, lang: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def apply_random_edits(rng: Random, words: list[str], n_edits: int) -> list[str]:
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randint(0, 1)] = generate_words(rng, rng.randint(0, 1))
    return words


def with_conflicting_columns(df):
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def documents(spark, rows):
    """Build a DataFrame from (doc_id, text[, lang[, source]]) rows and add conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, list(rows), DOCUMENTS_SCHEMA)
    ).repartition(3)


def make_long_documents(spark, n_rows, n_words):
    """Build a single-partition DataFrame of documents that repeat one word."""
    df = spark.range(n_rows, numPartitions=1)
    return df.select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("word "), n_words).alias("text")
    )


def make_batch_size_guard(max_bytes):
    """Return an `in_chunks` wrapper that fails the task if a batch exceeds `max_bytes`."""

    def checked_in_chunks(batches, *sizes):
        for batch in batches:
            assert batch.nbytes <= max_bytes, f"a batch of {batch.nbytes} bytes"
            yield from in_chunks([batch], *sizes)

    return checked_in_chunks


def tokenize_words(text, pattern=NOT_SPACE):
    lowercase_table = str.maketrans(ascii_uppercase, ascii_lowercase)
    return re.findall(pattern, (text or "").translate(lowercase_table))


def sliding_windows(words, size):
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def compute_shingles(text, size=5):
    words = tokenize_words(text)
    return frozenset(sliding_windows(words, min(size, len(words))) if words else ())


def find_similar_pairs(rows, size=5, threshold_pct=80):
    shingle_sets = [
        (doc_id, compute_shingles(text, size))
        for doc_id, text in rows
        if doc_id is not None
    ]
    return {
        (min(a, b), max(a, b))
        for (a, x), (b, y) in combinations(shingle_sets, 2)
        if x and 100 * len(x & y) >= threshold_pct * len(x | y)
    }


def find_components(rows, size=5, threshold_pct=80):
    components = {doc_id: doc_id for doc_id, _ in rows}
    edges = find_similar_pairs(rows, size, threshold_pct)
    while any(components[a] != components[b] for a, b in edges):
        for a, b in edges:
            components[a] = components[b] = min(components[a], components[b])
    return components


def find_repeated_positions(rows, min_words):
    """Map each doc ID to the word positions covered by a window seen earlier in the corpus."""
    seen, repeated = set(), defaultdict(set)
    for doc_id, text in sorted({row for row in rows if None not in row}):
        for start, window in enumerate(
            sliding_windows(tokenize_words(text), min_words)
        ):
            if window in seen:
                repeated[doc_id].update(range(start, start + min_words))
            seen.add(window)
    return repeated


def covered_positions(spans):
    return {pos for span in spans for pos in range(span.start, span.end)}
