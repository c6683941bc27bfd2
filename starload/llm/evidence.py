"""A document classifier whose score `quality` combines with site-level evidence.

The model is a logistic regression on a fixed-size feature vector of the whole text: byte and hashed
word frequencies, plus length and repetition statistics for words and lines.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.arrays import (
    RollingHasher,
    parent_indices,
    pack_binary,
    unpack_binary,
)
from starload.llm.words import split_words, slice_texts

_N_BUCKETS = 256
_N_FEATURES = 2 * _N_BUCKETS + 9
_NEWTON_STEPS = 10


@dataclass(frozen=True)
class TextClassifier:
    """Logistic regression model; `base_rate` is the fraction of good training documents."""

    weights: np.ndarray
    base_rate: float

    def log_odds(self, text: Column | str) -> Column:
        """Return the log odds that a text is good, given the base rate. Null counts as empty."""

        def predict_margins(texts: pa.Array) -> pa.Array:
            chunks = [
                _extract_features(texts[rows]) @ self.weights
                for rows in slice_texts(texts)
            ]
            return pa.array(np.concatenate(chunks))

        return F.arrow_udf(predict_margins, "double")(text)


def _sqrt_bucket_frequencies(buckets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the square root of each list's relative bucket frequencies, upweighting rare ones."""
    counts = np.bincount(
        parent_indices(lengths) * _N_BUCKETS + buckets, None, len(lengths) * _N_BUCKETS
    )
    return np.sqrt(counts.reshape(-1, _N_BUCKETS) / np.maximum(lengths, 1)[:, None])


def _duplicate_ratio(hashes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the fraction of hashes in each list that duplicate an earlier one in that list."""
    rows = parent_indices(lengths)
    keys = np.sort(rows << 40 | (hashes >> np.uint64(24)).view(np.int64))
    return np.bincount(rows[1:], keys[1:] == keys[:-1], len(lengths)) / np.maximum(
        lengths, 1
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    data, offsets = unpack_binary(texts, np.uint8)
    n_bytes = np.diff(offsets)
    words = split_words(texts)
    lines = split_words(texts, b"\n")
    hashes = words.hashes()
    hasher = RollingHasher(hashes)
    ngram_duplicate_ratios = []
    for size in (1, 2, 5):
        starts, n_windows = words.windows(size)
        ngram_duplicate_ratios.append(_duplicate_ratio(hasher(starts, size), n_windows))
    return np.column_stack(
        [
            np.ones(len(texts)),
            np.log1p(words.counts),
            np.log1p(n_bytes / np.maximum(words.counts, 1)),
            np.log1p(n_bytes / np.maximum(lines.counts, 1)),
            n_bytes == 0,
            _duplicate_ratio(lines.hashes(), lines.counts),
            *ngram_duplicate_ratios,
            _sqrt_bucket_frequencies(data, n_bytes),
            _sqrt_bucket_frequencies(hashes.astype(np.uint8), words.counts),
        ]
    )


def _extract_packed_features(texts: pa.Array) -> pa.Array:
    features = np.vstack(
        [_extract_features(texts[rows]) for rows in slice_texts(texts)],
        dtype=np.float32,
    )
    return pack_binary(features.reshape(-1), np.arange(len(texts) + 1) * _N_FEATURES)


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 10_000,
    penalty: float = 0.1,
) -> TextClassifier:
    """Fit a classifier on documents labeled good (1) or bad (0) in `labels` (doc_id, quality).

    Trains on at most `max_examples` documents, sampled by hash, with 2 KB of features each. Label
    rows with nulls are dropped, multiple labels per id are averaged, and rows are deduplicated.
    With no training examples, every text gets log odds of 0.
    """
    sampled_labels = (
        labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.avg(F.col("quality").cast("double")).alias("quality"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    features = F.arrow_udf(_extract_packed_features, "binary")("text")
    examples = (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "quality", features.alias("features"))
        .distinct()
        .orderBy("doc_id", "features")
        .limit(max_examples)
        .toArrow()
    )
    x = (
        unpack_binary(examples["features"], np.float32)[0]
        .reshape(-1, _N_FEATURES)
        .astype(np.float64)
    )
    y = examples["quality"].to_numpy()
    weights = np.zeros(_N_FEATURES)
    for _ in range(_NEWTON_STEPS):
        probs = 0.5 + 0.5 * np.tanh(x @ weights / 2)
        weighted_x = x * np.sqrt(probs * (1 - probs))[:, None]
        hessian = weighted_x.T @ weighted_x + penalty * np.eye(_N_FEATURES)
        weights += np.linalg.solve(hessian, x.T @ (y - probs) - penalty * weights)
    return TextClassifier(weights, float(y.sum() + 0.5) / (len(y) + 1))
