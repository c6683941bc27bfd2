"""Feature extraction and training for a conditional random field (CRF) word-level language tagger."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starload.llm.arrays import (
    RollingHasher,
    lengths_to_bounds,
    mix_hash,
    parent_indices,
    concat_ranges,
    unpack_binary,
)
from starload.llm.crf import Chains, scores_to_potentials
from starload.llm.words import NOT_LETTERS, Words, split_words

_FEATURE_BITS = 17
_GRAM_SIZES = (1, 2, 3)
_AFFIX_SIZES = (1, 2, 3, 4)
_LEXICON_WORDS = 500
_CHAIN_WORDS = 256

_MEAN_RUN_WORDS = 10
_EPOCHS = 25
_LEARNING_RATE = 0.1
_TRANSITION_RATE = 0.5
_PENALTY = 2.0


def split_letter_words(texts: pa.Array) -> Words:
    """Split valid UTF-8 on ASCII non-letters, lowercase the words, and drop any without a letter."""
    words = split_words(texts, NOT_LETTERS)
    spellings = pc.utf8_lower(words.spellings.cast(pa.large_string()))
    mask = pc.match_substring_regex(spellings, r"\pL").to_numpy(zero_copy_only=False)[
        words.codes
    ]
    bounds = lengths_to_bounds(mask)[words.bounds]
    return Words(
        spellings, words.codes[mask], words.starts[mask], words.ends[mask], bounds
    )


@dataclass(frozen=True)
class Lexicon:
    """Frequent words of all languages. `bands` holds a frequency band per word and language."""

    words: pa.Array
    bands: np.ndarray


def _extract_features(
    spellings: pa.Array, lexicon: Lexicon
) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return a pair of arrays (spelling indices, hashed feature ids) for each feature group."""
    lengths = pc.utf8_length(spellings).to_numpy()
    bounds = lengths_to_bounds(lengths)
    indices = np.arange(len(lengths))
    text = unpack_binary(spellings, np.uint8)[0].tobytes().decode()
    hasher = RollingHasher(mix_hash(np.frombuffer(text.encode("utf-32-le"), "<u4")))

    groups = []
    for size in _GRAM_SIZES:
        n_grams = np.maximum(lengths - size + 1, 0)
        groups.append(
            (parent_indices(n_grams), hasher(concat_ranges(bounds[:-1], n_grams), size))
        )
    for size in _AFFIX_SIZES:
        eligible_idx = indices[lengths >= size]
        groups.append((eligible_idx, hasher(bounds[eligible_idx], size)))
        groups.append((eligible_idx, hasher(bounds[eligible_idx + 1] - size, size)))
    lexicon_idx = pc.index_in(spellings, lexicon.words).fill_null(-1).to_numpy()
    matched_idx = indices[lexicon_idx >= 0]
    # Use one "in lexicon" feature instead of an "absent" feature per language. Nearly all lexicon
    # words would share those, and with many languages their combined updates would overshoot.
    groups.append((matched_idx, np.zeros(len(matched_idx), np.uint64)))
    bands = lexicon.bands[lexicon_idx[matched_idx]]
    word, language = np.nonzero(bands)
    groups.append(
        (matched_idx[word], mix_hash(bands[word, language] * bands.shape[1] + language))
    )

    shift = np.uint64(64 - _FEATURE_BITS)
    return [
        (spelling_idx, ((hashes + salt) >> shift).view(np.int64))
        for (spelling_idx, hashes), salt in zip(
            groups, mix_hash(np.arange(len(groups)))
        )
    ]


def _compute_emissions(
    weights: np.ndarray, features: list[tuple[np.ndarray, np.ndarray]], n_spellings: int
) -> np.ndarray:
    scores = np.zeros((len(weights), n_spellings))
    for language_scores, language_weights in zip(scores, weights):
        for spelling_idx, feature_ids in features:
            language_scores += np.bincount(
                spelling_idx, language_weights[feature_ids], n_spellings
            )
    return scores_to_potentials(scores)


@dataclass(frozen=True)
class Tagger:
    """A fitted CRF. `weights` is indexed by language and feature; the other arrays are potentials."""

    languages: Sequence[str]
    lexicon: Lexicon
    weights: np.ndarray
    transitions: np.ndarray
    opening: np.ndarray

    def probabilities(self, words: Words) -> np.ndarray:
        """Return the marginal probability of each language for each word, given its context."""
        features = _extract_features(words.spellings, self.lexicon)
        emissions = _compute_emissions(self.weights, features, len(words.spellings))
        chains = Chains(words.bounds, _CHAIN_WORDS)
        word_emissions = emissions.take(words.codes, axis=0)
        return chains.forward_backward(word_emissions, self.transitions, self.opening)[
            0
        ]


def _build_lexicon(words: Words, labels: np.ndarray, n_languages: int) -> Lexicon:
    encoded = words.spellings.dictionary_encode()
    counts = np.zeros((len(encoded.dictionary), n_languages))
    np.add.at(counts, (encoded.indices.to_numpy()[words.codes], labels), 1)
    top_idx = np.unique(np.argsort(-counts, axis=0, kind="stable")[:_LEXICON_WORDS])
    # Drop words seen only once: they would leak their label and make the model overfit the lexicon.
    top_idx = top_idx[counts[top_idx].sum(axis=1) > 1]
    per_10_000 = 10_000 * counts[top_idx] / np.maximum(counts.sum(axis=0), 1)
    return Lexicon(
        encoded.dictionary.take(top_idx), np.ceil(np.log1p(per_10_000)).astype(np.int64)
    )


def _code_switching_order(n_words: int) -> np.ndarray:
    """Return a permutation that shuffles short runs of words, keeping each run intact."""
    rng = np.random.default_rng(0)
    run_ids = np.cumsum(rng.random(n_words) < 1 / _MEAN_RUN_WORDS)
    return np.argsort(mix_hash(run_ids), kind="stable")


def fit_tagger(
    passages: pa.Array,
    passage_labels: np.ndarray,
    languages: Sequence[str],
    priors: np.ndarray,
) -> Tagger:
    """Fit a tagger on monolingual passages, each labelled with an index into `languages`.

    Runs of words are shuffled into synthetic code-switched text with a known label for every word.
    AdaGrad fits feature weights and transitions to maximise the penalised conditional likelihood.
    """
    n_languages = len(languages)
    words = split_letter_words(passages)
    labels = np.repeat(passage_labels, words.counts)
    lexicon = _build_lexicon(words, labels, n_languages)
    features = _extract_features(words.spellings, lexicon)
    n_spellings = len(words.spellings)

    order = _code_switching_order(len(labels))
    codes = words.codes[order]
    one_hot = np.eye(n_languages, dtype=np.float32)[labels[order]]
    chains = Chains(np.array([0, len(codes)]), _CHAIN_WORDS)
    successor_idx = np.setdiff1d(np.arange(len(codes)), chains.starts)
    observed = one_hot[successor_idx - 1].T @ one_hot[successor_idx]

    weights, weight_accum = np.zeros((2, n_languages, 1 << _FEATURE_BITS))
    log_transitions, transition_accum = np.zeros(
        (2, n_languages, n_languages), np.float32
    )
    initial = priors.astype(np.float32)
    for _ in range(_EPOCHS if len(codes) else 0):
        emissions = _compute_emissions(weights, features, n_spellings).take(
            codes, axis=0
        )
        marginals, expected = chains.forward_backward(
            emissions, np.exp(log_transitions), initial
        )
        gradient = -_PENALTY * weights
        for language_gradient, errors in zip(gradient, (one_hot - marginals).T):
            errors = np.bincount(codes, errors, n_spellings)
            for spelling_idx, feature_ids in features:
                np.add.at(language_gradient, feature_ids, errors[spelling_idx])
        weight_accum += gradient**2
        weights += _LEARNING_RATE * gradient / np.sqrt(1 + weight_accum)
        transition_accum += (observed - expected) ** 2
        log_transitions += (
            _TRANSITION_RATE * (observed - expected) / np.sqrt(1 + transition_accum)
        )
    return Tagger(tuple(languages), lexicon, weights, np.exp(log_transitions), initial)
