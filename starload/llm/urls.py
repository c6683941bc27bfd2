"""Rule-based URL classification, falling back to logistic regression on character n-grams.

Features, gradients and scores are all built-in expressions; no Python runs on executors.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from math import sqrt
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.storage.scratch import materialize, scratch_scope

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*+)([^?#]*+)"
_GRAM_SIZES = (3, 4, 5)
# Keeps the first updates small for rare n-grams, such as page numbers.
_ADAGRAD_INITIAL_ACCUMULATOR = 100.0


class Rule(NamedTuple):
    """Matches URLs on `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlModel:
    """Logistic regression on hashed features. Feature 0 is the intercept, present in every URL."""

    weights: Sequence[float]

    def block_probability(self, features: Column) -> Column:
        # Pass the weights as one JSON literal, which takes a single call and is constant-folded.
        # The outer array binds them to a lambda variable so they aren't parsed for every feature.
        margins = F.transform(
            F.from_json(F.lit(json.dumps([self.weights])), "array<array<double>>"),
            lambda weights: F.aggregate(
                features, F.lit(0.0), lambda acc, idx: acc + weights[idx]
            ),
        )
        return 1 / (1 + F.exp(-margins[0]))


def parse_host_and_path(url: Column | str) -> list[Column]:
    """Parse a URL into host and path columns, as described in `classify_urls`."""
    host, path = (
        F.coalesce(F.regexp_extract(url, _HOST_AND_PATH_PATTERN, n), F.lit(""))
        for n in (1, 2)
    )
    return [
        F.translate(host, ascii_uppercase, ascii_lowercase).alias("host"),
        path.alias("path"),
    ]


def _extract_features(n_features: int) -> Column:
    """Return the intercept and the distinct hashed n-grams of the host and path columns."""

    def hash_ngrams(column: str) -> Column:
        text = F.concat(
            F.lit("^"),
            F.translate(column, ascii_uppercase, ascii_lowercase),
            F.lit("$"),
        )
        ngrams = (
            F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{n}}}))."))
            for n in _GRAM_SIZES
        )
        return F.transform(
            F.concat(*ngrams),
            lambda ngram: 1 + F.pmod(F.hash(F.lit(column), ngram), n_features - 1),
        )

    return F.array_distinct(
        F.concat(F.array(F.lit(0)), hash_ngrams("host"), hash_ngrams("path"))
    )


def train_url_model(
    labelled_urls: DataFrame,
    *,
    n_features: int = 1 << 15,
    iterations: int = 15,
    learning_rate: float = 0.2,
    penalty: float = 1.0,
) -> UrlModel:
    """Fit a model on (url, blocked) rows with full-batch AdaGrad on the penalised log likelihood.

    Each iteration runs one aggregation that returns at most `n_features` rows. Rows with nulls are
    dropped and duplicates are kept. With no training rows, the model predicts 0.5 for every URL.
    """
    weights = [0.0] * n_features
    accumulators = [_ADAGRAD_INITIAL_ACCUMULATOR] * n_features
    examples = labelled_urls.filter("url IS NOT NULL AND blocked IS NOT NULL").select(
        *parse_host_and_path("url"), F.col("blocked").cast("double")
    )
    with scratch_scope(labelled_urls.sparkSession):
        examples = materialize(
            examples.select("blocked", _extract_features(n_features).alias("features"))
        )
        for _ in range(iterations):
            error = F.col("blocked") - UrlModel(weights).block_probability(
                F.col("features")
            )
            gradients = (
                examples.withColumn("error", error)
                .select(F.explode("features").alias("feature"), "error")
                .groupBy("feature")
                .sum("error")
            )
            for feature, gradient in gradients.collect():
                gradient -= penalty * weights[feature]
                accumulators[feature] += gradient**2
                weights[feature] += (
                    learning_rate * gradient / sqrt(accumulators[feature])
                )
    return UrlModel(tuple(weights))


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    """Return a (name, verdict) struct for the longest rule matching host and path, or null."""
    branches = []
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != BLOCK, r)
    ):
        if rule.verdict not in (ALLOW, BLOCK):
            raise ValueError(
                f"a rule's verdict is {ALLOW} or {BLOCK}, not {rule.verdict}"
            )
        host_matches = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        fields = F.lit(rule.host + rule.path).alias("name"), F.lit(rule.verdict).alias(
            "verdict"
        )
        branches.append(
            F.when(
                host_matches & F.col("path").startswith(rule.path), F.struct(*fields)
            )
        )
    return F.coalesce(
        *branches, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return page_id, host, path, rule, verdict and block_probability for each (page_id, url).

    The host follows the first `://` and is ASCII-lowercased; the path runs from there to a `?` or
    `#`. Both are empty if the URL is null or has no `://`. The longest matching rule takes
    precedence, with ties going to block rules. If none matches, the URL is blocked when its
    probability exceeds `threshold`. Rules compile to one expression, suitable for a few hundred.

    Each row is classified by its URL alone, including duplicates and rows with a null id.
    """
    scored = pages.select("page_id", *parse_host_and_path("url")).select(
        "*",
        _longest_matching_rule(rules).alias("rule"),
        model.block_probability(_extract_features(len(model.weights))).alias(
            "block_probability"
        ),
    )
    predicted = F.when(F.col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    return scored.select(
        "page_id",
        "host",
        "path",
        F.col("rule.name").alias("rule"),
        F.coalesce("rule.verdict", predicted).alias("verdict"),
        "block_probability",
    )
