"""Document quality scoring with hierarchical empirical Bayes, combining text and site evidence.

Documents belong to nested groups, such as hosts and their paths. Each group's rate of high-quality
documents is estimated from its members' classifier probabilities, then shrunk towards the parent
group's estimate (the corpus rate at the top level). Each level's shrinkage strength is estimated
from its between-group variance. The innermost estimate is the document's prior, which is then
updated with the document's own likelihood ratio.
"""

from collections.abc import Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starload.llm.evidence import TextClassifier
from starload.llm.urls import parse_host_and_path
from starload.operators.skew import skew_join
from starload.storage.scratch import materialize

# Bounds on each level's prior strength, as a pseudo-count of documents.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 2.0, 1e12
# Clamp site priors away from 0 and 1 so that text evidence can always outweigh them.
_MIN_RATE = 0.001


def url_levels(url: Column | str) -> list[Column]:
    """Return the grouping levels for a URL: its host and top-level directory."""
    host, path = parse_host_and_path(url)
    return [host, F.regexp_extract(path, "^/([^/]*+)/", 1)]


def _estimate_prior_strength(group_stats: DataFrame) -> float:
    """Estimate the ratio of within-group to between-sibling variance by the method of moments."""
    parent_stats = group_stats.groupBy("parent").agg(
        F.expr("count(*) - 1 AS between_freedom"),
        F.expr("sum(n - 1) AS within_freedom"),
        F.expr("sum(good * good / n) - pow(sum(good), 2) / sum(n) AS between_squares"),
        F.expr("sum(squares - good * good / n) AS within_squares"),
        F.expr("sum(n) - sum(pow(n, 2)) / sum(n) AS spread"),
    )
    sums = parent_stats.agg(
        *(F.sum(name).alias(name) for name in parent_stats.columns[1:])
    ).first()
    if not sums.within_freedom or not sums.between_freedom:
        return _STRONGEST_PRIOR
    within_var = sums.within_squares / sums.within_freedom
    between_var = (
        sums.between_squares - sums.between_freedom * within_var
    ) / sums.spread
    if between_var <= 0:
        return _STRONGEST_PRIOR
    return min(max(within_var / between_var, _WEAKEST_PRIOR), _STRONGEST_PRIOR)


def score_quality(
    docs: DataFrame, classifier: TextClassifier, levels: Sequence[Column | str]
) -> DataFrame:
    """Return doc_id and the quality probabilities score, text_score and site_prior for each row.

    `levels` lists the grouping columns, outermost first. text_score uses only the text, site_prior
    uses only the other rows in the same groups, and score combines both. Groups are pre-aggregated
    before the shuffle, and skewed groups are salted when the aggregates are joined back.

    Null text is treated as empty, and null keys form their own group. Duplicate rows and rows with
    a null id each count as a group member. Empty input returns an empty result.
    """
    keys = [F.lit(0)]
    for level in levels:
        keys.append(F.xxhash64(keys[-1], level))
    keyed = docs.select(
        "doc_id",
        *(key.alias(f"key_{depth}") for depth, key in enumerate(keys)),
        classifier.log_odds("text").alias("log_odds"),
    )
    evidence = materialize(
        keyed.withColumn("text_score", F.expr("1 / (1 + exp(-log_odds))"))
    )

    corpus_rate = evidence.agg(F.avg("text_score")).first()[0]
    scored = evidence.withColumn("site_prior", F.lit(corpus_rate).cast("double"))
    for depth in range(1, len(keys)):
        key = f"key_{depth}"
        group_stats = materialize(
            evidence.groupBy(F.col(f"key_{depth - 1}").alias("parent"), key).agg(
                F.expr("count(*) AS n"),
                F.expr("sum(text_score) AS good"),
                F.expr("sum(text_score * text_score) AS squares"),
            )
        )
        strength = _estimate_prior_strength(group_stats)
        peer_score_sum = F.col("good") - F.col("text_score")
        posterior = (peer_score_sum + strength * F.col("site_prior")) / (
            F.col("n") - 1 + strength
        )
        group_totals = group_stats.select(key, "n", "good")
        scored = skew_join(
            scored, group_totals, [key], salt_by=["doc_id"], measured_on=evidence
        )
        scored = scored.withColumn("site_prior", posterior).drop("n", "good")

    prior = F.least(F.greatest("site_prior", F.lit(_MIN_RATE)), F.lit(1 - _MIN_RATE))
    log_bayes_factor = F.col("log_odds") - log(
        classifier.base_rate / (1 - classifier.base_rate)
    )
    score = 1 / (1 + F.exp(-log_bayes_factor) * (1 - prior) / prior)
    return scored.select("doc_id", score.alias("score"), "text_score", "site_prior")
