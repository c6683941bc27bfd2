from random import Random

import pytest
from pyspark.sql import functions as F

from starload.llm.evidence import train_classifier
from starload.llm.quality import score_quality, url_levels
from tests.helpers import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


class StubClassifier:
    """Classifier stub that parses each text as its log odds."""

    base_rate = 0.5

    def log_odds(self, text_col):
        return F.col(text_col).cast("double")


def test_ambiguous_texts_use_site_prior_with_shrinkage_for_sparse_sites(
    spark, no_broadcasts
):
    rng = Random(0)
    # Synthetic site sections, mapped to (page count, fraction of high-quality pages).
    sections = {
        "good.example/a": (300, 0.95),
        "good.example/b": (100, 0.9),
        "good.example/spam": (60, 0.1),
        "good.example/new": (0, 0),
        "bad.example/a": (200, 0.05),
        "bad.example/new": (0, 0),
        "tiny.example/a": (1, 0),
        "new.example/a": (0, 0),
    }
    rows = [
        (-i, "0", None, f"https://{name}/") for i, name in enumerate(sections, start=1)
    ]
    for name, (n_pages, positive_rate) in sections.items():
        for _ in range(n_pages):
            log_odds = "9" if rng.random() < positive_rate else "-9"
            rows.append((len(rows), log_odds, None, f"https://{name}/{len(rows)}"))
    scored_rows = score_quality(
        documents(spark, rows), StubClassifier(), url_levels("source")
    ).collect()
    ambiguous_scores = {
        list(sections)[-row.doc_id - 1]: row.score
        for row in scored_rows
        if row.doc_id < 0
    }

    assert (
        ambiguous_scores["good.example/a"] > 0.9
        and ambiguous_scores["bad.example/a"] < 0.1
    )
    assert ambiguous_scores["good.example/spam"] < 0.25
    assert (
        ambiguous_scores["good.example/new"] > 0.75
        and ambiguous_scores["bad.example/new"] < 0.15
    )
    global_mean = sum(row.text_score for row in scored_rows) / len(scored_rows)
    assert ambiguous_scores["new.example/a"] == pytest.approx(global_mean)
    assert 0.2 < ambiguous_scores["tiny.example/a"] < global_mean
    assert all(
        (row.score > 0.5) == (row.text_score > 0.5)
        for row in scored_rows
        if row.doc_id > 0
    )


def test_identical_sites_use_global_mean_as_prior(spark):
    rows = [(i, ["3", "-3"][i % 2], "aa", f"site{i // 10}") for i in range(100)]
    scored_df = score_quality(
        documents(spark, rows), StubClassifier(), ["source", "lang"]
    )
    assert [row.site_prior for row in scored_df.collect()] == pytest.approx([0.5] * 100)


def test_classifies_held_out_documents_despite_edge_case_rows(spark):
    rng = Random(1)
    texts = [
        [" ", " ", " | ", "$$ "][i % 4].join(generate_words(rng, 60))
        for i in range(200)
    ]
    texts += [*EDGE_CASE_TEXTS, " ".join(generate_words(rng, 100_000))]
    rows = [
        (i, text, None, rng.choice(["a", "b", None])) for i, text in enumerate(texts)
    ]
    rows += [rows[0], (None, texts[1])]
    labels = [(i, int(i % 4 < 2)) for i in range(100)] + [
        (0, 1),
        (None, 0),
        (150, None),
        (999, 1),
    ]
    docs_df = documents(spark, rows)
    classifier = train_classifier(
        docs_df,
        with_conflicting_columns(make_df(spark, labels, LABELS_SCHEMA)),
        max_examples=80,
    )
    scored_rows = score_quality(docs_df, classifier, ["source", "lang"]).collect()
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    held_out_rows = [row for row in scored_rows if row.doc_id in range(100, 200)]
    assert all((row.score > 0.5) == (row.doc_id % 4 < 2) for row in held_out_rows)


def test_handles_empty_tables(spark):
    classifier = train_classifier(
        documents(spark, [(1, "a")]), make_df(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_quality(documents(spark, [(1, "a")]), classifier, ["source"])
        .first()
        .score
        == 0.5
    )
    assert (
        score_quality(documents(spark, []), classifier, ["source", "lang"]).collect()
        == []
    )
