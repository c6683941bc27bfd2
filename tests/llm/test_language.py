from collections import Counter
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from starload.llm.crf import Chains
from starload.llm.language import identify_languages, train_tagger
from tests.helpers import physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, SYLLABLES, documents, generate_words


def make_training_examples():
    rng = Random(0)
    languages = enumerate([*SYLLABLES] * 15)
    rows = [(n, " ".join(generate_words(rng, 80, lang)), lang) for n, lang in languages]
    return rows + [(100, None, "aa"), (101, "ka ki", None), (102, "123", "digits")]


@pytest.fixture(scope="module")
def tagger(spark):
    return train_tagger(documents(spark, make_training_examples()))


def test_forward_backward_matches_sum_over_all_label_sequences():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 1, 1, 5, 7, 13])
    emissions, transitions, initial = map(rng.random, [(13, 3), (3, 3), 3])
    marginals = np.zeros((13, 3))
    expected_counts = np.zeros((3, 3))
    for start, end in pairwise([0, 1, 5, 7, 10, 13]):
        paths = np.array(list(product(range(3), repeat=end - start)))
        weights = initial[paths[:, 0]] * emissions[np.arange(start, end), paths].prod(
            axis=1
        )
        weights *= transitions[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        for path, prob in zip(paths, weights / weights.sum()):
            marginals[np.arange(start, end), path] += prob
            np.add.at(expected_counts, (path[:-1], path[1:]), prob)
    actual = Chains(bounds, max_length=4).forward_backward(
        emissions, transitions, initial
    )
    assert np.allclose(actual[0], marginals) and np.allclose(actual[1], expected_counts)


def test_tagger_prefers_same_language_transitions(tagger):
    assert sorted(tagger.languages) == list(SYLLABLES)
    assert (tagger.transitions.argmax(axis=1) == np.arange(3)).all()


def test_splits_code_switched_text_into_language_spans(spark, tagger):
    rng = Random(1)
    segments = [("bb", 30), ("cc", 8), ("aa", 12), ("bb", 50)]
    parts = [" ".join(generate_words(rng, n_words, lang)) for lang, n_words in segments]
    text = ", ".join(parts)
    (row,) = identify_languages(documents(spark, [(1, text)]), tagger).collect()
    assert [span.lang for span in row.spans] == [lang for lang, _ in segments]
    assert [
        text.encode()[span.start : span.end].decode() for span in row.spans
    ] == parts
    assert (row.lang_pred, row.n_words) == ("bb", 100) and row.score == pytest.approx(
        0.8, abs=0.02
    )


def test_handles_edge_cases_and_long_text_without_truncation(spark, tagger):
    rng = Random(2)
    long_text = " ".join(
        generate_words(rng, 40_000, "aa") + generate_words(rng, 60_000, "cc")
    )
    texts = [*EDGE_CASE_TEXTS, "🙂 — ²", "漢字", "k" * 200_000, long_text]
    rows = [*enumerate(texts), (None, None), (3, texts[3])]
    predictions = identify_languages(documents(spark, rows), tagger).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, dict(rows)[row.doc_id] or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert 0 < row.score <= 1 if has_letter else row.score == 0
    assert [row.lang_pred for row in predictions if row.n_words == 100_000] == ["cc"]


def test_ignores_invalid_utf8_bytes(spark, tagger):
    # The text is deliberately invalid UTF-8.
    malformed_df = spark.sql(
        "SELECT 1 AS doc_id, CAST(X'6B616B69FF20C3' AS string) AS text"
    )
    assert identify_languages(malformed_df, tagger).first().lang_pred == "aa"


def test_training_ignores_ids_row_order_and_duplicates(spark, tagger):
    rows = [
        (None, text, lang)
        for _, text, lang in make_training_examples()[::-1]
        + make_training_examples()[:1] * 40
    ]
    assert np.array_equal(train_tagger(documents(spark, rows)).weights, tagger.weights)


def test_learns_every_language_in_a_large_label_set(spark):
    # Each synthetic language has a single word, built from a character unique to that language.
    rows = [(n, f"{chr(0x4E00 + n) * 2} " * 20, f"l{n:03}") for n in range(203)]
    docs = documents(spark, rows)
    predictions = identify_languages(docs, train_tagger(docs)).sort("doc_id").collect()
    assert [row.lang_pred for row in predictions] == [lang for _, _, lang in rows]


@pytest.mark.parametrize(
    ("max_passages", "shares"), [(11, [4, 3, 3, 1]), (2, [1, 1, 1, 1])]
)
def test_training_sample_is_stratified_by_language(
    spark, monkeypatch, max_passages, shares
):
    monkeypatch.setattr(
        "starload.llm.language.fit_tagger", lambda _, labels, *args: labels
    )
    docs = documents(spark, [*make_training_examples(), (200, "zo zu", "dd")])
    assert Counter(train_tagger(docs, max_passages=max_passages)) == dict(
        enumerate(shares)
    )


def test_empty_training_set_and_empty_input(spark, tagger):
    untrained = train_tagger(documents(spark, []))
    (row,) = identify_languages(documents(spark, [(1, "ka ki")]), untrained).collect()
    assert (row.lang_pred, row.score) == ("und", 0)
    assert identify_languages(documents(spark, []), tagger).collect() == []


def test_filter_evaluates_udf_once_without_shuffle(spark, sample_dir, tagger):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = physical_plan(identify_languages(docs, tagger).filter(F.col("score") > 0.5))
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan
