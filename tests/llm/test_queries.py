"""Tests for the built-in queries, run on the sample tables."""

from zlib import crc32

import duckdb
import pytest

from starload import plain_sql
from starload.llm import queries
from starload.llm.__main__ import main
from tests.helpers import to_multiset, read_input_rows
from tests.llm.corpus import find_repeated_positions


@pytest.fixture(scope="module")
def docs(sample_dir):
    return {row["doc_id"]: row for row in read_input_rows(sample_dir, "documents")}


@pytest.fixture(scope="module")
def quality(sample_dir):
    return {
        row["doc_id"]: row["quality"] for row in read_input_rows(sample_dir, "labels")
    }


def share(outcomes):
    outcomes = list(outcomes)
    return sum(outcomes) / len(outcomes)


def in_fold(doc_id, n_folds):
    return crc32(str(doc_id).encode()) % n_folds == 1


@pytest.mark.parametrize(
    "query", [queries.benchmark_contamination, queries.near_duplicates]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE TABLE {name} AS FROM '{sample_dir}/{name}.parquet'")
        cursor = conn.execute(plain_sql.statement(query.__name__))
        expected_columns = [column[0] for column in cursor.description]
        expected_rows = cursor.fetchall()
    result_df = query(spark, sample_dir)
    assert (result_df.columns, to_multiset(result_df)) == (
        expected_columns,
        to_multiset(expected_rows),
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir, docs):
    rows = queries.document_languages(spark, sample_dir).collect()
    assert to_multiset((row.doc_id, row.held_out) for row in rows) == to_multiset(
        (doc_id, in_fold(doc_id, 3)) for doc_id in docs
    )
    assert (
        share(row.lang_pred == docs[row.doc_id]["lang"] for row in rows if row.held_out)
        > 0.97
    )


def test_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir, docs
):
    rows = queries.document_likelihoods(spark, sample_dir).collect()
    assert to_multiset((row.doc_id, row.held_out) for row in rows) == to_multiset(
        (doc_id, in_fold(doc_id, 5)) for doc_id in docs
    )
    assert {row.train_tokens for row in rows} == {
        sum(r.n_tokens for r in rows if not r.held_out)
    }
    assert share(row.score > row.base_score for row in rows if row.held_out) > 0.9


def test_predicts_quality_of_held_out_documents(spark, sample_dir, tmp_path, quality):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    labels_df.filter("doc_id % 3 > 0").write.parquet(str(tmp_path / "labels.parquet"))
    predictions = dict(
        queries.document_quality(spark, str(tmp_path))
        .select("doc_id", "kept")
        .collect()
    )
    assert (
        share(
            predictions[doc_id] == label
            for doc_id, label in quality.items()
            if doc_id % 3 == 0
        )
        > 0.93
    )


def test_rules_match_quality_labels_for_documents_meeting_min_length(
    spark, sample_dir, quality
):
    rows = queries.document_rule_verdicts(spark, sample_dir).collect()
    assert not any(row.kept and row.base_failed for row in rows)
    labelled_rows = [row for row in rows if row.doc_id in quality and row.n_words >= 50]
    assert share(row.kept == quality[row.doc_id] for row in labelled_rows) > 0.93


def test_token_counts_use_configured_cache(
    spark, sample_dir, docs, tmp_path, configure
):
    configure({queries.TOKEN_CACHE_SETTING: str(tmp_path)})
    rows = queries.document_token_counts(spark, sample_dir).collect()
    assert len(rows) == len(docs) and all(
        row.over_limit == (row.n_tokens > 4096) for row in rows
    )
    assert spark.read.parquet(str(tmp_path)).count() == len(
        {doc["text"] for doc in docs.values()}
    )


def test_packing_has_low_padding_overhead(spark, sample_dir, docs):
    rows = queries.packing_layout(spark, sample_dir).collect()
    token_counts = dict((row.doc_id, row.doc_tokens) for row in rows)
    assert token_counts.keys() == docs.keys()
    assert sum(row.length for row in rows) == sum(token_counts.values())
    assert max(row.sequence_id for row in rows) * 2048 < 1.01 * sum(
        token_counts.values()
    )


def test_cli_writes_query_result(spark, sample_dir, docs, tmp_path):
    main(["documents_without_repeats", sample_dir, str(tmp_path / "cut")])
    repeated_positions = find_repeated_positions(
        [(doc_id, doc["text"]) for doc_id, doc in docs.items()], 50
    )
    output_df = spark.read.parquet(str(tmp_path / "cut")).select(
        "doc_id", "n_removed_words"
    )
    assert to_multiset(output_df) == to_multiset(
        (doc_id, len(repeated_positions[doc_id])) for doc_id in docs
    )
