from random import Random
from zlib import crc32

import corpus_pipeline
from starload.storage.scratch import materialize
from tests.helpers import to_multiset, make_df
from tests.llm.corpus import documents, apply_random_edits, generate_words

BENCHMARK_SCHEMA = "item_id bigint, text string"


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = Random(0)
    passage = generate_words(rng, 60)
    benchmark_item = generate_words(rng, 15)
    clean_docs = {
        doc_id: (generate_words(rng, 200, lang), lang)
        for doc_id, lang in enumerate(["aa", "bb", "cc"] * 8)
    }
    dirty_docs = {
        30: (
            [
                word
                for lang in ("aa", "bb", "cc")
                for word in generate_words(rng, 40, lang)
            ],
            None,
        ),
        31: (["12", "34"], "aa"),
        40: clean_docs[0],
        41: (apply_random_edits(rng, clean_docs[3][0], 2), "aa"),
        50: (generate_words(rng, 90) + passage, "aa"),
        51: (["first", *passage, "last"] + generate_words(rng, 90), None),
        52: (passage, "aa"),
        60: (generate_words(rng, 50_000) + benchmark_item[2:12], "aa"),
    }
    rows = [
        (doc_id, " ".join(words), lang)
        for doc_id, (words, lang) in (clean_docs | dirty_docs).items()
    ]
    rows += [
        rows[1],
        (32, None, None),
        (33, "", "aa"),
        (None, " ".join(generate_words(rng, 70)), "aa"),
    ]
    docs_df = documents(
        spark, [(*row, None, row[1] and len(row[1]) or None) for row in rows]
    )
    make_df(spark, [(1, " ".join(benchmark_item))], BENCHMARK_SCHEMA).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )

    removed_ids, dtypes = {}, docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, str(tmp_path)))
        assert output_df.dtypes == dtypes
        removed_ids[name] = {
            doc_id
            for (doc_id,) in to_multiset(docs_df.select("doc_id"))
            - to_multiset(output_df.select("doc_id"))
        }
        docs_df = output_df
    assert removed_ids == {
        "language_id": {30, 31, 32, 33},
        "near_duplicates": {1, 40, 41},
        "repeated_passages": {52},
        "decontamination": {60},
    }
    expected_texts = {
        doc_id: text for doc_id, text, _ in rows if doc_id in (*clean_docs, 50, None)
    }
    expected_texts[51] = " ".join(["first", *dirty_docs[51][0][61:]])
    expected = [
        (doc_id, text, len(text), "extra") for doc_id, text in expected_texts.items()
    ]
    assert to_multiset(
        docs_df.select("doc_id", "text", "n_chars", "spans")
    ) == to_multiset(expected)

    packed_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, str(tmp_path)).collect()
    assert {row.doc_id for row in packed_rows} == expected_texts.keys()
    assert all(row.ids_crc32 == crc32(row.ids) for row in packed_rows)


def test_pipeline_retains_most_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    n_packed = corpus_pipeline.run(spark, data_dir).select("doc_id").distinct().count()
    assert (
        0.7 < n_packed / spark.read.parquet(f"{data_dir}/documents.parquet").count() < 1
    )


def test_handles_empty_tables(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, [], BENCHMARK_SCHEMA).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
