import re
from collections import Counter
from random import Random

import pytest

from starload.llm.quality_rules import Threshold, apply_quality_rules
from tests.helpers import to_multiset, physical_plan
from tests.llm.corpus import (
    NOT_SPACE,
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    sliding_windows,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def brute_force(text):
    text = text or ""
    words = re.findall(NOT_SPACE, text)
    lines = [line for line in text.split("\n") if re.search(NOT_SPACE, line)]
    trigrams = sliding_windows(words, 3)
    counts = Counter(trigrams)
    repeated_positions = {
        start + i
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_brute_force(spark):
    rng = Random(0)
    alphabet = [
        "a",
        "b",
        "A",
        "🙂",
        "#",
        "\u00a0",
        "\x1c",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
    ]
    texts = ["".join(rng.choices(alphabet, k=i % 90)) for i in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        " ".join(generate_words(rng, 100_000)),
        "ka " * 100_000,
    ]
    rows = [*enumerate([*texts, "x" * 500_000]), (None, "no id"), (7, texts[7])]
    result_df = apply_quality_rules(documents(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert to_multiset(result_df) == to_multiset(
        (doc_id, *brute_force(text)) for doc_id, text in rows
    )


def test_each_rule_flags_only_its_violation(spark):
    content_words = generate_words(Random(1), 120)
    words = [word if i % 6 else "the" for i, word in enumerate(content_words)]
    lines = [" ".join(words[start : start + 10]) for start in range(0, 120, 10)]
    texts_by_rule = {
        None: " ".join(words[:50]),
        "n_words": " ".join(words[:49]),
        "mean_word_length": " ".join(
            word if word == "the" else word * 4 for word in words
        ),
        "symbol_ratio": " ".join(
            word if word == "the" else f"#{word}" for word in words
        ),
        "letter_word_ratio": " ".join(f"{word} {i}00" for i, word in enumerate(words)),
        "capital_ratio": " ".join(
            word if word == "the" else word.upper() for word in words
        ),
        "stop_word_ratio": " ".join(content_words),
        "repeat_word_ratio": " ".join(words * 2),
        "dup_line_ratio": "\nmenu\n".join(lines),
        "bullet_line_ratio": "\n".join(f" - {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}... " for line in lines),
    }
    result_df = apply_quality_rules(
        documents(spark, enumerate(texts_by_rule.values()))
    ).sort("doc_id")
    actual = [(row.broken_rules, row.kept) for row in result_df.collect()]
    assert actual == [([rule], False) if rule else ([], True) for rule in texts_by_rule]


def test_handles_custom_rules_and_empty_input(spark):
    docs_df = documents(spark, [(1, "ka ki"), (2, None)])
    result_df = apply_quality_rules(
        docs_df, [Threshold("n_stop_words", least=1)], stop_words=["ka"]
    )
    assert to_multiset(result_df.select("doc_id", "kept")) == to_multiset(
        [(1, True), (2, False)]
    )
    assert apply_quality_rules(docs_df, [], []).filter("kept").count() == 2
    assert apply_quality_rules(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="beauty"):
        apply_quality_rules(docs_df, [Threshold("beauty", 1)])


def test_filtered_plan_tokenizes_once_without_python_udf_or_shuffle(
    spark, sample_dir, configure
):
    configure({"spark.sql.debug.maxToStringFields": "1000"})
    docs_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plan = physical_plan(apply_quality_rules(docs_df).filter("kept"))
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count(r", \S++, 0)") == 1
