from random import Random

import pytest

from starload.llm.urls import ALLOW, BLOCK, Rule, classify_urls, train_url_model
from tests.helpers import to_multiset, make_df, physical_plan
from tests.llm.corpus import generate_words, with_conflicting_columns

PAGES = "page_id bigint, url string"
LABELLED = "url string, blocked int"
RULES = [
    Rule(ALLOW, "com"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(ALLOW, "net", "/es/"),
    Rule(BLOCK, "net", "/es/"),
]


def generate_urls(seed):
    """Return URLs labelled as blocked for "poker" in the host or "offer" in the path, not vice versa."""
    rng, rows = Random(seed), []
    for i in range(200):
        host, path = generate_words(rng, 2)
        host += ["poker", "", "offer", ""][i % 4]
        path += ["", "offer", "", "poker"][i % 4]
        rows.append((f"https://{host}.example/{path}", int(i % 4 < 2)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_urls(0),
        (None, 1),
        ("https://a.example/", None),
        ("no address", 0),
    ]
    return train_url_model(with_conflicting_columns(make_df(spark, rows, LABELLED)))


def test_classifies_held_out_urls_by_host_and_path(spark, model):
    urls, labels = zip(*generate_urls(1))
    classified_rows = classify_urls(
        make_df(spark, list(enumerate(urls)), PAGES), model
    ).collect()
    assert (
        sum((row.verdict == BLOCK) == labels[row.page_id] for row in classified_rows)
        >= 196
    )


def test_parses_urls_and_applies_longest_matching_rule(spark, model):
    long_path = "/" + "ab" * 50_000
    cases = [
        (
            "https://EXAMPLE.com/en/A?b/#c",
            "example.com",
            "/en/A",
            "example.com/en/",
            BLOCK,
        ),
        (
            "http://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "http://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            BLOCK,
        ),
        ("http://poker.example.com/EN/", "poker.example.com", "/EN/", "com/", ALLOW),
        ("x://com/a://b", "com", "/a://b", "com/", ALLOW),
        ("http://a.net/es/\n#", "a.net", "/es/\n", "net/es/", BLOCK),
        (f"http://a.com{long_path}", "a.com", long_path, "com/", ALLOW),
        ("http://example.com?/en/", "example.com", "", None, None),
        ("http://É🙂.com:80/", "É🙂.com:80", "/", None, None),
        ("http://telecom/", "telecom", "/", None, None),
        ("example.com/en/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
        (None, "", "", None, None),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, [(None, case[0]) for case in cases], PAGES)
    )
    classified_rows = classify_urls(pages_df.repartition(2), model, RULES).collect()
    actual = [
        (row.host, row.path, row.rule, row.rule and row.verdict)
        for row in classified_rows
    ]
    assert to_multiset(actual) == to_multiset(case[1:] for case in cases)
    assert {row.verdict for row in classified_rows} == {ALLOW, BLOCK}


def test_handles_empty_tables(spark):
    model = train_url_model(make_df(spark, [], LABELLED), iterations=2)
    row = classify_urls(
        make_df(spark, [(1, "http://a.example/")], PAGES), model
    ).first()
    assert (row.verdict, row.block_probability) == (ALLOW, 0.5)
    assert classify_urls(make_df(spark, [], PAGES), model, RULES).collect() == []


def test_plan_has_no_python_udf_shuffle_or_html_column(spark, sample_dir, model):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    plan = physical_plan(classify_urls(pages_df, model, RULES))
    assert not any(keyword in plan for keyword in ("Python", "Exchange", "html"))
