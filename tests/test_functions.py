import os.path
from datetime import date
from html.parser import HTMLParser

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starload.functions import delimited, keys, lines
from tests import brute_force
from tests.helpers import evaluate
from tests.made_up import BOM, CITIES, tsv

# Each Hypothesis example is a batch of values, so a single Spark job checks many inputs.
few_examples = settings(max_examples=6, deadline=None, database=None, derandomize=True)


def batches(element_strategy):
    return st.lists(element_strategy, min_size=40, max_size=60)


def test_slugify_preserves_unicode_letters_numbers_and_whitespace(spark):
    texts = [
        "A  b-c!",
        "a\tb\N{NO-BREAK SPACE}c",
        "e\N{COMBINING ACUTE ACCENT}² 🎲",
        "?!",
        None,
    ]
    expected = ["A__b-c", "a\tb\N{NO-BREAK SPACE}c", "e²_", "", None]
    assert evaluate(spark, keys.slugify, texts) == expected


def test_slugify_matches_python_reference_for_common_scripts(spark):
    text = "".join(
        map(chr, [*range(1, 0x0530), *range(0x2000, 0x2190), *range(0x3000, 0x3100)])
    )
    assert evaluate(spark, keys.slugify, [text]) == [brute_force.slugify(text)]


def test_place_key_uses_unicode_lowercasing(spark):
    cities = [*CITIES, "ΑΓΙΟΣ-ΝΙΚΟΛΑΟΣ", "STRAẞE"]
    actual = evaluate(
        spark, keys.place_key, [*cities, None, "x"], ["A B"] * len(cities) + ["x", None]
    )
    assert actual == [brute_force.place_key(city, "A B") for city in cities] + [
        None,
        None,
    ]
    assert {"izmir_a_b", "οδος_a_b"} <= set(actual)


def test_date_key_accepts_invalid_dates_but_calendar_date_returns_null(spark):
    parts = (
        [3, 30, 29, 1, 1, None],
        [6, 2, 2, 0, 1, 1],
        [2023, 2023, 2024, -5, 10000, 2023],
    )
    date_keys = evaluate(spark, keys.date_key, *parts, dtype="int")
    assert date_keys == [
        "3_6_2023",
        "30_2_2023",
        "29_2_2024",
        "1_0_-5",
        "1_1_10000",
        None,
    ]
    assert evaluate(spark, keys.key_month, date_keys) == [6, 2, 2, 0, 1, None]
    assert evaluate(spark, keys.key_year, date_keys) == [
        2023,
        2023,
        2024,
        -5,
        10000,
        None,
    ]
    dates = evaluate(spark, keys.calendar_date, *parts, dtype="int")
    assert dates == [date(2023, 6, 3), None, date(2024, 2, 29), None, None, None]


def test_suffix_label_matches_exceptions_exactly(spark):
    def to_adjective(name):
        return keys.suffix_label(name, "n", {"Europe": "European"})

    labels = evaluate(spark, to_adjective, ["Asia", "Europe", "europe", None])
    assert labels == ["Asian", "European", "europen", None]


@few_examples
@given(batches(st.text("\r\n\x0b\x85é" + BOM, max_size=8)))
def test_only_lf_crlf_and_cr_terminate_lines(spark, texts):
    counts = evaluate(spark, lines.line_count, texts)
    assert counts == [len(brute_force.split_into_lines(text)) for text in texts]
    lines_without_bom = [
        brute_force.split_into_lines(text.removeprefix(BOM)) for text in texts
    ]
    non_empty_counts = [
        len(list(filter(None, text_lines))) for text_lines in lines_without_bom
    ]
    assert evaluate(spark, lines.filled_line_count, texts) == non_empty_counts
    first_lines = zip(
        *(
            evaluate(spark, func, texts)
            for func in (lines.first_line, lines.first_line_no)
        )
    )
    assert list(first_lines) == [
        next(
            ((line, n) for n, line in enumerate(text_lines, 1) if line),
            ("", len(text_lines) + 1),
        )
        for text_lines in lines_without_bom
    ]


@pytest.mark.parametrize("keep_empty", [True, False])
@few_examples
@given(batches(st.text("\r\n\x85é", max_size=14)))
def test_blocks_contain_fixed_number_of_complete_lines(spark, keep_empty, texts):
    def split_lines_by_block(text):
        blocks = lines.split_line_blocks(text, 3, keep_empty=keep_empty)
        return F.transform(
            blocks, lambda block: lines.split_lines(block, keep_empty=keep_empty)
        )

    lines_per_text = [
        [line for line in brute_force.split_into_lines(text) if line or keep_empty]
        for text in texts
    ]
    expected = [
        [text_lines[n : n + 3] for n in range(0, len(text_lines), 3)]
        for text_lines in lines_per_text
    ]
    assert evaluate(spark, split_lines_by_block, texts) == expected


@few_examples
@given(batches(st.tuples(st.text("\r\nab", max_size=7), st.text("\r\nab", max_size=7))))
def test_first_difference_ignores_lines_beyond_shorter_text(spark, pairs):
    def find_first_difference(old, new):
        line_pairs = enumerate(
            zip(brute_force.split_into_lines(old), brute_force.split_into_lines(new)), 1
        )
        return next((line_no for line_no, (a, b) in line_pairs if a != b), None)

    actual = evaluate(spark, lines.first_difference, *zip(*pairs))
    assert actual == [find_first_difference(*pair) for pair in pairs]


@few_examples
@given(batches(st.lists(st.text('"\ta \\', max_size=5), min_size=1, max_size=4)))
def test_quoted_fields_round_trip(spark, records):
    serialized = [tsv(record, [], line_end="") for record in records]
    assert evaluate(spark, delimited.split_fields, serialized) == records


def test_split_fields_handles_long_fields_and_special_character_delimiters(spark):
    field = 'a"\t' * 100_000
    assert evaluate(spark, delimited.split_fields, [tsv([field, "b"], [], "")]) == [
        [field, "b"]
    ]
    parsed = evaluate(
        spark, lambda line: delimited.split_fields(line, "|"), ["a|b|", '"a|b"|c']
    )
    assert parsed == [["a", "b", ""], ["a|b", "c"]]


class AnchorParser(HTMLParser):
    def __init__(self, page):
        super().__init__()
        self.targets = []
        self.feed(page)

    def handle_starttag(self, tag, attrs):
        if tag == "a" and dict(attrs).get("href") is not None:
            self.targets.append(dict(attrs)["href"])


MARKUP = [
    '<a href="/a">',
    "<A HREF='/b \"c\"'>",
    "<a href=/d/e?f=g>",
    '<a\nrel = "x"\thref\n=\n" /h " >',
    '<a title="1 > 0" href="/i>j"/>',
    "<a title='href=\"/no\"' download href=/k>",
    '<a class="x"href="/l">',
    '<a href="">',
    "<a href>",
    '<a name="top">',
    '<a data-href="/no" hreflang="en">',
    '<area href="/no"><abbr href="/no"><link href="/no">',
    '<!-- <a href="/no">\n -->',
    "<script>if (a<b) write('<!-- <a href=/no>')</SCRIPT>",
    '<style media="a>b">/* <a href="/no"> */</style>',
    "<img alt='<a href=\"/no\"> <!--'>",
    '<a href="&amp;lt;&lt;&gt;&quot;&apos;&#65;&#x1F3B2;&#X00e9;&#150;&#0;&#xD800;&#99999999999;">',
    '<a href="a&b&#&#x;&#66c&#65279;">',
    "1 < 2, it's </a> text",
]
