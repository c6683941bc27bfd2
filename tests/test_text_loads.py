"""Test reading and loading exports stored as text files on disk."""

import csv
import io
from random import Random

import pytest

from starload.loads import incremental
from starload.loads.text import LINE_COUNTS, load_text_export, load_text_tail
from starload.manifest import MANIFEST
from starload.plans.schema import GRAIN, MEASURE, STAR
from starload.sources import quoting
from starload.sources.text import TextFiles
from starload.storage.scratch import materialize
from tests import brute_force, small_export
from tests.helpers import to_multiset
from tests.made_up import BOM, export_members, tsv
from tests.small_export import RECORDS, WAREHOUSE

PERSONS = MANIFEST.persons


@pytest.fixture
def small_splits(configure, monkeypatch):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "900",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    monkeypatch.setattr(quoting, "_LINES_PER_STRETCH", 7)


def serialize_records(records, line_end):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="\t", lineterminator=line_end).writerows(records)
    return buffer.getvalue()


def load_person_rows(spark, folder, text, line_offset=0):
    (folder / PERSONS.file_name).write_bytes(text.encode())
    files = TextFiles(spark, str(folder), [PERSONS], {PERSONS.name: line_offset})
    assert files.line_counts() == {
        PERSONS.name: len(brute_force.split_into_lines(text))
    }
    return [tuple(row)[1:] for row in sorted(files.records()[PERSONS.name].collect())]


@pytest.mark.parametrize(
    "line_end, n_loaded", [("\n", None), ("\r\n", 170), ("\r", 1), ("\n", 300)]
)
def test_quoted_newlines_are_preserved_across_input_splits(
    spark, tmp_path, small_splits, no_broadcasts, line_end, n_loaded
):
    rng = Random(n_loaded or 0)
    tokens = ["a", "é", '"', "\t", "\n", "\n", "\r", "\r\n", "\np\t1\tlike\ta record\n"]
    persons = [
        (
            f"p{n}",
            n,
            *("".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(2)),
        )
        for n in range(300)
    ]
    persons[9] = ("long", 9, "x\n\n" * 700, "f")
    prefix = (
        BOM
        + line_end
        + serialize_records([PERSONS.headers, *persons[: n_loaded or 0]], line_end)
    )
    text = prefix + serialize_records(persons[n_loaded or 0 :], line_end * 2)
    line_offset = 0 if n_loaded is None else len(brute_force.split_into_lines(prefix))
    assert (
        load_person_rows(spark, tmp_path, text, line_offset) == persons[n_loaded or 0 :]
    )


def test_incremental_read_of_part_files_avoids_per_line_filename_sort_keys(
    spark, tmp_path, small_splits, monkeypatch
):
    persons = [(f"p{n}", n, "Here", "f") for n in range(1200)]
    (tmp_path / PERSONS.file_name).mkdir()
    for part_index in range(12):
        records = [PERSONS.headers] * (part_index == 0) + persons[part_index * 100 :][
            :100
        ]
        (tmp_path / PERSONS.file_name / f"part-{part_index}").write_text(
            serialize_records(records, "\n")
        )
    plans = []

    def capture_plan_and_materialize(df):
        if "line" in df.columns:
            plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(
        "starload.sources.text.materialize", capture_plan_and_materialize
    )
    tail_df = TextFiles(spark, str(tmp_path), [PERSONS], {PERSONS.name: 981}).records()[
        PERSONS.name
    ]
    assert to_multiset(tail_df) == to_multiset(
        (person[1] + 2, *person) for person in persons[980:]
    )
    assert plans and not any("regexp_replace" in plan for plan in plans)


def test_unbalanced_quotes_and_repeated_headers_are_read_as_data(
    spark, tmp_path, small_splits
):
    # The malformed lines are synthetic.
    text = (
        tsv(PERSONS.headers, [PERSONS.headers])
        + 'a\t1\t5" tall\tf\nb\t2\t"open\tm\nc\t3\tx\tf'
    )
    assert load_person_rows(spark, tmp_path, text) == [
        ("id", None, "countryId", "gender"),
        ("a", 1, '5" tall', "f"),
        ("b", 2, '"open', "m"),
        ("c", 3, "x", "f"),
    ]


def create_export_folder(parent, name, **overrides):
    (parent / name).mkdir()
    for file_name, text in export_members(**RECORDS | overrides):
        (parent / name / file_name).write_text(text, encoding="utf-8")
    return parent / name


def test_full_load_requires_readable_files_and_is_idempotent(spark, store, tmp_path):
    def run_load(folder):
        report_df = load_text_export(
            store, str(folder), small_export.demonyms(spark), "v1"
        )
        return {row.name: tuple(row)[1:6] for row in report_df.collect()}

    invalid_dir = create_export_folder(tmp_path, "flawed")
    (invalid_dir / PERSONS.file_name).write_text("id\n1\n")
    report = run_load(invalid_dir)
    assert report["export_Persons.tsv"] == (2, None, "unreadable", None, None)
    assert report["export_Results.tsv"] == (8, 7, "read", None, None)
    assert {report[table.name] for table in STAR} == {
        (None, None, "skipped", None, None)
    }
    assert run_load(tmp_path / "absent")["export_Events.tsv"] == (
        0,
        None,
        "unreadable",
        None,
        None,
    )
    assert store.snapshot().position(LINE_COUNTS) is None

    valid_dir = create_export_folder(tmp_path, "whole")
    report = run_load(valid_dir)
    assert len(report) == 12 and report["Attendance"] == (None, 4, "loaded", 4, 6)
    assert (
        run_load(valid_dir) == report
        and store.snapshot().position(LINE_COUNTS)["Results"] == 8
    )
    for table in STAR:
        assert to_multiset(store.read(table)) == to_multiset(WAREHOUSE[table.name])


def test_initial_plus_incremental_load_matches_full_load(spark, store, tmp_path):
    def run_load(folder):
        report_df = load_text_tail(store, str(folder), small_export.demonyms(spark))
        return dict(report_df.select("name", "status").collect())

    # Late-arriving parents: a result precedes its competition, and a competition its country.
    row_counts = {"competitions": 2, "countries": 1, "results": 6, "puzzle_events": 1}
    initial_records = {
        name: RECORDS[name][:count] for name, count in row_counts.items()
    }
    initial_dir = create_export_folder(tmp_path, "1", **initial_records)
    full_dir = create_export_folder(tmp_path, "2")
    assert set(run_load(tmp_path / "absent").values()) == {"unreadable", "skipped"}
    assert set(run_load(initial_dir).values()) == {"grown", "loaded"}
    assert set(run_load(full_dir).values()) == {"grown", "unchanged", "loaded"}
    assert set(run_load(full_dir).values()) == {"unchanged", "skipped"}
    assert set(run_load(initial_dir).values()) == {"shrunk", "unchanged", "skipped"}
    events_with_duplicates = RECORDS["puzzle_events"] + [("new", "New")] * 2
    assert (
        run_load(
            create_export_folder(tmp_path, "3", puzzle_events=events_with_duplicates)
        )["Puzzle"]
        == "rejected"
    )

    *dimension_dfs, fact_df = map(store.read, incremental.BATCHED_STAR)
    assert to_multiset(fact_df.groupBy(*GRAIN).sum(MEASURE)) == to_multiset(
        WAREHOUSE["Attendance"]
    )
    assert to_multiset(fact_df.groupBy("export_no").sum(MEASURE)) == to_multiset(
        [(1, 5), (2, 1)]
    )
    for table, df in zip(STAR, dimension_dfs):
        assert to_multiset(df.drop("export_no")) == to_multiset(WAREHOUSE[table.name])
