"""Tests for full loads, incremental loads and merges of a single feed's exports."""

from dataclasses import replace
from pathlib import Path

import pytest

from starload.errors import WarehouseError
from starload.loads import full, incremental, merges, queries
from starload.plans.facts import attendance_by_export
from starload.plans.schema import ATTENDANCE, COMPETITIONS, GRAIN, MEASURE, PUZZLE, STAR
from starload.storage.store import Load, Store
from starload.storage.table import Table
from tests import small_export
from tests.helpers import to_multiset
from tests.small_export import RECORDS, WAREHOUSE

# Lodz23 is a late-arriving dimension row (after its first results); Sampa22 precedes its results.
FIRST_EXPORT_NUMBERS = {
    "competitions": [2, 1, 3, 1, 1, 3],
    "results": [1, 1, 2, 3, 1, 3, 2],
}


def assert_store_matches(store, expected_tables):
    for table in STAR:
        assert to_multiset(store.read(table)) == to_multiset(
            expected_tables[table.name]
        )


def test_full_load_writes_star_schema_and_source_counts_idempotently(spark, store):
    export = small_export.export(spark)
    assert full.load_full_export(store, export, "v1")
    assert not full.load_full_export(store, export, "v1")
    assert_store_matches(store, WAREHOUSE)
    counts = full.source_counts(store.snapshot()).select("source_table", "n_rows")
    expected_counts = {
        "Competitions": 6,
        "Events": 3,
        "Countries": 5,
        "Continents": 4,
        "Results": 7,
        "Persons": 1,
    }
    assert to_multiset(counts) == to_multiset(expected_counts.items())


def test_rejected_table_does_not_block_others_and_replace_reloads_all(spark, store):
    with_duplicates = small_export.export(
        spark, puzzle_events=RECORDS["puzzle_events"] * 2
    )
    full.load_full_export(store, with_duplicates, "v1")
    assert_store_matches(store, WAREHOUSE | {PUZZLE.name: []})
    part_files = Path(store.location).rglob("part*")
    written_dirs = {path.relative_to(store.location).parts[0] for path in part_files}
    assert not written_dirs & {"Puzzle", "_staging"}
    assert ("Puzzle", 4, "rejected", 0, None) in to_multiset(
        full.latest_load_summary(store.snapshot())
    )
    full.load_full_export(store, small_export.export(spark), "v2", mode="replace")
    assert_store_matches(store, WAREHOUSE)


def test_append_requires_explicit_mode_and_key_conflict_rejects_entire_table(
    spark, store
):
    full.load_full_export(
        store,
        small_export.export(spark, competitions=RECORDS["competitions"][:1]),
        "v1",
    )
    with pytest.raises(WarehouseError, match="v1 is loaded"):
        full.load_full_export(store, small_export.export(spark), "v2")
    full.load_full_export(store, small_export.export(spark), "v2", mode="append")
    assert store.read(COMPETITIONS).collect() == WAREHOUSE[COMPETITIONS.name][:1]
    report = store.read(full.EXPORT_REPORT).filter(
        "version = 'v2' AND table_name = 'Competitions'"
    )
    assert report.select("status", "n_rows", "stored_key_rows").collect() == [
        ("rejected", 5, 1)
    ]


def test_append_skips_loaded_version_but_replace_reloads_it(spark, store):
    export = small_export.export(spark)
    steps = [("v1", "append"), ("v2", "append"), ("v1", "append"), ("v1", "replace")]
    totals = []
    for version, mode in steps:
        full.load_full_export(store, export, version, mode=mode)
        totals.append(store.read(ATTENDANCE).groupBy().sum(MEASURE).first()[0])
    assert totals == [6, 12, 12, 6]


def aggregate_facts(store):
    return to_multiset(
        store.read(incremental.BATCHED_ATTENDANCE).groupBy(*GRAIN).sum(MEASURE)
    )


def test_uncommitted_batch_is_not_visible_and_restart_matches_full_load(spark, store):
    source = small_export.export(spark, FIRST_EXPORT_NUMBERS)
    assert incremental.load_export(store, source, 1)
    committed_counts = to_multiset(store.snapshot().row_counts())

    uncommitted_batch = incremental.write_batch(store, source, 2)
    assert to_multiset(uncommitted_batch.load.row_counts()) != committed_counts
    assert to_multiset(store.snapshot().row_counts()) == committed_counts

    assert incremental.load_new_exports(Store(spark, store.location), source) == [2, 3]
    assert incremental.load_new_exports(Store(spark, store.location), source) == []
    assert aggregate_facts(store) == to_multiset(WAREHOUSE["Attendance"])
    for table in incremental.BATCHED_STAR[:-1]:
        assert to_multiset(store.read(table).drop("export_no")) == to_multiset(
            WAREHOUSE[table.name]
        )


def test_next_load_backfills_missed_export(spark, store):
    source = small_export.export(spark, FIRST_EXPORT_NUMBERS)
    loaded = [
        incremental.load_export(store, source, export_no) for export_no in (1, 3, 2)
    ]
    assert loaded == [True, True, False]
    assert aggregate_facts(store) == to_multiset(WAREHOUSE["Attendance"])


@pytest.mark.parametrize("in_one_run", [True, False])
def test_rejected_dimension_is_retried_with_next_export(spark, store, in_one_run):
    first, second, third, *_ = RECORDS["competitions"]

    def make_source(*competitions):
        export_numbers = {"competitions": [1, 2, 2, 3, 4][: len(competitions)]}
        return small_export.export(spark, export_numbers, competitions=competitions)

    with_duplicates = make_source(first, second, second, third)
    if not in_one_run:
        for export_no in (1, 2):
            incremental.load_export(store, with_duplicates, export_no)
    incremental.load_new_exports(store, with_duplicates)
    null_name_row = (second[0], None, *second[2:])
    incremental.load_new_exports(
        store, make_source(first, second, null_name_row, third, first)
    )
    summary = incremental.batch_summary(store.snapshot()).filter(
        "table_name = 'Competitions'"
    )
    assert sorted(summary.drop("table_name").collect()) == [
        (1, "loaded", 1),
        (2, "rejected", 0),
        (3, "rejected", 0),
        (4, "loaded", 2),
    ]
    counts = full.source_counts(store.snapshot()).filter(
        "source_table = 'Competitions'"
    )
    assert sorted(counts.drop("source_table").collect()) == [
        ("1", 1),
        ("2", 3),
        ("3", 4),
        ("4", 5),
    ]


def test_incremental_load_requires_only_new_results(spark, store):
    source = small_export.export(spark, FIRST_EXPORT_NUMBERS)
    for export_no in (1, 2, 3):
        delta_source = replace(
            source, results=source.results.filter(f"export_no = {export_no}")
        )
        incremental.load_export(store, delta_source, export_no)
    assert aggregate_facts(store) == to_multiset(WAREHOUSE["Attendance"])
    assert ("3", "Results", 7) in to_multiset(full.source_counts(store.snapshot()))


def test_incremental_load_stays_within_spark_job_budget(spark, sample_dir):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "four exports")
    try:
        queries.incremental_load(spark, sample_dir)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(sc.statusTracker().getJobIdsForGroup("four exports")) <= 63


def test_merge_places_keeps_first_spelling_on_replay(spark, store):
    source = small_export.export(spark, {"competitions": [1, 2, 1, 2, 2, 2]})
    for export_no in (1, 2, 2, 1):
        merges.merge_places(
            store, source.competitions, source.countries, source.continents, export_no
        )
    places = store.read(merges.MERGED_LOCALIZATION).select("City", "export_no")
    assert to_multiset(places) == to_multiset(
        [("Łódź", 1), ("St Louis Missouri", 1), ("São Paulo", 2)]
    )


def test_merge_attendance_is_idempotent_across_interruptions_and_replays(
    spark, store, monkeypatch
):
    source = small_export.export(spark, {"results": [1, 2, 2, 1, 2, 2, 2]})
    batches = attendance_by_export(source.results, source.competitions)

    def merge(export_no):
        merges.merge_attendance(
            store, batches.filter(f"export_no = {export_no}"), export_no
        )
        return to_multiset(store.read(merges.MERGED_ATTENDANCE))

    after_first_merge = merge(1)
    with monkeypatch.context() as patch:
        patch.setattr(Load, "commit", lambda load: None)
        assert merge(2) == after_first_merge
    export_spans = [(1, 2, 2), (1, 1, 1), (2, 2, 1), (2, 2, 1)]
    expected = to_multiset(
        fact + span for fact, span in zip(WAREHOUSE["Attendance"], export_spans)
    )
    assert merge(2) == merge(2) == merge(1) == expected
