"""Tests that jobs over extracted feeds produce the same result in one run or repeated runs."""

import pytest
from pyspark.sql import functions as F

from starload import plain_sql
from starload.changes import competitions
from starload.loads import rebuild, tails
from starload.plans.schema import GRAIN, MEASURE
from starload.quality import gate
from starload.sources.tables import read_table
from tests.helpers import to_multiset, make_df, run_sql
from tests.made_up import export_members
from tests.small_export import RECORDS, WAREHOUSE


@pytest.fixture
def deliveries(spark, odd_dir):
    """Return the input files for three runs: early exports, later exports and a full replay."""
    files = read_table(spark, odd_dir, "export_files")
    return [files.filter("export_no <= 1"), files.filter("export_no > 1"), files]


def run_reference_sql(data_dir, name):
    return run_sql(data_dir, plain_sql.statement(name))[1]


def make_export_files(spark, *exports):
    """Build an export_files DataFrame for consecutive exports of a single feed."""
    rows = [
        (export_no * 10 + index, "f", export_no, *member)
        for export_no, records in enumerate(exports, 1)
        for index, member in enumerate(export_members(**records))
    ]
    return make_df(spark, rows, "export_files")


def aggregate_facts(store):
    facts = store.read(tails.ATTENDANCE_BY_FEED)
    return facts.groupBy("feed", *GRAIN).agg(F.sum(MEASURE).alias(MEASURE))


def test_tail_loads_match_full_load_and_truncated_file_is_only_reported(spark, store):
    initial_records = RECORDS | {"results": RECORDS["results"][:2]}
    files = make_export_files(spark, initial_records, RECORDS, initial_records)
    appended_counts = [
        tails.load_tails(store, files.filter(f"export_no <= {max_export_no}")).count()
        for max_export_no in (1, 2, 2, 3)
    ]
    assert appended_counts == [1, 4, 0, 0]
    assert to_multiset(aggregate_facts(store).drop("feed")) == to_multiset(
        WAREHOUSE["Attendance"]
    )
    report = (
        store.read(tails.FILE_REPORT)
        .filter("source_table = 'Results'")
        .orderBy("load_no")
    )
    assert [row.status for row in report.collect()] == [
        "grown",
        "grown",
        "unchanged",
        "shrunk",
    ]


def test_synced_facts_match_latest_readable_export_per_feed(store, odd_dir, deliveries):
    for files in deliveries:
        rebuild.sync_facts(store, files)
    expected = run_reference_sql(odd_dir, "warehouse_rebuild")
    assert {row[2] for row in expected} == {
        "skipped",
        "initial",
        "unchanged",
        "append",
        "rebuild",
    }
    log = store.read(rebuild.EXPORT_LOG)
    assert to_multiset(log.select(log.columns[:5])) == to_multiset(expected)
    latest_totals = {
        feed: (feed, n_facts, total) for feed, _, _, n_facts, total in sorted(expected)
    }
    stored_totals = (
        aggregate_facts(store).groupBy("feed").agg(F.count("*"), F.sum(MEASURE))
    )
    assert to_multiset(stored_totals) == to_multiset(
        row for row in latest_totals.values() if row[1]
    )


def test_value_moved_to_another_column_triggers_rebuild(spark, store):
    before = RECORDS | {"results": [("Lodz23", "333", "Poland", None)]}
    after = RECORDS | {"results": [("Lodz23", "333", None, "Poland")]}
    rebuild.sync_facts(store, make_export_files(spark, before, after))
    log = store.read(rebuild.EXPORT_LOG).select("action", "participants")
    assert sorted(log.collect()) == [("initial", 0), ("rebuild", 1)]


def test_upsert_resumes_from_stored_competitions(store, odd_dir, deliveries):
    for files in deliveries:
        competitions.upsert_competitions(store, files)
    current = store.read(competitions.CURRENT_COMPETITIONS)
    assert to_multiset(current) == to_multiset(
        run_reference_sql(odd_dir, "competition_upsert")
    )
    ids = [
        (
            file_id,
            competition,
        )
        for file_id, _, competition, *_ in run_reference_sql(odd_dir, "tsv_scan")
    ]
    non_null_ids = [entry for entry in ids if entry[1] is not None]
    skipped = dict(
        store.read(competitions.SKIPPED_LISTINGS).groupBy("reason").count().collect()
    )
    assert skipped == {
        "null_id": len(ids) - len(non_null_ids),
        "repeated_id": len(non_null_ids) - len(set(non_null_ids)),
    }


def test_validation_resumes_from_stored_batches(store, odd_dir, deliveries):
    for files in deliveries:
        gate.validate_and_load_new_records(store, files)
    expected = run_reference_sql(odd_dir, "constraint_gate")
    assert to_multiset(
        store.read(gate.BATCH_VERDICTS).drop("n_records")
    ) == to_multiset(expected)
    accepted_counts = (
        store.read(gate.ACCEPTED_COMPETITIONS).groupBy("feed", "export_no").count()
    )
    assert to_multiset(accepted_counts) == to_multiset(
        row[:3] for row in expected if row[-1] and row[2]
    )
    rule_indexes = {"required_value": 3, "repeated_key": 4, "stored_key": 5}
    violations = dict(store.read(gate.VIOLATIONS).groupBy("rule").count().collect())
    assert violations == {
        rule: sum(row[index] for row in expected)
        for rule, index in rule_indexes.items()
    }


def test_rejected_batch_does_not_reserve_keys_in_conflict_chain(spark, store):
    records = [(key, "name", "city", "land", 2024, 1, 1) for key in "abbccddeef"]
    files = make_export_files(
        spark, *({"competitions": records[:size]} for size in (2, 4, 6, 8, 10))
    )
    gate.validate_and_load_new_records(store, files)
    batch_results = store.read(gate.BATCH_VERDICTS).orderBy("export_no").collect()
    assert [result.accepted for result in batch_results] == [
        True,
        False,
        True,
        False,
        True,
    ]


def test_conflict_resolution_does_not_materialize_unrelated_keys(spark, monkeypatch):
    conflict_chain = [
        ("f", key, position // 2) for position, key in enumerate("abbccddeef")
    ]
    unrelated_keys = [("other", str(number), number) for number in range(500)]
    row_counts = []
    original_materialize = gate.materialize

    def materialize_spy(df):
        row_counts.append(df.count())
        return original_materialize(df)

    monkeypatch.setattr(gate, "materialize", materialize_spy)
    batch_keys = make_df(
        spark,
        conflict_chain + unrelated_keys,
        "feed string, competition_id string, export_no int",
    )
    accepted_keys = gate._resolve_key_conflicts(batch_keys).select(batch_keys.columns)
    assert to_multiset(accepted_keys) == to_multiset(
        [row for row in conflict_chain if row[2] % 2 == 0] + unrelated_keys
    )
    assert len(row_counts) > 2 and max(row_counts) <= len(conflict_chain)
