"""Test the ZIP archive load jobs against a brute-force reference implementation."""

import pytest
from starload.loads import queries
from tests import brute_force
from tests.helpers import to_multiset, read_input_rows


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def landed(data_dir):
    """Return archives ordered by landing time, each with its parsed export if usable."""
    rows = read_input_rows(data_dir, "export_archives")
    rows.sort(key=lambda row: (row["landed_at"], row["archive_id"]))
    return [row | {"export": brute_force.parse_export(row["payload"])} for row in rows]


def latest_usable_archives(archives):
    return {row["feed"]: row for row in archives if row["export"]}


def test_archive_expand_returns_all_lines_of_valid_archives(spark, data_dir, landed):
    assert to_multiset(queries.archive_expand(spark, data_dir)) == to_multiset(
        (row["archive_id"], member, line_number, line)
        for row in landed
        for member, lines in (
            brute_force.read_archive_members(row["payload"]) or {}
        ).items()
        for line_number, line in enumerate(lines, 1)
    )


def expected_refresh_outcome(version, stored_version, archive):
    if version is None:
        return "no_link", 0, 0, 0
    if version == stored_version:
        return "up_to_date", 0, 0, 0
    if not archive or not archive["export"]:
        return "unusable" if archive else "not_landed", 0, 0, 0
    dimension_ids = brute_force.compute_dimension_ids(archive["export"])
    dimension_row_counts = [
        len(ids) for ids in dimension_ids if len(set(ids)) == len(ids)
    ]
    facts = brute_force.compute_facts(archive["export"])
    return (
        "loaded" if len(dimension_row_counts) == 5 else "partial",
        sum(dimension_row_counts),
        len(facts),
        facts.total(),
    )
