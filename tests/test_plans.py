"""Test physical plan properties that matter only at scale and do not affect query results."""

import pytest

from starload.catalog import all_queries
from tests.helpers import physical_plan

QUERIES = all_queries()


@pytest.fixture
def plan(spark, sample_dir, no_broadcasts, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    return lambda name: physical_plan(QUERIES[name](spark, sample_dir))


def test_fact_query_prunes_columns_and_aggregates_before_join(plan):
    plan_text = plan("fact_attendance")
    assert (
        "struct<competition_id:string,event_id:string,person_country_id:string>"
        in plan_text
    )
    assert (
        "IsNotNull(person_country_id)" in plan_text
        and "IsNotNull(city_name)" in plan_text
    )
    assert plan_text.index("Join") < plan_text.index("HashAggregate")
    assert "information" not in plan_text


@pytest.mark.parametrize("name", ["file_line_count", "competition_keys"])
def test_row_level_queries_do_not_shuffle(plan, name):
    assert "Exchange" not in plan(name)


@pytest.mark.parametrize("name", ["member_filter"])
def test_listing_queries_do_not_read_file_contents(plan, name):
    plan_text = plan(name)
    assert "body" not in plan_text and "payload" not in plan_text


@pytest.mark.parametrize("name", ["top_competitions", "competition_overlap"])
def test_ranking_queries_apply_partial_limit_before_shuffle(plan, name):
    assert ", Partial" in plan(name)


@pytest.mark.parametrize(
    "name",
    [
        "conformed_dimensions",
        "fact_enrich",
        "group_size",
        "hierarchy_flatten",
        "nationality_history",
        "puzzle_pairs",
        "snapshot_diff",
    ],
)
def test_queries_do_not_force_broadcasts_cross_joins_or_python_udfs(plan, name):
    plan_text = plan(name)
    assert not any(
        node in plan_text for node in ("Broadcast", "Cartesian", "EvalPython")
    )


def test_file_versions_are_compared_without_shuffling_contents(spark, sample_dir):
    plan_text = physical_plan(QUERIES["append_only_check"](spark, sample_dir))
    plan_above_scan = plan_text[
        plan_text.rindex("element_at(") : plan_text.index("body:string")
    ]
    assert plan_text.count("body:string") == 1 and "Exchange" not in plan_above_scan
