"""Check reports that have no reference SQL against brute-force results or error bounds."""

import math
from collections import Counter
from itertools import combinations, pairwise

import pytest

from starload import plain_sql
from starload.manifest import MANIFEST
from starload.quality.queries import place_spelling_clusters
from starload.reports import estimates, queries
from starload.sources.tables import read_table
from tests import brute_force
from tests.helpers import to_multiset, run_sql, read_input_rows


@pytest.fixture(scope="module", params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_spelling_clusters_match_connected_components(spark, data_dir):
    _, rows = run_sql(data_dir, plain_sql.statement("dim_localization"))
    countries = {key: name for key, _, name, _ in rows}
    pairs = [
        (a, b) for a, b in combinations(countries, 2) if countries[a] == countries[b]
    ]
    edges = [pair for pair in pairs if brute_force.is_one_edit_apart(*pair)]
    clusters = brute_force.find_components(countries, edges)
    assert edges
    expected = [(key, countries[key], *clusters[key]) for key in countries]
    assert to_multiset(place_spelling_clusters(spark, data_dir)) == to_multiset(
        expected
    )


def test_host_place_rank_matches_brute_force_pagerank(spark, data_dir):
    _, visits = run_sql(
        data_dir,
        f"""SELECT DISTINCT person_id, start_year, start_month, start_day, competition_id, place_key
            FROM results JOIN ({plain_sql.statement("first_listings")}) USING (competition_id)
            WHERE person_id || place_key || date_key IS NOT NULL""",
    )
    transitions = Counter(
        (earlier[-1], later[-1])
        for earlier, later in pairwise(sorted(visits))
        if earlier[0] == later[0] and earlier[-1] != later[-1]
    )
    scores = brute_force.page_rank({visit[-1] for visit in visits}, transitions)
    arrivals = Counter(place for _, place in transitions.elements())
    assert sorted(queries.host_place_rank(spark, data_dir).collect()) == [
        (place, arrivals[place], pytest.approx(scores[place], rel=1e-10))
        for place in sorted(scores)
    ]


def test_incremental_sketches_estimate_distinct_competitors(spark, store, data_dir):
    results_df = read_table(spark, data_dir, "results")
    for batch_df in (results_df.filter("export_no <= 1"), results_df, results_df):
        estimates.sketch_new_exports(store, batch_df)
    estimated = estimates.estimate_competitors(
        store.read(estimates.COMPETITOR_SKETCHES)
    ).collect()
    _, rows = run_sql(
        data_dir,
        """SELECT event_id, person_country_id, count(*), count(DISTINCT person_id) FROM results
           WHERE person_id || event_id || person_country_id IS NOT NULL
           GROUP BY CUBE (event_id, person_country_id)""",
    )
    exact = {row[:3]: row[3] for row in rows}
    assert to_multiset(row[:3] for row in estimated) == to_multiset(exact.keys())
    assert all(
        abs(row[3] - exact[row[:3]]) <= max(2, 0.05 * exact[row[:3]])
        for row in estimated
    )


def assert_heavy_hitters(actual_df, rows, columns):
    counts = Counter(
        (name, row[name]) for row in rows for name in columns if row[name] is not None
    )
    reported = {
        (name, value): estimate for name, value, estimate in actual_df.collect()
    }
    assert reported.keys() >= {
        key for key, count in counts.items() if count >= 0.01 * len(rows)
    }
    for key, estimate in reported.items():
        assert counts[key] >= 0.005 * len(rows)
        assert abs(estimate - counts[key]) <= 0.005 * len(rows)


def test_approx_heavy_keys_finds_all_heavy_hitters(spark, data_dir):
    actual_df = queries.approx_heavy_keys(spark, data_dir)
    assert_heavy_hitters(
        actual_df, read_input_rows(data_dir, "results"), MANIFEST.results.column_names
    )


def test_heavy_hitter_is_detected_when_followed_by_many_rare_values(spark):
    expr = "CASE WHEN id < 1000 THEN 'early' WHEN id > 99500 THEN 'late' ELSE string(id) END AS v"
    df = spark.range(100_000, numPartitions=2).selectExpr(expr)
    assert_heavy_hitters(estimates.find_heavy_hitters(df, ["v"]), df.collect(), ["v"])
