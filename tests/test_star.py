import pytest

from starload.plans import facts
from tests import small_export


@pytest.fixture(scope="module")
def export(spark):
    return small_export.export(spark)


def test_coarser_grain_counts_results_with_missing_non_grain_keys(export):
    by_country_df = facts.attendance(
        export.results, export.competitions, grain=["Country_id"]
    )
    assert dict(by_country_df.collect()) == {"Poland": 4, "USA": 1, "Brazil": 2}
