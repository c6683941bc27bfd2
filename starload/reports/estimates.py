"""Approximate aggregations using sketches, whose size is bounded regardless of row count."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starload.operators.columns import drop_null_rows, quoted
from starload.plans.schema import MEASURE
from starload.reports.attendance import with_year
from starload.storage.store import Store
from starload.storage.table import Table

COMPETITOR_SKETCHES = Table(
    "competitor_sketches",
    {
        "export_no": "int",
        "event_id": "string",
        "person_country_id": "string",
        "n_results": "bigint",
        "persons": "binary",
    },
)

# 2 ** 14 HyperLogLog registers: 16 KB at most, for a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 2000
# Number of partition groups for top-k sketches, so that no single task merges all sketches.
_SKETCH_GROUPS = 1024


def sketch_new_exports(store: Store, results: DataFrame) -> None:
    """Append sketches to `COMPETITOR_SKETCHES` for exports newer than the last one processed."""
    with store.begin() as load:
        last_export_no = (
            load.read(COMPETITOR_SKETCHES).agg(F.max("export_no")).first()[0]
        )
        if last_export_no is not None:
            results = results.filter(F.col("export_no") > last_export_no)
        # Hash the ids first because the HLL sketch ignores empty strings.
        sketches = (
            drop_null_rows(results, ["person_id", "event_id", "person_country_id"])
            .groupBy("export_no", "event_id", "person_country_id")
            .agg(
                F.expr("count(*) AS n_results"),
                F.hll_sketch_agg(F.xxhash64("person_id"), _REGISTER_BITS).alias(
                    "persons"
                ),
            )
        )
        load.append(COMPETITOR_SKETCHES, sketches)


def estimate_competitors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct competitors over a puzzle and nationality cube; null marks a subtotal."""
    return sketches.cube("event_id", "person_country_id").agg(
        F.expr("sum(n_results) AS n_results"),
        F.expr("hll_sketch_estimate(hll_union_agg(persons)) AS approx_persons"),
    )


def field_size_quantiles(facts: DataFrame) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of attendance per puzzle and year."""
    return (
        with_year(facts)
        .groupBy("Puzzle_id", "date_year", "Competition_id")
        .agg(F.sum(MEASURE).alias("size"))
        .groupBy("Puzzle_id", "date_year")
        .agg(
            F.expr("count(*) AS n_competitions"),
            F.percentile_approx("size", [0.5, 0.9, 0.99], _RANK_ACCURACY).alias(
                "quantiles"
            ),
            F.expr("max(size) AS max_size"),
        )
        .selectExpr(
            "Puzzle_id",
            "date_year",
            "n_competitions",
            "quantiles[0] AS p50",
            "quantiles[1] AS p90",
            "quantiles[2] AS p99",
            "max_size",
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find in one pass each string column's values that occur in at least `min_share` of all rows.

    There are no false negatives, and no value below half of `min_share` is reported. Each sketch
    emits values down to a tenth of `min_share` and tracks enough items to keep its count error
    under another tenth. The total error is therefore under a quarter of `min_share`, so the
    threshold is set at three quarters.
    """
    top_k = math.ceil(10 / min_share)
    sketches = [
        F.expr(f"approx_top_k({quoted(name)}, {top_k}, {4 * top_k})").alias(name)
        for name in columns
    ]
    n_rows = df.selectExpr("count(*)").scalar()
    return (
        df.groupBy(F.pmod(F.spark_partition_id(), _SKETCH_GROUPS))
        .agg(*sketches)
        .unpivot([], list(columns), "column_name", "frequent")
        .selectExpr("column_name", "inline(frequent) AS (key_value, n)")
        .filter("key_value IS NOT NULL")
        .groupBy("column_name", "key_value")
        .agg(F.expr("sum(n) AS approx_rows"))
        .filter(F.col("approx_rows") >= 0.75 * min_share * n_rows)
    )
