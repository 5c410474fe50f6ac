"""Approximate permit statistics, computed with sketches in a single pass with minimal shuffle."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landloom.functions import text
from landloom.plans.permits.workload import DECISION_DAYS
from landloom.sources.datasets import read_table

PERCENTILES = (50, 90, 99)
FREQUENT_ITEM_THRESHOLD = 0.0015

# Expected error: about 0.8% for distinct counts, 0.1% for ranks and 0.04% of the row count for frequencies.
_DISTINCT_SKETCH_BITS = 14
_PERCENTILE_ACCURACY = 1000
_MAX_TRACKED_TEXTS = 10_000


def approx_distinct_permits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct permits and projects by business area and year, merging the HLL sketches for totals."""
    id_cols = {"permit_estimate": "permit_id", "project_estimate": "project_id"}
    # Hash each value first because the sketch ignores empty strings.
    sketches = [
        expr(
            f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {_DISTINCT_SKETCH_BITS}) AS {column}"
        )
        for column in id_cols.values()
    ]
    return (
        read_table(spark, data_dir, "permits")
        .groupBy("business_area", expr("year(received_date) AS received_year"))
        .agg(expr("count(*) AS rows"), *sketches)
        .rollup("business_area", "received_year")
        .agg(
            expr("int(2 - bit_count(grouping_id())) AS level"),
            expr("sum(rows) AS row_count"),
            *[
                expr(f"hll_sketch_estimate(hll_union_agg({column})) AS {alias}")
                for alias, column in id_cols.items()
            ],
        )
        .select("level", "business_area", "received_year", "row_count", *id_cols)
    )


def approx_processing_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of days to decision for each organization unit."""
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    return (
        read_table(spark, data_dir, "permits")
        .where("app_decision_date >= received_date")
        .groupBy("organization_unit_name")
        .agg(
            expr("count(*) AS row_count"),
            expr(
                f"percentile_approx({DECISION_DAYS}, array({quantiles}), {_PERCENTILE_ACCURACY}) AS days"
            ),
        )
        .selectExpr(
            "organization_unit_name",
            "row_count",
            f"explode(map_from_arrays(array{PERCENTILES}, days)) AS (percentile, estimated_days)",
        )
        .select("organization_unit_name", "percentile", "row_count", "estimated_days")
    )


def approx_frequent_locations(
    spark: SparkSession, data_dir: str, share: float = FREQUENT_ITEM_THRESHOLD
) -> DataFrame:
    """Find values estimated to make up at least ``share`` of non-null locations: placeholders and names to fix."""
    top_k_expr = f"approx_top_k({text.normalize_label('location')}, {math.ceil(2 / share)}, {_MAX_TRACKED_TEXTS})"
    return (
        read_table(spark, data_dir, "permits")
        .where("location IS NOT NULL")
        .selectExpr("count(*) AS all_rows", f"{top_k_expr} AS top")
        .selectExpr("all_rows", "inline(top) AS (location_text, estimated_rows)")
        .where(f"estimated_rows >= {share}D * all_rows")
        .drop("all_rows")
    )
