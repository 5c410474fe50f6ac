"""Permit workload reports: processing times, backlog, projects and cases."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landloom.operators.components import (
    build_shared_key_edges,
    with_component_id,
    with_component_aggregates,
)
from landloom.sources.datasets import read_table

# Days from receipt to decision; null if undecided or if the decision date precedes the received date.
DECISION_DAYS = "CASE WHEN app_decision_date >= received_date THEN datediff(app_decision_date, received_date) END"

FIRST_MONTH = date(2019, 1, 1)
LAST_MONTH = date(2024, 12, 1)


def permit_processing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize days to decision by authorization type and decision year.

    Percentiles are exact and computed from a histogram of whole days, which avoids sorting each group's raw rows.
    """
    partition_cols = "authorization_type, decision_year"
    return (
        read_table(spark, data_dir, "permits")
        .where("app_decision_date >= received_date")
        .select("permit_id", "authorization_type", "received_date", "app_decision_date")
        .distinct()
        .selectExpr(
            "authorization_type",
            "year(app_decision_date) AS decision_year",
            f"{DECISION_DAYS} AS days",
        )
        .groupBy("authorization_type", "decision_year", "days")
        .count()
        .selectExpr(
            "*",
            f"sum(count) OVER (PARTITION BY {partition_cols} ORDER BY days) AS so_far",
            f"sum(count) OVER (PARTITION BY {partition_cols}) AS in_all",
        )
        .groupBy("authorization_type", "decision_year")
        .agg(
            expr("sum(count) AS application_count"),
            expr("sum(count * days) / sum(count) AS mean_days"),
            expr("min(days) FILTER (WHERE 2 * so_far >= in_all) AS median_days"),
            expr("min(days) FILTER (WHERE 10 * so_far >= 9 * in_all) AS p90_days"),
            expr("max(days) AS max_days"),
        )
    )


def permit_backlog_monthly(
    spark: SparkSession,
    data_dir: str,
    first_month: date = FIRST_MONTH,
    last_month: date = LAST_MONTH,
) -> DataFrame:
    """Compute the month-end count and mean age of undecided applications by business area.

    Each application contributes +1 when received and -1 when decided. Running sums of these deltas
    give the monthly backlog without a range join between applications and months.
    """
    monthly_deltas = (
        read_table(spark, data_dir, "permits")
        .where("received_date <= coalesce(app_decision_date, received_date)")
        .select("permit_id", "business_area", "received_date", "app_decision_date")
        .distinct()
        .selectExpr(
            "business_area",
            "unix_date(received_date) AS receipt",
            "stack(2, received_date, 1, app_decision_date, -1) AS (day, step)",
        )
        .where("day IS NOT NULL")
        .groupBy("business_area", expr("trunc(day, 'month') AS month_start"))
        .agg(
            expr("count_if(step > 0) AS received"),
            expr("count_if(step < 0) AS decided"),
            expr("sum(step * receipt) AS receipts"),
        )
    )
    months_expr = f"explode(sequence(DATE'{first_month}', DATE'{last_month}', INTERVAL 1 MONTH)) AS month_start"
    month_spine = (
        monthly_deltas.select("business_area")
        .distinct()
        .selectExpr(
            "*", months_expr, "0L AS received", "0L AS decided", "0L AS receipts"
        )
    )
    window = "OVER (PARTITION BY business_area ORDER BY month_start)"
    return (
        monthly_deltas.unionByName(month_spine)
        .groupBy("business_area", "month_start")
        .agg(
            *[
                expr(f"sum({column}) AS {column}")
                for column in ("received", "decided", "receipts")
            ]
        )
        .selectExpr(
            "*",
            f"sum(received - decided) {window} AS backlog",
            f"sum(receipts) {window} AS waiting_receipts",
        )
        .where(f"month_start BETWEEN DATE'{first_month}' AND DATE'{last_month}'")
        .selectExpr(
            "*",
            "try_divide(backlog * unix_date(last_day(month_start)) - waiting_receipts, backlog) AS mean_age_days",
        )
        .drop("receipts", "waiting_receipts")
    )


def project_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each project's latest name, source systems, and total and undecided permit counts."""
    name_sort_key = "IF(project_name IS NULL, NULL, struct(update_date IS NULL, -unix_date(update_date), project_name))"
    per_permit = (
        read_table(spark, data_dir, "permits")
        .where("project_id IS NOT NULL")
        .groupBy("project_id", "permit_id")
        .agg(
            expr(f"min({name_sort_key}) AS naming"),
            expr("sort_array(collect_set(source_system_acronym)) AS systems"),
            expr("max(app_decision_date IS NULL) AS undecided"),
            expr("min(received_date) AS received"),
            expr("max(app_decision_date) AS decided"),
        )
    )
    return per_permit.groupBy("project_id").agg(
        expr("min(naming).project_name AS project_name"),
        expr("count(permit_id) AS permit_count"),
        expr(
            "array_join(sort_array(array_distinct(flatten(collect_set(systems)))), ',') AS systems"
        ),
        expr("count_if(undecided AND permit_id IS NOT NULL) AS undecided_permits"),
        expr("min(received) AS first_received"),
        expr("max(decided) AS last_decided"),
    )


def linked_permit_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group permits into cases: connected components over shared authorization, harvest and road section keys."""
    permits = read_table(spark, data_dir, "permits").where("permit_id IS NOT NULL")
    keys_expr = (
        "array(string(authorization_id), string(hva_skey), hex(road_section_guid))"
    )
    permit_keys = permits.selectExpr(
        "permit_id", f"posexplode({keys_expr}) AS (kind, key)"
    ).where("key IS NOT NULL")
    edges = build_shared_key_edges(permit_keys, "permit_id", ["kind", "key"])
    cases = with_component_aggregates(
        with_component_id(
            permits.select("permit_id", "source_system_acronym").distinct(),
            "permit_id",
            edges,
        ),
        "min(permit_id) AS case_id",
        "count(DISTINCT permit_id) AS case_size",
        "count(DISTINCT source_system_acronym) AS system_count",
    )
    return cases.select("permit_id", "case_id", "case_size", "system_count").distinct()
