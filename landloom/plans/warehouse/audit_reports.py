"""Health reports for nightly replication, built from the audit log.

The log is first aggregated to one row per table and day, so window partition size is bounded by the
number of days, regardless of how often a table was logged.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landloom.operators.lookup import Lookup
from landloom.replication.audit import PROCESS
from landloom.replication.control import active_tables
from landloom.sources.datasets import read_table

_TABLE_KEYS = ["application_name", "table_name"]
_TABLE_WINDOW = f"PARTITION BY {', '.join(_TABLE_KEYS)}"


def _read_daily_table_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per replicated table and logged day; ``good`` is true if any run that day succeeded."""
    log = read_table(spark, data_dir, "replication_audit").where(
        f"process = '{PROCESS}'"
    )
    return log.groupBy(*_TABLE_KEYS, expr("batch_run_date AS day")).agg(
        expr("max(status = 'success') AS good")
    )


def replication_freshness(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Report each replicated table's staleness and number of failed days as of ``run_date`` (default: today)."""
    run_date = run_date or date.today()
    return (
        _read_daily_table_status(spark, data_dir)
        .where(f"day <= DATE'{run_date}'")
        .selectExpr(
            "*", f"max(IF(good, day, NULL)) OVER ({_TABLE_WINDOW}) AS last_good"
        )
        .groupBy(*_TABLE_KEYS)
        .agg(
            expr("max(day) AS last_run_date"),
            expr("max(last_good) AS last_success_date"),
            expr(f"datediff(DATE'{run_date}', max(last_good)) AS days_stale"),
            expr("count(*) AS run_days"),
            expr("count_if(NOT good) AS bad_days"),
            expr(
                "count_if(last_good IS NULL OR day > last_good) AS bad_days_since_success"
            ),
        )
    )


def audit_failure_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each table's failure streaks by grouping failed days on the next successful day."""
    return (
        _read_daily_table_status(spark, data_dir)
        .selectExpr(
            "*",
            f"min(IF(good, day, NULL)) OVER ({_TABLE_WINDOW} ORDER BY day DESC) AS recovered_date",
        )
        .where("NOT good")
        .groupBy(*_TABLE_KEYS, "recovered_date")
        .agg(
            expr("min(day) AS first_date"),
            expr("max(day) AS last_date"),
            expr("count(*) AS bad_days"),
        )
        .select(*_TABLE_KEYS, "first_date", "last_date", "bad_days", "recovered_date")
    )


def audit_missing_runs(
    spark: SparkSession, data_dir: str, run_date: date | None = None
) -> DataFrame:
    """Find the dates on which an active table has no audit row, for example because its source was empty.

    A table is expected daily from its application's first run through ``run_date`` (default: today).
    """
    run_date = run_date or date.today()
    active = active_tables(read_table(spark, data_dir, "replication_control")).where(
        "source_table_name IS NOT NULL"
    )
    table_lookup = Lookup.of(
        active.selectExpr(
            "application_name", "source_table_name AS table_name"
        ).distinct()
    )
    daily_runs = (
        _read_daily_table_status(spark, data_dir)
        .where(f"day <= DATE'{run_date}'")
        .drop("good")
    )
    logged_runs = Lookup.of(table_lookup.join(daily_runs, "application_name", "semi"))
    application_runs = logged_runs.rows.groupBy("application_name").agg(
        expr("collect_set(day) AS run_days")
    )
    date_range_expr = (
        f"sequence(coalesce(array_min(run_days), DATE'{run_date}'), DATE'{run_date}')"
    )
    expected_runs = (
        table_lookup.rows.join(application_runs, "application_name", "left")
        .selectExpr("*", f"explode({date_range_expr}) AS day")
        .selectExpr(
            *_TABLE_KEYS,
            "day",
            "array_contains(run_days, day) IS TRUE AS application_ran",
        )
    )
    return logged_runs.join(
        expected_runs, [*_TABLE_KEYS, "day"], "anti"
    ).withColumnRenamed("day", "missing_date")
