"""Streaming queries over replication data: change data capture (CDC) records and the audit log."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from landloom.operators.lookup import Lookup
from landloom.plans.warehouse.changes import apply_changes
from landloom.replication.audit import PROCESS
from landloom.sources.stored import Batch, StoredTable
from landloom.streaming.feeds import Feed
from landloom.workspace import materialize, materialize_with

LATE_AFTER_HOURS = 72

_NIGHTLY_RUN_KEYS = ["application_name", "batch_run_date"]


def upsert_tenure_change_stream(
    changes_df: DataFrame, replica_table: StoredTable, feed: Feed
) -> StreamingQuery:
    """Upsert the latest row per harvest authority into ``replica_table``, tolerating late and duplicate changes."""
    replica_table.create(changes_df.schema)
    return feed.start(
        changes_df,
        lambda batch_df, batch: apply_changes(replica_table, batch_df, batch),
    )


def _aggregate_run_statuses(daily_results_df: DataFrame) -> DataFrame:
    return (
        daily_results_df.groupBy(*_NIGHTLY_RUN_KEYS)
        .agg(expr("count(*) AS table_count"), expr("count_if(good) AS succeeded"))
        .selectExpr(
            "*",
            "table_count - succeeded AS failed",
            "CASE succeeded WHEN table_count THEN 'complete' WHEN 0 THEN 'failed' ELSE 'partial' END AS outcome",
        )
    )


def process_audit_log_stream(
    log_df: DataFrame,
    daily_results_table: StoredTable,
    status_table: StoredTable,
    feed: Feed,
) -> StreamingQuery:
    """Maintain each application's nightly run outcome in ``status_table``: 'complete', 'partial' or 'failed'.

    ``daily_results_table`` records whether each table succeeded at least once each day, so the query is stateless.
    Every run referenced by a batch is re-aggregated from that table, regardless of its age.
    """
    events_df = log_df.where(f"process = '{PROCESS}'").selectExpr(
        *_NIGHTLY_RUN_KEYS, "table_name", "status = 'success' AS good"
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_df = materialize(batch_df)
        daily_results_table.upsert(
            batch_df, [*_NIGHTLY_RUN_KEYS, "table_name"], ["good"], batch
        )
        affected_runs = Lookup.of(batch_df.select(*_NIGHTLY_RUN_KEYS).distinct())
        daily_results_df = affected_runs.join(
            daily_results_table.read(), _NIGHTLY_RUN_KEYS, "semi", null_safe=True
        )
        status_table.substitute(
            affected_runs.rows, _aggregate_run_statuses(daily_results_df), batch
        )

    status_table.create(_aggregate_run_statuses(events_df).schema)
    return feed.start(events_df, write_batch)


def count_changes_by_day(
    changes_df: DataFrame,
    change_log_table: StoredTable,
    late_changes_table: StoredTable,
    feed: Feed,
) -> StreamingQuery:
    """Append deduplicated changes to ``change_log_table`` and copy late ones to ``late_changes_table``.

    Changes may arrive in any order and with any delay. A redelivered change keeps its original ``extracted_at``,
    so deduplication only checks entries from that date. :func:`summarize_daily_changes` reads the change log.
    """
    late_condition = (
        f"extracted_at - update_timestamp > INTERVAL {LATE_AFTER_HOURS} HOURS"
    )

    def to_log_entries(df: DataFrame) -> DataFrame:
        date_exprs = (
            "date(extracted_at) AS extract_date",
            "date(update_timestamp) AS edit_date",
        )
        return df.selectExpr(
            "change_id", *date_exprs, "hva_skey", f"{late_condition} AS late"
        )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_df, metrics = materialize_with(
            batch_df.distinct(), days="collect_set(string(date(extracted_at)))"
        )
        existing_df = change_log_table.read().where(
            col("extract_date").isin([*map(date.fromisoformat, metrics["days"])])
        )
        new_df = materialize(
            batch_df.join(existing_df.select("change_id"), "change_id", "anti")
        )
        # Write the change log last: until it is committed, a replayed batch treats the same changes as new.
        late_changes_table.append(new_df.where(late_condition), batch)
        change_log_table.append(
            to_log_entries(new_df).sortWithinPartitions("extract_date"), batch
        )

    change_log_table.create(to_log_entries(changes_df).schema)
    late_changes_table.create(changes_df.schema)
    return feed.start(changes_df.where("update_timestamp IS NOT NULL"), write_batch)


def summarize_daily_changes(change_log_table: StoredTable) -> DataFrame:
    """Count on-time changes, late changes and distinct keys with on-time changes for each edit date."""
    return (
        change_log_table.read()
        .groupBy("edit_date")
        .agg(
            expr("count_if(NOT late) AS on_time_changes"),
            expr("count_if(late) AS late_changes"),
            expr("count(DISTINCT IF(late, NULL, hva_skey)) AS changed_keys"),
        )
    )
