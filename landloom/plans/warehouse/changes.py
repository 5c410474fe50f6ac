"""Change data capture (CDC) jobs that use the harvest authority change log instead of full refreshes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landloom.operators.comparison import diff_by_key
from landloom.operators.lookup import Lookup
from landloom.operators.ordered import OrderedGroups
from landloom.operators.picking import last_per_key
from landloom.sources.datasets import read_table
from landloom.sources.stored import Batch, StoredTable, output_table, publish

KEY = "hva_skey"
VERSION_ORDER = ["update_timestamp", "change_id"]
TRACKED_COLUMNS = ["harvest_auth_status", "harvest_area", "location", "expiry_date"]
MID_YEAR = date(2024, 7, 1)


def apply_changes(
    replica: StoredTable, changes: DataFrame, batch: Batch | None = None
) -> None:
    """Upsert changes into the replica, keeping the latest version of each harvest authority."""
    replica.upsert(changes, [KEY], VERSION_ORDER, batch)


def incremental_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert changes in quarterly batches and return the updated replica.

    The replica records a checksum of the change IDs applied for each quarter, so an interrupted run resumes
    where it stopped, and a quarter is merged again if its checksum changes.
    """
    changes = read_table(spark, data_dir, "tenure_changes")
    replica = output_table(spark, output_dir, "tenures").create(changes.schema)
    checksum_expr = (
        "concat(count(*), ':', sum(CAST(xxhash64(change_id) AS decimal(38, 0))))"
    )
    quarters = changes.groupBy(expr("trunc(date(extracted_at), 'quarter')")).agg(
        expr(checksum_expr)
    )
    for quarter_start, checksum in sorted(quarters.collect()):
        bounds = (
            f"CAST(add_months(DATE'{quarter_start}', {months}) AS timestamp_ntz)"
            for months in (0, 3)
        )
        apply_changes(
            replica,
            changes.where("extracted_at >= {} AND extracted_at < {}".format(*bounds)),
            Batch(f"quarter {quarter_start}", checksum),
        )
    return replica.read().select(
        KEY, *[column for column in changes.columns if column != KEY]
    )


def high_water_mark_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate high-water mark extracts on ``update_timestamp`` and count the rows they would miss."""
    changes = read_table(spark, data_dir, "tenure_changes").select(
        "change_id", "extracted_at", "update_timestamp"
    )
    runs = changes.groupBy("extracted_at").agg(expr("max(update_timestamp) AS newest"))
    watermarks = Lookup.of(
        OrderedGroups.of(runs, [], ["extracted_at"])
        .with_running("mark", "max", "newest")
        .result()
    )
    return (
        watermarks.join(changes.distinct(), "extracted_at")
        .selectExpr("*", "(mark IS NULL OR update_timestamp > mark) IS TRUE AS taken")
        .groupBy("extracted_at", "mark")
        .agg(
            expr("count_if(taken) AS taken_rows"),
            expr("count_if(NOT taken) AS missed_rows"),
            expr(
                "bigint(CAST(mark - min(update_timestamp) FILTER (WHERE NOT taken) AS INTERVAL SECOND)) "
                "AS lookback_seconds"
            ),
        )
    )


def build_history(changes: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each key, skipping updates that change no tracked column."""
    updates = changes.where("update_timestamp IS NOT NULL").selectExpr(
        KEY,
        "update_timestamp AS valid_from",
        "change_id",
        f"struct({', '.join(TRACKED_COLUMNS)}) AS state",
    )
    return (
        OrderedGroups.of(
            last_per_key(updates, [KEY, "valid_from"], ["change_id"]),
            [KEY],
            ["valid_from"],
        )
        .with_neighbour("before", "state")
        .where("state IS DISTINCT FROM before")
        .with_row_number("version")
        .with_neighbour("valid_to", "valid_from", following=True)
        .result()
        .select(KEY, "version", "state.*", "valid_from", "valid_to")
    )


def tenure_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each harvest authority's version history, which a full refresh would lose."""
    return publish(
        build_history(read_table(spark, data_dir, "tenure_changes")),
        output_dir,
        "tenure_history",
    )


def build_snapshot(changes: DataFrame) -> DataFrame:
    """Return the latest record for each harvest authority, excluding closed authorities."""
    return last_per_key(changes, [KEY], VERSION_ORDER).where(
        "harvest_auth_status IS DISTINCT FROM 'Closed'"
    )


def snapshot_diff(
    spark: SparkSession, data_dir: str, since: date = MID_YEAR
) -> DataFrame:
    """List the harvest authorities added, removed or changed by extracts on or after ``since``."""
    changes = read_table(spark, data_dir, "tenure_changes")
    old_snapshot = build_snapshot(
        changes.where(f"extracted_at < TIMESTAMP_NTZ'{since}'")
    )
    return diff_by_key(
        old_snapshot, build_snapshot(changes), KEY, TRACKED_COLUMNS
    ).selectExpr(
        KEY,
        "change_kind",
        "old.change_id AS old_change_id",
        "new.change_id AS new_change_id",
        "changed_columns",
    )
