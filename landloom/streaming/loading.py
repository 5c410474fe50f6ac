"""Streaming ingestion of geometries and record files. Invalid input is quarantined without failing the query."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from landloom.functions import shapes, wkt
from landloom.operators import features
from landloom.operators.boundary_index import BoundaryIndex
from landloom.operators.picking import first_per_key
from landloom.sources.json_files import (
    parse_records,
    split_broken_files,
    with_empty_files,
)
from landloom.sources.stored import Batch, StoredTable
from landloom.streaming.feeds import Feed
from landloom.workspace import materialize, run_concurrently


def _sum_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.groupBy("status", "nr_district").agg(
        expr("sum(row_count) AS row_count"), expr("sum(point_count) AS point_count")
    )


def _count_by_district(roads_df: DataFrame, district_index: BoundaryIndex) -> DataFrame:
    joined_df = district_index.holding(
        features.with_representative_point(roads_df)
    ).selectExpr(
        "src_ord",
        "boundary_ord",
        "status",
        "nr_district",
        "1L AS row_count",
        f"coalesce({shapes.point_count('shape')}, 0L) AS point_count",
    )
    return first_per_key(joined_df, ["src_ord"], ["boundary_ord"]).drop(
        "src_ord", "boundary_ord"
    )


def load_road_stream(
    roads_df: DataFrame,
    district_index: BoundaryIndex,
    roads_table: StoredTable,
    quarantine_table: StoredTable,
    counts_table: StoredTable,
    feed: Feed,
) -> StreamingQuery:
    """Append roads with parseable geometry, quarantine the rest and update running totals in ``counts_table``.

    Rows and vertices are counted by status and by the first district containing the shape's representative point.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_df = materialize(batch_df)
        counts_df = _count_by_district(batch_df, district_index)
        run_concurrently(
            batch_df.sparkSession,
            lambda: roads_table.append(
                batch_df.where("shape IS NOT NULL").drop("geometry"), batch
            ),
            lambda: quarantine_table.append(
                batch_df.where("shape IS NULL").drop("shape"), batch
            ),
            lambda: counts_table.create(counts_df.schema).revise(
                lambda df: _sum_counts(df.unionByName(counts_df)), batch
            ),
        )

    return feed.start(
        features.with_shape(roads_df).selectExpr(
            "*", f"{wkt.status('geometry', 'shape')} AS status"
        ),
        write_batch,
    )


def load_record_file_stream(
    files_df: DataFrame,
    records_table: StoredTable,
    quarantine_table: StoredTable,
    feed: Feed,
) -> StreamingQuery:
    """Append typed records from incoming JSON files, and quarantine malformed and empty files with their raw text."""

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        spark = batch_df.sparkSession
        parsed_df = parse_records(
            with_empty_files(batch_df, feed.listed_files(spark, batch))
        )
        valid_df, invalid_df = split_broken_files(materialize(parsed_df))
        run_concurrently(
            spark,
            lambda: records_table.append(valid_df, batch),
            lambda: quarantine_table.append(invalid_df, batch),
        )

    for table, df in zip(
        (records_table, quarantine_table), split_broken_files(parse_records(files_df))
    ):
        table.create(df.schema)
    return feed.start(files_df, write_batch)
