"""File stream sources and exactly-once micro-batch writes to stored tables."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from landloom.sources.datasets import SCHEMAS
from landloom.sources.folders import Folder
from landloom.sources.json_files import to_file_rows
from landloom.sources.stored import Batch


def read_table_stream(
    spark: SparkSession, folder: str, table_name: str, **options: str
) -> DataFrame:
    """Stream Parquet files from ``folder`` using the declared schema of input table ``table_name``."""
    return (
        spark.readStream.schema(SCHEMAS[table_name]).options(**options).parquet(folder)
    )


def read_file_stream(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream text files from ``folder`` as one row per file, with ``file_id`` and ``body`` columns.

    Spark emits no row for a zero-byte file; :meth:`Feed.listed_files` includes those files.
    """
    return to_file_rows(
        spark.readStream.options(**options).text(folder, wholetext=True)
    )


@dataclass(frozen=True)
class Feed:
    """Checkpoint and trigger configuration for a streaming query.

    Attributes:
        checkpoint: Checkpoint location on shared storage. A restarted query resumes from it.
        every: A trigger interval such as '1 minute'. If unset, the query processes all available data
            and stops, which suits scheduled jobs.
    """

    checkpoint: str
    every: str | None = None

    def start(
        self, stream_df: DataFrame, write_batch: Callable[[DataFrame, Batch], None]
    ) -> StreamingQuery:
        """Start a streaming query that calls ``write_batch`` for each micro-batch.

        After a failure, Spark replays the last batch with the same batch ID. Stored tables commit that
        ID atomically with the rows, so passing them the ``Batch`` makes the write idempotent.
        Batch IDs are scoped to the query ID, which changes whenever the checkpoint is recreated.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = json.loads(
                Folder(batch_df.sparkSession, self.checkpoint).read_text("metadata")
            )["id"]
            write_batch(batch_df, Batch(query_id, batch_id))

        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = stream_df.writeStream.option(
            "checkpointLocation", self.checkpoint
        ).trigger(**trigger)
        return writer.foreachBatch(process_batch).start()

    def listed_files(self, spark: SparkSession, batch: Batch) -> DataFrame:
        """Read the ``path`` of every file in ``batch`` from the checkpoint. Assumes a single file source."""
        log_dir = f"{self.checkpoint}/sources/0"
        log_file = (
            str(batch.mark)
            if Folder(spark, log_dir).exists(str(batch.mark))
            else f"{batch.mark}.compact"
        )
        entries_df = spark.read.schema("path string, batchId bigint").json(
            f"{log_dir}/{log_file}"
        )
        return entries_df.where(f"batchId = {batch.mark}").select("path")
