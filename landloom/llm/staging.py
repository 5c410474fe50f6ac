"""Staging of intermediate tables in shared storage, to survive executor loss and truncate lineage."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from landloom.workspace import new_output_path

# Clean up shuffle files when a step ends, split skewed joins even at the cost of an extra shuffle,
# and cap the Arrow batch size so that long texts reach Python a few at a time.
_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}
# A task holds a whole row group in memory while it writes or reads one.
_ROW_GROUP_BYTES = 1 << 24


@contextmanager
def _staging_conf(spark: SparkSession) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in _STAGING_CONF}
    try:
        for name, value in _STAGING_CONF.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def stage_to_parquet(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back.

    Unlike a checkpoint, the table supports column pruning and has a known size, which Spark uses to decide
    whether to broadcast it in a join. Upstream shuffle files are cleaned up once it is written.
    """
    spark = df.sparkSession
    path = new_output_path(spark, purpose)
    with _staging_conf(spark):
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(
            path, compression="zstd"
        )
    return spark.read.schema(df.schema).parquet(path)
