"""Versioned persistence for trained models."""

import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import SparkSession

from landloom.sources.stored import output_table


def save_model(
    spark: SparkSession, model: PipelineModel, output_dir: str | None, name: str
) -> None:
    """Save a new model version, updating the current-version pointer only after the write succeeds."""
    version_table = output_table(spark, output_dir, name)
    version = uuid.uuid4().hex
    model.save(f"{version_table.path}_versions/{version}")
    version_table.replace(
        spark.sql("SELECT :version AS version", args={"version": version})
    )


def load_model(spark: SparkSession, output_dir: str, name: str) -> PipelineModel:
    """Load the latest saved version of the named model."""
    version_table = output_table(spark, output_dir, name)
    return PipelineModel.load(
        f"{version_table.path}_versions/{version_table.read().first().version}"
    )
