"""Fixtures for the corpus operators."""

import pyarrow.parquet as pq
import pytest


@pytest.fixture
def table(spark):
    """Return a factory for DataFrames of ``doc_id`` and ``text``. IDs are sequential from 0 unless given."""

    def create_df(texts, ids=None):
        return spark.createDataFrame(
            list(zip(ids or range(len(texts)), texts)), "doc_id long, text string"
        ).coalesce(2)

    return create_df


@pytest.fixture(scope="session")
def sample(data_dir):
    """Return a function that reads a sample table as a list of dictionaries."""
    return lambda name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
