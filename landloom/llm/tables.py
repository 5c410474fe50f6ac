"""Schemas and readers for the corpus tables, and configuration shared by the corpus jobs."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from landloom.llm.bpe import Tokenizer, read_ranks

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
}
MIX_CONFIG = {"weights": (5, 2, 1), "total_share": 1.5, "max_repeats": 2.0}
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, a file or directory expected to have at least the columns in ``SCHEMAS``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the 20% holdout set. Null IDs yield null and are also excluded from training."""
    return crc32(col(id_column).cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding documents in the holdout set."""
    return read_table(spark, data_dir, "labels").where(~held_out())


def load_corpus_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Tokenizer.of(
        read_ranks(
            os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
        )
    )
