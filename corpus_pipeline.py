"""Pipeline that turns raw documents into a tokenized training mix.

Each stage consumes the previous stage's output. Results are written to shared storage and read back, so losing
an executor only requires recomputing part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size, struct

from landloom.llm.batches import with_struct_fields
from landloom.llm.jaccard_join import JaccardJoin
from landloom.llm.mixing import mix_sources
from landloom.llm.pii import PiiTagger
from landloom.llm.pii_examples import generate_examples
from landloom.llm.staging import stage_to_parquet
from landloom.llm.tables import (
    MIX_CONFIG,
    load_corpus_tokenizer,
    read_table,
    read_training_labels,
)
from landloom.llm.toxicity import ToxicityModel


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5, using a model fitted on the labelled data in ``sf_dir``.

    Duplicate rows get the same prediction. Null and empty texts match no training example and are kept as clean.
    """
    return ToxicityModel.fit(
        read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    ).keep_clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the lowest id per group. Texts without words are always kept."""
    return JaccardJoin().deduplicate(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    masked = struct(
        PiiTagger.fit(generate_examples(spark)).masked("text").alias("text")
    )
    return with_struct_fields(docs, masked).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to approximate its target weight. Upsampled rows keep their ids; null is its own source."""
    return mix_sources(docs, **MIX_CONFIG)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``, verifying that the ids decode to the original text.

    Null or empty text produces no tokens.
    """
    encoded_df = with_struct_fields(
        docs,
        struct(load_corpus_tokenizer().encode("text", verify=True).alias("token_ids")),
    )
    return encoded_df.withColumn("n_tokens", size("token_ids").cast("long")).drop(
        "text"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_to_weights),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the tokenized training mix."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir), name)
    return docs
