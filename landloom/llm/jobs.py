"""Jobs that each run a corpus operator on a full table in a data directory and return a compact report."""

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    sha2,
    size,
    struct,
    transform,
)

from landloom.llm.batches import make_batch_udf, to_struct_array, with_struct_fields
from landloom.llm.jaccard_join import JaccardJoin
from landloom.llm.language import LanguageModel
from landloom.llm.mixing import plan_mix
from landloom.llm.page_archives import archive_pages, read_archived_pages
from landloom.llm.pii import PATTERNS, PiiTagger
from landloom.llm.pii_examples import generate_examples
from landloom.llm.pivot_search import PivotIndex, quantize
from landloom.llm.quality import QualityModel
from landloom.llm.repeats import remove_repeats
from landloom.llm.tables import (
    MIX_CONFIG,
    load_corpus_tokenizer,
    held_out,
    read_table,
    read_training_labels,
)
from landloom.llm.toxicity import ToxicityModel
from landloom.workspace import new_output_path


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and score, training on the documents that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    predictions = LanguageModel.fit(docs.where(~held_out())).predict(docs)
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's counts, whether it fails the base rules, and whether it passes the quality filter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (
        QualityModel.fit(docs, read_training_labels(spark, data_dir))
        .judge(docs)
        .drop("text")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word count, its source's size and target, and the words it contributes to the mix."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), **MIX_CONFIG).select(
        "doc_id", "mix.*"
    )
    return plan.selectExpr(
        "doc_id", "size", "source_size", "target", "size * copies AS taken", "copies"
    )


PAGE_ARCHIVE_SQL = """
    WITH hashed AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS payload_digest
        FROM pages
    ), referred AS (
        SELECT *, CASE WHEN payload_bytes >= 1000
                       THEN nullif(max(page_id) OVER (PARTITION BY payload_digest), page_id) END AS refers_to
        FROM hashed
    )
    SELECT page_id, payload_bytes, payload_digest,
           if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
    FROM referred"""


def page_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files in ``output_dir`` (default: the shared directory) and list the records."""
    archive_dir = output_dir or new_output_path(spark, "page-archive")
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    return read_archived_pages(spark, archive_dir).drop("url")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity probability, with the contributing terms and toxic neighbour count."""
    docs = read_table(spark, data_dir, "documents")
    return (
        ToxicityModel.fit(docs, read_training_labels(spark, data_dir))
        .score(docs)
        .select(
            "doc_id",
            held_out().alias("held_out"),
            "score",
            (col("score") >= 0.5).cast("int").alias("predicted"),
            size(F.filter("evidence", lambda example: example["toxic"] == 1)).alias(
                "toxic_neighbours"
            ),
            array_join("terms", " ").alias("terms"),
        )
    )


NEAREST_EMBEDDINGS_SQL = """
    WITH scaled AS (
        SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS v
        FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
    ), scored AS (
        SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
        FROM scaled q JOIN scaled c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id
    )
    SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
    FROM scored QUALIFY rank <= 10"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 neighbours by inner product for every 100th embedding, quantized to steps of 1/1024."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize("embedding", 1024)
    )
    return PivotIndex.of(vectors).search(vectors.where("vec_id % 100 = 0"), k=10)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate cluster and the number of documents it is linked to."""
    return JaccardJoin().classes(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicated 200-byte substrings, and a digest of the rest."""
    return remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "aggregate(repeated_spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(repeated_spans)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and the digests of its token ids and decoded text."""
    tokenizer = load_corpus_tokenizer(tokenizer_dir)

    def decode_and_digest(ids: pa.ListArray) -> pa.StructArray:
        lengths = ids.value_lengths().to_numpy().astype(np.int64)
        ids_per_doc = np.split(
            ids.flatten().to_numpy().astype("<u4"), np.cumsum(lengths)[:-1]
        )
        return to_struct_array(
            n_tokens=lengths,
            ids_sha256=[
                hashlib.sha256(token_ids).hexdigest() for token_ids in ids_per_doc
            ],
            decoded_sha256=[
                hashlib.sha256(decoded).hexdigest()
                for decoded in tokenizer.decode_batch(ids).to_pylist()
            ],
        )

    digest_udf = make_batch_udf(
        decode_and_digest, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return with_struct_fields(docs, digest_udf(tokenizer.encode("text"))).drop("text")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's pattern match counts by kind, a digest of those matches, and all its PII spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            size(F.filter(pattern_matches, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    tagger = PiiTagger.fit(generate_examples(spark))
    pattern_matches = F.filter("found", lambda span: span["by_pattern"])
    docs = with_struct_fields(
        read_table(spark, data_dir, "documents"),
        struct(tagger.spans("text").alias("found")),
    )
    digest = sha2(format_spans(pattern_matches), 256).alias("base_sha256")
    return docs.select(
        "doc_id",
        *map(count_matches, PATTERNS),
        digest,
        format_spans(col("found")).alias("spans"),
    )


JOBS = {
    job.__name__: job
    for job in (
        document_languages,
        document_quality,
        source_mix,
        page_archive,
        document_toxicity,
        nearest_embeddings,
        near_duplicates,
        repeated_passages,
        token_round_trip,
        personal_data,
    )
}
