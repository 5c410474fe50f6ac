"""Archive web pages as WARC records, deduplicating large payloads."""

from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    isnotnull,
    length,
    lit,
    md5,
    regexp_replace,
    sha1,
    substring_index,
    when,
)

from landloom.llm.staging import stage_to_parquet
from landloom.llm.warc_source import read_warc, write_warc
from landloom.operators.lookup import Lookup

# The standard WARC profile for a revisit record with an unchanged payload.
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_HEADER = "Page-ID"
ORIGINAL_PAGE_HEADER = "Refers-To-Page-ID"
PAYLOAD_LENGTH_HEADER = "Payload-Length"


def _record_id(id_column: str) -> Column:
    """Build a name-based UUID from page id and digest, so a revisit can reference its response without a join."""
    name_hash = md5(concat_ws(":", col(id_column).cast("string"), "digest"))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_originals_lookup(hashed_pages: DataFrame, min_revisit_bytes: int) -> Lookup:
    """Map each large duplicated payload to its ``original`` page. Joins split skewed keys, even for small payloads."""
    original = F.max(when(length("payload") >= min_revisit_bytes, col("page")))
    digest_counts = hashed_pages.groupBy("digest").agg(
        original.alias("original"), count("*").alias("count")
    )
    duplicates = stage_to_parquet(digest_counts.where("count > 1"), "repeated-payloads")
    return replace(
        Lookup.of(duplicates.where("original IS NOT NULL").drop("count")),
        fact_counts=duplicates,
    )


def build_page_records(
    pages: DataFrame,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    id_column: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Build one WARC record per row. The payload is the UTF-8 encoded HTML, or empty if the HTML is null.

    Among identical payloads of at least ``min_revisit_bytes``, the row with the largest id becomes the response
    record and the rest become revisit records. Rows tied for the largest id are all responses, null ids sort
    lowest, and a null URL produces a record with no target URI.
    """
    payload = coalesce(col(html), lit("")).cast("binary")
    hashed_pages = pages.select(id_column, url, payload, sha1(payload)).toDF(
        "page", "url", "payload", "digest"
    )
    is_revisit = isnotnull("original") & ~col("original").eqNullSafe(col("page"))
    content_length = length("payload").cast("string")
    header_prefix = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
    )
    return (
        _build_originals_lookup(hashed_pages, min_revisit_bytes)
        .join(hashed_pages, "digest", "left")
        .select(
            when(is_revisit, "revisit").otherwise("response").alias("record_type"),
            _record_id("page").alias("record_id"),
            lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}").alias("date"),
            col("url").alias("target_uri"),
            concat(lit("sha1:"), "digest").alias("payload_digest"),
            when(is_revisit, _record_id("original")).alias("refers_to"),
            when(is_revisit, IDENTICAL_PAYLOAD).alias("profile"),
            lit("application/http; msgtype=response").alias("content_type"),
            col("page").cast("string").alias(PAGE_HEADER),
            when(is_revisit, col("original").cast("string")).alias(
                ORIGINAL_PAGE_HEADER
            ),
            when(is_revisit, content_length).alias(PAYLOAD_LENGTH_HEADER),
            concat(lit(header_prefix), content_length).alias("http_header"),
            when(~is_revisit, col("payload")).alias("payload"),
        )
    )


def archive_pages(
    pages: DataFrame, path: str, captured_at: datetime | None = None, **options
) -> None:
    """Write pages as WARC files, passing ``options`` to ``build_page_records``. ``captured_at`` defaults to now."""
    write_warc(
        build_page_records(pages, captured_at or datetime.now(UTC), **options), path
    )


def read_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive as ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``, ``url``.

    For responses, size and digest are computed from the stored payload. For revisits, only the headers are read.
    """
    common_columns = ["record_type", "target_uri", PAGE_HEADER, ORIGINAL_PAGE_HEADER]

    def read_records(
        record_type: str, columns: list[str], size: Column, digest: Column
    ) -> DataFrame:
        return read_warc(
            spark,
            path,
            [*common_columns, *columns],
            where=col("record_type") == record_type,
        ).select(
            col(PAGE_HEADER).cast("long").alias("page_id"),
            size.cast("long").alias("payload_bytes"),
            digest.alias("payload_digest"),
            "record_type",
            col(ORIGINAL_PAGE_HEADER).cast("long").alias("refers_to"),
            col("target_uri").alias("url"),
        )

    header_digest = substring_index("payload_digest", ":", -1)
    responses = read_records(
        "response", ["payload"], length("payload"), sha1("payload")
    )
    revisits = read_records(
        "revisit",
        ["payload_digest", PAYLOAD_LENGTH_HEADER],
        col(PAYLOAD_LENGTH_HEADER),
        header_digest,
    )
    return responses.union(revisits)
