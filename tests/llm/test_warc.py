"""Tests for the WARC data source and page archives."""

import gzip
import hashlib
import io
import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial

import pytest
from pyspark.sql.functions import collect_set, spark_partition_id

from landloom.llm.jobs import PAGE_ARCHIVE_SQL, page_archive
from landloom.llm.page_archives import (
    archive_pages,
    read_archived_pages,
    build_page_records,
)
from landloom.llm.warc_records import gzip_member, serialize_record, scan_records
from landloom.llm.warc_source import read_warc, write_warc
from tests.llm.texts import EDGE_CASE_TEXTS, random_prose, with_clashing_columns

PAGE_SCHEMA = "page_id long, url string, html string"
BLOCKS = [
    b"",
    b"\r\n\r\nWARC/1.1\r\n\r\n",
    random_prose(1, 30_000).encode(),
    b"x",
    bytes(range(256)) * 9,
    b" " * 70_000,
]
RECORDS = [
    serialize_record({"WARC-Type": "resource", "Place": str(i)}, block)
    for i, block in enumerate(BLOCKS)
]
FILES = {
    "plain": b"".join(RECORDS),
    "sized members": b"".join(gzip_member(record, 6) for record in RECORDS),
    "other members": b"".join(map(gzip.compress, RECORDS)),
    "one member": gzip.compress(b"".join(RECORDS)),
}


def read_blocks(data, indices):
    return [
        block
        for _, block in scan_records(
            io.BytesIO(data), lambda headers: int(headers["place"]) in indices, True
        )
    ]


@pytest.mark.parametrize("kind", FILES)
@pytest.mark.parametrize("places", [range(6), [1, 3], [0, 4], []])
def test_reads_selected_records_from_each_file_format(kind, places):
    assert read_blocks(FILES[kind], places) == [BLOCKS[i] for i in places]


def test_sized_members_are_valid_gzip():
    assert gzip.decompress(FILES["sized members"]) == FILES["plain"]


def test_skipped_payload_is_not_decompressed():
    # Deliberately corrupt the long record.
    corrupted = (
        FILES["sized members"][:20_000]
        + b"\xff" * 500
        + FILES["sized members"][20_500:]
    )
    assert read_blocks(corrupted, [3]) == [b"x"]


@pytest.mark.parametrize("kind", FILES)
@pytest.mark.parametrize("places", [[2], []])
def test_truncated_file_raises(kind, places):
    with pytest.raises(ValueError, match="ends inside"):
        read_blocks(FILES[kind][:20_000], places)


def test_filter_pushdown_preserves_results(spark, tmp_path):
    records_df = spark.range(0, 40, numPartitions=2).selectExpr(
        "if(id % 2 = 0, 'resource', 'metadata') AS record_type",
        "concat('<urn:test:', id, '>') AS record_id",
        "'2024-01-01T00:00:00Z' AS date",
        "if(id % 5 = 0, NULL, concat('http://example.org/', id)) AS target_uri",
        "string(id % 3) AS `Crawl-Depth`",
        "binary(repeat('x', id)) AS payload",
    )
    write_warc(records_df, str(tmp_path), level=0, file_bytes=1000)
    (tmp_path / "_draft-of-a-lost-task.warc").write_bytes(RECORDS[0])
    assert len(list(tmp_path.iterdir())) > 4
    read = partial(read_warc, spark, str(tmp_path), records_df.columns)
    fully_pushed = "record_type IN ('resource', 'x') AND target_uri LIKE '%/1%' AND `Crawl-Depth` > '0'"
    partly_pushed = "target_uri != 'http://example.org/1' AND length(payload) < 9"
    for condition in (fully_pushed, "true", partly_pushed, "target_uri IS NULL"):
        assert Counter(read(where=condition).collect()) == Counter(
            records_df.where(condition).collect()
        )
    post_scan_filters = re.findall(
        "Filter .*",
        read(where=fully_pushed)._jdf.queryExecution().executedPlan().toString(),
    )
    assert not re.search("record_type|target_uri|Crawl", "".join(post_scan_filters))

    full_df = read()
    union_df = full_df.where("record_type = 'resource'").union(
        full_df.where("record_type = 'metadata'")
    )
    assert Counter(union_df.collect()) == Counter(records_df.collect())


def test_large_duplicates_become_revisits_of_max_page_id(spark, tmp_path, either_size):
    large_html, small_html = "é" * 500, "e" * 999
    rows = [
        (3, "a\r\nb", large_html),
        (9, None, large_html),
        (9, "c", large_html),
        (None, "d", large_html),
    ]
    rows += [(4, "e", small_html), (5, "f", small_html)]
    rows += [
        (100 + i, "g", text)
        for i, text in enumerate([*EDGE_CASE_TEXTS, random_prose(0, 300_000)])
    ]
    archive_pages(
        with_clashing_columns(spark.createDataFrame(rows, PAGE_SCHEMA)), str(tmp_path)
    )

    def build_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = html == large_html and page_id != 9
        type_and_ref = ("revisit", 9) if is_revisit else ("response", None)
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref

    actual = read_archived_pages(spark, str(tmp_path)).drop("url").collect()
    assert Counter(map(tuple, actual)) == Counter(
        build_expected_row(page_id, html) for page_id, _, html in rows
    )
    ids = (
        read_warc(spark, str(tmp_path))
        .agg(collect_set("refers_to"), collect_set("record_id"))
        .first()
    )
    assert len(ids[0]) == 1 and ids[0][0] in ids[1]


def test_skewed_payloads_are_spread_across_partitions(spark, as_if_large):
    html_expr = (
        "CASE id % 3 WHEN 0 THEN repeat('x', 1000) WHEN 1 THEN string(id) END AS html"
    )
    pages_df = spark.range(0, 3000, numPartitions=1).selectExpr(
        "id AS page_id", "string(id % 3) AS url", html_expr
    )
    records_df = build_page_records(pages_df, datetime.now(UTC)).select(
        "target_uri", "record_type", spark_partition_id()
    )
    partition_counts = Counter(map(tuple, records_df.collect()))
    assert partition_counts.total() == 3000 and max(partition_counts.values()) < 500
    assert (
        sum(
            count
            for (_, record_type, _), count in partition_counts.items()
            if record_type == "revisit"
        )
        == 999
    )


def test_empty_input_writes_empty_archive(spark, tmp_path):
    archive_pages(spark.createDataFrame([], PAGE_SCHEMA), str(tmp_path / "new"))
    assert read_archived_pages(spark, str(tmp_path / "new")).collect() == []


def test_archive_round_trips_in_worker_thread(spark, tmp_path):
    def round_trip():
        archive_pages(
            spark.sql("SELECT 1L AS page_id, 'a' AS url, 'b' AS html"), str(tmp_path)
        )
        return read_archived_pages(spark, str(tmp_path)).count()

    with ThreadPoolExecutor() as pool:
        assert pool.submit(round_trip).result() == 1


def test_page_archive_matches_reference_sql(spark, data_dir, duck):
    duck.execute(f"CREATE OR REPLACE VIEW pages AS FROM '{data_dir}/pages.parquet'")
    expected = duck.sql(PAGE_ARCHIVE_SQL).fetchall()
    assert Counter(map(tuple, page_archive(spark, data_dir).collect())) == Counter(
        expected
    )
