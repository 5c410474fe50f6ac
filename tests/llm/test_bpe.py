"""Tests for byte-level BPE, using tiktoken as the reference implementation."""

import hashlib
import struct
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from landloom.llm.bpe import SPLIT_PATTERN, Tokenizer
from landloom.llm.jobs import token_round_trip
from landloom.llm.tables import load_corpus_tokenizer
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, random_prose


@pytest.fixture(scope="module")
def tokenizer():
    return load_corpus_tokenizer()


@pytest.fixture(scope="module")
def expected_ids(tokenizer):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=tokenizer.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@settings(deadline=None)
@given(texts=st.lists(st.none() | st.text() | st.text("ab 's\n\x1c\x85 1"), min_size=1))
def test_encode_matches_tiktoken_for_arbitrary_text(tokenizer, expected_ids, texts):
    assert tokenizer.encode_batch(pa.array(texts, pa.string())).to_pylist() == [
        *map(expected_ids, texts)
    ]


def test_encode_matches_tiktoken_for_mixed_length_pieces(tokenizer, expected_ids):
    texts = [
        unit * count
        for unit in ("a", "ab", " ", "=", "é", "😀", "1")
        for count in range(140)
    ]
    texts += [
        random_prose(seed, seed % 30, "etaoins").replace(" ", "") for seed in range(600)
    ] + [random_prose(1, 40_000)]
    assert tokenizer.encode_batch(pa.array(texts)).to_pylist() == [
        *map(expected_ids, texts)
    ]


def test_encode_matches_tiktoken_for_assigned_code_points(tokenizer, expected_ids):
    code_points = [
        *range(0, 0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, 0x34000, 37),
    ]
    texts = [
        f"{chr(code_point)}'s"
        for code_point in code_points
        if unicodedata.category(chr(code_point)) != "Cn"
    ]
    actual = tokenizer.encode_batch(pa.array(texts)).to_pylist()
    assert [text for text, ids in zip(texts, actual) if ids != expected_ids(text)] == []


def test_merge_ties_prefer_leftmost_pair():
    small_tokenizer = Tokenizer.of(
        {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"aab": 300}
    )
    assert small_tokenizer.encode_batch(
        pa.array(["aaa", "aaab", "aaaab"])
    ).to_pylist() == [[256, 97], [256, 97, 98], [256, 300]]
    with pytest.raises(ValueError):
        small_tokenizer.decode_batch(pa.array([[299]]))


def test_column_encode_decode_round_trip(tokenizer, expected_ids, table):
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", "th" * 100_000]
    encoded_df = table(texts).withColumn("ids", tokenizer.encode("text"))
    rows = encoded_df.withColumn("decoded", tokenizer.decode("ids")).collect()
    assert [(row.ids, row.decoded) for row in rows] == [
        (expected_ids(text), (text or "").encode()) for text in texts
    ]
    assert table([]).select(tokenizer.encode("text")).collect() == []


def test_sample_digests_match_reference(spark, data_dir, sample, expected_ids):
    actual = collect_by_id(token_round_trip(spark, data_dir))
    for doc in sample("documents"):
        ids = expected_ids(doc["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), (doc["text"] or "").encode()
        assert actual[doc["doc_id"]][1:] == (
            len(ids),
            *(hashlib.sha256(data).hexdigest() for data in payloads),
        )


def test_verify_raises_when_split_pattern_skips_text(table):
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoded = (
        table(EDGE_CASE_TEXTS)
        .select(Tokenizer.of(ranks).encode("text", verify=True))
        .collect()
    )
    assert [bytes(ids) for (ids,) in encoded] == [
        (text or "").encode() for text in EDGE_CASE_TEXTS
    ]
    with pytest.raises(PythonException, match="don't decode to their text"):
        table(["two words"]).select(
            Tokenizer.of(ranks, r"\w+").encode("text", verify=True)
        ).collect()
