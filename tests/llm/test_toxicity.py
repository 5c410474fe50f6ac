"""Tests for k-nearest-neighbour toxicity scoring."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import xxhash64

from landloom.llm.batches import lengths_to_offsets
from landloom.llm.block_max import BlockMaxIndex, SparseRows
from landloom.llm.jobs import document_toxicity
from landloom.llm.toxicity import ToxicityModel, term_counts, tfidf_vectors
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    random_prose,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
# Synthetic stand-ins for real insults.
INSULTS = ["grobnik", "snarfle", "blörg"]


def to_sparse_rows(matrix):
    return SparseRows(
        lengths_to_offsets((matrix > 0).sum(axis=1)),
        np.nonzero(matrix)[1],
        matrix[matrix > 0],
    )


def make_comment(seed, toxic):
    rng = random.Random(seed)
    return " ".join(
        rng.choices(random_prose(0, 300).split(), k=150)
        + [rng.choice(INSULTS).title() + "!"] * toxic
    )


@pytest.mark.parametrize(
    "rows, k, block_size", [(700, 5, 16), (700, 40, 8), (3, 5, 128), (0, 2, 4)]
)
def test_index_matches_brute_force_search(rows, k, block_size):
    rng = np.random.default_rng(rows + k)
    corpus, queries = (
        rng.integers(1, 4, (n, 30)) / 16 * (rng.random((n, 30)) < 0.08)
        for n in (rows, 200)
    )
    neighbours, similarities = BlockMaxIndex.of(
        to_sparse_rows(corpus), 30, block_size
    ).nearest(to_sparse_rows(queries), k)
    for scores, query_neighbours, query_similarities in zip(
        queries @ corpus.T, neighbours, similarities
    ):
        top_k = sorted(np.flatnonzero(scores), key=lambda row: (-scores[row], row))[:k]
        assert list(query_neighbours) == top_k + [-1] * (k - len(top_k))
        assert list(query_similarities[: len(top_k)]) == list(scores[top_k])


def test_index_prunes_low_scoring_blocks(monkeypatch):
    calls, original_scores = [], BlockMaxIndex._scores
    monkeypatch.setattr(
        BlockMaxIndex,
        "_scores",
        lambda *args: calls.append(1) or original_scores(*args),
    )
    index = BlockMaxIndex.of(
        to_sparse_rows(np.linspace(0.1, 1, 1000)[:, None]), 1, block_size=10
    )
    assert (
        index.nearest(to_sparse_rows(np.ones((1, 1))), 3)[0].tolist()
        == [[999, 998, 997]]
        and len(calls) == 1
    )


def test_tfidf_vectors_include_words_and_stems():
    texts = pa.array(["Fools, FOOL!", None, "a plan", "a fool-proof plan"])
    vectors = tfidf_vectors(
        term_counts(texts, pa.array(["fool", "fool-", "plan"])),
        np.array([2.0, 1.0, 0.0, 1.0]),
    )
    first = np.array([2, 1 + np.log(2), 1 + np.log(2)])
    last = np.array([2, 1, 1 + np.log(4)])
    assert vectors.offsets.tolist() == [0, 3, 3, 3, 6]
    assert vectors.weight == pytest.approx(
        [*first / np.linalg.norm(first), *last / np.linalg.norm(last)]
    )


def test_detects_single_insult_with_evidence(spark, table):
    train_df = table(
        [make_comment(seed, seed % 5 == 0) for seed in range(300)] + EDGE_CASE_TEXTS
    )
    labels_df = spark.createDataFrame(
        [(i, int(i % 5 == 0 and i < 300)) for i in range(305)] + [(7, None)],
        LABEL_SCHEMA,
    )
    model = ToxicityModel.fit(train_df, labels_df.union(labels_df))
    texts = [make_comment(seed, seed % 2) for seed in range(1000, 1020)] + [
        "and so on " * 200_000 + "grobnik",
        *EDGE_CASE_TEXTS,
    ]
    test_df = with_clashing_columns(table(texts))
    scored = model.score(test_df).collect()
    assert [row.score >= 0.5 for row in scored] == [False, True] * 10 + [True] + [
        False
    ] * len(EDGE_CASE_TEXTS)

    text_by_hash = dict(train_df.select(xxhash64("text"), "text").collect())
    assert "grobnik" in scored[20].terms and len(scored[20].evidence) == 9
    assert all(
        neighbour.toxic and "Grobnik" in text_by_hash[neighbour.example_hash]
        for neighbour in scored[20].evidence
    )
    assert model.keep_clean(test_df).collect() == [
        row for row, result in zip(test_df.collect(), scored) if result.score < 0.5
    ]


def test_rare_insult_raises_score_alongside_common_insult(spark, table):
    suffixes = [" grobnik"] * 60 + [" snarfle"] * 3 + [""] * 240
    train_df = table(
        [make_comment(seed, False) + suffix for seed, suffix in enumerate(suffixes)]
    )
    labels_df = spark.createDataFrame(
        [(i, int(bool(suffix))) for i, suffix in enumerate(suffixes)], LABEL_SCHEMA
    )
    test_df = table(
        [
            make_comment(1000, False) + suffix
            for suffix in ("", " snarfle", " snarfle grobnik")
        ]
    )
    clean, rare, both = ToxicityModel.fit(train_df, labels_df).score(test_df).collect()
    assert 3 * clean.score < rare.score < both.score and clean.score < 0.5 <= both.score
    assert (
        "snarfle" in rare.terms and rare.evidence[0].toxic and "grobnik" in both.terms
    )


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)], [(0, 0), (1, 0)]])
def test_evidence_is_empty_when_a_class_is_missing(spark, table, labels):
    docs_df = table(["one text", "another", None])
    model = ToxicityModel.fit(
        docs_df if labels else table([]), spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert all(
        0 <= row.score <= 1 and row.evidence == []
        for row in model.score(docs_df).collect()
    )


def test_held_out_accuracy_exceeds_threshold(spark, data_dir, sample):
    scored = collect_by_id(document_toxicity(spark, data_dir))
    held_out_labels = [
        row
        for row in sample("labels")
        if scored[row["doc_id"]].held_out and row["toxic"] is not None
    ]
    assert (
        np.mean(
            [scored[row["doc_id"]].predicted == row["toxic"] for row in held_out_labels]
        )
        > 0.9
    )
