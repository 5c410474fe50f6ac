"""Tests for the n-gram Jaccard similarity join."""

import random
from collections import Counter, defaultdict

import pytest

from landloom.llm import jaccard_join
from landloom.llm.jaccard_join import Banding, JaccardJoin
from landloom.llm.jobs import near_duplicates
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    random_prose,
    with_clashing_columns,
    split_words,
)


def grams_of(text):
    words = split_words(text)
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def is_similar(left, right):
    return 5 * len(left & right) >= 4 * len(left | right)


def reference_clusters(ids, texts):
    ngram_sets = [*map(grams_of, texts)]
    inverted_index = defaultdict(set)
    for i, ngrams in enumerate(ngram_sets):
        for ngram in ngrams:
            inverted_index[ngram].add(i)
    neighbors = [
        {
            j
            for j in set().union(*map(inverted_index.get, ngrams))
            if is_similar(ngrams, ngram_sets[j])
        }
        for ngrams in ngram_sets
    ]
    for i, doc_id in enumerate(ids):
        component = {i}
        while (
            expanded := component.union(*(neighbors[j] for j in component))
        ) != component:
            component = expanded
        yield doc_id, min(ids[j] for j in component), len(neighbors[i] - {i})


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


def test_banding_meets_target_recall():
    assert Banding.for_recall(0.8, 0.9999, 192) == Banding(bands=31, rows=6)
    assert Banding(30, 6).recall(0.8) < 0.9999 <= Banding(31, 6).recall(0.8)
    with pytest.raises(ValueError):
        Banding.for_recall(0.1, 0.9999, 8)


def test_clusters_and_neighbor_counts_match_reference_when_groups_span_cells(
    table, as_if_large
):
    words = random_prose(1, 400).split()
    texts = [
        apply_random_edits(random_prose(0, 120), seed, seed % 4) for seed in range(150)
    ]
    texts += [" ".join(words[i : i + 104]) for i in range(0, 290, 10)]
    texts += [" ".join(random_prose(2, 60).split()[:length]) for length in (54, 44, 35)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "one two", " one\ntwo", "two one"]
    texts += [
        random_prose(3, 100_000),
        apply_random_edits(random_prose(3, 100_000), 0, 9),
    ]
    ids = random.Random(0).choices(range(-50, 1000), k=len(texts))
    actual = JaccardJoin(cell_nodes=16).classes(table(texts, ids)).collect()
    assert Counter(map(tuple, actual)) == Counter(reference_clusters(ids, texts))


def test_large_near_duplicate_group_avoids_pairwise_tiles(table, monkeypatch):
    captured, original_tiles = [], jaccard_join._tiles
    monkeypatch.setattr(
        jaccard_join,
        "_tiles",
        lambda df: captured.append(original_tiles(df)) or captured[-1],
    )
    texts = [apply_random_edits(random_prose(0, 400), seed, 1) for seed in range(400)]
    actual = JaccardJoin(cell_nodes=16).classes(table(texts)).collect()
    assert {row[1:] for row in actual} == {(0, 399)} and captured[0].count() < 100


def test_deduplicate_removes_transitive_near_duplicates(table):
    texts = [
        apply_random_edits(random_prose(group, 120), seed, seed % 5)
        for group in (0, 1)
        for seed in range(80)
    ]
    deduplicated = JaccardJoin(cell_nodes=16).deduplicate(table(texts)).collect()
    assert sorted(row.doc_id for row in deduplicated) == sorted(
        {row[1] for row in reference_clusters(range(160), texts)}
    )


def test_deduplicate_keeps_one_complete_row_per_cluster(table):
    text_a = random_prose(0, 100)
    text_b = random_prose(1, 100)
    texts = [
        text_a,
        text_a,
        text_a,
        apply_random_edits(text_a, 0, 1),
        text_b,
        text_b,
        random_prose(2, 100),
        None,
        "",
    ]
    docs_df = with_clashing_columns(table(texts, [4, 4, None, 6, None, None, 4, 8, 9]))
    rows = docs_df.collect()
    assert Counter(JaccardJoin().deduplicate(docs_df).collect()) == Counter(
        rows[i] for i in (0, 4, 6, 7, 8)
    )


def test_empty_corpus_has_no_clusters(table):
    assert JaccardJoin().classes(table([])).collect() == []


def test_sample_clusters_match_reference(spark, data_dir, sample):
    ids, texts = zip(*((doc["doc_id"], doc["text"]) for doc in sample("documents")))
    assert Counter(map(tuple, near_duplicates(spark, data_dir).collect())) == Counter(
        reference_clusters(ids, texts)
    )
