"""Tests for exact top-k inner product search."""

import numpy as np
import pyarrow as pa
import pytest

from landloom.llm import pivot_search
from landloom.llm.jobs import NEAREST_EMBEDDINGS_SQL, nearest_embeddings
from landloom.llm.pivot_search import PivotIndex, quantize
from tests.llm.texts import with_clashing_columns

VECTOR_SCHEMA = "vec_id long, embedding array<long>"


def brute_force_search(rows, k):
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if vec_id is not None and vector is not None and None not in vector
    ]
    for query_id, query in valid_rows:
        if query_id % 10 == 0:
            scored = sorted(
                (-sum(map(int.__mul__, query, vector)), vec_id)
                for vec_id, vector in valid_rows
                if vec_id != query_id
            )
            yield from (
                (query_id, rank, vec_id, -score)
                for rank, (score, vec_id) in enumerate(scored[:k], 1)
            )


def make_clustered_vectors():
    rng = np.random.default_rng(0)
    points = rng.integers(-900, 900, (6, 4))[rng.integers(0, 6, 500)] + rng.integers(
        -60, 60, (500, 4)
    )
    return list(enumerate(points.tolist() + [[700, 700, -700, 5]] * 250))


EDGE_CASE_ROWS = [
    (0, [1, 2]),
    (0, [1, 2]),
    (-10, [-5]),
    (20, []),
    (30, None),
    (40, [1, None]),
    (None, [9]),
    (5, [0, 0, 7]),
]
LARGE_VALUE_ROWS = [(0, [2**31 - 1, 1]), (1, [2**31 - 1, 1]), (2, [2**31 - 1, 2])]


@pytest.mark.parametrize(
    "rows",
    [make_clustered_vectors(), EDGE_CASE_ROWS + LARGE_VALUE_ROWS, []],
    ids=["clustered", "odd", "empty"],
)
def test_search_matches_brute_force(spark, rows):
    vectors_df = with_clashing_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
    index = PivotIndex.of(vectors_df, pivot_count=8, sample_rows=100, shard_numbers=400)
    actual_df = index.search(
        vectors_df.where("vec_id % 10 = 0"), k=10, block_queries=20, annulus_rows=7
    )
    assert sorted(map(tuple, actual_df.collect())) == sorted(
        brute_force_search(rows, 10)
    )


def test_search_prunes_distant_annuli(monkeypatch):
    scan_sizes = []
    original_inner_products = pivot_search._inner_products
    monkeypatch.setattr(
        pivot_search,
        "_inner_products",
        lambda q, x: scan_sizes.append(len(x)) or original_inner_products(q, x),
    )
    angles = np.linspace(0, np.pi, 2000)
    points = np.rint(1e5 * np.column_stack([np.cos(angles), np.sin(angles)])).astype(
        int
    )
    pivots = np.array([[1e5, 0]])
    index_columns = {
        "pivot": [0] * 2000,
        "distance": np.hypot(*(points - pivots).T),
        "square": 1.0 * (points**2).sum(axis=1),
    }
    shard = pa.table({"id": range(2000), "vector": points.tolist(), **index_columns})
    nulls = pa.nulls(1, pa.int64())
    queries = pa.table(
        {
            "query": [0],
            "query_id": [0],
            "vector": [points[700]],
            "excluded": nulls,
            "floor": nulls,
        }
    )
    hits = pivot_search._search_shard(shard, queries, pivots, 3, annulus_rows=20)
    assert (
        hits["id"].to_pylist() == np.argsort(-points @ points[700])[:3].tolist()
        and sum(scan_sizes) <= 200
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    rows = [
        ([0.5, -0.0001],),
        ([float("nan")],),
        ([float("-inf")],),
        ([None],),
        (None,),
        ([],),
    ]
    quantized = (
        spark.createDataFrame(rows, "v array<float>")
        .select(quantize("v", 1024))
        .collect()
    )
    assert [row[0] for row in quantized] == [[512, -1], None, None, None, None, []]


def test_sample_neighbors_match_reference_sql(spark, data_dir, duck):
    duck.execute(
        f"CREATE OR REPLACE VIEW embeddings AS FROM '{data_dir}/embeddings.parquet'"
    )
    expected = duck.sql(NEAREST_EMBEDDINGS_SQL).fetchall()
    assert sorted(map(tuple, nearest_embeddings(spark, data_dir).collect())) == sorted(
        expected
    )
