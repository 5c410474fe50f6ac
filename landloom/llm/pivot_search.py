"""Exact top-k search by inner product over integer vectors, with a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to it (Jagadish et al., "iDistance", 2005). Vectors are
range-partitioned on that key into *shards*, and each shard is split into *annuli*: thin rings around one pivot. By
the triangle inequality a query is at least as far from a ring's vectors as from the ring, and since

    2 q.x = |q|^2 + |x|^2 - |q - x|^2

this gives an upper bound on its score in that ring. A query scans annuli in descending order of bound and stops at
the first whose bound is below its k-th best score. It searches the shard with the highest bound first, and then only
the shards that could improve on those results.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    transform,
    when,
    xxhash64,
)

from landloom.llm.batches import (
    make_batch_udf,
    to_list_array,
    parent_indices,
    concat_ranges,
    run_starts,
    to_struct_array,
    with_struct_fields,
)
from landloom.llm.staging import stage_to_parquet

_BATCH_ELEMENTS = 1 << 18
_MAX_EXACT_DOUBLE_INT = 2.0**53
_NO_SCORE = np.iinfo(np.int64).min
# Slack added to the bounds, relative to the squared norms. It far exceeds the rounding error in the distances.
_BOUND_TOLERANCE = 1e-6


def quantize(vector: Column | str, scale: int) -> Column:
    """Map each component ``x`` to ``floor(scale * x)``. Return null if any component is null or non-finite."""
    all_finite = forall(vector, lambda x: coalesce(F.abs(x) < float("inf"), lit(False)))
    return when(
        all_finite, transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each to ``dim`` components.

    Truncation does not affect scores, as the dropped components would only be multiplied by zeros.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dim)), np.int64)
    matrix[parent_indices(lengths), concat_ranges(0, lengths)] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix[:, :dim]


def _squares(matrix: np.ndarray) -> np.ndarray:
    return np.square(matrix, dtype=np.float64).sum(axis=1)


def _pivot_distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(
        np.maximum(
            _squares(points)[:, None] + _squares(pivots) - 2 * (points @ pivots.T), 0
        )
    )


def _fit_pivots(sample: np.ndarray, count: int, num_iter: int = 5) -> np.ndarray:
    """Fit pivots with a few k-means iterations, initialized from the sample's first ``count`` rows."""
    pivots = np.unique(sample[:count], axis=0).astype(np.float64)
    for _ in range(num_iter):
        nearest = _pivot_distances(sample, pivots).argmin(axis=1)
        pivots = np.array(
            [sample[nearest == pivot].mean(axis=0) for pivot in np.unique(nearest)]
        )
    return pivots


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using float64 when no rounding can occur and Python integers otherwise."""
    if _squares(queries).max() * _squares(vectors).max() < _MAX_EXACT_DOUBLE_INT**2 / 2:
        return (queries.astype(np.float64) @ vectors.T.astype(np.float64)).astype(
            np.int64
        )
    return (queries.astype(object) @ vectors.T.astype(object)).astype(np.int64)


@dataclass(frozen=True)
class Annuli:
    """Groups of vectors, each between two distances from a pivot and with squared norms of at most ``square``."""

    pivot: np.ndarray
    inner: np.ndarray
    outer: np.ndarray
    square: np.ndarray

    def bounds(self, queries: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score for each query and ring."""
        distances = _pivot_distances(queries, pivots)[:, self.pivot]
        min_distances = np.maximum(
            np.maximum(distances - self.outer, self.inner - distances), 0
        )
        sq_norm_sums = _squares(queries)[:, None] + self.square
        return (sq_norm_sums - min_distances**2) / 2 + _BOUND_TOLERANCE * (
            sq_norm_sums + _squares(pivots)[self.pivot]
        )


def _search_shard(
    shard: pa.Table,
    query_block: pa.Table,
    pivots: np.ndarray,
    k: int,
    annulus_rows: int,
) -> pa.Table:
    """Return each query's top ``k`` hits in one shard, excluding scores below the query's ``floor``."""
    shard = shard.sort_by([("pivot", "ascending"), ("distance", "ascending")])
    ids, pivot, distance, sq_norm = (
        shard[name].to_numpy() for name in ("id", "pivot", "distance", "square")
    )
    vectors, queries = (
        _to_matrix(table["vector"], pivots.shape[1]) for table in (shard, query_block)
    )
    excluded_ids = query_block["excluded"].fill_null(0).to_numpy()[:, None]
    has_exclusion = query_block["excluded"].is_valid().to_numpy()[:, None]
    starts = run_starts(pivot, np.arange(len(ids)) // annulus_rows)
    stops = np.append(starts[1:], len(ids))
    annuli = Annuli(
        pivot[starts],
        distance[starts],
        distance[stops - 1],
        np.maximum.reduceat(sq_norm, starts),
    )
    bounds = annuli.bounds(queries, pivots)
    annulus_rank = np.argsort(np.argsort(-bounds, axis=1), axis=1)

    best_scores = np.full((len(queries), k), _NO_SCORE)
    best_ids = np.zeros((len(queries), k), np.int64)
    thresholds = query_block["floor"].fill_null(_NO_SCORE).to_numpy().copy()
    # Each round scans every query's next-best annuli. Queries scanning the same annulus share one matrix multiply.
    rank_start, rank_stop = 0, 1
    while (
        to_scan := (annulus_rank >= rank_start)
        & (annulus_rank < rank_stop)
        & (bounds >= thresholds[:, None])
    ).any():
        for annulus in np.flatnonzero(to_scan.any(axis=0)):
            rows = slice(starts[annulus], stops[annulus])
            active = np.flatnonzero(to_scan[:, annulus])
            scores = _inner_products(queries[active], vectors[rows])
            scores[
                has_exclusion[active] & (excluded_ids[active] == ids[rows])
                | (scores < thresholds[active, None])
            ] = _NO_SCORE
            active, scores = (
                active[has_hits := scores.max(axis=1) > _NO_SCORE],
                scores[has_hits],
            )
            candidate_ids = np.hstack(
                [best_ids[active], np.broadcast_to(ids[rows], scores.shape)]
            )
            scores = np.hstack([best_scores[active], scores])
            order = np.lexsort((candidate_ids, ~scores))[:, :k]
            best_scores[active], best_ids[active] = (
                np.take_along_axis(x, order, 1) for x in (scores, candidate_ids)
            )
            thresholds[active] = np.maximum(thresholds[active], best_scores[active, -1])
        rank_start, rank_stop = rank_stop, 8 * rank_stop

    query_indices, ranks = np.nonzero(best_scores > _NO_SCORE)
    hits = {
        "id": best_ids[query_indices, ranks],
        "score": best_scores[query_indices, ranks],
    }
    return pa.table(
        {name: query_block[name].take(query_indices) for name in ("query", "query_id")}
        | hits
    )


def _select_valid_vectors(rows: DataFrame, id_column: str, vector: str) -> DataFrame:
    typed_df = rows.select(
        col(id_column).cast("long").alias("id"),
        col(vector).cast("array<long>").alias("vector"),
    )
    return typed_df.where("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


@dataclass(frozen=True)
class PivotIndex:
    """A materialized table of keyed vectors, with a bounding ring for each (shard, pivot) pair.

    Rows with a null id, vector or vector component are ignored, both when indexing and as queries.
    Shorter vectors are treated as zero-padded. Scores must fit in a 64-bit integer.
    """

    rows: DataFrame
    pivots: np.ndarray
    rings: Annuli
    ring_shard: np.ndarray

    @classmethod
    def of(
        cls,
        vectors: DataFrame,
        id_column: str = "vec_id",
        vector: str = "embedding",
        pivot_count: int = 128,
        sample_rows: int = 8192,
        shard_numbers: int = 1 << 20,
    ) -> "PivotIndex":
        """Build an index over all valid rows. The pivots affect only how much data is scanned, never the result.

        Args:
            sample_rows: Maximum number of vectors used to fit the pivots.
            shard_numbers: Approximate number of vector components per shard. Duplicate vectors can be split
                across shards by id.
        """
        valid_df = stage_to_parquet(
            _select_valid_vectors(vectors, id_column, vector), "vectors"
        )
        count, dim = valid_df.selectExpr(
            "count(*)", "greatest(max(size(vector)), 1)"
        ).first()
        sample = _to_matrix(
            valid_df.orderBy(xxhash64("id")).limit(sample_rows).toArrow()["vector"], dim
        )
        pivots = _fit_pivots(sample, pivot_count) if count else np.zeros((1, dim))

        def compute_keys(batch: pa.Array) -> pa.StructArray:
            distances = _pivot_distances(points := _to_matrix(batch, dim), pivots)
            return to_struct_array(
                pivot=distances.argmin(axis=1),
                distance=distances.min(axis=1),
                square=_squares(points),
            )

        key = make_batch_udf(
            compute_keys, "pivot long, distance double, square double", _BATCH_ELEMENTS
        )("vector")
        keyed_df = stage_to_parquet(
            with_struct_fields(valid_df, key).withColumn(
                "row", monotonically_increasing_id()
            ),
            "keyed-vectors",
        )
        partitioned_df = keyed_df.repartitionByRange(
            count * dim // shard_numbers + 1, "pivot", "distance", "id", "row"
        )
        index_df = stage_to_parquet(
            partitioned_df.withColumn("shard", spark_partition_id()).drop("row"),
            "pivot-index",
        )
        extents_df = index_df.groupBy("shard", "pivot").agg(
            F.min("distance"), F.max("distance"), F.max("square")
        )
        shard_ids, *ring_columns = (
            column.to_numpy()
            for column in extents_df.toArrow().sort_by("shard").columns
        )
        return cls(index_df, pivots, Annuli(*ring_columns), shard_ids)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        id_column: str = "vec_id",
        vector: str = "embedding",
        exclude_own_id: bool = True,
        block_queries: int = 2048,
        annulus_rows: int = 256,
    ) -> DataFrame:
        """Return ``query_id``, ``rank`` (1-based), ``id_column`` and ``score`` for each query's top ``k`` vectors.

        Ties go to the smaller id, and a query with fewer than ``k`` candidates returns them all. Neither
        candidates nor queries are deduplicated.

        Args:
            exclude_own_id: Whether to exclude vectors that have the same id as the query.
            block_queries: Approximate number of queries that a task runs against a shard in one block.
        """
        prepared_df = (
            _select_valid_vectors(queries, id_column, vector)
            .where(lit(len(self.ring_shard) > 0))
            .select(
                monotonically_increasing_id().alias("query"),
                col("id").alias("query_id"),
                when(lit(exclude_own_id), col("id")).alias("excluded"),
                self._most_promising_shard("vector").alias("shard"),
                "vector",
            )
        )
        staged_df = stage_to_parquet(prepared_df, "queries")
        unbounded_df = staged_df.withColumn("floor", lit(None).cast("long"))
        first_pass_df = stage_to_parquet(
            self._visit(unbounded_df, k, block_queries, annulus_rows), "first-hits"
        )

        thresholds_df = first_pass_df.groupBy("query").agg(
            when(F.count("*") == k, F.min("score")).alias("floor")
        )
        remaining_shards = array_remove(
            self._shards_within_reach("vector", "floor"), col("shard")
        )
        routed_df = stage_to_parquet(
            staged_df.join(thresholds_df, "query", "left").withColumn(
                "shard", remaining_shards
            ),
            "routed-queries",
        )
        second_pass_df = self._visit(
            routed_df.withColumn("shard", explode("shard")),
            k,
            block_queries,
            annulus_rows,
        )

        rank = row_number().over(
            Window.partitionBy("query").orderBy(desc("score"), "id")
        )
        ranked_df = (
            first_pass_df.union(second_pass_df)
            .withColumn("rank", rank)
            .where(col("rank") <= k)
        )
        return ranked_df.select("query_id", "rank", col("id").alias(id_column), "score")

    def _most_promising_shard(self, vector: str) -> Column:
        pivots = self.pivots
        rings = self.rings
        ring_shard = self.ring_shard

        def find_best_shards(vectors: pa.Array) -> pa.Array:
            return pa.array(
                ring_shard[
                    rings.bounds(_to_matrix(vectors, pivots.shape[1]), pivots).argmax(
                        axis=1
                    )
                ]
            )

        return make_batch_udf(
            find_best_shards,
            "int",
            _BATCH_ELEMENTS,
            _BATCH_ELEMENTS // (len(ring_shard) + 1) + 1,
        )(vector)

    def _shards_within_reach(self, vector: str, floor: str) -> Column:
        pivots = self.pivots
        rings = self.rings
        ring_shard = self.ring_shard
        shard_starts = run_starts(self.ring_shard)

        def find_candidate_shards(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
            batch_size = _BATCH_ELEMENTS // len(ring_shard) + 1
            chunks = []
            for rows in (
                slice(start, start + batch_size)
                for start in range(0, len(vectors), batch_size)
            ):
                bounds = rings.bounds(
                    _to_matrix(vectors[rows], pivots.shape[1]), pivots
                )
                min_scores = thresholds[rows].fill_null(_NO_SCORE).to_numpy()
                is_candidate = (
                    np.maximum.reduceat(bounds, shard_starts, axis=1)
                    >= min_scores[:, None]
                )
                chunks.append(
                    to_list_array(
                        ring_shard[shard_starts][np.nonzero(is_candidate)[1]],
                        is_candidate.sum(axis=1),
                    )
                )
            return pa.concat_arrays(chunks)

        return arrow_udf(find_candidate_shards, "array<int>")(vector, floor)

    def _visit(
        self, routed_df: DataFrame, k: int, block_queries: int, annulus_rows: int
    ) -> DataFrame:
        """Run each query against its assigned ``shard``. Each shard is replicated once per block of its queries."""
        pivots = self.pivots

        def search_block(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            return _search_shard(shard, query_block, pivots, k, annulus_rows)

        block_counts_df = routed_df.groupBy("shard").agg(
            ceil(F.count("*") / block_queries).alias("blocks")
        )
        block_counts_df = stage_to_parquet(block_counts_df, "query-blocks")
        shards_df = self.rows.join(block_counts_df, "shard").withColumn(
            "block", expr("explode(sequence(0L, blocks - 1))")
        )
        salted_df = routed_df.join(block_counts_df, "shard").withColumn(
            "block", pmod(xxhash64("query"), "blocks")
        )
        cogrouped = (
            shards_df.drop("blocks")
            .groupBy("shard", "block")
            .cogroup(salted_df.drop("blocks").groupBy("shard", "block"))
        )
        return cogrouped.applyInArrow(
            search_block, "query long, query_id long, id long, score long"
        )
