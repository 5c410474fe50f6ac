"""Similarity self-join of a corpus on word n-gram Jaccard similarity, using MinHash LSH.

1. Exact duplicates are collapsed into one *node*. Its MinHash signature is split into bands, and nodes that match
   on a band share a *bucket*. The numbers of bands and rows are chosen for a target recall at the threshold.
2. Each node that shares a bucket is assigned a pivot (its *home*): the most central node of its largest bucket.
   Near-duplicates usually get the same pivot. A pivot's nodes are partitioned into *cells* of bounded size.
3. A *tile* is a pair of cells that share a bucket, or a cell paired with itself. A task verifies a tile on the full
   n-gram sets with matrix products. A pair of nodes is in at most one tile, however many bands they share.
4. Each tile outputs per-node link counts and a spanning forest of the links, rather than every matching pair.

When a pivot has several cells, its nodes are first compared with the pivot text. Jaccard distance is a metric,
so the nodes close enough to the pivot (its *core*) are all linked to each other and need no pairwise verification.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from landloom.llm.batches import (
    make_batch_udf,
    to_list_array,
    factorize,
    run_starts,
    slice_batches,
    unique_column_name,
)
from landloom.llm.staging import stage_to_parquet
from landloom.llm.words import Words, mix64
from landloom.operators.components import with_component_id

_SIGNATURE_BYTES = 1 << 19
_PRODUCT_COLUMNS = 1 << 12


@dataclass(frozen=True)
class Banding:
    """LSH banding of ``bands * rows`` MinHash values. Two sets are candidates if all rows of any band match."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding within ``max_hashes`` that achieves ``recall`` at the threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).recall(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes can't reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the probability that a pair with this similarity shares a bucket."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, texts: pa.Array, n: int) -> pa.ListArray:
        """Return one bucket hash per band for each text, or an empty list for a text with no words."""
        words = Words.of(texts).padded_to(n)
        starts = words.ngram_starts(n)
        ngrams = words.ngram_hashes(starts, n).astype(np.uint32)
        offsets = run_starts(words.text[starts])
        multipliers = mix64(np.arange(self.bands * self.rows)).astype(np.uint32) | 1
        minhashes = np.array(
            [
                np.minimum.reduceat(ngrams * multiplier, offsets)
                for multiplier in multipliers
            ]
        )
        hashes = mix64(np.arange(self.bands))[:, None]
        for row in minhashes.reshape(self.rows, self.bands, len(offsets)):
            hashes = mix64(hashes ^ row)
        return to_list_array(
            hashes.T.ravel().view(np.int64), (words.per_text() > 0) * self.bands
        )


def jaccard_similarities(
    texts: pa.Array, left: slice, right: slice, n: int
) -> np.ndarray:
    """Return the exact Jaccard similarity matrix of ``left`` by ``right``. Every text must contain a word."""
    words = Words.of(texts).padded_to(n)
    starts = words.ngram_starts(n)
    entries = np.sort(
        words.ngram_numbers(starts, n).astype(np.int64) << 32 | words.text[starts]
    )
    ngram_ids, text_ids = np.divmod(entries[run_starts(entries)], 1 << 32)
    sizes = np.bincount(text_ids)

    is_shared = np.bincount(ngram_ids) > 1
    columns = (np.cumsum(is_shared) - 1)[ngram_ids[is_shared[ngram_ids]]]
    text_ids = text_ids[is_shared[ngram_ids]]
    intersection = np.zeros((len(sizes[left]), len(sizes[right])))
    for block_start in range(0, is_shared.sum(), _PRODUCT_COLUMNS):
        block = slice(
            *np.searchsorted(columns, [block_start, block_start + _PRODUCT_COLUMNS])
        )
        presence = np.zeros(
            (len(texts), columns[block][-1] - block_start + 1), np.float32
        )
        presence[text_ids[block], columns[block] - block_start] = 1
        intersection += presence[left] @ presence[right].T
    return intersection / (sizes[left, None] + sizes[right] - intersection)


def _similarities_to_centres(texts: pa.Array, pivots: pa.Array, n: int) -> pa.Array:
    """Return each text's similarity to the pivot text in the same row, batching texts that share a pivot."""
    scores, (codes, uniques) = np.zeros(len(texts)), factorize(pivots)
    for code in range(len(uniques)):
        rows = np.flatnonzero(codes == code)
        groups = (
            pa.concat_arrays([uniques[code : code + 1], batch])
            for batch in slice_batches([texts.take(rows)])
        )
        scores[rows] = np.concatenate(
            [
                jaccard_similarities(group, slice(1), slice(1, None), n)[0]
                for group in groups
            ]
        )
    return pa.array(scores)


def _connected_components(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label the nodes on both sides of a tile with the lowest node id in their connected component."""
    sentinel = np.iinfo(np.int64).max
    while True:
        right = np.minimum(
            right, np.where(adjacency, left[:, None], sentinel).min(axis=0)
        )
        new_left = np.minimum(left, np.where(adjacency, right, sentinel).min(axis=1))
        if (new_left == left).all():
            return np.concatenate([left, right])
        left = new_left


def _verify_tile(
    first: pa.StructArray, second: pa.StructArray | None, n: int, threshold: float
) -> np.ndarray:
    """Return a (node, linked document count, component root) row for each node with a link in this tile."""
    members = first if second is None else pa.concat_arrays([first, second])
    left = slice(len(first))
    right = slice(0 if second is None else len(first), None)
    nodes = members.field("node").to_numpy()
    copies = members.field("copies").to_numpy()
    adjacency = jaccard_similarities(members.field("text"), left, right, n) >= threshold
    if second is None:
        np.fill_diagonal(adjacency, True)
        links = adjacency @ copies - copies
    else:
        links = np.concatenate([adjacency @ copies[right], copies[left] @ adjacency])
    return np.column_stack(
        [
            nodes,
            links,
            _connected_components(adjacency, nodes[left], nodes[right])[: len(nodes)],
        ]
    )[links > 0]


def _text_key(text: str) -> Column:
    return unhex(substring(sha2(text, 256), 1, 32))


def _row_key(id_column: str, text: str) -> Column:
    """Build a composite join key of text hash and id. Including the id avoids skew from heavily duplicated texts."""
    return struct(_text_key(text).alias("key"), col(id_column).alias("id"))


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of word ``n``-grams have a Jaccard similarity of at least ``threshold``.

    Words are split on ASCII whitespace and are not normalized. A text with fewer than ``n`` words counts as one
    n-gram; a null or blank text has none and is never linked. Every link is verified, so there are no false
    positives. Ids may be duplicated or null: each row is a document.

    Attributes:
        recall: The probability of finding a pair exactly at the threshold; more similar pairs have higher recall.
        max_hashes: The maximum MinHash signature length.
        cell_nodes: The upper bound on the expected number of texts per cell.
        cell_bytes: The upper bound on the expected bytes of text per cell; a longer text gets its own cell.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    cell_nodes: int = 256
    cell_bytes: int = 1 << 20

    def classes(
        self, docs: DataFrame, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Cluster near-duplicates, returning one row per document with its id and the following columns.

        - ``class_id``: the lowest id in the document's connected component, including its own.
        - ``n_links``: the number of other documents it is linked to, including exact duplicates.
        """
        signatures = self._signed(docs, id_column, text)
        clusters = self._linked_texts(
            signatures,
            docs.select(_row_key(id_column, text), text),
            (1 + self.threshold) / 2,
        )
        return signatures.join(clusters.hint("shuffle_hash"), "key", "left").select(
            col("id").alias(id_column),
            coalesce("class_id", "id").alias("class_id"),
            coalesce("n_links", lit(0)).alias("n_links"),
        )

    def deduplicate(
        self, docs: DataFrame, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Keep one row with the lowest id from each near-duplicate cluster, unchanged.

        Link counts aren't needed here, so a core can include every text that is linked to its pivot.
        """
        signatures = self._signed(docs, id_column, text)
        row_key = _row_key(id_column, text)
        key_col = unique_column_name(docs, "row")
        clusters = self._linked_texts(
            signatures, docs.select(row_key, text), core_similarity=self.threshold
        )
        flagged = (
            signatures.groupBy("key", "id")
            .count()
            .join(clusters.hint("shuffle_hash"), "key")
        )
        flagged = flagged.selectExpr(
            f"struct(key, id) AS {key_col}",
            "leads AND id <=> class_id AS stays",
            "count",
        )
        duplicates = stage_to_parquet(
            flagged.where("NOT stays OR count > 1"), "surplus-rows"
        )

        keyed = docs.withColumn(key_col, row_key)
        deduplicated = keyed.join(
            duplicates.select(key_col).hint("shuffle_hash"), key_col, "anti"
        )
        if not (
            duplicated_leaders := duplicates.where("stays").select(key_col)
        ).isEmpty():
            # dropDuplicates removes duplicates map-side first, before the shuffle.
            deduplicated = deduplicated.unionByName(
                keyed.dropDuplicates([key_col]).join(
                    duplicated_leaders, key_col, "semi"
                )
            )
        return deduplicated.drop(key_col)

    def _signed(self, docs: DataFrame, id_column: str, text: str) -> DataFrame:
        banding = Banding.for_recall(self.threshold, self.recall, self.max_hashes)
        n = self.n
        buckets_udf = make_batch_udf(
            lambda texts: banding.buckets(texts, n), "array<long>", _SIGNATURE_BYTES
        )
        signatures = docs.select(
            id_column, _text_key(text), octet_length(text), buckets_udf(text)
        )
        return stage_to_parquet(
            signatures.toDF("id", "key", "bytes", "buckets"), "signatures"
        )

    def _linked_texts(
        self, signatures: DataFrame, texts: DataFrame, core_similarity: float
    ) -> DataFrame:
        """Return ``key``, ``copies``, ``n_links``, ``class_id`` and ``leads`` for each duplicated or linked text."""
        first_values = [F.first(name).alias(name) for name in ("bytes", "buckets")]
        grouped = signatures.where("size(buckets) > 0").groupBy("key")
        nodes = grouped.agg(
            F.min("id").alias("id"), count("*").alias("copies"), *first_values
        )
        nodes = stage_to_parquet(
            nodes.withColumn("node", monotonically_increasing_id()), "nodes"
        )
        placed = self._place_in_cells(
            _assign_home_buckets(nodes, texts), core_similarity
        )
        verified = stage_to_parquet(
            self._verify(placed).unionByName(_find_core_links(placed)), "links"
        )

        link_counts = verified.groupBy("node").agg(F.sum("links").alias("links"))
        degrees = nodes.join(link_counts, "node", "left").selectExpr(
            "node", "key", "id", "copies", "coalesce(links, 0) + copies - 1 AS n_links"
        )
        edges = (
            verified.where("node != root")
            .selectExpr("root AS a", "node AS b")
            .distinct()
        )
        members = stage_to_parquet(
            with_component_id(degrees.where("n_links > 0"), "node", edges),
            "linked-nodes",
        )
        leaders = members.groupBy("component").agg(
            expr("min(struct(id IS NULL, id, key)) AS leader")
        )
        with_leader = members.join(
            stage_to_parquet(leaders, "leaders").hint("shuffle_hash"), "component"
        )
        clusters = with_leader.selectExpr(
            "key",
            "copies",
            "n_links",
            "leader.id AS class_id",
            "key = leader.key AS leads",
        )
        return stage_to_parquet(clusters, "classes")

    def _place_in_cells(self, nodes: DataFrame, core_similarity: float) -> DataFrame:
        """Add each node's ``cell`` and ``core``, which is its pivot id if it is in that pivot's core, else null."""
        n = self.n
        size_sql = (
            f"greatest(count(*) / {self.cell_nodes}, sum(bytes) / {self.cell_bytes})"
        )
        num_cells = expr(f"ceil({size_sql}) AS parts")
        oversized = stage_to_parquet(
            nodes.groupBy("home")
            .agg(num_cells)
            .where("parts > 1")
            .selectExpr("home AS node"),
            "centres",
        )
        if oversized.isEmpty():
            return nodes.selectExpr("*", "home AS cell", "bigint(NULL) AS core")

        pivots = stage_to_parquet(
            nodes.join(oversized, "node").selectExpr("node AS home", "text AS centre"),
            "centre-texts",
        )
        similarity = arrow_udf(
            lambda texts, pivot_texts: _similarities_to_centres(texts, pivot_texts, n),
            "double",
        )("text", "centre")
        cores = nodes.join(pivots, "home").select(
            "node", when(similarity >= core_similarity, col("home"))
        )
        with_core = nodes.join(
            stage_to_parquet(cores.toDF("node", "core"), "cores"), "node", "left"
        )
        with_core = with_core.withColumn("group", xxhash64("home", isnull("core")))
        split_groups = stage_to_parquet(
            with_core.groupBy("group").agg(num_cells).where("parts > 1"),
            "parted-groups",
        )
        cell = expr("xxhash64(group, pmod(xxhash64(key), coalesce(parts, 1)))")
        return stage_to_parquet(
            with_core.join(split_groups, "group", "left").withColumn("cell", cell),
            "placed-nodes",
        )

    def _verify(self, placed: DataFrame) -> DataFrame:
        n, threshold = self.n, self.threshold

        def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                results = [
                    _verify_tile(a.values, b.values, n, threshold)
                    for a, b in zip(*batch.columns)
                ]
                yield pa.record_batch(
                    list(np.vstack(results).T), ["node", "links", "root"]
                )

        members = collect_list(struct("node", "copies", "text")).alias("members")
        cells = stage_to_parquet(placed.groupBy("cell", "core").agg(members), "cells")
        # Repartition by cell pair to avoid skew, since one cell may be paired with many others.
        inter_cell = (
            _tiles(placed)
            .join(cells.selectExpr("cell AS a", "members AS first"), "a")
            .join(cells.selectExpr("cell AS b", "members AS second"), "b")
            .repartition("a", "b")
            .select("first", "second")
        )
        intra_cell = cells.where("core IS NULL").selectExpr(
            "members AS first", "NULL AS second"
        )
        return inter_cell.union(intra_cell).mapInArrow(
            verify_tiles, "node long, links long, root long"
        )


def _assign_home_buckets(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return the nodes that share ``buckets``, with ``text`` and ``home``. Pivots are ranked by total bucket size."""
    memberships = nodes.select("node", explode("buckets").alias("bucket"))
    bucket_sizes = stage_to_parquet(
        memberships.groupBy("bucket").count().where("count > 1"), "bucket-sizes"
    )
    candidates = (
        memberships.join(bucket_sizes.hint("shuffle_hash"), "bucket")
        .groupBy("node")
        .agg(
            expr("max(struct(count, bucket)).bucket AS largest"),
            F.sum("count").alias("neighbours"),
            collect_list("bucket").alias("buckets"),
        )
    )
    candidates = stage_to_parquet(
        candidates.join(nodes.drop("buckets"), "node"), "sharing-nodes"
    )
    most_central = expr("max_by(node, struct(neighbours, copies, key)) AS home")
    pivots = (
        candidates.withColumn("largest", explode("buckets"))
        .groupBy("largest")
        .agg(most_central)
    )
    with_pivot = stage_to_parquet(
        candidates.join(stage_to_parquet(pivots, "bucket-centres"), "largest").drop(
            "largest", "neighbours"
        ),
        "homes",
    )
    keyed_nodes = with_pivot.withColumn("row", struct("key", "id")).hint("shuffle_hash")
    return stage_to_parquet(
        texts.toDF("row", "text").join(keyed_nodes, "row").drop("row", "id").distinct(),
        "housed-nodes",
    )


def _tiles(placed: DataFrame) -> DataFrame:
    """Return the pairs of different cells (``a``, ``b``) that share a bucket, excluding pairs within one core."""
    bucket_cells = placed.selectExpr(
        "explode(buckets) AS bucket", "cell", "coalesce(core, cell) AS party"
    ).distinct()
    bucket_cells = stage_to_parquet(bucket_cells, "bucket-cells")
    bucket_groups = stage_to_parquet(
        bucket_cells.selectExpr("bucket", "party AS other").distinct(), "bucket-parties"
    )
    cell_group_pairs = (
        bucket_cells.toDF("bucket", "a", "party")
        .join(bucket_groups, "bucket")
        .where("party < other")
    )
    cell_pairs = cell_group_pairs.join(
        bucket_cells.toDF("bucket", "b", "other"), ["bucket", "other"]
    )
    return stage_to_parquet(cell_pairs.select("a", "b").distinct(), "tiles")


def _find_core_links(placed: DataFrame) -> DataFrame:
    """Compute link counts and roots within each core, treating it as a clique instead of verifying its tiles."""
    members = placed.where("core IS NOT NULL").select("core", "node", "copies")
    totals = members.groupBy("core").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    return members.join(stage_to_parquet(totals, "core-totals"), "core").selectExpr(
        "node", "total - copies AS links", "root"
    )
