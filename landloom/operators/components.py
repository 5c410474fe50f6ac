"""Connected components of a graph given as an edge list.

Uses randomized contraction: each node is repeatedly merged into the locally reachable node with the lowest
random priority (Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020).
Each pass removes a constant fraction of the nodes in expectation, so even a long chain needs only
O(log n) passes. A task processes a whole block of edges rather than one node's neighbours,
so the algorithm usually converges in two or three passes.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from landloom.operators.lookup import Lookup
from landloom.workspace import materialize, materialize_with

EDGES_PER_BLOCK = 250_000


def _min_reachable_nodes(a: np.ndarray, b: np.ndarray, node_count: int) -> np.ndarray:
    """Return the lowest node index reachable from each node, for nodes numbered from 0."""
    labels = np.arange(node_count)
    while (unmerged := labels[a] != labels[b]).any():
        a, b = labels[a[unmerged]], labels[b[unmerged]]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _build_star_edges(block: pa.Table) -> pa.RecordBatch:
    """Map each node in a block of edges to its hub, the node with the lowest priority reachable within the block."""
    nodes = pa.concat_arrays(block["a"].chunks + block["b"].chunks).dictionary_encode()
    node_indices = nodes.indices.to_numpy()
    priority = np.empty(len(nodes.dictionary), dtype=np.int64)
    priority[node_indices] = np.concatenate(
        [block["a_priority"].to_numpy(), block["b_priority"].to_numpy()]
    )
    priority_order = np.argsort(priority)
    a, b = np.split(np.argsort(priority_order)[node_indices], 2)
    hubs = priority_order[_min_reachable_nodes(a, b, len(priority))]
    return pa.record_batch(
        {
            "node": nodes.dictionary.take(priority_order),
            "hub": nodes.dictionary.take(hubs),
            "priority": priority[hubs],
        }
    )


def _contract_graph(
    edges: DataFrame, seed: int, block_links: int
) -> tuple[Lookup, DataFrame]:
    """Run one contraction pass, returning the ``node`` to ``parent`` lookup and the remaining edges between parents."""

    def contract_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = []
        for batch in batches:
            block.append(batch)
            if sum(map(len, block)) >= block_links:
                yield _build_star_edges(pa.Table.from_batches(block))
                block = []
        if block:
            yield _build_star_edges(pa.Table.from_batches(block))

    node_type = edges.schema["a"].dataType.simpleString()
    # Sorting keeps blocks deterministic across task retries. A node has at most one star edge per
    # block regardless of its degree, so window partitions stay small.
    star_edges = materialize(
        edges.sortWithinPartitions("a", "b")
        .selectExpr(
            "a",
            "b",
            f"xxhash64({seed}, a) AS a_priority",
            f"xxhash64({seed}, b) AS b_priority",
        )
        .mapInArrow(
            contract_blocks, f"node {node_type}, hub {node_type}, priority bigint"
        )
        .selectExpr(
            "node",
            "hub",
            "first(hub) OVER (PARTITION BY node ORDER BY priority, hub) AS parent",
            "row_number() OVER (PARTITION BY node ORDER BY priority, hub) = 1 AS leads",
        )
    )
    parents = Lookup.of(star_edges.where("leads").select("node", "parent"))
    remaining_edges = parents.join(
        star_edges.selectExpr("parent AS a", "hub"), {"node": "hub"}
    ).where("a != parent")
    return (
        parents,
        remaining_edges.selectExpr(
            "least(a, parent) AS a", "greatest(a, parent) AS b"
        ).distinct(),
    )


def with_component_id(
    df: DataFrame, node: str, edges: DataFrame, block_links: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Add a ``component`` column that identifies the connected component of each row's node.

    ``edges`` must have non-null columns ``a`` and ``b`` of the same type as the ``node`` column. Each
    component is labelled with one of its nodes; an isolated node forms its own component.
    """
    parent_lookups = []
    while True:
        parents, remaining_edges = _contract_graph(
            edges, len(parent_lookups), block_links
        )
        parent_lookups.append(parents)
        edges, metrics = materialize_with(remaining_edges, links="count(*)")
        if not metrics["links"]:
            break
        edges = edges.coalesce(math.ceil(metrics["links"] / block_links))

    roots = parent_lookups.pop()
    for parents in reversed(parent_lookups):
        resolved = roots.join(
            parents.rows.selectExpr("node", "parent AS via"), {"node": "via"}, "left"
        )
        roots = Lookup.of(
            resolved.selectExpr("node", "coalesce(parent, via) AS parent")
        )
    labelled = roots.narrowed("node", "parent AS component").join(
        df, {"node": node}, "left"
    )
    return labelled.withColumn("component", coalesce("component", node))


def build_shared_key_edges(df: DataFrame, node: str, keys: list[str]) -> DataFrame:
    """Connect nodes that share a key to the lowest node with that key, avoiding all-pairs edges."""
    shared_keys = (
        df.groupBy(*keys)
        .agg(F.min(node).alias("a"), F.max(node).alias("_highest"))
        .where("a != _highest")
    )
    hubs = Lookup.of(shared_keys.drop("_highest"))
    return hubs.join(df, keys, where=f"a != {node}").selectExpr("a", f"{node} AS b")


def with_component_aggregates(df: DataFrame, *aggregates: str) -> DataFrame:
    """Add per-component SQL ``aggregates`` to each row, without shuffling a whole component to one task."""
    df = materialize(df)
    component_stats = df.groupBy("component").agg(*map(expr, aggregates))
    return Lookup.of(component_stats).join(df, "component")
