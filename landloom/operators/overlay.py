"""Spatial joins that find intersecting or overlapping shapes in large layers.

Shapes are deduplicated first, so each pair is evaluated once regardless of how many rows share
the same geometry. Callers join the result back to their rows on ``shape_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from landloom.functions import outlines, shapes
from landloom.functions.sqltext import with_computed_columns
from landloom.operators.box_join import BoxLayer, box_join, box_self_join
from landloom.workspace import run_concurrently

SHAPE_ID = "unhex(sha2(geometry, 256))"

_PAIR_ID_COLUMNS = ["a.shape_id AS a", "b.shape_id AS b"]


def distinct_shapes(rows: DataFrame, *aggregates: str) -> DataFrame:
    """Return one row per distinct ``geometry`` string, with its ``shape_id``, ``copies`` and SQL ``aggregates``."""
    agg_exprs = map(expr, ("count(*) AS copies", *aggregates))
    return (
        rows.where("geometry IS NOT NULL")
        .groupBy("geometry")
        .agg(*agg_exprs)
        .withColumn("shape_id", expr(SHAPE_ID))
    )


def _layer(
    rows: DataFrame, *extra_cols: str, members: str = "shape.members"
) -> BoxLayer:
    return BoxLayer(
        rows.selectExpr(
            "shape_id",
            *extra_cols,
            f"{shapes.box('shape')} AS box",
            f"{shapes.is_polygon('shape')} AS is_polygon",
            f"{outlines.build_outline(members)} AS outline",
        )
    )


def _intersect(a: str, b: str) -> str:
    return outlines.intersects(
        f"{a}.outline", f"{a}.is_polygon", f"{b}.outline", f"{b}.is_polygon"
    )


def find_intersecting_pairs(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the ``shape_id`` pairs ``a``, ``b`` that intersect between two layers of non-empty shapes."""
    layers = run_concurrently(
        left_df.sparkSession, lambda: _layer(left_df), lambda: _layer(right_df)
    )
    return box_join(*layers, where=_intersect("a", "b")).selectExpr(*_PAIR_ID_COLUMNS)


def build_intersection_edges(rows: DataFrame) -> DataFrame:
    """Return enough edges ``a``, ``b`` of a layer's intersection graph to preserve its connected components.

    Two shapes that both intersect a third are connected transitively, so stacked shapes don't need every pair.
    """
    join_result = box_self_join(
        _layer(rows),
        "shape_id",
        f"a.shape_id != b.shape_id AND {_intersect('a', 'b')}",
        _intersect,
    )
    return join_result.pairs.selectExpr(*_PAIR_ID_COLUMNS).unionByName(
        join_result.followers.selectExpr(*_PAIR_ID_COLUMNS)
    )


def contested_overlaps(polygons: DataFrame, owner: str) -> DataFrame:
    """Return the ``shape_id`` pairs ``a``, ``b`` and ``overlap_m2`` of valid polygons whose bounding boxes intersect.

    Pairs with the same non-null ``owner`` are excluded. Every other unordered pair appears once, and a
    shape without a single owner is also paired with itself to represent the overlap between its duplicates.
    """

    def has_same_owner(a: str, b: str) -> str:
        return f"({a}.{owner} = {b}.{owner})"

    # The grid join uses a row number as a surrogate key for the much longer shape_id.
    layer = _layer(
        polygons,
        owner,
        "monotonically_increasing_id() AS row_no",
        members=shapes.orient_rings("shape.members"),
    )
    is_contested = f"{has_same_owner('a', 'b')} IS NOT TRUE"
    pairs = box_self_join(
        layer, "row_no", is_contested, has_same_owner, bulky=("shape_id", "outline")
    ).pairs
    # Floating-point rounding of the area depends on operand order, so order by shape_id rather than row number.
    pairs = pairs.selectExpr(
        "IF(a.shape_id <= b.shape_id, a, b) AS a",
        "IF(a.shape_id <= b.shape_id, b, a) AS b",
    )
    return with_computed_columns(
        pairs, overlap_m2=outlines.common_area("a.outline", "b.outline")
    ).selectExpr(*_PAIR_ID_COLUMNS, "overlap_m2")
