"""Dissolve polygons into valid footprints."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, collect_list, expr, struct, to_json

from landloom.functions import albers, shapes
from landloom.functions.sqltext import with_computed_columns
from landloom.functions.union import union_members, union
from landloom.operators.components import with_component_id
from landloom.operators.lookup import Lookup
from landloom.operators.ordered import OrderedGroups
from landloom.operators.overlay import build_intersection_edges
from landloom.workspace import materialize

SHAPES_PER_MERGE = 64
_BAND_M = 2000.0


def _with_polygon_shape(df: DataFrame) -> DataFrame:
    geometry_type = "IF(size(members) > 1, 'MULTIPOLYGON', 'POLYGON')"
    return with_computed_columns(
        df, shape=shapes.make_shape(geometry_type, "members", albers.SRID)
    ).drop("members")


def repair_polygons(polygons: DataFrame) -> DataFrame:
    """Replace ``shape`` with a valid polygon or multipolygon that covers the same region."""
    return _with_polygon_shape(
        polygons.withColumn("members", union_members("shape.members"))
    )


def _union_by_group(
    df: DataFrame, group_keys: list[str], sum_columns: list[str]
) -> DataFrame:
    """Compute the geometric union of each group's ``members``. Single-polygon groups stay in the JVM."""
    grouped = df.groupBy(*group_keys).agg(
        collect_list("members").alias("_gathered"),
        *[F.sum(column).alias(column) for column in sum_columns],
    )
    merged = union("CASE WHEN size(_gathered) > 1 THEN sort_array(_gathered) END")
    return grouped.select(
        *group_keys,
        *sum_columns,
        coalesce(merged, expr("_gathered[0]")).alias("members"),
    )


def _union_by_cluster(
    polygons: DataFrame, key: str, row_id: str, sum_columns: list[str], per_merge: int
) -> DataFrame:
    """Union each cluster of intersecting polygons by tree reduction in spatial order, then concatenate them by key."""
    nodes = polygons.withColumn("shape_id", to_json(struct(key, row_id)))
    group_keys = [key, "component"]
    band_expr = f"floor(shape.min_y / {_BAND_M}D) AS _band"
    clustered = with_component_id(nodes, "shape_id", build_intersection_edges(nodes))
    df = materialize(
        clustered.selectExpr(
            *group_keys, row_id, *sum_columns, "shape.members", band_expr, "shape.min_x"
        )
    )
    max_cluster_size = df.groupBy(*group_keys).count().agg(F.max("count")).first()[0]
    df = (
        OrderedGroups.of(df, group_keys, ["_band", "min_x", row_id])
        .with_running("_slot", "sum", "1")
        .result()
    )
    while max_cluster_size > 1:
        df = _union_by_group(
            df.withColumn("_slot", expr(f"_slot DIV {per_merge}")),
            [*group_keys, "_slot"],
            sum_columns,
        )
        max_cluster_size = math.ceil(max_cluster_size / per_merge)
    totals = [F.sum(column).alias(column) for column in sum_columns]
    return df.groupBy(key).agg(
        *totals, expr("sort_array(flatten(collect_list(members))) AS members")
    )


def dissolve(
    polygons: DataFrame,
    key: str,
    row_id: str,
    sum_columns: list[str],
    per_merge: int = SHAPES_PER_MERGE,
) -> DataFrame:
    """Return one row per ``key``, with the union of its valid polygons as ``shape`` and the totals of ``sum_columns``.

    A key with more than ``per_merge`` polygons is split into disjoint clusters. These are unioned in parallel,
    ``per_merge`` shapes at a time, and the results are concatenated without another geometric union. The
    ``row_id`` column must be unique within each key.
    """
    polygons = materialize(polygons.select(key, row_id, *sum_columns, "shape"))
    skewed_keys = Lookup.of(
        polygons.groupBy(key).count().where(f"count > {per_merge}").select(key)
    )
    non_skewed = skewed_keys.join(polygons, key, "anti", null_safe=True)
    footprints = _union_by_group(
        non_skewed.select(key, *sum_columns, "shape.members"), [key], sum_columns
    )
    if skewed_keys.size_bytes:
        skewed = skewed_keys.join(polygons, key, "semi", null_safe=True)
        footprints = materialize(
            footprints.unionByName(
                _union_by_cluster(skewed, key, row_id, sum_columns, per_merge)
            )
        )
    return _with_polygon_shape(footprints)
