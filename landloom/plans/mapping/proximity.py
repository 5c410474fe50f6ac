"""Proximity analysis: nearest places and roads, road networks and harvest hotspots."""

from pyspark.sql import DataFrame, SparkSession

from landloom.functions import shapes
from landloom.operators import features
from landloom.operators.components import (
    build_shared_key_edges,
    with_component_id,
    with_component_aggregates,
)
from landloom.operators.density import cluster_by_density
from landloom.operators.lookup import Lookup
from landloom.operators.nearest import find_nearest_line, find_nearest_on_sphere
from landloom.operators.overlay import distinct_shapes
from landloom.sources.datasets import read_table
from landloom.workspace import materialize

ROAD_SEARCH_RADIUS_M = 2000.0
HOTSPOT_RADIUS_M = 500.0
HOTSPOT_MIN_NEIGHBOURS = 3


def read_harvest_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``src_ord`` and representative ``point`` of every usable harvest shape."""
    with_points = features.with_representative_point(
        features.filter_usable(read_table(spark, data_dir, "harvest_shapes"))
    )
    return with_points.selectExpr("src_ord", "struct(point.x, point.y) AS point")


def nearest_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every usable harvest shape with the named place nearest its point, by great-circle distance."""
    points = materialize(
        features.with_lat_lon(read_harvest_points(spark, data_dir)).drop("point")
    )
    places = (
        read_table(spark, data_dir, "place_names")
        .dropna()
        .selectExpr(
            "struct(src_ord AS place_ord, geographical_name AS place_name) AS place",
            "latitude",
            "longitude",
        )
    )
    nearest = find_nearest_on_sphere(points, "src_ord", places, "place")
    return points.join(nearest.hint("merge"), "src_ord", "left").select(
        "src_ord", "place.*", "distance_m"
    )


def nearest_road(
    spark: SparkSession, data_dir: str, reach_m: float = ROAD_SEARCH_RADIUS_M
) -> DataFrame:
    """Find the nearest road section within ``reach_m`` of each harvest point, and count sections in that radius."""
    points = materialize(
        read_harvest_points(spark, data_dir).select("src_ord", "point.*")
    )
    roads = features.filter_lines(
        distinct_shapes(
            read_table(spark, data_dir, "road_shapes"), "min(src_ord) AS road_ord"
        )
    )
    nearest = Lookup.of(find_nearest_line(points, roads, "road_ord", reach_m))
    return nearest.join(points, ["x", "y"], "left").selectExpr(
        "src_ord", "road_ord", "distance_m", "coalesce(line_count, 0L) AS road_count"
    )


def road_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group road sections into networks by shared endpoints; sections that only cross are not connected."""
    sections = materialize(
        features.filter_lines(read_table(spark, data_dir, "road_shapes")).selectExpr(
            "src_ord",
            f"{shapes.length('shape')} AS length_m",
            f"{shapes.end_points('shape')} AS ends",
        )
    )
    edges = build_shared_key_edges(
        sections.selectExpr("src_ord", "inline(ends)"), "src_ord", ["x", "y"]
    )
    return with_component_aggregates(
        with_component_id(sections, "src_ord", edges),
        "min(src_ord) AS network_id",
        "count(*) AS section_count",
        "sum(length_m) AS network_length_m",
    ).select("src_ord", "network_id", "section_count", "network_length_m")


def harvest_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster harvest shapes by density and classify each as core, border or noise."""
    points = read_harvest_points(spark, data_dir).select("src_ord", "point.*")
    clustered = cluster_by_density(
        points, "src_ord", HOTSPOT_RADIUS_M, HOTSPOT_MIN_NEIGHBOURS
    )
    return clustered.withColumnRenamed("cluster_id", "hotspot_id")
