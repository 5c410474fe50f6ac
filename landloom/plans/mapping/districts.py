"""Spatial joins of harvest and road shapes to districts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landloom.functions import shapes
from landloom.functions.sqltext import with_computed_columns
from landloom.operators import features
from landloom.operators.boundary_index import BoundaryIndex
from landloom.plans.mapping.boundaries import index_boundaries
from landloom.sources.datasets import read_layers, read_table

# Intersections at or below these thresholds count as touching rather than overlapping.
MIN_AREA_M2 = 1.0
MIN_LENGTH_M = 0.001


def _load_district_index(spark: SparkSession, data_dir: str) -> BoundaryIndex:
    return index_boundaries(read_table(spark, data_dir, "boundaries"), "district")


def shapes_in_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the districts that fully contain each harvest and road shape.

    A contained shape may touch the boundary. A shape that no district contains appears once, with nulls.
    """
    parsed = features.with_shape(
        read_layers(spark, data_dir, "harvest_shapes", "road_shapes")
    )
    return (
        _load_district_index(spark, data_dir)
        .containing(parsed)
        .drop("geometry", "shape")
    )


def straddling_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the shapes whose representative point is in a district that doesn't contain the whole shape.

    These are the rows on which labelling by point and labelling by containment disagree.
    """
    with_points = features.with_representative_point(
        features.filter_usable(
            read_layers(spark, data_dir, "harvest_shapes", "road_shapes")
        )
    )
    return (
        _load_district_index(spark, data_dir)
        .relating(with_points)
        .where("holds_point OR contains_shape")
        .selectExpr(
            "*",
            "max(contains_shape) OVER (PARTITION BY source_table, src_ord) AS contained_elsewhere",
        )
        .where("NOT contains_shape")
        .select(
            "source_table",
            "src_ord",
            "boundary_ord",
            "nr_district",
            "contained_elsewhere",
        )
    )


def harvest_area_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each valid harvest polygon's area among the districts that it overlaps."""
    polygons = with_computed_columns(
        features.filter_valid_polygons(read_table(spark, data_dir, "harvest_shapes")),
        whole_m2=shapes.area("shape"),
    )
    return (
        _load_district_index(spark, data_dir)
        .sharing_area(polygons, "whole_m2")
        .where(f"area_m2 > {MIN_AREA_M2}D")
        .selectExpr(
            "src_ord",
            "boundary_ord",
            "nr_district",
            "area_m2",
            "area_m2 / whole_m2 AS area_share",
        )
    )


def road_length_by_district(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the road length inside or on the boundary of each district, after deduplicating sections."""
    sections = (
        read_table(spark, data_dir, "road_shapes")
        .selectExpr("lower(road_section_guid) AS guid", "geometry")
        .distinct()
    )
    clipped_lengths = _load_district_index(spark, data_dir).sharing_length(
        features.filter_lines(sections)
    )
    all_districts = (
        read_table(spark, data_dir, "boundaries")
        .where("layer = 'district'")
        .selectExpr(
            "src_ord AS boundary_ord", "district_name AS nr_district", "0D AS length_m"
        )
    )
    return (
        clipped_lengths.select(*all_districts.columns)
        .unionByName(all_districts)
        .groupBy("boundary_ord", "nr_district")
        .agg(
            expr("sum(length_m) AS length_m"),
            expr(f"count_if(length_m > {MIN_LENGTH_M}D) AS section_count"),
        )
    )
