"""Permit geolocation jobs, including the intermediate shape and place name joins."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landloom.functions import text
from landloom.plans.permits.locator import (
    ShapeLinks,
    index_place_patterns,
    union_keyed_shapes,
    locate_permits,
)
from landloom.sources.datasets import read_table


def read_map_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four reference tables used to locate permits, keyed by table name."""
    layers = {
        name: read_table(spark, data_dir, name)
        for name in ("harvest_shapes", "road_shapes", "boundaries")
    }
    return layers | {"place_names": read_table(spark, data_dir, "place_names")}


def read_keyed_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the harvest and road shapes that have a non-null join key."""
    return union_keyed_shapes(
        read_table(spark, data_dir, "harvest_shapes"),
        read_table(spark, data_dir, "road_shapes"),
    )


def permit_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a region, district and coordinates to each permit from its shape, falling back to its place name."""
    return locate_permits(
        read_table(spark, data_dir, "permits"), **read_map_tables(spark, data_dir)
    )


def permit_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join permits to harvest shapes by key and road shapes by GUID, and report which shape is selected."""
    return (
        ShapeLinks(read_keyed_shapes(spark, data_dir))
        .attach(read_table(spark, data_dir, "permits"))
        .selectExpr(
            "permit_id",
            "hva_skey",
            f"{text.guid_hex('road_section_guid')} AS guid_hex",
            "harvest.src_ord AS harvest_src_ord",
            "road.src_ord AS road_src_ord",
            "CASE WHEN harvest.kind IS NOT NULL THEN 'harvest' WHEN road.kind IS NOT NULL THEN 'road' ELSE 'none' END "
            "AS shape_source",
            "chosen.kind AS shape_kind",
        )
    )


def permit_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join permits to the place names that match their location."""
    permits = read_table(spark, data_dir, "permits").select(
        "permit_id", "source_system_acronym", "location"
    )
    return index_place_patterns(read_table(spark, data_dir, "place_names")).join(
        permits, "location"
    )


def location_pattern_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match permit locations to place names, treating each name as a case-insensitive pattern."""
    locations = (
        read_table(spark, data_dir, "permits")
        .groupBy("location")
        .agg(expr("count(*) AS permit_rows"))
    )
    matches = index_place_patterns(read_table(spark, data_dir, "place_names")).matches(
        locations, "location"
    )
    return matches.select(
        "location", "geographical_name", "permit_rows", "average_lat", "average_lon"
    )
