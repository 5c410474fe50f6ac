"""Gazetteer and parcel lookup tables for geocoding, and gazetteer data quality reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landloom.functions.points import TIE_TOLERANCE_M
from landloom.functions.sphere import haversine_distance
from landloom.operators.components import with_component_id, with_component_aggregates
from landloom.operators.fuzzy_join import FuzzyIndex
from landloom.operators.lookup import Lookup
from landloom.sources.datasets import read_table

# Maximum Jaro distance at which two strings are treated as the same name.
MAX_DISTANCE = 0.05


def summarize_places(place_names: DataFrame) -> DataFrame:
    """Return one row per exact name, with its mean coordinates and the coordinates of its first row."""
    return place_names.groupBy("geographical_name").agg(
        expr("count(*) AS place_count"),
        expr("avg(latitude) AS average_lat"),
        expr("avg(longitude) AS average_lon"),
        expr("min(src_ord) AS first_src_ord"),
        expr("min_by(latitude, src_ord) AS first_lat"),
        expr("min_by(longitude, src_ord) AS first_lon"),
    )


def place_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the gazetteer to one row per name, with both its mean and its first coordinates."""
    return summarize_places(read_table(spark, data_dir, "place_names"))


def parcel_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate parcels by ID, keeping the first shape and counting each ID's rows and distinct shapes."""
    versions = (
        read_table(spark, data_dir, "parcels")
        .groupBy("pid", "shape")
        .agg(expr("min(src_ord) AS first_ord"), expr("count(*) AS copies"))
    )
    return versions.groupBy("pid").agg(
        expr("min(first_ord) AS src_ord"),
        expr("min_by(shape, first_ord) AS shape"),
        expr("sum(copies) AS row_count"),
        expr("count(shape) AS distinct_shapes"),
    )


def place_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-identical gazetteer spellings, using the most frequent as the canonical name."""
    names = read_table(spark, data_dir, "place_names").where(
        "geographical_name IS NOT NULL"
    )
    spellings = names.selectExpr(
        "lower(geographical_name) AS a", "lower(geographical_name) AS b"
    )
    edges = (
        FuzzyIndex(spellings, "b", MAX_DISTANCE).match(spellings, "a").where("a < b")
    )
    name_counts = (
        names.groupBy("geographical_name")
        .count()
        .selectExpr("*", "lower(geographical_name) AS spelling")
    )
    return with_component_aggregates(
        with_component_id(name_counts, "spelling", edges),
        "min(struct(-count, geographical_name)).geographical_name AS canonical_name",
        "count(*) AS variant_count",
    ).select("geographical_name", "canonical_name", "variant_count")


def _aggregate_by_name(df: DataFrame, *aggregates: str) -> DataFrame:
    return df.groupBy("name").agg(*map(expr, aggregates))


def _with_name_aggregates(df: DataFrame, *aggregates: str) -> DataFrame:
    return Lookup.of(_aggregate_by_name(df, *aggregates)).join(df, "name")


def _compute_spreads(points: DataFrame) -> DataFrame:
    """Compute the maximum pairwise distance and the minimum ``radius`` from the mean for each ``name``.

    To avoid comparing all pairs, the longest distance from the outermost point is used as a lower bound.
    By the triangle inequality, only pairs whose radii sum to at least that bound can exceed it.
    """
    points = _with_name_aggregates(
        points, "min(radius) AS innermost", "max(struct(radius, spot)) AS outermost"
    )
    points = _with_name_aggregates(
        points,
        f"max({haversine_distance('outermost.spot', 'spot')}) - {TIE_TOLERANCE_M}D AS at_least",
    )
    candidates = Lookup.of(points.where("radius + outermost.radius >= at_least"))
    far_endpoints = candidates.narrowed("name", "struct(radius, spot) AS far")
    pairs = far_endpoints.join(
        candidates.rows, "name", where="radius + far.radius >= at_least"
    )
    return _aggregate_by_name(
        pairs,
        f"max({haversine_distance('spot', 'far.spot')}) AS spread_m",
        "min(innermost) AS innermost",
    )


def ambiguous_place_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report names with multiple locations: their spread, distances from the mean and affected permit rows."""
    complete_rows = read_table(spark, data_dir, "place_names").dropna()
    places = complete_rows.selectExpr(
        "src_ord", "geographical_name AS name", "struct(latitude, longitude) AS spot"
    )
    summaries = _aggregate_by_name(
        places,
        "count(*) AS place_count",
        "struct(avg(spot.latitude) AS latitude, avg(spot.longitude) AS longitude) AS mean",
        "min_by(spot, src_ord) AS first_spot",
        "min(spot) != max(spot) AS scattered",
    )
    ambiguous = Lookup.of(summaries.where("scattered"))
    points = ambiguous.join(places, "name").selectExpr(
        "name", "spot", f"{haversine_distance('mean', 'spot')} AS radius"
    )
    spellings = ambiguous.narrowed("lower(name) AS spelling", "name")
    affected_permits = spellings.join(
        read_table(spark, data_dir, "permits"), {"spelling": "lower(location)"}
    )
    return (
        ambiguous.join(_compute_spreads(points.distinct()), "name")
        .join(affected_permits.groupBy("name").count(), "name", "left")
        .selectExpr(
            "name AS geographical_name",
            "place_count",
            "spread_m",
            "innermost AS mean_to_nearest_m",
            f"{haversine_distance('mean', 'first_spot')} AS mean_to_first_m",
            "coalesce(count, 0L) AS permit_rows",
        )
    )
