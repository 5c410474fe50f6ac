"""Row-level transformations that add geometry columns to a feature table."""

from pyspark.sql import DataFrame

from landloom.functions import albers, outlines, points, shapes, validity, wkt
from landloom.functions.sqltext import with_computed_columns
from landloom.workspace import repartition_if_small


def with_shape(
    features: DataFrame, wkt_col: str = "geometry", spread: bool = True
) -> DataFrame:
    """Parse a WKT column into ``shape``, which is null if the WKT is null or malformed.

    Small tables are first repartitioned across all cores. Set ``spread=False`` if the input is already distributed.
    """
    return with_computed_columns(
        repartition_if_small(features) if spread else features, shape=wkt.parse(wkt_col)
    )


def filter_usable(
    features: DataFrame, wkt_col: str = "geometry", spread: bool = True
) -> DataFrame:
    """Add ``shape`` and keep the features whose WKT is parseable and not EMPTY."""
    return with_shape(features.where(f"{wkt_col} IS NOT NULL"), wkt_col, spread).where(
        shapes.is_non_empty("shape")
    )


def filter_polygons(
    features: DataFrame, wkt_col: str = "geometry", spread: bool = True
) -> DataFrame:
    """Add ``shape`` and keep the non-empty polygons and multipolygons."""
    return filter_usable(features, wkt_col, spread).where(shapes.is_polygon("shape"))


def filter_lines(features: DataFrame, wkt_col: str = "geometry") -> DataFrame:
    """Add ``shape`` and keep the non-empty linestrings and multilinestrings."""
    return filter_usable(features, wkt_col).where(shapes.is_line("shape"))


def with_representative_point(features: DataFrame) -> DataFrame:
    """Add ``point``, the representative point of ``shape``, computed independently for each row."""
    return with_computed_columns(features, point=points.representative_point("shape"))


def with_lat_lon(features: DataFrame) -> DataFrame:
    """Add the ``latitude`` and ``longitude`` of ``point``."""
    return features.selectExpr("*", *albers.lat_lon_columns("point"))


def with_invalid_reason(polygon_features: DataFrame) -> DataFrame:
    """Add ``broken_rule``: the first validity rule that the polygon in ``shape`` violates, or null if it is valid."""
    is_trivially_valid = f"_only_stars AND size({shapes.paths('shape')}) = 1"
    return with_computed_columns(
        polygon_features,
        _only_stars=validity.has_only_star_rings("shape"),
        _runs=f"IF({is_trivially_valid}, NULL, {outlines.build_outline(shapes.remove_repeated_points('shape.members'))})",
        _contacts=validity.find_edge_intersections("_runs", "_only_stars"),
        broken_rule=f"IF(_runs IS NULL, NULL, {validity.broken_rule('shape', '_runs', '_contacts')})",
    ).drop("_only_stars", "_runs", "_contacts")


def filter_valid_polygons(
    features: DataFrame, wkt_col: str = "geometry", spread: bool = True
) -> DataFrame:
    """Add ``shape`` and keep the valid polygons and multipolygons."""
    return (
        with_invalid_reason(filter_polygons(features, wkt_col, spread))
        .where("broken_rule IS NULL")
        .drop("broken_rule")
    )
