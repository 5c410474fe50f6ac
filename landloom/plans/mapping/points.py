"""Jobs that convert shapes to lightweight point layers for dashboards."""

from pyspark.sql import DataFrame, SparkSession

from landloom.functions import albers, points, shapes
from landloom.functions.sqltext import with_computed_columns
from landloom.operators import features
from landloom.operators.boundary_index import BoundaryIndex
from landloom.sources import geojson
from landloom.sources.datasets import read_layers, read_table
from landloom.sources.json_files import read_records
from landloom.sources.stored import output_table

# Schema of a harvest feature in an exported JSON record file.
FEATURE_RECORD_SCHEMA = """SRC_ORD bigint, HVA_SKEY bigint, MAP_FEATURE_ID bigint, FEATURE_AREA decimal(38,10),
    FEATURE_PERIMETER decimal(38,10), GEOMETRY string"""


def label_points(
    shape_rows: DataFrame, regions: DataFrame, districts: DataFrame
) -> DataFrame:
    """Replace each feature's ``geometry`` with ``nr_region``, ``nr_district``, ``latitude`` and ``longitude``.

    The feature's representative point is joined to every region that strictly contains it and,
    independently, to every such district. Features without a point or a matching boundary are kept, with
    nulls. The layers must have ``src_ord``, ``geometry`` and ``region_name`` or ``district_name``.
    """
    boundary_index = BoundaryIndex.of(
        regions.selectExpr(
            "true AS is_region", "src_ord", "region_name AS name", "geometry"
        ).unionByName(
            districts.selectExpr(
                "false AS is_region", "src_ord", "district_name AS name", "geometry"
            )
        )
    )
    with_points = features.with_representative_point(
        features.with_shape(shape_rows)
    ).drop("geometry", "shape")
    with_regions = boundary_index.layer("is_region", "name AS nr_region").holding(
        with_points
    )
    with_districts = boundary_index.layer(
        "NOT is_region", "name AS nr_district"
    ).holding(with_regions)
    return features.with_lat_lon(with_districts).drop("point")


def label_points_from_json(
    spark: SparkSession,
    path: str,
    regions: DataFrame,
    districts: DataFrame,
    schema: str = FEATURE_RECORD_SCHEMA,
) -> DataFrame:
    """Run :func:`label_points` on features exported as JSON record files."""
    return label_points(
        read_records(spark, path, schema).drop("file_id", "position"),
        regions,
        districts,
    )


def _load_labelled_points(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    boundaries = read_table(spark, data_dir, "boundaries")
    return label_points(
        read_table(spark, data_dir, table),
        boundaries.where("layer = 'region'"),
        boundaries.where("layer = 'district'"),
    )


def feature_points_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert harvest features to latitude and longitude points labelled with region and district."""
    return _load_labelled_points(spark, data_dir, "harvest_shapes")


def road_points_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert road sections to latitude and longitude points labelled with region and district."""
    return _load_labelled_points(spark, data_dir, "road_shapes").selectExpr(
        "src_ord",
        "lower(road_section_guid) AS road_section_guid",
        "nr_region",
        "nr_district",
        "latitude",
        "longitude",
    )


def export_point_layers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the harvest points as GeoJSON partitioned by region, overwriting the previous export."""
    harvest_points = feature_points_by_region(spark, data_dir).where(
        "longitude IS NOT NULL"
    )
    export_rows = harvest_points.select(
        "src_ord", "hva_skey", "nr_region", "nr_district", "longitude", "latitude"
    )
    target_table = output_table(spark, output_dir, "point_layers", file_format="json")
    geojson.write_point_layers(export_rows, "nr_region", target_table)
    return geojson.read_point_layers(target_table)


def _load_shapes_with_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    usable = features.filter_usable(
        read_layers(spark, data_dir, "harvest_shapes", "road_shapes")
    )
    return with_computed_columns(usable, centroid=points.centroid("shape"))


def feature_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centroid of every usable harvest and road shape; it may lie outside the shape."""
    return _load_shapes_with_centroids(spark, data_dir).select(
        "source_table", "src_ord", "centroid.*"
    )


def surface_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a point guaranteed to lie on each usable harvest and road shape."""
    with_points = with_computed_columns(
        _load_shapes_with_centroids(spark, data_dir),
        surface=points.point_on_surface("shape", "centroid"),
    )
    return with_points.select("source_table", "src_ord", "surface.*")


def representative_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one point per shape: the centroid if the shape contains it, otherwise a point on its surface."""
    with_points = features.with_representative_point(
        features.with_shape(
            read_layers(spark, data_dir, "harvest_shapes", "road_shapes")
        )
    )
    return with_points.selectExpr(
        "source_table",
        "src_ord",
        "coalesce(point.method, 'none') AS method",
        "point.x",
        "point.y",
    )


def reproject_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert every road vertex from projected metres to longitude and latitude."""
    roads = features.filter_usable(read_table(spark, data_dir, "road_shapes"))
    return roads.selectExpr(
        "src_ord", f"posexplode({shapes.vertices('shape')}) AS (place, point)"
    ).selectExpr(
        "src_ord",
        "place + 1 AS position",
        "point.x",
        "point.y",
        f"{albers.longitude('point.x', 'point.y')} AS longitude",
        f"{albers.latitude('point.x', 'point.y')} AS latitude",
    )
