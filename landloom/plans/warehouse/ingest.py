"""Ingest downloaded text into typed tables and quarantine input that can't be parsed."""

from pyspark.sql import DataFrame, SparkSession

from landloom.functions import shapes, wkt
from landloom.operators import features
from landloom.sources import geojson, json_files
from landloom.sources.datasets import read_layers, read_table
from landloom.sources.manifests import parse_manifests
from landloom.sources.stored import publish
from landloom.workspace import materialize, run_concurrently, repartition_if_small

PARCEL_ATTRIBUTES = {"pid": json_files.as_integer(geojson.feature_property("PID"))}


def manifest_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON table and geometry manifests into control rows that map sources to targets."""
    return parse_manifests(read_table(spark, data_dir, "manifests"))


def read_exported_files(spark: SparkSession, data_dir: str, dataset: str) -> DataFrame:
    """Read one dataset's exported files from the data directory."""
    return repartition_if_small(
        read_table(spark, data_dir, "export_files").where(f"dataset = '{dataset}'")
    )


def _publish_with_quarantine(
    valid_df: DataFrame, invalid_df: DataFrame, output_dir: str | None, table_name: str
) -> list[DataFrame]:
    return run_concurrently(
        valid_df.sparkSession,
        lambda: publish(valid_df, output_dir, table_name),
        lambda: publish(invalid_df, output_dir, f"{table_name}_quarantine"),
    )


def _load_files(
    parsed_df: DataFrame, output_dir: str | None, table_name: str
) -> DataFrame:
    valid_df, malformed_df = json_files.split_broken_files(materialize(parsed_df))
    return json_files.with_broken_files(
        *_publish_with_quarantine(valid_df, malformed_df, output_dir, table_name)
    )


def json_records_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exported authorization files into a typed table, and quarantine malformed files with their raw text."""
    parsed_df = json_files.parse_records(
        read_exported_files(spark, data_dir, "authorizations")
    )
    return _load_files(parsed_df, output_dir, "records")


def layer_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the downloaded parcel layers into a feature table in file order, and quarantine malformed files."""
    parsed_df = geojson.parse_layer(
        read_exported_files(spark, data_dir, "parcels"),
        PARCEL_ATTRIBUTES,
        geojson.POLYGON_KINDS,
    )
    return _load_files(parsed_df, output_dir, "parcel_layer").selectExpr(
        "file_id",
        "position",
        "status",
        "pid",
        "shape.kind",
        f"{shapes.point_count('shape')} AS point_count",
        *shapes.bbox_columns("shape"),
    )


def ingest_wkt(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the parsed WKT shapes of all three layers, quarantine unparseable rows, and return each row's status."""
    parsed_df = materialize(
        features.with_shape(
            read_layers(spark, data_dir, "harvest_shapes", "road_shapes", "parcels")
        ).selectExpr(
            "source_table",
            "src_ord",
            f"{wkt.status('geometry', 'shape')} AS status",
            "shape",
            "IF(shape IS NULL, geometry, NULL) AS geometry",
        )
    )
    stored_df, quarantined_df = _publish_with_quarantine(
        parsed_df.where("shape IS NOT NULL").drop("geometry"),
        parsed_df.where("shape IS NULL").drop("shape"),
        output_dir,
        "shapes",
    )
    return stored_df.unionByName(quarantined_df, allowMissingColumns=True).selectExpr(
        "source_table",
        "src_ord",
        "status",
        "shape.kind",
        "array_size(shape.members) AS member_count",
        f"{shapes.hole_count('shape')} AS hole_count",
        f"{shapes.point_count('shape')} AS point_count",
        *shapes.bbox_columns("shape"),
    )
