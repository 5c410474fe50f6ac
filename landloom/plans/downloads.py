"""Geocoding and mapping jobs that run directly on downloaded files.

Files are DataFrames of ``file_id`` and ``body``, as returned by :func:`landloom.sources.json_files.read_files`.
They have no ordering column, so records are ordered by file and then by position within it. Malformed files don't
fail the job: they are written with their raw content to a quarantine table under ``output_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from landloom.functions import shapes, wkt
from landloom.functions.sqltext import with_computed_columns
from landloom.plans.geocoding.geocoder import GeocodingResult, Geocoder
from landloom.plans.mapping.points import label_points
from landloom.plans.warehouse.ingest import PARCEL_ATTRIBUTES, read_exported_files
from landloom.sources import geojson, json_files
from landloom.sources.datasets import read_table
from landloom.sources.stored import publish
from landloom.workspace import materialize, run_concurrently

_FILE_ORDER = "struct(file_id, position)"


def _quarantine_bad_files(
    parsed_df: DataFrame, output_dir: str | None, dataset_name: str
) -> DataFrame:
    valid_df, malformed_df = json_files.split_broken_files(materialize(parsed_df))
    publish(malformed_df, output_dir, f"{dataset_name}_quarantine")
    return valid_df.drop("status")


def _load_polygon_layer(
    files: DataFrame,
    attributes: dict[str, str],
    output_dir: str | None,
    dataset_name: str,
) -> DataFrame:
    """Load GeoJSON polygons in the warehouse layer schema: ``src_ord``, the attributes and WKT in ``geometry``."""
    features = _quarantine_bad_files(
        geojson.parse_layer(files, attributes, geojson.POLYGON_KINDS),
        output_dir,
        dataset_name,
    )
    return with_computed_columns(
        features, src_ord=_FILE_ORDER, geometry=wkt.write("shape.kind", "shape.members")
    ).drop("shape")


def gazetteer_from_files(files: DataFrame, output_dir: str | None = None) -> DataFrame:
    """Load place names from a GeoJSON layer with the properties GEOGRAPHICAL_NAME, LATITUDE and LONGITUDE."""
    attributes = {
        "geographical_name": json_files.as_text(
            geojson.feature_property("GEOGRAPHICAL_NAME")
        ),
        "latitude": json_files.as_number(geojson.feature_property("LATITUDE")),
        "longitude": json_files.as_number(geojson.feature_property("LONGITUDE")),
    }
    places = _quarantine_bad_files(
        geojson.parse_layer(files, attributes).drop("shape"), output_dir, "gazetteer"
    )
    return places.selectExpr(f"{_FILE_ORDER} AS src_ord", *attributes)


def geocode_files(
    record_files: DataFrame,
    parcel_files: DataFrame,
    gazetteer: DataFrame,
    output_dir: str | None = None,
) -> GeocodingResult:
    """Geocode exported JSON records against GeoJSON parcel layers.

    The ``shape`` of a parcel match is a struct of its feature's ``file_id``, ``position`` and full ``geometry``.

    Args:
        gazetteer: A table of place names, or GeoJSON files in the format :func:`gazetteer_from_files` expects.
    """
    parsed_parcels = geojson.parse_layer(
        parcel_files, PARCEL_ATTRIBUTES, geojson.POLYGON_KINDS
    )
    records, parcels, places = run_concurrently(
        record_files.sparkSession,
        lambda: _quarantine_bad_files(
            json_files.parse_records(record_files), output_dir, "records"
        ),
        lambda: _quarantine_bad_files(parsed_parcels, output_dir, "parcel_layer"),
        lambda: (
            gazetteer_from_files(gazetteer, output_dir)
            if "body" in gazetteer.columns
            else gazetteer
        ),
    )
    parcels = parcels.selectExpr(
        f"{_FILE_ORDER} AS src_ord",
        "pid",
        "struct(file_id, position, shape AS geometry) AS shape",
    )
    return Geocoder(places, parcels).geocode(
        records.selectExpr("*", f"{_FILE_ORDER} AS record_ord")
    )


def geocode_exported_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Geocode the exported record files by place name, and by parcel number against the exported parcel layers."""
    record_files, parcel_files = (
        read_exported_files(spark, data_dir, dataset)
        for dataset in ("authorizations", "parcels")
    )
    geocoded = geocode_files(
        record_files,
        parcel_files,
        read_table(spark, data_dir, "place_names"),
        output_dir,
    )
    return geocoded.stacked("received_date").selectExpr(
        "stage",
        "record_ord.*",
        "authorization_id",
        "project_location",
        "received_date",
        "place_name",
        "latitude",
        "longitude",
        "jaro_winkler",
        "pid",
        "shape.file_id AS parcel_file_id",
        "shape.position AS parcel_position",
        f"{shapes.point_count('shape.geometry')} AS point_count",
    )


def label_layer_files(
    feature_files: DataFrame,
    region_files: DataFrame,
    district_files: DataFrame,
    attributes: dict[str, str] = PARCEL_ATTRIBUTES,
    output_dir: str | None = None,
) -> DataFrame:
    """Convert the polygons of a GeoJSON layer to points, labelled with their region and district.

    The boundary layers provide names in REGION_NAME and DISTRICT_NAME. Each feature keeps its ``file_id``,
    ``position`` and ``attributes``; see :func:`label_points` for the remaining columns.
    """

    def load_boundaries(files: DataFrame, layer: str) -> DataFrame:
        name_expr = json_files.as_text(
            geojson.feature_property(f"{layer.upper()}_NAME")
        )
        return _load_polygon_layer(
            files, {f"{layer}_name": name_expr}, output_dir, f"{layer}_layer"
        )

    return label_points(
        *run_concurrently(
            feature_files.sparkSession,
            lambda: _load_polygon_layer(
                feature_files, attributes, output_dir, "feature_layer"
            ).drop("src_ord"),
            lambda: load_boundaries(region_files, "region"),
            lambda: load_boundaries(district_files, "district"),
        )
    )
