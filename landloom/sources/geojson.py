"""Read and write map layers as GeoJSON files."""

import json
import math
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landloom.functions import albers, shapes
from landloom.functions.sqltext import with_computed_columns, let, quoted
from landloom.sources.folders import Folder
from landloom.sources.json_files import BAD_FILE, parse_document, explode_with_position
from landloom.sources.stored import StoredTable
from landloom.workspace import materialize_with

# Keep properties and geometry as JSON strings and parse only the needed fields, so other fields can't break parsing.
COLLECTION_SCHEMA = "struct<type: string, features: array<struct<properties: string, geometry: string>>>"
INDEX_FILE = "layers.json"
FEATURES_PER_FILE = 20_000

# Per geometry type: the coordinate nesting depth, and a SQL template that normalizes to members > paths > positions.
_NESTING = {
    "POINT": (1, "array(array(array({})))"),
    "LINESTRING": (2, "array(array({}))"),
    "POLYGON": (3, "filter(array({}), _rings -> _rings IS NULL OR size(_rings) > 0)"),
    "MULTIPOINT": (2, "transform({}, _position -> array(array(_position)))"),
    "MULTILINESTRING": (3, "transform({}, _line -> array(_line))"),
    "MULTIPOLYGON": (4, "{}"),
}
ALL_KINDS = tuple(_NESTING)
POLYGON_KINDS = ("POLYGON", "MULTIPOLYGON")


def feature_property(name: str) -> str:
    """Return a SQL expression that extracts a property of the current feature as a variant."""
    return f"from_json(item.properties, '{quoted(name)} variant').{quoted(name)}"


def _parse_geometry(geometry: str, kinds: tuple[str, ...]) -> str:
    def normalize_coordinates(kind: str) -> str:
        depth, template = _NESTING[kind]
        return template.format(
            f"try_variant_get(_geometry.coordinates, '$', '{'array<' * depth}double{'>' * depth}')"
        )

    is_well_formed = """forall(_nested, _member -> size(_member) > 0 AND forall(_member, _path -> size(_path) > 0
        AND forall(_path, _position -> get(_position, 0) + get(_position, 1) IS NOT NULL)))"""
    members_expr = """transform(_nested, _member -> transform(_member, _path -> named_struct(
        'x', transform(_path, _position -> _position[0]), 'y', transform(_path, _position -> _position[1]))))"""
    return let(
        f"CASE WHEN {is_well_formed} THEN {shapes.make_shape('_kind', members_expr, albers.SRID)} END",
        _geometry=f"from_json({geometry}, 'type string, coordinates variant')",
        _kind="upper(_geometry.type)",
        _nested="CASE _kind "
        + " ".join(
            f"WHEN '{kind}' THEN {normalize_coordinates(kind)}" for kind in kinds
        )
        + " END",
    )


def parse_layer(
    files_df: DataFrame, attributes: dict[str, str], kinds: tuple[str, ...] = ALL_KINDS
) -> DataFrame:
    """Parse FeatureCollection files (``file_id``, ``body``) with coordinates in metres into one row per feature.

    Each row has its ``position`` in the file, the ``attributes`` (SQL expressions built on
    :func:`feature_property`) and its ``shape``, which is null unless its geometry type is in ``kinds``. A body
    that isn't a complete collection produces one 'bad_file' row with the raw text in ``broken_text``.
    """
    features_expr = let(
        "IF(_layer.type = 'FeatureCollection', _layer.features, NULL)",
        _layer=parse_document("body", COLLECTION_SCHEMA),
    )
    return with_computed_columns(
        explode_with_position(files_df, features_expr),
        shape=_parse_geometry("item.geometry", kinds),
    ).selectExpr(
        "file_id",
        "position",
        f"IF(position = 0, '{BAD_FILE}', 'ok') AS status",
        *[f"{expr} AS {quoted(name)}" for name, expr in attributes.items()],
        "shape",
        "broken_text",
    )


def write_point_layers(
    points_df: DataFrame,
    layer_col: str,
    export_table: StoredTable,
    features_per_file: int = FEATURES_PER_FILE,
) -> None:
    """Overwrite a JSON table with FeatureCollections of points, partitioned by ``layer_col``.

    ``points_df`` must have ``longitude`` and ``latitude``; its other columns become properties. A large
    layer is split across multiple files, each a complete collection. The ``layers.json`` index for map clients
    lists each layer's current files as relative URLs and excludes earlier exports.
    """
    property_cols = ", ".join(
        map(quoted, points_df.drop("longitude", "latitude").columns)
    )
    geometry_expr = "struct('Point' AS type, array(longitude, latitude) AS coordinates)"
    features_df = points_df.selectExpr(
        f"coalesce('in-' || {layer_col}, 'outside') AS layer",
        f"struct('Feature' AS type, {geometry_expr} AS geometry, struct({property_cols}) AS properties) AS feature",
    )
    features_df, metrics = materialize_with(features_df, count="count(*)")
    num_buckets = max(1, math.ceil(metrics["count"] / features_per_file))
    collections_df = (
        features_df.groupBy("layer", F.expr(f"pmod(xxhash64(feature), {num_buckets})"))
        .agg(F.expr("collect_list(feature) AS features"))
        .selectExpr("'FeatureCollection' AS type", "features", "layer")
    )
    export_table.replace(
        collections_df,
        partition_by=("layer",),
        maxRecordsPerFile="1",
        ignoreNullFields="false",
    )

    files_by_layer: dict[str, list[str]] = {}
    for *_, version_dir, partition_dir, file_name in sorted(
        uri.split("/") for uri in export_table.read().inputFiles()
    ):
        files_by_layer.setdefault(
            unquote(unquote(partition_dir)).removeprefix("layer="), []
        ).append(f"{version_dir}/{partition_dir}/{file_name}")
    Folder(export_table.spark, export_table.path).write_text(
        INDEX_FILE, json.dumps(files_by_layer, indent=1)
    )


def read_point_layers(export_table: StoredTable) -> DataFrame:
    """Read the properties, ``longitude`` and ``latitude`` of every exported point."""
    return (
        export_table.read()
        .selectExpr("inline(features)")
        .selectExpr(
            "properties.*",
            "geometry.coordinates[0] AS longitude",
            "geometry.coordinates[1] AS latitude",
        )
    )
