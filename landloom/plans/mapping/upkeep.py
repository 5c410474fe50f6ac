"""Geometry validation, repair and simplification jobs."""

from pyspark.sql import DataFrame, SparkSession

from landloom.functions import shapes, wkt
from landloom.functions.simplify import simplify_members
from landloom.functions.sqltext import with_computed_columns
from landloom.operators import features
from landloom.operators.dissolve import repair_polygons
from landloom.sources.datasets import read_layers, read_table

# Maximum relative error of a declared area or perimeter, and the simplification tolerance in metres.
MEASURE_TOLERANCE = 0.01
DISPLAY_TOLERANCE_M = 10.0


def _read_polygons_with_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.with_invalid_reason(
        features.filter_polygons(
            read_layers(spark, data_dir, "harvest_shapes", "parcels")
        )
    )


def geometry_validity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate harvest and parcel polygons against the OGC rules, reporting one violation per invalid polygon."""
    return _read_polygons_with_validity(spark, data_dir).selectExpr(
        "source_table",
        "src_ord",
        "broken_rule IS NULL AS is_valid",
        "broken_rule AS reason",
    )


def repair_invalid_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each invalid polygon, preserving the area it covers under the even-odd rule."""
    return repair_polygons(
        _read_polygons_with_validity(spark, data_dir).where("broken_rule IS NOT NULL")
    ).selectExpr(
        "source_table",
        "src_ord",
        f"{wkt.write('shape.kind', 'shape.members')} AS repaired",
        f"{shapes.area('shape')} AS area_m2",
    )


def feature_measure_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each harvest polygon's declared area and perimeter with the values computed from its geometry."""

    def build_status_expr(declared_col: str, measured_col: str) -> str:
        return f"""CASE WHEN {declared_col} IS NULL THEN 'undeclared'
            WHEN abs(double({declared_col}) - {measured_col}) <= {MEASURE_TOLERANCE}D * {measured_col} THEN 'ok' ELSE 'off' END"""

    polygons = features.filter_polygons(read_table(spark, data_dir, "harvest_shapes"))
    return with_computed_columns(
        polygons, area_m2=shapes.area("shape"), perimeter_m=shapes.length("shape")
    ).selectExpr(
        "src_ord",
        "hva_skey",
        "area_m2",
        "perimeter_m",
        f"{build_status_expr('feature_area', 'area_m2')} AS area_status",
        f"{build_status_expr('feature_perimeter', 'perimeter_m')} AS perimeter_status",
    )


def simplify_shapes(
    spark: SparkSession, data_dir: str, tolerance_m: float = DISPLAY_TOLERANCE_M
) -> DataFrame:
    """Simplify harvest and road shapes for display, dropping only vertices within ``tolerance_m`` of the result."""
    usable_shapes = features.filter_usable(
        read_layers(spark, data_dir, "harvest_shapes", "road_shapes")
    )
    return usable_shapes.withColumn(
        "members", simplify_members("shape", tolerance_m)
    ).selectExpr(
        "source_table",
        "src_ord",
        f"{shapes.point_count('shape')} AS points_before",
        f"{shapes.point_count('struct(members)')} AS points_after",
        f"{wkt.write('shape.kind', 'members')} AS simplified",
    )
