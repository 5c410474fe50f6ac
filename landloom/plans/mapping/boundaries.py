"""The region and district layers, indexed for spatial joins."""

from pyspark.sql import DataFrame

from landloom.operators.boundary_index import BoundaryIndex


def index_boundaries(boundaries: DataFrame, layer: str) -> BoundaryIndex:
    """Index the 'region' or 'district' layer, with columns ``boundary_ord``, ``nr_region`` and ``nr_district``."""
    layer_rows = boundaries.where(f"layer = '{layer}'")
    return BoundaryIndex.of(
        layer_rows.selectExpr(
            "src_ord AS boundary_ord",
            "region_name AS nr_region",
            "district_name AS nr_district",
            "geometry",
        )
    )
