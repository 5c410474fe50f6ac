"""Spatial joins of many features to a layer of large polygons, such as districts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list

from landloom.functions import outlines, shapes
from landloom.functions.edges import SNAP_M
from landloom.functions.sqltext import with_computed_columns
from landloom.operators import features
from landloom.operators.lookup import Lookup

_RUN_EDGES = 8
_WHOLE_BOUNDARY_KEY = f"{-(2**62)}L"


class BoundaryIndex:
    """A spatial index that splits polygons into horizontal strips, turning spatial joins into equi-joins.

    A point-in-polygon test depends only on the edges at the point's y coordinate, so a strip has all
    the edges needed for any feature within it. Strips overlap by half, so a feature no taller than
    the step always fits in one. Features that don't fit join to an extra entry with the full outline.
    Either way, a feature has one join key, so it is compared with each boundary at most once and is
    not shuffled if the index is small.
    """

    def __init__(self, strips: Lookup, step_m: float):
        self._strips = strips
        self._step = step_m

    @classmethod
    def of(
        cls, boundaries: DataFrame, wkt_column: str = "geometry", step_m: float = 4000.0
    ) -> "BoundaryIndex":
        """Index valid WKT polygons. The other columns are labels and must uniquely identify each polygon."""
        label_columns = [
            column for column in boundaries.columns if column != wkt_column
        ]
        edge_runs = features.filter_polygons(boundaries, wkt_column).selectExpr(
            *label_columns,
            f"{shapes.box('shape')} AS _extent",
            f"explode({outlines.build_outline(shapes.orient_rings('shape.members'), _RUN_EDGES)}) AS _run",
        )
        strip_ids = f"sequence(floor((_run.min_y - {SNAP_M}D) / {step_m}D) - 1, floor((_run.max_y + {SNAP_M}D) / {step_m}D))"
        strips = (
            edge_runs.selectExpr(
                "*",
                f"explode(array_append({strip_ids}, {_WHOLE_BOUNDARY_KEY})) AS _strip",
            )
            .groupBy("_strip", "_extent", *label_columns)
            .agg(collect_list("_run").alias("_border"))
        )
        return cls(Lookup.of(strips), step_m)

    def layer(self, where: str, *labels: str) -> "BoundaryIndex":
        """Return an index of the boundaries matching ``where``, with ``labels`` as its label columns."""
        return BoundaryIndex(
            self._strips.narrowed("_strip", "_extent", "_border", *labels, where=where),
            self._step,
        )

    def holding(
        self,
        df: DataFrame,
        point: str = "point",
        how: str = "left",
        where: str = "true",
    ) -> DataFrame:
        """Join each row to the boundaries that strictly contain its point and satisfy ``where``."""
        x, y = f"{point}.x", f"{point}.y"
        condition = f"""({where}) AND _extent.min_x < {x} AND {x} < _extent.max_x
            AND {outlines.locate("_border", x, y)} = {outlines.INSIDE}"""
        return self._strips.join(
            df, {"_strip": f"floor({y} / {self._step}D)"}, how, condition
        ).drop("_extent", "_border")

    def containing(
        self, df: DataFrame, shape: str = "shape", how: str = "left"
    ) -> DataFrame:
        """Join each row to the boundaries that fully contain its shape."""
        return self._by_shape(df, shape, how, self._contains(shape)).drop(
            "_extent", "_border"
        )

    def relating(
        self, df: DataFrame, shape: str = "shape", point: str = "point"
    ) -> DataFrame:
        """Join each row to its candidate boundaries, adding ``holds_point`` and ``contains_shape``."""
        return self._measured(
            df,
            shape,
            holds_point=f"{outlines.locate('_border', f'{point}.x', f'{point}.y')} = {outlines.INSIDE}",
            contains_shape=self._contains(shape),
        )

    def sharing_area(
        self, df: DataFrame, total_area: str, shape: str = "shape"
    ) -> DataFrame:
        """Join each valid polygon to its candidate boundaries, adding the intersection area as ``area_m2``."""
        return self._measured(
            df, shape, area_m2=outlines.area_within("_border", shape, total_area)
        )

    def sharing_length(self, df: DataFrame, shape: str = "shape") -> DataFrame:
        """Join each line to its candidate boundaries, adding the length inside or on each as ``length_m``."""
        return self._measured(
            df, shape, length_m=outlines.length_within("_border", shape)
        )

    @staticmethod
    def _contains(shape: str) -> str:
        return f"{shapes.bbox_covers('_extent', shape)} AND {outlines.contains('_border', shape)}"

    def _by_shape(self, df: DataFrame, shape: str, how: str, where: str) -> DataFrame:
        min_strip = f"floor({shape}.min_y / {self._step}D)"
        strip_key = f"IF({shape}.max_y >= ({min_strip} + 2D) * {self._step}D, {_WHOLE_BOUNDARY_KEY}, {min_strip})"
        return self._strips.join(df, {"_strip": strip_key}, how, where)

    def _measured(self, df: DataFrame, shape: str, **measures: str) -> DataFrame:
        candidates = self._by_shape(
            df, shape, "inner", shapes.bboxes_intersect("_extent", shape)
        )
        return with_computed_columns(candidates, **measures).drop("_extent", "_border")
