"""Nearest-neighbour joins that use a grid index to prune the search space."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from landloom.functions import edges, outlines, shapes, sphere
from landloom.functions.points import TIE_TOLERANCE_M
from landloom.operators.box_join import BoxLayer, box_join
from landloom.operators.lookup import Lookup
from landloom.operators.picking import first_per_key
from landloom.workspace import materialize, run_concurrently

# Cube sizes range from about 1 km to the whole earth. A 3D grid has no discontinuity at the poles or antimeridian.
_CUBE_SIDES_M = [4.0**power for power in range(5, 13)]
_ALL_SIDES = f"array({', '.join(f'{side}D' for side in _CUBE_SIDES_M)})"
_BOUNDING_PLACES = 8
_LINE_RUN_EDGES = 16


def _cube_index(coordinate: str) -> str:
    return f"floor(({coordinate} + {_CUBE_SIDES_M[-1] / 2}D) / _side)"


def _explode_containing_cubes(df: DataFrame, position: str) -> DataFrame:
    cube_id = f"xxhash64(_side, {', '.join(_cube_index(f'{position}.{axis}') for axis in 'xyz')})"
    return df.selectExpr("*", f"explode({_ALL_SIDES}) AS _side").selectExpr(
        *df.columns, f"{cube_id} AS _cube"
    )


def _explode_cubes_in_range(points: DataFrame) -> DataFrame:
    side_cases = " ".join(
        f"WHEN _reach <= {side}D THEN {side}D" for side in _CUBE_SIDES_M
    )
    points = points.selectExpr("*", f"CASE {side_cases} END AS _side")
    for axis in "xyz":
        index_range = f"sequence({_cube_index(f'_from.{axis} - _reach')}, {_cube_index(f'_from.{axis} + _reach')})"
        points = points.selectExpr("*", f"explode({index_range}) AS _{axis}")
    return points.selectExpr("*", "xxhash64(_side, _x, _y, _z) AS _cube")


def find_nearest_on_sphere(
    points: DataFrame, key_col: str, places: DataFrame, order_col: str
) -> DataFrame:
    """Return each point's unique ``key_col`` with the ``order_col`` and ``distance_m`` of its nearest place.

    Both inputs need ``latitude`` and ``longitude``, and there is no maximum distance. A small sample of
    places sharing a cube with the point gives an upper bound on the distance; the exact search then covers
    all cubes within that bound. Near ties go to the lowest ``order_col``. The result is empty if ``places`` is.
    """
    position = sphere.to_cartesian("latitude", "longitude")
    chord = sphere.chord_length("_from", "_to")
    distinct_places = places.groupBy("latitude", "longitude").agg(
        F.min(order_col).alias(order_col)
    )
    places_by_cube = Lookup.of(
        _explode_containing_cubes(
            distinct_places.selectExpr(order_col, f"{position} AS _to"), "_to"
        )
    )
    buckets = places_by_cube.rows.groupBy(
        "_cube", expr(f"pmod(xxhash64(_to), {_BOUNDING_PLACES})")
    )
    samples_by_cube = Lookup(
        buckets.agg(expr("min(_to) AS _to")).select("_cube", "_to"),
        places_by_cube.size_bytes,
    )

    def search_within_min_distance(pairs: DataFrame) -> DataFrame:
        bounds_df = pairs.groupBy(key_col, "latitude", "longitude").agg(
            expr(f"min({chord}) + {TIE_TOLERANCE_M}D AS _reach")
        )
        probes = _explode_cubes_in_range(
            bounds_df.selectExpr("*", f"{position} AS _from")
        )
        return places_by_cube.join(probes, "_cube", where=f"{chord} <= _reach")

    cartesian_points = points.selectExpr(
        key_col, "latitude", "longitude", f"{position} AS _from"
    )
    candidates = search_within_min_distance(
        samples_by_cube.join(
            _explode_containing_cubes(cartesian_points, "_from"), "_cube"
        )
    )
    # A second search within the exact distance finds ties without shuffling the candidates.
    nearest_df = search_within_min_distance(candidates).selectExpr(
        key_col, order_col, f"{sphere.chord_to_arc_length(chord)} AS distance_m"
    )
    return first_per_key(nearest_df, [key_col], [order_col])


def find_nearest_line(
    points: DataFrame, lines: DataFrame, order_col: str, radius_m: float
) -> DataFrame:
    """Return the nearest line and the line count within ``radius_m`` for each distinct ``x, y`` that has any.

    ``lines`` needs a ``shape``, a unique ``order_col`` and a ``copies`` count. The result has
    ``x``, ``y``, ``order_col``, ``distance_m`` and ``line_count``. Lines are split into short runs of edges,
    so a long line joins only to nearby points. Near ties go to the lowest ``order_col``.
    """
    radius = f"{radius_m + edges.SNAP_M}D"
    search_box = f"struct(x - {radius} AS min_x, y - {radius} AS min_y, x + {radius} AS max_x, y + {radius} AS max_y)"
    edge_runs = lines.selectExpr(
        order_col,
        "copies",
        f"explode({outlines.build_outline('shape.members', _LINE_RUN_EDGES)}) AS run",
    )
    layers = run_concurrently(
        points.sparkSession,
        lambda: BoxLayer(
            edge_runs.selectExpr(
                order_col, "copies", "run.x", "run.y", f"{shapes.box('run')} AS box"
            )
        ),
        lambda: BoxLayer(
            points.select("x", "y").distinct().selectExpr("*", f"{search_box} AS box")
        ),
    )
    edge = "struct(a.x[step - 1] AS x1, a.y[step - 1] AS y1, a.x[step] AS x2, a.y[step] AS y2)"
    in_range_df = materialize(
        box_join(*layers)
        .selectExpr("a", "b.x", "b.y", "explode(sequence(1, size(a.x) - 1)) AS step")
        .selectExpr("x", "y", f"a.{order_col}", "a.copies", f"{edge} AS edge")
        .groupBy("x", "y", order_col, "copies")
        .agg(expr(f"min({edges.distance_to('edge', 'x', 'y')}) AS distance_m"))
        .where(f"distance_m <= {radius}")
    )
    point_stats = in_range_df.groupBy("x", "y").agg(
        expr("min(distance_m) AS _least"), expr("sum(copies) AS line_count")
    )
    nearest_df = Lookup.of(point_stats).join(
        in_range_df, ["x", "y"], where=f"distance_m <= _least + {TIE_TOLERANCE_M}D"
    )
    return first_per_key(nearest_df.drop("copies", "_least"), ["x", "y"], [order_col])
