"""Spatial predicates and measurements for individual ``struct<x1, y1, x2, y2>`` edges."""

from landloom.functions.shapes import norm

# Snap tolerance: a point within this distance of an edge is considered to be on it. This absorbs
# floating-point error in decimal coordinates and is far below survey precision.
SNAP_M = 1e-8


def side_of_edge(edge: str, x: str, y: str) -> str:
    """Return 1 if the point is left of the edge's line, -1 if it is to the right, or 0 if collinear."""
    dx = f"({edge}.x2 - {edge}.x1)"
    dy = f"({edge}.y2 - {edge}.y1)"
    cross_product = f"({dx} * ({y} - {edge}.y1) - {dy} * ({x} - {edge}.x1))"
    return f"signum(rint({cross_product} / ({2 * SNAP_M}D * (abs({dx}) + abs({dy}) + {SNAP_M}D))))"


def _overlaps_range(edge: str, axis: str, low: str, high: str) -> str:
    start, end = f"{edge}.{axis}1", f"{edge}.{axis}2"
    return f"({start} >= {low} OR {end} >= {low}) AND ({start} <= {high} OR {end} <= {high})"


def bbox_intersects(edge: str, bbox: str) -> str:
    """Test whether the edge's bounding box intersects ``bbox``."""
    return (
        "("
        + " AND ".join(
            _overlaps_range(edge, axis, f"{bbox}.min_{axis}", f"{bbox}.max_{axis}")
            for axis in "xy"
        )
        + ")"
    )


def holds(edge: str, x: str, y: str) -> str:
    """Test whether the point lies on the edge."""
    return f"""({_overlaps_range(edge, "y", f"{y} - {SNAP_M}D", f"{y} + {SNAP_M}D")}
        AND {_overlaps_range(edge, "x", f"{x} - {SNAP_M}D", f"{x} + {SNAP_M}D")} AND {side_of_edge(edge, x, y)} = 0D)"""


def _straddles(edge: str, line: str) -> str:
    return f"{side_of_edge(line, f'{edge}.x1', f'{edge}.y1')} * {side_of_edge(line, f'{edge}.x2', f'{edge}.y2')} <= 0D"


def meet(a: str, b: str) -> str:
    """Test whether two edges intersect."""
    bboxes_overlap = " AND ".join(
        f"({low}.{axis}1 <= {high}.{axis}1 OR {low}.{axis}1 <= {high}.{axis}2 "
        f"OR {low}.{axis}2 <= {high}.{axis}1 OR {low}.{axis}2 <= {high}.{axis}2)"
        for axis in "xy"
        for low, high in ((a, b), (b, a))
    )
    return f"({bboxes_overlap} AND {_straddles(a, b)} AND {_straddles(b, a)})"


def intersection_fraction(edge: str, other: str) -> str:
    """Return the fraction along ``edge`` (0 at its start) where the line of ``other`` intersects; null if parallel."""
    dx = f"({other}.x2 - {other}.x1)"
    dy = f"({other}.y2 - {other}.y1)"
    return f"""try_divide(({other}.x1 - {edge}.x1) * {dy} - ({other}.y1 - {edge}.y1) * {dx},
        ({edge}.x2 - {edge}.x1) * {dy} - ({edge}.y2 - {edge}.y1) * {dx})"""


def crosses_y(edge: str, y: str) -> str:
    """Test whether the edge crosses the horizontal line at ``y``. A vertex on the line counts as below it."""
    return f"(({edge}.y1 > {y}) != ({edge}.y2 > {y}))"


def interpolate_x(edge: str, y: str) -> str:
    """Interpolate the x coordinate of a non-horizontal edge at ``y``."""
    return f"({edge}.x1 + ({y} - {edge}.y1) * ({edge}.x2 - {edge}.x1) / ({edge}.y2 - {edge}.y1))"


def crosses_east_ray(edge: str, x: str, y: str) -> str:
    """Test whether a ray cast east from the point crosses the edge."""
    return f"({crosses_y(edge, y)} AND {x} < {interpolate_x(edge, y)})"


def distance_to(edge: str, x: str, y: str) -> str:
    """Return the minimum distance from a point to the edge."""
    dx = f"({edge}.x2 - {edge}.x1)"
    dy = f"({edge}.y2 - {edge}.y1)"
    px = f"({x} - {edge}.x1)"
    py = f"({y} - {edge}.y1)"
    qx = f"({x} - {edge}.x2)"
    qy = f"({y} - {edge}.y2)"
    return f"""CASE WHEN {px} * {dx} + {py} * {dy} <= 0D THEN {norm(px, py)}
        WHEN {qx} * {dx} + {qy} * {dy} >= 0D THEN {norm(qx, qy)}
        ELSE abs({px} * {dy} - {py} * {dx}) / {norm(dx, dy)} END"""
