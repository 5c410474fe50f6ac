"""Compute a representative ``struct<x, y>`` point for a non-empty shape."""

from landloom.functions import edges, shapes
from landloom.functions.sqltext import let, total

# Widths and distances within this tolerance are treated as equal.
TIE_TOLERANCE_M = 1e-6


def _path_moments(path: str, shape: str, edge_weight: str, corners: int) -> str:
    """Return a path's weight and moments about the shape's bounding box corner as ``struct<weight, x, y>``.

    Each edge's weight is applied at the mean of ``corners`` points: its two endpoints, plus the box
    corner for a triangle. Multiplying raw coordinates in the millions would lose centimetre precision.
    """
    moments = ", ".join(
        f"'{axis}', "
        + total(
            f"transform(_weights, (_w, _at) -> _w * (_{axis}s[_at] + _{axis}s[_at + 1]))"
        )
        + f" / {corners}D"
        for axis in "xy"
    )
    return let(
        f"named_struct('weight', {total('_weights')}, {moments})",
        _left=f"{shape}.min_x",
        _bottom=f"{shape}.min_y",
        _xs=f"transform({path}.x, _x -> _x - _left)",
        _ys=f"transform({path}.y, _y -> _y - _bottom)",
        _weights=f"transform(slice(_xs, 2, size(_xs)), (_next_x, _at) -> {edge_weight})",
    )


def _centre_of_mass(moments: str, shape: str, weight_tolerance: str) -> str:
    return let(
        f"""CASE WHEN abs(_weight) > {weight_tolerance} THEN named_struct(
            'x', {shape}.min_x + {total("_masses.x")} / _weight,
            'y', {shape}.min_y + {total("_masses.y")} / _weight) END""",
        _masses=moments,
        _weight=total("_masses.weight"),
    )


def centroid(shape: str) -> str:
    """Return the area-weighted centroid, falling back to length weighting and then to the mean of the vertices.

    Shells add area and holes subtract it, regardless of ring orientation.
    """
    area_tolerance = f"{edges.SNAP_M}D * ({shape}.max_x - {shape}.min_x + {shape}.max_y - {shape}.min_y)"
    ring_moments = let(
        "named_struct('weight', _sign * _mass.weight, 'x', _sign * _mass.x, 'y', _sign * _mass.y)",
        _mass=_path_moments(
            "_ring",
            shape,
            "(_xs[_at] * _ys[_at + 1] - _next_x * _ys[_at]) * 0.5D",
            corners=3,
        ),
        _sign=f"IF(abs(_mass.weight) > {area_tolerance}, signum(_mass.weight), 0D) * IF(_ring_no = 0, 1D, -1D)",
    )
    area_moments = f"flatten(transform({shape}.members, _rings -> transform(_rings, (_ring, _ring_no) -> {ring_moments})))"
    line_moments = _path_moments(
        "_line",
        shape,
        shapes.norm("_next_x - _xs[_at]", "_ys[_at + 1] - _ys[_at]"),
        corners=2,
    )
    vertex_moments = f"""transform({shapes.vertices(shape)}, _dot ->
        named_struct('weight', 1D, 'x', _dot.x - {shape}.min_x, 'y', _dot.y - {shape}.min_y))"""
    return f"""coalesce(
        CASE WHEN {shapes.is_polygon(shape)} THEN {_centre_of_mass(area_moments, shape, area_tolerance)} END,
        {_centre_of_mass(f"transform({shapes.paths(shape)}, _line -> {line_moments})", shape, "0D")},
        {_centre_of_mass(vertex_moments, shape, "0D")})"""


def _nearest_point(candidates: str, point: str) -> str:
    distances = (
        f"transform(_candidates, _candidate -> {shapes.distance('_candidate', point)})"
    )
    return let(
        f"get(filter(_candidates, _candidate -> {shapes.distance('_candidate', point)} <= _least + {TIE_TOLERANCE_M}D), 0)",
        _candidates=candidates,
        _least=f"array_min({distances})",
    )


def _interior_spans(member: str) -> str:
    """Return a polygon member's interior spans on a horizontal scanline near its middle that avoids all vertices."""
    scanline_y = let(
        "(array_max(filter(_heights, _y -> _y <= _middle)) + array_min(filter(_heights, _y -> _y > _middle))) / 2D",
        _heights=f"flatten({member}.y)",
        _middle="(array_min(_heights) + array_max(_heights)) / 2D",
    )
    candidate_edges = shapes.edges_in_y_range(member, "_height", "_height")
    crossing_edges = (
        f"filter({candidate_edges}, _edge -> {edges.crosses_y('_edge', '_height')})"
    )
    return let(
        """transform(slice(_crossings, 1, int(size(_crossings) / 2)), (_unused, _pair) -> named_struct(
            'x', (_crossings[2 * _pair] + _crossings[2 * _pair + 1]) / 2D, 'y', _height,
            'width', _crossings[2 * _pair + 1] - _crossings[2 * _pair]))""",
        _height=scanline_y,
        _crossings=f"sort_array(transform({crossing_edges}, _edge -> {edges.interpolate_x('_edge', '_height')}))",
    )


def point_on_surface(shape: str, shape_centroid: str) -> str:
    """Return a point guaranteed to lie on the shape, given the shape's centroid.

    Polygons use the midpoint of the widest interior span. Lines use the interior vertex nearest the
    centroid (an endpoint if there is none), and point sets the nearest point. Ties go to the first candidate.
    """
    first_path = f"{shape}.members[0][0]"
    polygon_point = let(
        f"named_struct('x', coalesce(_best.x, {first_path}.x[0]), 'y', coalesce(_best.y, {first_path}.y[0]))",
        _spans=f"flatten(transform({shape}.members, _member -> {_interior_spans('_member')}))",
        _widest="array_max(_spans.width)",
        _best=f"get(filter(_spans, _span -> _span.width >= _widest - {TIE_TOLERANCE_M}D), 0)",
    )
    interior_vertices = f"""flatten(transform({shapes.paths(shape)}, _path ->
        slice({shapes.path_vertices("_path")}, 2, greatest(0, size(_path.x) - 2))))"""
    candidates = let(
        f"IF(size(_inner) > 0, _inner, {shapes.vertices(shape)})",
        _inner=interior_vertices,
    )
    return f"IF({shapes.is_polygon(shape)}, {polygon_point}, {_nearest_point(candidates, shape_centroid)})"


def contains_point(shape: str, point: str) -> str:
    """Test whether a point is in the shape's interior, excluding polygon edges and a line's boundary endpoints."""
    x, y = f"{point}.x", f"{point}.y"
    candidate_edges = shapes.edges_in_y_range(
        "_member", f"{y} - {edges.SNAP_M}D", f"{y} + {edges.SNAP_M}D"
    )
    in_polygon = let(
        f"""exists(_level, _walls -> size(filter(_walls, _wall -> {edges.crosses_east_ray("_wall", x, y)})) % 2 = 1)
            AND NOT exists(flatten(_level), _wall -> {edges.holds("_wall", x, y)})""",
        _level=f"transform({shape}.members, _member -> {candidate_edges})",
    )
    on_edge = f"exists({shapes.edges(shapes.paths(shape))}, _edge -> {edges.distance_to('_edge', x, y)} <= {TIE_TOLERANCE_M}D)"
    on_line_boundary = let(
        f"""exists(_ends, _end -> {shapes.distance("_end", point)} <= {TIE_TOLERANCE_M}D
            AND size(filter(_ends, _shared -> _shared = _end)) % 2 = 1)""",
        _ends=shapes.end_points(shape),
    )
    return f"IF({shapes.is_polygon(shape)}, {in_polygon}, {on_edge} AND NOT {on_line_boundary})"


def representative_point(shape: str) -> str:
    """Return the centroid if the shape contains it, otherwise a point on its surface, as ``struct<x, y, method>``.

    The result is null for null and EMPTY shapes.
    """
    fallback = let(
        "named_struct('x', _surface.x, 'y', _surface.y, 'method', 'surface')",
        _surface=point_on_surface(shape, "_centre"),
    )
    selected_point = let(
        f"""IF({contains_point(shape, "_centre")},
            named_struct('x', _centre.x, 'y', _centre.y, 'method', 'centroid'), {fallback})""",
        _centre=centroid(shape),
    )
    return f"CASE WHEN {shapes.is_non_empty(shape)} THEN {selected_point} END"
