"""Spatial relations between shapes: containment, intersection, and intersection area and length.

These functions operate on *outlines*. An outline splits a shape's paths into short runs of edges, each
with its own bounding box, so predicates can prune distant runs instead of comparing all pairs of edges.
Polygon members use the even-odd rule.
"""

from landloom.functions import edges, shapes
from landloom.functions.edges import SNAP_M
from landloom.functions.sqltext import let, total

INSIDE, ON_EDGE, OUTSIDE = 1, 0, -1

# Offset of the probe points on either side of a boundary, and the minimum segment length to probe.
_PROBE_OFFSET_M = 100 * SNAP_M
_MIN_PROBED_LENGTH_M = 100 * _PROBE_OFFSET_M


def build_outline(members: str, edges_per_run: int | None = None) -> str:
    """Split paths into runs of ``edges_per_run`` edges (default: square root of the path's edge count, at least 8).

    A run is a path with bounding box fields. It also stores its ``member`` and ``ring`` indices, the
    ``offset`` of its first edge within that ring, and the ring's ``edge_count``.
    """
    run = let(
        f"""named_struct('member', _member_no, 'ring', _path_no, 'offset', _first - 1, 'edge_count', _edge_count,
            {shapes.bbox_fields("_xs", "_ys")}, 'x', _xs, 'y', _ys)""",
        _xs="slice(_path.x, _first, _step + 1)",
        _ys="slice(_path.y, _first, _step + 1)",
    )
    runs = let(
        f"transform(sequence(1, greatest(1, _edge_count), _step), _first -> {run})",
        _edge_count="size(_path.x) - 1",
        _step=(
            str(edges_per_run)
            if edges_per_run
            else "greatest(8, int(sqrt(_edge_count)))"
        ),
    )
    return f"""flatten(transform({members}, (_member, _member_no) ->
        flatten(transform(_member, (_path, _path_no) -> {runs}))))"""


def _filter_runs_by_bbox(runs: str, bbox: str) -> str:
    return f"""filter({runs}, _tried -> {shapes.bboxes_intersect("_tried", bbox)}
        AND exists({shapes.path_edges("_tried")}, _close -> {edges.bbox_intersects("_close", bbox)}))"""


def locate(outline: str, x: str, y: str) -> str:
    """Classify a point as ``INSIDE``, ``ON_EDGE`` or ``OUTSIDE`` a polygon's outline by ray casting.

    Only runs whose y range includes the point are required.
    """
    min_y = f"{y} - {SNAP_M}D"
    max_y = f"{y} + {SNAP_M}D"
    candidate_runs = f"""filter({outline}, _fence -> _fence.min_y <= {max_y} AND {min_y} <= _fence.max_y
        AND {x} <= _fence.max_x + {SNAP_M}D)"""
    # Number of times an eastward ray crosses a run; null if the point is on the run.
    crossing_count = f"""aggregate({shapes.path_edges_in_y_range("_fence", min_y, max_y)}, 0, (_count, _wall) ->
        CASE WHEN NOT {edges.holds("_wall", x, y)} THEN _count + IF({edges.crosses_east_ray("_wall", x, y)}, 1, 0) END)"""
    # Map each run to its 1-based member index if its crossing count is odd, or to 0 if it is even.
    crossed_members = f"transform({candidate_runs}, _fence -> {crossing_count} % 2 * (_fence.member + 1))"
    return let(
        f"""CASE WHEN exists(_votes, _vote -> _vote IS NULL) THEN {ON_EDGE}
            WHEN exists(_votes, _vote -> _vote > 0 AND (size(_votes) - size(array_remove(_votes, _vote))) % 2 = 1)
            THEN {INSIDE} ELSE {OUTSIDE} END""",
        _votes=crossed_members,
    )


def split_edges(edge_array: str, outline: str) -> str:
    """Split an array of edges at their intersections with ``outline``.

    Each segment lies entirely inside, outside or on ``outline``, so its midpoint ``x, y`` is enough to
    classify it. ``dx, dy`` is the vector from its start to its end.
    """
    candidate_runs = (
        f"filter({outline}, _blades -> {edges.bbox_intersects('_edge', '_blades')})"
    )
    # Extra splits are harmless, so also include outline edges that stop just short of the edge.
    crossing_edges = f"filter({shapes.edges(candidate_runs)}, _blade -> abs({edges.intersection_fraction('_blade', '_edge')} - 0.5D) < 0.51D)"
    fractions = f"transform({crossing_edges}, _blade -> {edges.intersection_fraction('_edge', '_blade')})"
    segments = let(
        """transform(slice(_cuts, 2, size(_cuts)), (_cut, _before) -> named_struct(
            'x', _edge.x1 + (_edge.x2 - _edge.x1) * (_cut + _cuts[_before]) / 2D,
            'y', _edge.y1 + (_edge.y2 - _edge.y1) * (_cut + _cuts[_before]) / 2D,
            'dx', (_edge.x2 - _edge.x1) * (_cut - _cuts[_before]),
            'dy', (_edge.y2 - _edge.y1) * (_cut - _cuts[_before])))""",
        _cuts=f"sort_array(array_union(array(0D, 1D), filter({fractions}, _share -> _share > 0D AND _share < 1D)))",
    )
    return f"flatten(transform({edge_array}, _edge -> {segments}))"


def _contains_first_vertex(outline: str, shape: str) -> str:
    first_path = f"{shape}.members[0][0]"
    return f"({locate(outline, f'{first_path}.x[0]', f'{first_path}.y[0]')} = {INSIDE})"


def _sides_covered(outline: str, polygon: str) -> str:
    """Return the sides of an oriented outline (``INSIDE``, ``OUTSIDE``) covered by a polygon shape's interior."""
    offset_scale = f"_side * {_PROBE_OFFSET_M}D / hypot(_along.dx, _along.dy)"
    probe_location = let(
        locate("_own", "_probe.x", "_probe.y"),
        _probe=f"named_struct('x', _along.x - _along.dy * {offset_scale}, 'y', _along.y + _along.dx * {offset_scale})",
    )
    return let(
        f"""flatten(transform({split_edges(shapes.edges(outline), "_own")}, _along -> filter(array({INSIDE}, {OUTSIDE}),
            _side -> hypot(_along.dx, _along.dy) > {_MIN_PROBED_LENGTH_M}D AND {probe_location} = {INSIDE})))""",
        _own=build_outline(f"{polygon}.members"),
    )


def contains(outline: str, shape: str) -> str:
    """Test whether a valid polygon contains ``shape``: no point is outside and at least one is strictly inside.

    ``outline`` is the polygon's oriented outline, or at least the runs in the shape's y range. A shape
    can cover a hole even when all its edges are inside, so the polygon's boundary is probed as well.
    """
    segments = split_edges(shapes.edges(shapes.paths(shape)), "_near")
    exact_test = let(
        f"array_contains(_sides, {INSIDE}) AND NOT array_contains(_sides, {OUTSIDE})",
        _sides=f"""concat(transform({segments}, _piece -> {locate(outline, "_piece.x", "_piece.y")}),
            IF({shapes.is_polygon(shape)}, {_sides_covered("_near", shape)}, array()))""",
    )
    # Far from the boundary, checking one vertex is enough. Near it, any outside vertex short-circuits the exact test.
    first_path = f"{shape}.members[0][0]"
    test_vertices = f"IF(size(_near) = 0, array(named_struct('x', {first_path}.x[0], 'y', {first_path}.y[0])), {shapes.vertices(shape)})"
    vertices_covered = f"forall({test_vertices}, _vertex -> {locate(outline, '_vertex.x', '_vertex.y')} != {OUTSIDE})"
    return let(
        f"{vertices_covered} AND (size(_near) = 0 OR {exact_test})",
        _near=_filter_runs_by_bbox(outline, shape),
    )


def length_within(outline: str, line: str) -> str:
    """Return the length of a line shape that lies inside or on a polygon's outline."""
    segment_length = f"IF({locate(outline, '_piece.x', '_piece.y')} = {OUTSIDE}, 0D, {shapes.norm('_piece.dx', '_piece.dy')})"
    clipped_length = total(
        f"transform({split_edges(shapes.edges(shapes.paths(line)), '_near')}, _piece -> {segment_length})"
    )
    return let(
        f"""CASE WHEN size(_near) > 0 THEN {clipped_length}
            WHEN {_contains_first_vertex(outline, line)} THEN {shapes.length(line)} ELSE 0D END""",
        _near=_filter_runs_by_bbox(outline, line),
    )


def common_area(a: str, b: str) -> str:
    """Return the intersection area of two valid polygons, given as oriented outlines.

    On any scanline, the intersection width is -1/2 times the sum of the pairwise distances between
    the two outlines' crossings, signed by edge direction. Integrating those distances edge by edge
    requires no topological decisions, so shared boundaries need no special handling.
    """
    min_y = "greatest(least(_a.y1, _a.y2), least(_b.y1, _b.y2))"
    max_y = "least(greatest(_a.y1, _a.y2), greatest(_b.y1, _b.y2))"
    area_between = let(
        """(_top - _foot) / 2D * IF(_foot_gap * _top_gap >= 0D, abs(_foot_gap + _top_gap),
            (_foot_gap * _foot_gap + _top_gap * _top_gap) / abs(_foot_gap - _top_gap))""",
        _foot=min_y,
        _top=max_y,
        _foot_gap=f"{edges.interpolate_x('_a', '_foot')} - {edges.interpolate_x('_b', '_foot')}",
        _top_gap=f"{edges.interpolate_x('_a', '_top')} - {edges.interpolate_x('_b', '_top')}",
    )
    candidate_runs = f"filter({b}, _other -> _other.min_y < _run.max_y AND _run.min_y < _other.max_y)"
    run_area = let(
        f"""aggregate({shapes.path_edges("_run")}, 0D, (_outer, _a) -> aggregate(_facing, _outer, (_inner, _b) ->
            IF({min_y} < {max_y}, _inner + IF((_a.y1 < _a.y2) = (_b.y1 < _b.y2), -0.5D, 0.5D) * {area_between}, _inner)))""",
        _facing=shapes.edges_in_y_range(candidate_runs, "_run.min_y", "_run.max_y"),
    )
    return total(f"transform({a}, _run -> {run_area})")


def area_within(outline: str, polygon: str, polygon_area: str) -> str:
    """Return the area of a valid polygon shape that lies inside an oriented outline."""
    clipped_area = common_area(
        build_outline(shapes.orient_rings(f"{polygon}.members")), outline
    )
    return f"""CASE WHEN size({_filter_runs_by_bbox(outline, polygon)}) > 0 THEN least({polygon_area}, {clipped_area})
        WHEN {_contains_first_vertex(outline, polygon)} THEN {polygon_area} ELSE 0D END"""


def _covers_any_path(outline: str, other: str) -> str:
    start_location = locate(outline, "_opening.x[0]", "_opening.y[0]")
    return f"exists({other}, _opening -> _opening.offset = 0 AND {start_location} != {OUTSIDE})"


def intersects(a: str, a_is_polygon: str, b: str, b_is_polygon: str) -> str:
    """Test whether two shapes, given as outlines, intersect on their boundaries or in their interiors."""
    runs_intersect = let(
        f"exists({shapes.path_edges('_other')}, _b -> exists(_reaching, _a -> {edges.meet('_a', '_b')}))",
        _reaching=f"filter({shapes.path_edges('_run')}, _a -> {edges.bbox_intersects('_a', '_other')})",
    )
    return f"""(({a_is_polygon} AND {_covers_any_path(a, b)}) OR ({b_is_polygon} AND {_covers_any_path(b, a)})
        OR exists({a}, _run -> exists({b}, _other -> {shapes.bboxes_intersect("_run", "_other")} AND {runs_intersect})))"""
