"""SQL expressions that check polygon and multipolygon outlines against the OGC validity rules."""

from landloom.functions import edges, outlines, shapes
from landloom.functions.sqltext import let, total


def has_only_star_rings(shape: str) -> str:
    """Check whether all rings are star-shaped, a fast path that rules out self-intersection for most shapes.

    A ring passes if it winds exactly once around the mean of its vertices without reversing direction.
    """
    is_star_shaped = let(
        """(array_min(_sweeps) > _least OR array_max(_sweeps) < -_least)
            AND size(filter(_sweeps, (_sweep, _at) -> _ys[_at] <= 0D AND _ys[_at + 1] > 0D)) = 1""",
        _least=f"{edges.SNAP_M}D * ({shape}.max_x - {shape}.min_x + {shape}.max_y - {shape}.min_y)",
        _hub_x=f"{total('_ring.x')} / size(_ring.x)",
        _hub_y=f"{total('_ring.y')} / size(_ring.y)",
        _xs="transform(_ring.x, _x -> _x - _hub_x)",
        _ys="transform(_ring.y, _y -> _y - _hub_y)",
        _sweeps="transform(slice(_xs, 2, size(_xs)), (_next_x, _at) -> _xs[_at] * _ys[_at + 1] - _next_x * _ys[_at])",
    )
    return f"forall({shapes.paths(shape)}, _ring -> {is_star_shaped})"


def find_edge_intersections(runs: str, all_star_shaped: str) -> str:
    """Find all pairs of intersecting edges, excluding adjacent edges of the same ring.

    Each intersection identifies the ``first`` and ``second`` ring as ``struct<member, ring>`` and lists
    the vertices at which the edges touch: none if they cross, and two if they overlap along a segment.
    The outline must not contain repeated vertices.
    """
    endpoints = ", ".join(
        f"named_struct('x', {edge}.x{end}, 'y', {edge}.y{end})"
        for edge in ("_a", "_b")
        for end in "12"
    )
    intersection = f"""named_struct(
        'first', named_struct('member', _run.member, 'ring', _run.ring),
        'second', named_struct('member', _later.member, 'ring', _later.ring),
        'touches', array_distinct(filter(array({endpoints}), _corner ->
            forall(array(_a, _b), _either -> {edges.holds("_either", "_corner.x", "_corner.y")}))))"""
    is_other_ring = "(_run.member != _later.member OR _run.ring != _later.ring)"
    # Within a ring, compare each edge only with later edges, excluding the two adjacent to it.
    per_edge = let(
        f"""transform(filter(_theirs, (_b, _b_no) -> _b_no > _next_no AND _b_no < _last_no
            AND {edges.meet("_a", "_b")}), _b -> {intersection})""",
        _next_no=f"IF({is_other_ring}, -1, _run.offset + _a_no + 1 - _later.offset)",
        _last_no=f"IF({is_other_ring}, size(_theirs), _next_no + _run.edge_count - 2)",
    )
    per_run_pair = let(
        f"flatten(transform(_mine, (_a, _a_no) -> IF({edges.bbox_intersects('_a', '_later')}, {per_edge}, array())))",
        _theirs=shapes.path_edges("_later"),
    )
    per_run = let(
        f"flatten(transform(_beside, _later -> {per_run_pair}))",
        _beside=f"""filter({runs}, (_later, _later_no) -> _later_no >= _run_no
            AND (NOT {all_star_shaped} OR {is_other_ring}) AND {shapes.bboxes_intersect("_run", "_later")})""",
        _mine=f"IF(size(_beside) > 0, {shapes.path_edges('_run')}, NULL)",
    )
    return f"flatten(transform({runs}, (_run, _run_no) -> {per_run}))"


def _has_degenerate_ring(shape: str) -> str:
    extent = "(array_max(_flat.x) - array_min(_flat.x) + array_max(_flat.y) - array_min(_flat.y))"
    return f"exists({shapes.paths(shape)}, _flat -> abs({shapes.signed_area('_flat')}) <= {edges.SNAP_M}D * {extent})"


def _has_disconnected_interior(intersections: str) -> str:
    """Check whether a member's rings and their touch points form a cycle.

    Each graph link connects a ring to a touch point. Dangling links are pruned until only cycles can remain.
    """
    links = f"""array_distinct(flatten(transform(
        filter({intersections}, _contact -> _contact.first.member = _contact.second.member), _contact -> array(
            named_struct('ring', _contact.first, 'point', _contact.touches[0]),
            named_struct('ring', _contact.second, 'point', _contact.touches[0])))))"""
    return let(
        """size(aggregate(_ties, _ties, (_held, _pass) -> filter(_held, _tie ->
            exists(_held, _next -> _next.ring = _tie.ring AND _next.point != _tie.point)
            AND exists(_held, _next -> _next.point = _tie.point AND _next.ring != _tie.ring
                AND _next.ring.member = _tie.ring.member)))) > 0""",
        _ties=links,
    )


def _has_segment_at_location(edge_array: str, location: int, polygon: str) -> str:
    sample_location = outlines.locate(polygon, "_sample.x", "_sample.y")
    return f"exists({outlines.split_edges(edge_array, polygon)}, _sample -> {sample_location} = {location})"


def _has_hole_at_location(runs: str, location: int, ring_filter: str) -> str:
    """Check whether any hole lies at ``location`` relative to the rings of its member that match ``ring_filter``.

    Testing one edge per hole is sufficient, provided the rings neither cross nor form a cycle.
    """
    first_edge = f"slice({shapes.path_edges('_hole')}, 1, 1)"
    is_at_location = let(
        _has_segment_at_location(first_edge, location, "_others"),
        _others=f"filter({runs}, _other -> _other.member = _hole.member AND {ring_filter})",
    )
    return f"exists({runs}, _hole -> _hole.ring > 0 AND _hole.offset = 0 AND {is_at_location})"


def _members_overlap(runs: str, intersections: str) -> str:
    """Check whether any two members overlap. If no edges intersect, testing one edge per ring is sufficient."""
    overlaps = let(
        _has_segment_at_location(
            f"slice({shapes.path_edges('_run')}, 1, IF(size({intersections}) > 0, size(_run.x), 1))",
            outlines.INSIDE,
            "_others",
        ),
        _others=f"filter({runs}, _other -> _other.member != _run.member)",
    )
    return f"exists({runs}, _run -> (_run.offset = 0 OR size({intersections}) > 0) AND {overlaps})"


def broken_rule(shape: str, runs: str, intersections: str) -> str:
    """Return the first rule that a polygon violates, or null if it is valid.

    ``intersections`` is the result of :func:`find_edge_intersections`.
    """
    return f"""CASE
        WHEN exists({intersections}, _contact -> _contact.first = _contact.second) THEN 'a ring crosses or touches itself'
        WHEN {_has_degenerate_ring(shape)} THEN 'a ring encloses no area'
        WHEN exists({intersections}, _contact -> size(_contact.touches) != 1) THEN 'two rings cross or share a stretch'
        WHEN size({intersections}) > 0 AND {_has_disconnected_interior(intersections)} THEN 'touching rings cut the interior in two'
        WHEN {_has_hole_at_location(runs, outlines.OUTSIDE, "_other.ring = 0")} THEN 'a hole lies outside its shell'
        WHEN {_has_hole_at_location(runs, outlines.INSIDE, "_other.ring NOT IN (0, _hole.ring)")} THEN 'a hole lies in another hole'
        WHEN size({shape}.members) > 1 AND {_members_overlap(runs, intersections)} THEN 'two members overlap'
        END"""
