"""Schema, accessors and geometric measurements for shape columns.

A shape is ``struct<kind, srid, min_x, min_y, max_x, max_y, members>``. ``members`` holds the parts
of a MULTI shape (or its single part), each an array of paths ``struct<x: array, y: array>``. A
polygon's first path is its shell and the others are holes; a line or point has one path. Unlike a
null shape, an EMPTY shape is a struct with no members and a null bounding box.
"""

from landloom.functions.sqltext import let, total

MEMBERS_TYPE = "array<array<struct<x:array<double>,y:array<double>>>>"
BBOX_FIELDS = ("min_x", "min_y", "max_x", "max_y")


def make_shape(kind: str, members: str, srid: int) -> str:
    """Build a shape from its geometry type and members, computing the bounding box."""
    return let(
        f"named_struct('kind', {kind}, 'srid', {srid}, {bbox_fields('_xs', '_ys')}, 'members', _members)",
        _members=members,
        _xs="flatten(flatten(_members).x)",
        _ys="flatten(flatten(_members).y)",
    )


def bbox_fields(xs: str, ys: str) -> str:
    """Return the ``named_struct`` arguments for the bounding box of the x and y coordinate arrays."""
    return f"'min_x', array_min({xs}), 'min_y', array_min({ys}), 'max_x', array_max({xs}), 'max_y', array_max({ys})"


def box(shape: str) -> str:
    """Return the shape's bounding box as a struct."""
    return f"struct({', '.join(bbox_columns(shape))})"


def bbox_columns(shape: str) -> list[str]:
    """Return the four bounding box fields as separate columns."""
    return [f"{shape}.{field} AS {field}" for field in BBOX_FIELDS]


def bboxes_intersect(a: str, b: str) -> str:
    """Test whether the bounding boxes of two structs intersect."""
    return (
        f"({a}.min_x <= {b}.max_x AND {b}.min_x <= {a}.max_x "
        f"AND {a}.min_y <= {b}.max_y AND {b}.min_y <= {a}.max_y)"
    )


def bbox_covers(outer: str, inner: str) -> str:
    """Test whether the ``outer`` bounding box covers the ``inner`` one."""
    return (
        f"({outer}.min_x <= {inner}.min_x AND {inner}.max_x <= {outer}.max_x "
        f"AND {outer}.min_y <= {inner}.min_y AND {inner}.max_y <= {outer}.max_y)"
    )


def is_non_empty(shape: str) -> str:
    """Test whether the shape is neither null nor EMPTY."""
    return f"({shape}.min_x IS NOT NULL)"


def is_polygon(shape: str) -> str:
    """Test whether the shape is a POLYGON or MULTIPOLYGON."""
    return f"endswith({shape}.kind, 'POLYGON')"


def is_line(shape: str) -> str:
    """Test whether the shape is a LINESTRING or MULTILINESTRING."""
    return f"endswith({shape}.kind, 'LINESTRING')"


def paths(shape: str) -> str:
    """Return the paths of all members in input order."""
    return f"flatten({shape}.members)"


def path_vertices(path: str) -> str:
    """Convert a path to an array of ``struct<x, y>`` vertices."""
    return f"CAST(arrays_zip({path}.x, {path}.y) AS array<struct<x:double,y:double>>)"


def vertices(shape: str) -> str:
    """Return all vertices in input order, including ring-closing vertices."""
    return f"flatten(transform({paths(shape)}, _listed -> {path_vertices('_listed')}))"


def end_points(shape: str) -> str:
    """Return the first and last vertex of each path."""
    return f"""flatten(transform({paths(shape)}, _ended -> array(
        named_struct('x', _ended.x[0], 'y', _ended.y[0]),
        named_struct('x', element_at(_ended.x, -1), 'y', element_at(_ended.y, -1)))))"""


def _edge(path: str, start: str, end: str) -> str:
    return f"named_struct('x1', {path}.x[{start}], 'y1', {path}.y[{start}], 'x2', {path}.x[{end}], 'y2', {path}.y[{end}])"


def path_edges(path: str) -> str:
    """Convert a path to ``struct<x1, y1, x2, y2>`` edges. A single point becomes one zero-length edge."""
    end_indices = f"sequence(least(1, size({path}.x) - 1), size({path}.x) - 1)"
    return f"transform({end_indices}, _at -> {_edge(path, 'IF(_at = 0, 0, _at - 1)', '_at')})"


def edges(path_array: str) -> str:
    """Return the edges of an array of paths."""
    return f"flatten(transform({path_array}, _walked -> {path_edges('_walked')}))"


def path_edges_in_y_range(path: str, min_y: str, max_y: str) -> str:
    """Return the edges of a path that overlap the range ``[min_y, max_y]``."""
    in_range = f"(_next_y >= {min_y} OR {path}.y[_at] >= {min_y}) AND (_next_y <= {max_y} OR {path}.y[_at] <= {max_y})"
    start_indices = f"transform(slice({path}.y, 2, size({path}.y)), (_next_y, _at) -> IF({in_range}, _at, -1))"
    return f"transform(array_remove({start_indices}, -1), _at -> {_edge(path, '_at', '_at + 1')})"


def edges_in_y_range(path_array: str, min_y: str, max_y: str) -> str:
    """Return the edges of an array of paths that overlap the range ``[min_y, max_y]``."""
    return f"flatten(transform({path_array}, _walked -> {path_edges_in_y_range('_walked', min_y, max_y)}))"


def norm(dx: str, dy: str) -> str:
    """Return the Euclidean norm of a 2D vector."""
    return f"sqrt(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def distance(a: str, b: str) -> str:
    """Return the planar distance between two ``struct<x, y>`` points."""
    return norm(f"{a}.x - {b}.x", f"{a}.y - {b}.y")


def point_count(shape: str) -> str:
    """Count the vertices, including ring-closing vertices."""
    return f"array_size(flatten({paths(shape)}.x))"


def hole_count(shape: str) -> str:
    """Count the interior rings across all members."""
    return f"(array_size({paths(shape)}) - array_size({shape}.members))"


def _sum_over_edges(path: str, term: str) -> str:
    """Sum ``term`` over a path's edges. Edge ``_at`` joins elements ``_at`` and ``_at + 1`` of ``_xs`` and ``_ys``."""
    terms = f"transform(slice(_xs, 2, size(_xs)), (_next_x, _at) -> {term})"
    return let(total(terms), _xs=f"{path}.x", _ys=f"{path}.y")


def length(shape: str) -> str:
    """Return the length of a line, or the perimeter of a polygon including its holes."""
    path_length = _sum_over_edges(
        "_measured", norm("_next_x - _xs[_at]", "_ys[_at + 1] - _ys[_at]")
    )
    return total(f"transform({paths(shape)}, _measured -> {path_length})")


def signed_area(ring: str) -> str:
    """Return a ring's signed area using the shoelace formula. Anticlockwise rings are positive."""
    return _sum_over_edges(
        ring,
        "(_xs[_at] - _xs[0] + (_next_x - _xs[0])) * (_ys[_at + 1] - _ys[_at]) / 2D",
    )


def area(shape: str) -> str:
    """Return the area of a polygon's shells minus its holes, regardless of ring orientation."""
    return total(
        f"""flatten(transform({shape}.members, _rings -> transform(_rings, (_ring, _ring_no) ->
        IF(_ring_no = 0, 1D, -1D) * abs({signed_area("_ring")}))))"""
    )


def orient_rings(members: str) -> str:
    """Orient the rings of a valid polygon's members so that the interior is on the left of each ring."""
    return f"""transform({members}, _rings -> transform(_rings, (_ring, _ring_no) ->
        IF(({signed_area("_ring")} > 0D) = (_ring_no = 0), _ring,
           named_struct('x', reverse(_ring.x), 'y', reverse(_ring.y)))))"""


def remove_repeated_points(members: str) -> str:
    """Remove consecutive duplicate vertices from each path in ``members``."""
    differs_from_previous = "(_value, _at) -> _at = 0 OR _ring.x[_at] != _ring.x[_at - 1] OR _ring.y[_at] != _ring.y[_at - 1]"
    return f"""transform({members}, _rings -> transform(_rings, _ring ->
        named_struct('x', filter(_ring.x, {differs_from_previous}), 'y', filter(_ring.y, {differs_from_previous}))))"""
