"""Polygon union: merge a small number of polygon members into a valid geometry.

Building the new boundary requires an edge traversal that Spark's built-in functions can't express, so
this runs per row in a Python UDF. It uses integer and rational arithmetic: intersections are exact,
and shared or duplicate edges need no tolerance.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from landloom.functions.shapes import MEMBERS_TYPE

Point = tuple[int | Fraction, int | Fraction]
Edge = tuple[Point, Point]
Member = list[dict[str, list[float]]]

_UNITS_PER_M = 10**8


def _cross(origin: Point, a: Point, b: Point) -> int | Fraction:
    return (a[0] - origin[0]) * (b[1] - origin[1]) - (a[1] - origin[1]) * (
        b[0] - origin[0]
    )


def _crosses_west_ray(edge: Edge, point: Point) -> bool:
    low, high = sorted(edge, key=lambda endpoint: endpoint[1])
    return low[1] <= point[1] < high[1] and _cross(low, high, point) < 0


def _find_intersecting_bboxes(
    mins: np.ndarray, maxs: np.ndarray
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of bounding boxes that overlap or touch, using a sweep along the x axis."""
    x_order = np.argsort(mins[:, 0])
    mins, maxs = mins[x_order], maxs[x_order]
    for i, stop in enumerate(np.searchsorted(mins[:, 0], maxs[:, 0], side="right")):
        candidates = slice(i + 1, stop)
        for other in x_order[candidates][
            (mins[candidates, 1] <= maxs[i, 1]) & (maxs[candidates, 1] >= mins[i, 1])
        ]:
            yield x_order[i], other


def _split_edges(edges: list[Edge], member_ids: list[int]) -> dict[Edge, frozenset]:
    """Split edges at their intersections and map each segment to the members entered or exited by crossing it."""
    split_points = [set(edge) for edge in edges]
    endpoints = np.array(edges, dtype=float).reshape(-1, 2, 2)
    for i, j in _find_intersecting_bboxes(endpoints.min(axis=1), endpoints.max(axis=1)):
        (a, b), (c, d) = edges[i], edges[j]
        a_side, b_side, c_side, d_side = (
            _cross(c, d, a),
            _cross(c, d, b),
            _cross(a, b, c),
            _cross(a, b, d),
        )
        if a_side * b_side < 0 and c_side * d_side < 0:
            intersection = tuple(
                start + Fraction((end - start) * a_side, a_side - b_side)
                for start, end in zip(a, b)
            )
            split_points[i].add(intersection)
            split_points[j].add(intersection)
        for endpoint, side, other in (
            (a, a_side, j),
            (b, b_side, j),
            (c, c_side, i),
            (d, d_side, i),
        ):
            if side == 0 and min(edges[other]) < endpoint < max(edges[other]):
                split_points[other].add(endpoint)
    segment_members = defaultdict(frozenset)
    for edge_points, member_id in zip(split_points, member_ids):
        for segment in pairwise(sorted(edge_points)):
            segment_members[segment] ^= {member_id}
    return {segment: members for segment, members in segment_members.items() if members}


def _link_half_edges(segments: list[Edge]) -> dict[Edge, Edge]:
    """Map both half-edges of each segment to the next half-edge around the face on their left."""
    adjacency = defaultdict(list)
    for a, b in segments:
        adjacency[a].append(b)
        adjacency[b].append(a)

    def pseudo_angle(node: Point, target: Point) -> Fraction:
        dx_ratio = Fraction(
            target[0] - node[0], abs(target[0] - node[0]) + abs(target[1] - node[1])
        )
        return 1 - dx_ratio if target[1] >= node[1] else dx_ratio - 1

    next_edge = {}
    for node, neighbours in adjacency.items():
        if len(neighbours) > 2:
            neighbours.sort(key=lambda neighbour: pseudo_angle(node, neighbour))
        next_edge.update(
            {
                (neighbour, node): (node, neighbours[i - 1])
                for i, neighbour in enumerate(neighbours)
            }
        )
    return next_edge


def _find_boundary_edges(segment_members: dict[Edge, frozenset]) -> list[Edge]:
    """Return the half-edges with the union's interior on their left and its exterior on their right."""
    segments = sorted(segment_members)
    next_edge = _link_half_edges(segments)
    y_ranges = np.sort(np.array(segments, dtype=float).reshape(-1, 2, 2)[:, :, 1])
    left_members = {}
    for start, end in segments:
        if (start, end) in left_members:
            continue
        # This is the westmost vertex of a new connected component; its steepest edge has the outer face on its left.
        neighbour = next_edge[end, start][1]
        steepest = end
        while neighbour != end:
            steepest = neighbour if _cross(start, steepest, neighbour) > 0 else steepest
            neighbour = next_edge[neighbour, start][1]
        enclosing_members = frozenset()
        for i in np.flatnonzero(
            (y_ranges[:, 0] <= float(start[1])) & (y_ranges[:, 1] >= float(start[1]))
        ):
            if _crosses_west_ray(segments[i], start):
                enclosing_members ^= segment_members[segments[i]]
        stack = [((start, steepest), enclosing_members)]
        while stack:
            edge, members = stack.pop()
            if edge not in left_members:
                left_members[edge] = members
                stack += [
                    (next_edge[edge], members),
                    (edge[::-1], members ^ segment_members[min(edge), max(edge)]),
                ]
    return [
        edge
        for edge, members in left_members.items()
        if members and not left_members[edge[::-1]]
    ]


def _trace_rings(boundary_edges: list[Edge]) -> list[list[Point]]:
    """Trace boundary edges into rings, closing a ring whenever the path revisits a vertex."""
    next_edge = _link_half_edges(boundary_edges)
    unvisited = set(boundary_edges)
    rings = []
    for edge in boundary_edges:
        path = {edge[0]: None}
        while edge in unvisited:
            unvisited.remove(edge)
            node = edge[1]
            if node in path:
                ring = [node, path.popitem()[0]]
                while ring[-1] != node:
                    ring.append(path.popitem()[0])
                rings.append(ring[::-1])
            path[node] = None
            edge = next_edge[edge]
    return rings


def _assign_holes_to_shells(rings: list[list[Point]]) -> list[list[list[Point]]]:
    """Assign each hole (clockwise ring) to the smallest shell (anticlockwise ring) that contains it."""
    by_area = sorted(
        (sum(_cross(ring[0], a, b) for a, b in pairwise(ring)), ring) for ring in rings
    )
    polygons = [[ring] for area, ring in by_area if area > 0]
    x_ranges = [(min(shell)[0], max(shell)[0]) for shell, in polygons]
    for hole in (ring for area, ring in by_area if area < 0):
        point = tuple(Fraction(a + b, 2) for a, b in zip(hole[0], hole[1]))
        for polygon, (min_x, max_x) in zip(polygons, x_ranges):
            if (
                min_x < point[0] < max_x
                and sum(_crosses_west_ray(edge, point) for edge in pairwise(polygon[0]))
                % 2
            ):
                polygon.append(hole)
                break
    return polygons


def ground_of(members: list[Member]) -> list[Member]:
    """Return valid members covering the area inside any input member under the even-odd rule."""
    edges, member_ids = [], []
    for member_id, member in enumerate(members):
        for ring in member:
            vertices = [
                (round(x * _UNITS_PER_M), round(y * _UNITS_PER_M))
                for x, y in zip(ring["x"], ring["y"])
            ]
            edges += [(a, b) for a, b in pairwise(vertices) if a != b]
        member_ids += [member_id] * (len(edges) - len(member_ids))
    return [
        [
            {
                axis: [float(vertex[i] / _UNITS_PER_M) for vertex in ring]
                for i, axis in enumerate("xy")
            }
            for ring in polygon
        ]
        for polygon in _assign_holes_to_shells(
            _trace_rings(_find_boundary_edges(_split_edges(edges, member_ids)))
        )
    ]


def union_of(polygons: list[list[Member]]) -> list[Member]:
    """Union valid multipolygons, rebuilding only members whose bounding box intersects one from another input."""
    polygon_ids = [
        polygon_id for polygon_id, polygon in enumerate(polygons) for _ in polygon
    ]
    members = [member for polygon in polygons for member in polygon]
    mins, maxs = (
        np.array([[bound(shell[axis]) for axis in "xy"] for shell, *_ in members])
        for bound in (min, max)
    )
    merge_ids = {
        k
        for i, j in _find_intersecting_bboxes(mins, maxs)
        if polygon_ids[i] != polygon_ids[j]
        for k in (i, j)
    }
    disjoint_members = [
        member for k, member in enumerate(members) if k not in merge_ids
    ]
    return disjoint_members + ground_of([members[k] for k in sorted(merge_ids)])


def _apply_geometry_udf(func: Callable[[list], list[Member]], expr: str) -> Column:
    def process_batch(values: pa.Array) -> pa.Array:
        path_type = pa.struct({axis: pa.list_(pa.float64()) for axis in "xy"})
        return pa.array(
            [value and func(value) for value in values.to_pylist()],
            pa.list_(pa.list_(path_type)),
        )

    return arrow_udf(process_batch, MEMBERS_TYPE)(F.expr(expr))


def union_members(members: str) -> Column:
    """Apply :func:`ground_of` to a SQL expression that evaluates to members, preserving nulls."""
    return _apply_geometry_udf(ground_of, members)


def union(polygons: str) -> Column:
    """Apply :func:`union_of` to a SQL expression holding one array of members per polygon, preserving nulls."""
    return _apply_geometry_udf(union_of, polygons)
