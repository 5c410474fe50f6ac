"""Plain Python reference implementations of geometry operations, representative points and projection."""

import json
import math
import re
from collections import Counter, namedtuple
from fractions import Fraction
from functools import cache
from itertools import pairwise

import numpy as np

from tests.support.compare import connected_components

Shape = namedtuple("Shape", "kind members paths points box")

TIE_TOLERANCE = 1e-6
_DEPTH = {
    "POINT": 1,
    "LINESTRING": 1,
    "POLYGON": 2,
    "MULTIPOINT": 2,
    "MULTILINESTRING": 2,
    "MULTIPOLYGON": 3,
}


@cache
def parse(text):
    """Parse WKT into a Shape, or return None if it cannot be parsed."""
    match = re.fullmatch(
        r"\s*([A-Z]+)(\s+EMPTY|\s*\(.*\))\s*", (text or "").upper(), re.S
    )
    if not match or match[1] not in _DEPTH:
        return None
    geom_type = match[1]
    if match[2].strip() == "EMPTY":
        return Shape(geom_type, [], [], [], (None,) * 4)
    try:
        quoted_coords = re.sub(
            r"([^\s(),]+)\s+([^\s(),]+)",
            lambda pair: f'"{pair[1]} {pair[2]}"',
            match[2],
        )
        members = json.loads(quoted_coords.replace("(", "[").replace(")", "]"))
        if geom_type == "MULTIPOINT" and isinstance(members[0], str):
            members = [[point] for point in members]
        members = members if geom_type.startswith("MULTI") else [members]
        members = (
            members if geom_type.endswith("POLYGON") else [[path] for path in members]
        )
        members = [
            [[tuple(map(float, pair.split())) for pair in path] for path in member]
            for member in members
        ]
        paths = [path for member in members for path in member]
        xs, ys = zip(*(point for path in paths for point in path))
    except (ValueError, AttributeError, TypeError, IndexError):
        return None
    validators = {
        "POINT": lambda path: len(path) == 1,
        "LINESTRING": lambda path: len(path) > 1,
        "POLYGON": lambda path: len(path) > 3 and path[0] == path[-1],
    }
    if all(map(validators[geom_type.removeprefix("MULTI")], paths)) and all(
        map(math.isfinite, xs + ys)
    ):
        return Shape(
            geom_type,
            members,
            paths,
            list(zip(xs, ys)),
            (min(xs), min(ys), max(xs), max(ys)),
        )
    return None


def status(text):
    return (
        "missing"
        if text is None
        else (
            "unreadable"
            if not parse(text)
            else "usable" if is_usable(text) else "empty"
        )
    )


def is_usable(text):
    return bool(parse(text) and parse(text).points)


def is_polygon(text):
    return is_usable(text) and parse(text).kind.endswith("POLYGON")


def is_line(text):
    return is_usable(text) and parse(text).kind.endswith("LINESTRING")


def boxes_intersect(a, b):
    if not (is_usable(a) and is_usable(b)):
        return False
    bbox_a, bbox_b = parse(a).box, parse(b).box
    return all(
        bbox_a[axis] <= bbox_b[axis + 2] and bbox_b[axis] <= bbox_a[axis + 2]
        for axis in (0, 1)
    )


def box_covers(outer, inner):
    if not is_usable(inner):
        return False
    outer_bbox = parse(outer).box
    inner_bbox = parse(inner).box
    return all(
        outer_bbox[axis] <= inner_bbox[axis]
        and inner_bbox[axis + 2] <= outer_bbox[axis + 2]
        for axis in (0, 1)
    )


def nearby_pairs(left_rows, right_rows, margin=0.0):
    """Yield row pairs whose bounding boxes are within ``margin``. Each row must end with non-empty WKT."""
    bboxes = np.array([parse(row[-1]).box for row in right_rows]).reshape(-1, 4)
    for row in left_rows:
        bbox = np.array(parse(row[-1]).box)
        for right_index in np.flatnonzero(
            (
                (bboxes[:, :2] <= bbox[2:] + margin)
                & (bbox[:2] - margin <= bboxes[:, 2:])
            ).all(axis=1)
        ):
            yield row, right_rows[right_index]


def edges(paths):
    return [edge for path in paths for edge in pairwise(path)]


def length(text):
    return math.fsum(math.dist(*edge) for edge in edges(parse(text).paths))


def _to_fractions(path):
    return [(Fraction(str(x)), Fraction(str(y))) for x, y in path]


def _ring_masses(shape):
    for member in shape.members:
        for ring_index, ring in enumerate(member):
            triangles = [
                (a[0] * b[1] - b[0] * a[1], a, b)
                for a, b in pairwise(_to_fractions(ring))
            ]
            if twice_area := sum(cross for cross, _, _ in triangles):
                ring_centroid = [
                    sum(cross * (a[axis] + b[axis]) for cross, a, b in triangles)
                    / (3 * twice_area)
                    for axis in (0, 1)
                ]
                yield abs(twice_area) / (-2 if ring_index else 2), ring_centroid


def area(text):
    return float(sum(weight for weight, _ in _ring_masses(parse(text))))


@cache
def centroid(text):
    shape = parse(text)
    rings = list(_ring_masses(shape)) if is_polygon(text) else []
    segments = [
        (math.dist(a, b), ((a[0] + b[0]) / 2, (a[1] + b[1]) / 2))
        for a, b in edges(shape.paths)
    ]
    masses = next(
        masses
        for masses in (rings, segments, [(1, point) for point in shape.points])
        if sum(w for w, _ in masses)
    )
    return tuple(
        float(sum(w * point[axis] for w, point in masses) / sum(w for w, _ in masses))
        for axis in (0, 1)
    )


def crossings(paths, y):
    return sorted(
        a[0] + (y - a[1]) / (b[1] - a[1]) * (b[0] - a[0])
        for a, b in edges(paths)
        if (a[1] > y) != (b[1] > y)
    )


def covers(text, point):
    """Return whether any member polygon contains the point under the even-odd rule."""
    return any(
        sum(x > point[0] for x in crossings(member, point[1])) % 2
        for member in parse(text).members
    )


def distance_to_edge(point, a, b):
    direction = complex(*b) - complex(*a)
    offset = complex(*point) - complex(*a)
    return (
        abs(offset - direction * min(1, max(0, (offset / direction).real)))
        if direction
        else abs(offset)
    )


def distance_to_outline(point, text):
    return min(
        distance_to_edge(point, a, b)
        for a, b in edges(
            path * 2 if len(path) == 1 else path for path in parse(text).paths
        )
    )


def surface_point(text):
    shape = parse(text)
    if not is_polygon(text):
        vertices = [
            point for path in shape.paths for point in path[1:-1]
        ] or shape.points
        candidates = [(-math.dist(point, centroid(text)), point) for point in vertices]
    else:
        candidates = []
        for member in shape.members:
            ys = [y for ring in member for _, y in ring]
            mid_y = (min(ys) + max(ys)) / 2
            y = (
                max(yi for yi in ys if yi <= mid_y)
                + min((yi for yi in ys if yi > mid_y), default=mid_y)
            ) / 2
            xs = crossings(member, y)
            candidates += [
                (right - left, ((left + right) / 2, y))
                for left, right in zip(xs[::2], xs[1::2])
            ]
    best_score = max((score for score, _ in candidates), default=0)
    return next(
        (point for score, point in candidates if score >= best_score - TIE_TOLERANCE),
        shape.points[0],
    )


@cache
def method_and_point(text):
    if not is_usable(text):
        return "none", None
    centre = centroid(text)
    if is_polygon(text):
        is_interior = covers(text, centre) and distance_to_outline(centre, text) > 1e-9
    else:
        endpoint_counts = Counter(
            path[i] for path in parse(text).paths for i in (0, -1)
        )
        is_interior = distance_to_outline(centre, text) <= TIE_TOLERANCE and all(
            math.dist(point, centre) > TIE_TOLERANCE
            for point, count in endpoint_counts.items()
            if count % 2
        )
    return ("centroid", centre) if is_interior else ("surface", surface_point(text))


def representative_point(text):
    return method_and_point(text)[1]


# EPSG:3005 (BC Albers) using Snyder's formulas. The inverse projection uses bisection.
_AXIS, _FLATTENING = 6378137.0, 1 / 298.257222101
_E = math.sqrt(2 * _FLATTENING - _FLATTENING**2)


def _q(latitude):
    s = math.sin(math.radians(latitude))
    return (1 - _E**2) * (
        s / (1 - (_E * s) ** 2) - math.log((1 - _E * s) / (1 + _E * s)) / (2 * _E)
    )


def _m(latitude):
    return math.cos(math.radians(latitude)) / math.sqrt(
        1 - (_E * math.sin(math.radians(latitude))) ** 2
    )


_N = (_m(50) ** 2 - _m(58.5) ** 2) / (_q(58.5) - _q(50))
_C = _m(50) ** 2 + _N * _q(50)


def _radius(latitude):
    return _AXIS * math.sqrt(_C - _N * _q(latitude)) / _N


def to_metres(latitude, longitude):
    angle = _N * math.radians(longitude + 126)
    return 1e6 + _radius(latitude) * math.sin(angle), _radius(45) - _radius(
        latitude
    ) * math.cos(angle)


@cache
def to_degrees(point):
    """Convert a projected point to (latitude, longitude), or (None, None) if the point is None."""
    if point is None:
        return None, None
    east = point[0] - 1e6
    south = _radius(45) - point[1]
    low, high = -90.0, 90.0
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if _radius(middle) > math.hypot(east, south)
            else (low, middle)
        )
    return low, math.degrees(math.atan2(east, south)) / _N - 126


def great_circle_distance(lat_a, lon_a, lat_b, lon_b):
    lat_a, lon_a, lat_b, lon_b = map(np.radians, (lat_a, lon_a, lat_b, lon_b))
    haversine = (
        np.sin((lat_b - lat_a) / 2) ** 2
        + np.cos(lat_a) * np.cos(lat_b) * np.sin((lon_b - lon_a) / 2) ** 2
    )
    return 2 * 6371008.8 * np.arcsin(np.sqrt(haversine))


def dbscan(points, radius, min_neighbours):
    """Run brute-force DBSCAN and return (key, role, cluster) for each point."""
    keys = np.array(list(points))
    coords = np.array(list(points.values()))
    neighbours = {
        key: keys[np.hypot(*(coords - point).T) <= radius + 1e-8].tolist()
        for key, point in points.items()
    }
    cores = {key for key in points if len(neighbours[key]) > min_neighbours}
    clusters = connected_components(
        cores,
        [(key, other) for key in cores for other in neighbours[key] if other in cores],
    )
    core_labels = {key: min(cluster) for key, cluster in clusters.items()}
    labels = {
        key: min(
            (core_labels[other] for other in neighbours[key] if other in cores),
            default=None,
        )
        for key in points
    }
    return [
        (key, "core" if key in cores else "noise" if label is None else "border", label)
        for key, label in labels.items()
    ]
