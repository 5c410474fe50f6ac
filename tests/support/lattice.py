"""Random geometries on a coarse grid, where touching, shared edges and self-intersections are common."""

import math


def _path(points, scale, origin):
    return (
        "("
        + ", ".join(
            f"{origin[0] + x * scale} {origin[1] + y * scale}" for x, y in points
        )
        + ")"
    )


def _random_vertices(random, size, count):
    return [(random.randint(0, size), random.randint(0, size)) for _ in range(count)]


def _random_ring(random, size):
    style = random.random()
    if style < 0.25:
        (x1, x2), (y1, y2) = random.sample(range(size + 1), 2), random.sample(
            range(size + 1), 2
        )
        vertices = [(x1, y1), (x2, y1), (x2, y2), (x1, y2)]
    elif style < 0.55:
        x, y = _random_vertices(random, size - 2, 1)[0]
        vertices = [(x + dx, y + dy) for dx, dy in _random_vertices(random, 2, 3)]
    else:
        vertices = _random_vertices(random, size, random.randint(3, 9))
        if style < 0.85:
            vertices.sort(
                key=lambda vertex: math.atan2(
                    vertex[1] - size / 2 - 0.1, vertex[0] - size / 2 - 0.2
                )
            )
    return vertices + vertices[:1]


def polygon(random, size=6, scale=1, origin=(0, 0)):
    """Generate WKT for a random polygon or multipolygon, which may be invalid."""

    def make_member():
        rings = [
            _random_ring(random, size) for _ in range(random.choice([1, 1, 1, 2, 3, 4]))
        ]
        if len(rings) > 1 and random.random() < 0.8:
            rings[0] = [(0, 0), (size, 0), (size, size), (0, size), (0, 0)]
        return "(" + ", ".join(_path(ring, scale, origin) for ring in rings) + ")"

    members = [make_member() for _ in range(random.choice([1, 1, 2, 3]))]
    return (
        f"POLYGON {members[0]}"
        if len(members) == 1
        else f"MULTIPOLYGON ({', '.join(members)})"
    )


def shape(random, size=6, scale=1, origin=(0, 0)):
    """Generate WKT for a random single- or multi-part point, linestring or polygon."""
    geom_type = random.choice(
        ["POLYGON", "POLYGON", "POLYGON", "LINESTRING", "LINESTRING", "POINT"]
    )
    if geom_type == "POLYGON":
        return polygon(random, size, scale, origin)
    members = [
        _path(
            _random_vertices(
                random, size, 1 if geom_type == "POINT" else random.randint(2, 3)
            ),
            scale,
            origin,
        )
        for _ in range(random.randint(1, 2))
    ]
    return (
        f"{geom_type} {members[0]}"
        if len(members) == 1
        else f"MULTI{geom_type} ({', '.join(members)})"
    )
