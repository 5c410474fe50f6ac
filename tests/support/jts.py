"""Wrapper around Spark's bundled JTS geometry library, used as an independent reference for topology."""

from functools import cache

from tests.support import geometry


@cache
def _linework(text):
    """Convert a polygon's rings to a MULTILINESTRING. Return other geometries unchanged."""
    if not geometry.is_polygon(text):
        return text
    rings = (
        ", ".join(f"{x!r} {y!r}" for x, y in ring)
        for ring in geometry.parse(text).paths
    )
    return "MULTILINESTRING ((" + "), (".join(rings) + "))"


class Jts:
    """JTS predicates and measures on WKT. Bounding box prefilters serve only to reduce JVM calls.

    JTS results are undefined for invalid polygons, so those are evaluated using their
    linework and the even-odd rule.
    """

    def __init__(self, spark):
        jts = spark._jvm.org.locationtech.jts
        self.read = cache(jts.io.WKTReader().read)
        self._relate = jts.operation.relateng.RelateNG.relate
        self._overlay = jts.operation.overlayng.OverlayNGRobust.overlay
        self._polygonizer = jts.operation.polygonize.Polygonizer

    @cache
    def contains(self, outer, inner):
        if not geometry.box_covers(outer, inner):
            return False
        if not geometry.is_polygon(inner) or self.is_valid_polygon(inner):
            return self._relate(self.read(outer), self.read(inner)).isContains()
        ring_relation = self._relate(self.read(outer), self.read(_linework(inner)))
        if not ring_relation.isCovers():
            return False
        faces_covered = [
            geometry.covers(outer, point)
            for point in self._one_point_per_face(outer, inner)
            if geometry.covers(inner, point)
        ]
        return all(faces_covered) and (any(faces_covered) or ring_relation.isContains())

    def _one_point_per_face(self, *texts):
        polygonizer = self._polygonizer()
        polygonizer.add(self.union([_linework(text) for text in texts]))
        interior_points = [
            face.getInteriorPoint()
            for face in polygonizer.getPolygons()
            if face.getArea() > 1e-4
        ]
        return [(point.getX(), point.getY()) for point in interior_points]

    def holds(self, polygon, point):
        """Return whether a computed point is inside the polygon by more than floating-point error."""
        text = point and "POINT ({!r} {!r})".format(*point)
        return (
            self.contains(polygon, text)
            and self.read(_linework(polygon)).distance(self.read(text)) > 1e-9
        )

    def intersects(self, a, b):
        def covers_any_start_point(polygon, other):
            return geometry.is_polygon(polygon) and any(
                geometry.covers(polygon, path[0])
                for path in geometry.parse(other).paths
            )

        return geometry.boxes_intersect(a, b) and (
            self.read(_linework(a)).distance(self.read(_linework(b))) == 0
            or covers_any_start_point(a, b)
            or covers_any_start_point(b, a)
        )

    def is_valid_polygon(self, text):
        return geometry.is_polygon(text) and self.read(text).isValid()

    def intersection(self, a, b):
        return self._overlay(self.read(a), self.read(b), 1)

    def common_area(self, a, b):
        return (
            self.intersection(a, b).getArea() if geometry.boxes_intersect(a, b) else 0.0
        )

    def union(self, texts):
        merged = self.read(texts[0])
        for text in texts[1:]:
            merged = self._overlay(merged, self.read(text), 2)
        return merged

    def area_between(self, text, jts_geometry):
        """Return the area of the symmetric difference of the two geometries."""
        return self._overlay(self.read(text), jts_geometry, 4).getArea()
