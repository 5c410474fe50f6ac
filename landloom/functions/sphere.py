"""Distances, bearings and web map tiles for positions in degrees."""

from landloom.functions.sqltext import let

# The earth's mean radius.
RADIUS_M = 6371008.8


def haversine_distance(a: str, b: str) -> str:
    """Return the haversine distance in metres between two ``struct<latitude, longitude>`` positions."""
    lat_term, lon_term = (
        f"pow(sin(radians({b}.{axis} - {a}.{axis}) / 2D), 2D)"
        for axis in ("latitude", "longitude")
    )
    haversine = f"{lat_term} + cos(radians({a}.latitude)) * cos(radians({b}.latitude)) * {lon_term}"
    return f"({2 * RADIUS_M}D * atan2(sqrt(abs({haversine})), sqrt(abs(1D - ({haversine})))))"


def to_cartesian(latitude: str, longitude: str) -> str:
    """Convert a position to earth-centred Cartesian ``struct<x, y, z>`` coordinates in metres."""
    parallel_radius = f"{RADIUS_M}D * cos(radians({latitude}))"
    return f"""named_struct('x', {parallel_radius} * cos(radians({longitude})), 'y', {parallel_radius} * sin(radians({longitude})),
        'z', {RADIUS_M}D * sin(radians({latitude})))"""


def chord_length(a: str, b: str) -> str:
    """Return the Euclidean distance between two points produced by :func:`to_cartesian`."""
    return f"sqrt({' + '.join(f'({a}.{axis} - {b}.{axis}) * ({a}.{axis} - {b}.{axis})' for axis in 'xyz')})"


def chord_to_arc_length(chord_m: str) -> str:
    """Convert a chord length to a great-circle distance."""
    return f"({2 * RADIUS_M}D * asin(least(1D, {chord_m} / {2 * RADIUS_M}D)))"


def destination_point(origin: str, bearing: str, distance_m: str) -> str:
    """Return the ``struct<latitude, longitude>`` at a given distance and bearing (degrees clockwise from north)."""
    lat_rad = f"radians({origin}.latitude)"
    bearing_rad = f"radians({bearing})"
    angular_distance = f"({distance_m}) / {RADIUS_M}D"
    delta_lon = f"atan2(sin({bearing_rad}) * sin({angular_distance}) * cos({lat_rad}), cos({angular_distance}) - sin({lat_rad}) * _sine)"
    return let(
        f"""named_struct('latitude', degrees(asin(_sine)),
            'longitude', pmod({origin}.longitude + degrees({delta_lon}) + 180D, 360D) - 180D)""",
        _sine=f"sin({lat_rad}) * cos({angular_distance}) + cos({lat_rad}) * sin({angular_distance}) * cos({bearing_rad})",
    )


def tile_x(longitude: str, zoom: str) -> str:
    """Return the web map tile column."""
    return f"int(floor(pow(2D, {zoom}) * ({longitude} + 180D) / 360D))"


def tile_y(latitude: str, zoom: str) -> str:
    """Return the web map tile row, counted from the north."""
    mercator = f"ln(tan(radians({latitude})) + 1D / cos(radians({latitude})))"
    return f"int(floor(pow(2D, {zoom}) * (1D - {mercator} / pi()) / 2D))"
