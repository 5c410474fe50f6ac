"""Convert between EPSG:3005 coordinates in metres and latitude/longitude in degrees.

Uses the ellipsoidal Albers equal-area conic formulas from Snyder, *Map Projections: A Working
Manual* (1987), chapter 14. The inverse projection is non-iterative: it uses the series from Karney,
"On auxiliary latitudes" (2023), which is accurate to a micrometre. No datum shift is applied.
"""

import math

from landloom.functions.sqltext import let

# EPSG:3005 projection parameters on the GRS80 ellipsoid.
SRID = 3005
SEMI_MAJOR_AXIS = 6378137.0
INVERSE_FLATTENING = 298.257222101
STANDARD_PARALLELS = (50.0, 58.5)
ORIGIN_LATITUDE = 45.0
ORIGIN_LONGITUDE = -126.0
FALSE_EASTING = 1000000.0

_E2 = (2 - 1 / INVERSE_FLATTENING) / INVERSE_FLATTENING
_E = math.sqrt(_E2)


def _q(latitude: float) -> float:
    sin_lat = math.sin(math.radians(latitude))
    return (1 - _E2) * (
        sin_lat / (1 - _E2 * sin_lat**2) + math.atanh(_E * sin_lat) / _E
    )


def _m_squared(latitude: float) -> float:
    sin_lat = math.sin(math.radians(latitude))
    return (1 - sin_lat**2) / (1 - _E2 * sin_lat**2)


_SOUTH, _NORTH = STANDARD_PARALLELS
_N = (_m_squared(_SOUTH) - _m_squared(_NORTH)) / (_q(_NORTH) - _q(_SOUTH))
_C = _m_squared(_SOUTH) + _N * _q(_SOUTH)
_SCALE = SEMI_MAJOR_AXIS / _N
_ORIGIN_RADIUS = _SCALE * math.sqrt(_C - _N * _q(ORIGIN_LATITUDE))

# Authalic-to-geodetic latitude series: coefficients of sin(k * latitude), in powers of the third flattening.
_F3 = 1 / (2 * INVERSE_FLATTENING - 1)
_AUTHALIC_SERIES = {
    2: 4 / 3 * _F3 + 4 / 45 * _F3**2 - 16 / 35 * _F3**3 - 2582 / 14175 * _F3**4,
    4: 46 / 45 * _F3**2 + 152 / 945 * _F3**3 - 11966 / 14175 * _F3**4,
    6: 3044 / 2835 * _F3**3 + 3802 / 14175 * _F3**4,
    8: 6059 / 4725 * _F3**4,
}


def longitude(x: str, y: str) -> str:
    """Return the longitude in degrees east of Greenwich, in the range [-180, 180)."""
    delta_lon = (
        f"degrees(atan2({x} - {FALSE_EASTING}D, {_ORIGIN_RADIUS}D - {y})) / {_N}D"
    )
    return f"(pmod({ORIGIN_LONGITUDE + 180}D + {delta_lon}, 360D) - 180D)"


def latitude(x: str, y: str) -> str:
    """Return the latitude in degrees north of the equator, clamped at the poles."""
    radius_squared = (
        f"(pow({x} - {FALSE_EASTING}D, 2D) + pow({_ORIGIN_RADIUS}D - {y}, 2D))"
    )
    sin_authalic = f"({_C}D - {radius_squared} / {_SCALE**2}D) / {_N * _q(90)}D"
    authalic = f"asin(greatest(-1D, least(1D, {sin_authalic})))"
    series = " + ".join(
        f"{coeff}D * sin({order}D * {authalic})"
        for order, coeff in _AUTHALIC_SERIES.items()
    )
    return f"IF({x} IS NULL OR {y} IS NULL, NULL, degrees({authalic} + {series}))"


def lat_lon_columns(point: str) -> list[str]:
    """Return ``latitude`` and ``longitude`` columns for a ``struct<x, y>`` point in metres."""
    x, y = f"{point}.x", f"{point}.y"
    return [f"{latitude(x, y)} AS latitude", f"{longitude(x, y)} AS longitude"]


def project(lat: str, lon: str) -> str:
    """Project a latitude and longitude to a ``struct<x, y>`` point in metres."""
    return let(
        f"""named_struct('x', {FALSE_EASTING}D + _radius * sin(_angle),
                         'y', {_ORIGIN_RADIUS}D - _radius * cos(_angle))""",
        _sine=f"sin(radians({lat}))",
        _radius=f"""{_SCALE}D * sqrt({_C}D - {_N * (1 - _E2)}D
            * (_sine / (1D - {_E2}D * _sine * _sine) + atanh({_E}D * _sine) / {_E}D))""",
        _angle=f"{_N}D * radians(pmod({lon} + {180 - ORIGIN_LONGITUDE}D, 360D) - 180D)",
    )
