"""Conversion between well-known text (WKT) and the shape column."""

from landloom.functions import albers, shapes
from landloom.functions.sqltext import let


def _list_pattern(item: str, at_least: int = 1) -> str:
    return rf"\s*+\({item}(?:,{item}){{{at_least - 1},}}+\)\s*+"


# Patterns for 2D WKT. Possessive quantifiers keep matching linear in the input length
# and avoid stack overflows, regardless of the number of vertices.
_NUMBER = r"[-+]?+(?:\d++\.?+\d*+|\.\d++)(?:e[-+]?+\d++)?+"
_PAIR = rf"\s*+{_NUMBER}\s++{_NUMBER}\s*+"
_POINT = rf"\s*+\({_PAIR}\)\s*+"
_LINE = _list_pattern(_PAIR, at_least=2)
_POLYGON = _list_pattern(_list_pattern(_PAIR, at_least=4))
_GEOMETRY_PATTERNS = {
    "POLYGON": _POLYGON,
    "LINESTRING": _LINE,
    "POINT": _POINT,
    "MULTIPOLYGON": _list_pattern(_POLYGON),
    "MULTILINESTRING": _list_pattern(_LINE),
    "MULTIPOINT": f"{_list_pattern(_POINT)}|{_list_pattern(_PAIR)}",
}


def _parse_geometry_type(text: str) -> str:
    when_clauses = " ".join(
        rf"WHEN {text} RLIKE r'(?i)\A\s*+{geom_type}(?:\s++EMPTY\s*+|{pattern})\z' THEN '{geom_type}'"
        for geom_type, pattern in _GEOMETRY_PATTERNS.items()
    )
    return f"CASE {when_clauses} END"


def _parse_members(text: str, geom_type: str) -> str:
    member_delimiter = rf"CASE {geom_type} WHEN 'MULTIPOINT' THEN ',' WHEN 'MULTILINESTRING' THEN r'\)\s*,' ELSE r'\)\s*\)\s*,' END"
    path = let(
        """named_struct('x', filter(_numbers, (_number, _at) -> _at % 2 = 0),
                        'y', filter(_numbers, (_number, _at) -> _at % 2 = 1))""",
        _numbers=r"CAST(regexp_extract_all(_path_text, r'[-+.0-9][-+.0-9eE]*', 0) AS array<double>)",
    )
    return rf"""transform(IF(contains({text}, '('), split({text}, {member_delimiter}), array()), _member_text ->
        transform(split(_member_text, r'\)\s*,'), _path_text -> {path}))"""


def parse(text: str, srid: int = albers.SRID) -> str:
    """Parse WKT into a shape with the given ``srid``, returning null for null or malformed input.

    Accepts a single 2D POINT, LINESTRING, POLYGON or MULTI geometry, including EMPTY ones, in any case
    and spacing. Lines need at least two points; rings need at least four and must be closed.
    """
    has_open_ring = f"""exists({shapes.paths("_read")}, _ring ->
        _ring.x[0] != element_at(_ring.x, -1) OR _ring.y[0] != element_at(_ring.y, -1))"""
    has_overflow = "greatest(-_read.min_x, -_read.min_y, _read.max_x, _read.max_y) = double('Infinity')"
    validated_shape = let(
        f"IF({has_overflow} OR ({shapes.is_polygon('_read')} AND {has_open_ring}), NULL, _read)",
        _read=shapes.make_shape("_kind", _parse_members(text, "_kind"), srid),
    )
    return let(
        f"CASE WHEN _kind IS NOT NULL THEN {validated_shape} END",
        _kind=_parse_geometry_type(text),
    )


def status(text: str, shape: str) -> str:
    """Return the parse status: 'missing', 'unreadable', 'empty' or 'usable'."""
    return f"""CASE WHEN {text} IS NULL THEN 'missing' WHEN {shape} IS NULL THEN 'unreadable'
        WHEN {shapes.is_non_empty(shape)} THEN 'usable' ELSE 'empty' END"""


def write(geom_type: str, members: str) -> str:
    """Serialize a geometry type and its members to WKT. Coordinates round-trip through :func:`parse`."""
    path_wkt = "concat('(', array_join(zip_with(_path.x, _path.y, (_x, _y) -> concat(_x, ' ', _y)), ', '), ')')"
    member_wkt = let(
        f"IF(endswith({geom_type}, 'POLYGON'), concat('(', _paths_text, ')'), _paths_text)",
        _paths_text=f"array_join(transform(_member, _path -> {path_wkt}), ', ')",
    )
    return let(
        f"""concat({geom_type}, ' ', CASE WHEN _body = '' THEN 'EMPTY'
            WHEN startswith({geom_type}, 'MULTI') THEN concat('(', _body, ')') ELSE _body END)""",
        _body=f"array_join(transform({members}, _member -> {member_wkt}), ', ')",
    )
