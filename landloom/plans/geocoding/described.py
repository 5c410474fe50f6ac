"""Geocoding of relative location descriptions, such as '8 km NE of Some Lake'."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from landloom.functions import sphere, text
from landloom.functions.sqltext import with_computed_columns, let
from landloom.operators.lookup import Lookup
from landloom.operators.phrase_join import find_mentions
from landloom.operators.picking import first_per_key
from landloom.sources.datasets import read_table
from landloom.workspace import materialize, run_concurrently

# Compass points clockwise from north, and conversion factors from distance units to metres.
COMPASS = [
    "n",
    "nne",
    "ne",
    "ene",
    "e",
    "ese",
    "se",
    "sse",
    "s",
    "ssw",
    "sw",
    "wsw",
    "w",
    "wnw",
    "nw",
    "nnw",
]
UNITS_M = {
    r"km|kilomet(?:re|er)s?": 1000.0,
    r"mi|miles?": 1609.344,
    r"m|met(?:re|er)s?": 1.0,
}

# Words that indicate proximity to a place. Without one, a single mention is usually a misspelt longer name.
PROXIMITY_WORDS = [
    "near",
    "nearby",
    "area",
    "vicinity",
    "around",
    "close",
    "beside",
    "adjacent",
    "by",
    "at",
    "off",
    "of",
]

# Uncertainty radius for 'near' descriptions, and the uncertainty of a compass bearing
# as a fraction of the stated distance.
NEAR_M = 5000.0
BEARING_SPREAD = 0.4

_NUMBER = (
    r"(?:\d+ )?\d+/\d+|\d{1,3}(?:,\d{3})+(?:\.\d+)?|(?:\d+|(?<![\p{L}.]))\.\d+|\d+"
)
_HEADING = r"[a-z]*(?:[ -][a-z]+){0,2}?"
_DISTANCE = rf"(?<![\d/])(?<!\d[.,])({_NUMBER})\s*({'|'.join(UNITS_M)})\b\.?"
_OFFSET = rf"{_DISTANCE}\s*(?:to the\s)?({_HEADING})\s*\b(?:of|from)\s"
_WORD = r"[\p{L}\p{M}\p{Nd}]+"


def _find_place_mentions(records: DataFrame, places: DataFrame) -> DataFrame:
    """Join each record to the place names mentioned in its location, excluding whole-text matches."""
    names = places.select("src_ord", "place_name")
    matches = find_mentions(
        records, "record_ord", "project_location", names, "place_name", "src_ord"
    ).drop("src_ord")
    mentions = matches.join(records.hint("merge"), "record_ord")
    return mentions.where(f"word_count < regexp_count(project_location, r'{_WORD}')")


def _parse_number(number: str) -> str:
    """Build a SQL expression that parses a number such as '1,500', '.5', '1/2' or '2 1/2'."""
    term = let(
        "try_divide(try_cast(_sides[0] AS double), coalesce(try_cast(get(_sides, 1) AS double), 1D))",
        _sides="split(_term, '/')",
    )
    return f"aggregate(split(replace({number}, ','), ' '), 0D, (_sum, _term) -> _sum + {term})"


def _with_offset(mentions: DataFrame) -> DataFrame:
    """Add ``distance_m`` and ``bearing`` from the last offset phrase before each mention.

    ``words_apart`` counts the words between the two; ``after_between`` flags mentions that follow 'between'.
    """
    phrase_ends = let(
        f"transform(_parts, (_part, _at) -> regexp_count(array_join(slice(_parts, 1, _at + 1), ''), r'{_WORD}'))",
        _parts=rf"regexp_extract_all(lower(project_location), r'(?s)\G.*?{_OFFSET}', 0)",
    )
    number, unit, heading = (
        f"get(regexp_extract_all(lower(project_location), r'{_OFFSET}', {group}), size(earlier_ends) - 1)"
        for group in (1, 2, 3)
    )
    unit_cases = " ".join(
        rf"WHEN {unit} RLIKE r'\A(?:{regex})\z' THEN {factor}D"
        for regex, factor in UNITS_M.items()
    )
    initials = f"regexp_replace({heading}, 'orth|outh|ast|est|due|[ -]', '')"
    compass_position = f"array_position(array{tuple(COMPASS)}, {initials})"
    return with_computed_columns(
        mentions, earlier_ends=f"filter({phrase_ends}, _end -> _end < word_position)"
    ).selectExpr(
        *mentions.columns,
        f"{_parse_number(number)} * CASE {unit_cases} END AS distance_m",
        f"(nullif({compass_position}, 0) - 1) * {360 / len(COMPASS)}D AS bearing",
        "word_position - array_max(earlier_ends) - 1 AS words_apart",
        f"word_position > nullif(array_position({text.words('project_location')}, 'between'), 0) AS after_between",
    )


def _estimate_region_centres(records: DataFrame, places: DataFrame) -> Lookup:
    """Estimate each declared region's centre from its records that match an unambiguous place name."""
    per_name = places.groupBy("place_name").agg(
        expr("min(spot) AS spot"), expr("count(*) AS namesakes")
    )
    matched = Lookup.of(per_name.where("namesakes = 1")).join(
        records, {"place_name": "project_location"}
    )
    centre = "struct(avg(spot.latitude) AS latitude, avg(spot.longitude) AS longitude) AS centre"
    return Lookup.of(matched.groupBy("region").agg(expr(centre)))


def _disambiguate_places(
    mentions: DataFrame, places: Lookup, centres: Lookup
) -> DataFrame:
    """Add the ``spot`` of the matching place nearest the declared region's centre, falling back to source order."""
    keys = ["place_name", "region"]
    candidates = places.join(
        centres.join(mentions.select(*keys).distinct(), "region", "left"), "place_name"
    )
    best_matches = first_per_key(
        candidates, keys, [sphere.haversine_distance("spot", "centre"), "src_ord"]
    )
    return Lookup.of(best_matches.select(*keys, "spot")).join(
        mentions, keys, null_safe=True
    )


def _resolve_point_per_record(mentions: DataFrame) -> DataFrame:
    offset_uncertainty = f"distance_m * IF(bearing IS NULL, 1D, {BEARING_SPREAD}D)"
    sort_key = f"IF(distance_m IS NULL, NULL, struct(words_apart > 1, {offset_uncertainty}, word_position))"
    window = f"OVER (PARTITION BY record_ord ORDER BY {sort_key} NULLS LAST, after_between DESC, word_position)"
    best_mentions = mentions.selectExpr(
        "*",
        f"row_number() {window} AS mention",
        f"lead(struct(place_name, spot, after_between)) {window} AS second",
    ).where("mention = 1")
    method = f"""CASE WHEN distance_m IS NOT NULL THEN IF(bearing IS NULL, 'distance', 'offset')
        WHEN after_between AND second.after_between THEN 'between'
        WHEN arrays_overlap({text.words("project_location")}, array{tuple(PROXIMITY_WORDS)}) THEN 'near' END"""
    destination = sphere.destination_point("spot", "bearing", "distance_m")
    midpoint = """struct((spot.latitude + second.spot.latitude) / 2D AS latitude,
        (spot.longitude + second.spot.longitude) / 2D AS longitude)"""
    position = f"CASE method WHEN 'offset' THEN {destination} WHEN 'between' THEN {midpoint} ELSE spot END"
    uncertainty = f"""CASE method WHEN 'near' THEN {NEAR_M}D
        WHEN 'between' THEN {sphere.haversine_distance("spot", "second.spot")} / 2D ELSE {offset_uncertainty} END"""
    resolved = with_computed_columns(
        best_mentions, method=method, placed=position
    ).where("method IS NOT NULL")
    return resolved.selectExpr(
        "record_ord",
        "authorization_id",
        "project_location",
        "method",
        "place_name",
        "IF(method = 'between', second.place_name, NULL) AS second_place_name",
        "IF(method IN ('offset', 'distance'), distance_m, NULL) AS distance_m",
        "IF(method = 'offset', bearing, NULL) AS bearing_degrees",
        "placed.latitude",
        "placed.longitude",
        f"{uncertainty} AS uncertainty_m",
    )


def geocode_descriptions(records: DataFrame, place_names: DataFrame) -> DataFrame:
    """Return one geocoded row per record whose location is described relative to one or two named places.

    ``method`` records how the point was derived: 'offset' (a distance and bearing from ``place_name``),
    'distance' (no usable bearing, e.g. upstream, so the place's own coordinates are used), 'between'
    (the midpoint with ``second_place_name``) or 'near'. ``uncertainty_m`` is an approximate error radius.
    Ambiguous names resolve to the place closest to the record's declared region. If several distances are
    stated, those directly followed by a known place take priority, then the one with the lowest uncertainty.
    """
    places = place_names.dropna().selectExpr(
        "src_ord",
        "geographical_name AS place_name",
        "struct(latitude, longitude) AS spot",
    )
    records = records.selectExpr(
        "record_ord",
        "authorization_id",
        "project_location",
        f"{text.normalize_label('ats_region_name')} AS region",
    )
    mentions, place_lookup, centres = run_concurrently(
        records.sparkSession,
        lambda: materialize(_with_offset(_find_place_mentions(records, places))),
        lambda: Lookup.of(places),
        lambda: _estimate_region_centres(records, places),
    )
    return _resolve_point_per_record(
        _disambiguate_places(mentions, place_lookup, centres)
    )


def geocode_described_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode authorizations whose locations are described by distances, bearings or nearby places."""
    return geocode_descriptions(
        read_table(spark, data_dir, "authorizations"),
        read_table(spark, data_dir, "place_names"),
    )
