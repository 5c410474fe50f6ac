"""Plain Python reference implementations of the geocoder and the permit locator."""

import re
from collections import Counter, namedtuple
from fractions import Fraction
from functools import cache
from statistics import fmean

import numpy as np

from tests.support import geometry
from tests.support.compare import group_by_key

Match = namedtuple(
    "Match",
    "stage record_ord authorization_id project_location place_name latitude longitude distance pid shape",
)
Located = namedtuple(
    "Located",
    "permit harvest road district name by_shape nr_region nr_district latitude longitude",
)

PARCEL_ID_PATTERN = re.compile(
    r"Private Land - Parcel ID:\s*([^\r\n]*?)\s*- Legal Description:", re.ASCII
)


def jaro(left, right):
    """Compute the exact Jaro distance directly from its definition."""
    if left == right:
        return Fraction(0)
    window_radius = max(0, max(len(left), len(right)) // 2 - 1)
    matched = {}
    for i, char in enumerate(left):
        window = range(
            max(0, i - window_radius), min(len(right), i + window_radius + 1)
        )
        if (
            j := next(
                (j for j in window if right[j] == char and j not in matched), None
            )
        ) is not None:
            matched[j] = char
    if not matched:
        return Fraction(1)
    m = len(matched)
    h = sum(char != right[j] for char, j in zip(matched.values(), sorted(matched)))
    return (
        1
        - (Fraction(m, len(left)) + Fraction(m, len(right)) + (m - Fraction(h, 2)) / m)
        / 3
    )


def find_similar_names(texts, names, threshold):
    """Map each text to its (distance, name) pairs within the threshold, prefiltering names by character overlap."""
    names = sorted(names)
    alphabet = sorted({char for name in names for char in name.lower()})
    char_counts = {
        char: np.array([name.lower().count(char) for name in names])
        for char in alphabet
    }
    lengths = np.array([len(name.lower()) for name in names])
    matches = {}
    for text in texts:
        overlap = sum(
            np.minimum(char_counts.get(char, 0), count)
            for char, count in Counter(text.lower()).items()
        )
        candidates = np.flatnonzero(
            overlap
            >= float(1 - 3 * threshold) * np.maximum(lengths, len(text.lower())) - 1e-6
        )
        matches[text] = [
            (distance, names[i])
            for i in candidates
            if (distance := jaro(text.lower(), names[i].lower())) <= threshold
        ]
    return matches


def first_row_per_key(rows, key_fn):
    """Map each non-null key to its row with the lowest src_ord."""
    return {
        key_fn(row): row
        for row in sorted(rows, key=lambda row: -row.src_ord)
        if key_fn(row) is not None
    }


def _split_exact_matches(tables):
    places = first_row_per_key(
        tables.place_names, lambda place: place.geographical_name
    )
    geocoded_names = {
        name for name, place in places.items() if place.latitude is not None
    }
    exact = [
        record
        for record in tables.authorizations
        if record.project_location in geocoded_names
    ]
    matched_ids = {record.authorization_id for record in exact}
    return (
        places,
        exact,
        [
            record
            for record in tables.authorizations
            if record.authorization_id not in matched_ids
        ],
    )


@cache
def ranked_candidates(tables):
    """Return (distance, record, place) candidates, best first, for each authorization without an exact match."""
    places, _, unmatched = _split_exact_matches(tables)
    similar_names = find_similar_names(
        {record.project_location for record in unmatched} - {None},
        places,
        Fraction(1, 20),
    )
    candidates = [
        (distance, record, places[name])
        for record in unmatched
        for distance, name in similar_names.get(record.project_location, [])
    ]
    candidates.sort(
        key=lambda candidate: (
            candidate[0],
            candidate[1].record_ord,
            candidate[2].geographical_name,
        )
    )
    return list(
        group_by_key(
            candidates, lambda candidate: candidate[1].authorization_id
        ).values()
    )


def reference_cascade(tables):
    places, exact, unmatched = _split_exact_matches(tables)
    parcels = first_row_per_key(tables.parcels, lambda parcel: parcel.pid)
    matches = [
        Match(
            "exact", *record[:3], *places[record.project_location][1:], None, None, None
        )
        for record in exact
    ]
    for (distance, record, place), *_ in ranked_candidates(tables):
        matches.append(
            Match("fuzzy", *record[:3], *place[1:], float(distance), None, None)
        )
    for record in unmatched:
        pid_match = PARCEL_ID_PATTERN.search(record.project_location or "")
        if pid_match and len(pid_text := pid_match[1].replace("-", "")) == 9:
            pid = int(pid_text) if pid_text.isascii() and pid_text.isdigit() else None
            matches.append(
                Match(
                    "parcel",
                    *record[:3],
                    None,
                    None,
                    None,
                    None,
                    pid,
                    parcels[pid].shape if pid in parcels else None,
                )
            )
    return matches


def as_regex(name):
    """Compile a lowercased place name to a regex, treating it as a SQL LIKE pattern."""
    wildcards = {"%": ".*", "_": "."}
    return re.compile(
        re.sub(
            r"\\?.",
            lambda token: wildcards.get(token[0]) or re.escape(token[0][-1]),
            name.lower(),
            flags=re.S,
        ),
        re.S,
    )


def mean(values):
    non_null = [value for value in values if value is not None]
    return fmean(non_null) if non_null else None


def layer(tables, name):
    return sorted(row for row in tables.boundaries if row.layer == name)


def build_name_matcher(tables):
    """Build a function that returns (name, mean latitude, mean longitude) for each name matching a location."""
    places_by_name = group_by_key(
        tables.place_names, lambda place: place.geographical_name
    )
    mean_coords = [
        (name, mean(p.latitude for p in places), mean(p.longitude for p in places))
        for name, places in places_by_name.items()
        if name is not None
    ]
    lookup = group_by_key(
        mean_coords,
        lambda place: None if re.search(r"[%_\\]", place[0]) else place[0].lower(),
    )
    patterns = [(as_regex(place[0]), place) for place in lookup[None]]
    return cache(
        lambda text: (
            []
            if text is None
            else lookup[text.lower()]
            + [place for regex, place in patterns if regex.fullmatch(text.lower())]
        )
    )


def shape_pairs(tables):
    """Yield each permit with its (harvest, road, selected WKT) combinations."""
    harvests_by_key = group_by_key(
        (row for row in tables.harvest_shapes if row.hva_skey is not None),
        lambda row: row.hva_skey,
    )
    roads_by_guid = group_by_key(
        (row for row in tables.road_shapes if row.road_section_guid is not None),
        lambda row: row.road_section_guid.lower(),
    )
    for permit in tables.permits:
        guid = (
            None if permit.road_section_guid is None else permit.road_section_guid.hex()
        )
        pairs = [
            (harvest, road)
            for harvest in harvests_by_key[permit.hva_skey] or [None]
            for road in roads_by_guid[guid] or [None]
        ]
        yield permit, [
            (
                *pair,
                next(
                    (
                        row.geometry
                        for row in pair
                        if row and geometry.parse(row.geometry)
                    ),
                    None,
                ),
            )
            for pair in pairs
        ]


@cache
def located_permits(tables, jts):
    """Return one list of Located rows for each permit row."""
    match_names = build_name_matcher(tables)
    districts = layer(tables, "district")
    find_districts = cache(
        lambda wkt: [
            district for district in districts if jts.contains(district.geometry, wkt)
        ]
    )

    def locate_permit(permit, harvest, road, wkt):
        point = geometry.representative_point(wkt)
        for district in find_districts(wkt) or [None]:
            labels = (
                (district.region_name, district.district_name)
                if district
                else (permit.ats_region_name, None)
            )
            for name, *coords in match_names(permit.location) or [(None, None, None)]:
                yield Located(
                    permit,
                    harvest,
                    road,
                    district,
                    name,
                    bool(point),
                    *labels,
                    *(geometry.to_degrees(point) if point else coords),
                )

    return [
        [
            row
            for combination in combinations
            for row in locate_permit(permit, *combination)
        ]
        for permit, combinations in shape_pairs(tables)
    ]


def located_rows(tables, jts):
    return [row for rows in located_permits(tables, jts) for row in rows]


def located_table(tables, jts):
    """Return rows of the permit columns followed by region, district, latitude and longitude."""
    return [(*row.permit, *row[-4:]) for row in located_rows(tables, jts)]
