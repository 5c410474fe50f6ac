"""Test the geocoding jobs against row-by-row Python references, on the sample tables and edge-case names."""

from collections import Counter
from fractions import Fraction

import pytest

from landloom.plans.geocoding import cascade, gazetteer, texts
from landloom.plans.geocoding.described import geocode_described_locations
from landloom.plans.geocoding.geocoder import Geocoder
from landloom.sources.datasets import read_table
from tests.support import geometry, matching
from tests.support.compare import assert_rows, connected_components, group_by_key
from tests.support.tables import make_tables


def make_parcel_description(pid):
    return f"Private Land - Parcel ID: {pid} - Legal Description: LOT 1"


@pytest.fixture(scope="module")
def awkward_tables(spark, tmp_path_factory):
    places = [
        ("Hope", 49.0, -121.0),
        ("Hope", 51.0, -123.0),
        ("Twin", 52.0, -120.0),
        ("TWIN", 53.0, -119.0),
        ("Kamloops", 50.5, -120.5),
        ("Unplaced Creek", None, -120.0),
        ("Unplaced Creek", 50.0, -120.0),
        ("No Longitude", 50.0, None),
        ("abcdefghij", 54.0, -126.0),
        ("", 55.0, -125.0),
        (None, 56.0, -124.0),
    ]
    records = [
        (1, "Hope"),
        (1, "Kamlops"),
        (2, "HOPE"),
        (3, "twin"),
        (4, "Kamlops"),
        (4, "kamloops"),
        (4, make_parcel_description("012-345-678")),
        (5, "Unplaced Creek"),
        (6, "No Longitude"),
        (7, "bcadefghij"),
        (8, "Hope "),
        (9, None),
        (10, " \t"),
        (11, ""),
        *(
            (authorization_id, make_parcel_description(pid))
            for authorization_id, pid in enumerate(
                ["012-345-678", "999-999-999", "ABC-DEF-GHI", "12-345", ""], start=20
            )
        ),
        *[(None, "Kamlooops")] * 40,
    ]
    west, east = (
        f"POLYGON (({x} 0, {x + 500000} 0, {x + 500000} 2000000, {x} 2000000, {x} 0))"
        for x in (800000, 1300000)
    )
    return make_tables(
        tmp_path_factory.mktemp("names"),
        place_names=[(src_ord, *place) for src_ord, place in enumerate(places)],
        authorizations=[
            (record_ord, *record, None, None, " west ")
            for record_ord, record in enumerate(records)
        ],
        parcels=[
            (2, 12345678, "POINT (1 1)"),
            (1, 12345678, "POINT (1200000 400000)"),
            (3, None, "POINT (2 2)"),
        ],
        boundaries=[
            (1, "region", "West", None, west),
            (2, "region", "East", None, east),
            (4, "district", "West", "B", west),
            (3, "district", "West", "A", west),
        ],
    )


@pytest.fixture(params=["sample", "awkward"])
def world(request):
    """Return the sample tables, or the edge-case tables with the large-input code paths forced."""
    if request.param == "sample":
        return request.getfixturevalue("tables")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_tables")


def test_geocode_cascade(spark, world):
    assert_rows(
        cascade.geocode_cascade(spark, world.folder),
        matching.reference_cascade(world),
        tolerance=0,
    )


@pytest.mark.parametrize(
    "job, stage, columns",
    [
        (cascade.best_fuzzy_match, "fuzzy", ["record_ord", "place_name", "latitude"]),
        (cascade.geocode_parcel, "parcel", ["record_ord", "pid", "shape"]),
    ],
)
def test_standalone_stage_matches_cascade_stage(
    spark, awkward_tables, job, stage, columns
):
    expected = [
        [getattr(match, column) for column in columns]
        for match in matching.reference_cascade(awkward_tables)
        if match.stage == stage
    ]
    assert_rows(job(spark, awkward_tables.folder).select(*columns), expected)


def test_geocode_json_preserves_extra_columns(spark, awkward_tables, tmp_path):
    (tmp_path / "records.json").write_text(
        """[{"AUTHORIZATION_ID": 1, "PROJECT_LOCATION": "Hope", "PROJECT_ID": 70},
            {"AUTHORIZATION_ID": 2, "PROJECT_LOCATION": "Kamlops", "PROJECT_ID": 80}]"""
    )
    geocoder = Geocoder(
        *(
            read_table(spark, awkward_tables.folder, name)
            for name in ("place_names", "parcels")
        )
    )
    exact_df, fuzzy_df, parcel_df = geocoder.geocode_json(spark, str(tmp_path))
    assert_rows(
        exact_df.select("project_id", "latitude", "match_type"), [(70, 49.0, "exact")]
    )
    assert_rows(
        fuzzy_df.select("project_id", "place_name", "jaro_winkler"),
        [(80, "Kamloops", 1 / 24)],
    )
    assert parcel_df.isEmpty()


def test_geocode_fuzzy(spark, world):
    expected = [
        (
            record.record_ord,
            place.geographical_name,
            *record[1:3],
            place.latitude,
            place.longitude,
            float(distance),
            rank,
        )
        for candidates in matching.ranked_candidates(world)
        for rank, (distance, record, place) in enumerate(candidates, start=1)
    ]
    assert_rows(cascade.geocode_fuzzy(spark, world.folder), expected, tolerance=0)


def test_geocode_unmatched(spark, world):
    def get_unmatched_reason(location):
        return (
            "blank"
            if not (location or "").encode().strip()
            else "parcel" if matching.PARCEL_ID_PATTERN.search(location) else "name"
        )

    matched_ids = {
        match.authorization_id
        for match in matching.reference_cascade(world)
        if match.stage != "parcel" or match.shape is not None
    }
    unmatched_records = (
        record
        for record in world.authorizations
        if record.authorization_id not in matched_ids
    )
    expected = [
        (
            location,
            len(records),
            len({record.authorization_id for record in records} - {None}),
            min(records).record_ord,
            get_unmatched_reason(location),
        )
        for location, records in group_by_key(
            unmatched_records, lambda record: record.project_location
        ).items()
    ]
    assert_rows(cascade.geocode_unmatched(spark, world.folder), expected)


def test_authorization_locations(spark, world, jts):
    best_by_id = {
        record.authorization_id: ("none", None, None, None, None, None)
        for record in world.authorizations
    }
    for match in sorted(matching.reference_cascade(world), reverse=True):
        lat_lon = (
            geometry.to_degrees(geometry.representative_point(match.shape))
            if match.stage == "parcel"
            else (match.latitude, match.longitude)
        )
        if None not in lat_lon:
            labels = (
                row[2:4]
                for row in matching.layer(world, "district")
                if jts.holds(row.geometry, geometry.to_metres(*lat_lon))
            )
            best_by_id[match.authorization_id] = (
                match.stage,
                match.record_ord,
                *lat_lon,
                *next(labels, (None, None)),
            )
    assert_rows(
        cascade.authorization_locations(spark, world.folder),
        [(key, *row) for key, row in best_by_id.items() if key is not None],
    )


def test_geocode_by_declared_region(spark, world, jts):
    places_by_name = group_by_key(
        sorted(place for place in world.place_names if None not in place),
        lambda place: place.geographical_name,
    )
    regions_by_name = group_by_key(
        matching.layer(world, "region"), lambda row: row.region_name.strip(" ").lower()
    )
    expected = []
    for record in world.authorizations:
        if candidates := places_by_name[record.project_location]:
            declared_regions = regions_by_name[
                record.ats_region_name and record.ats_region_name.strip(" ").lower()
            ]
            places_in_region = [
                place
                for place in candidates
                if any(
                    jts.holds(row.geometry, geometry.to_metres(*place[2:]))
                    for row in declared_regions
                )
            ]
            place = (places_in_region or candidates)[0]
            expected.append(
                (
                    record.record_ord,
                    place.src_ord,
                    *place[2:],
                    len(candidates),
                    len(places_in_region),
                )
            )
    assert_rows(texts.geocode_by_declared_region(spark, world.folder), expected)


def test_score_name_pairs(spark, tables):
    pairs = {(permit.location, permit.project_location) for permit in tables.permits}
    scored_pairs = [
        (a, b, matching.jaro(a.lower(), b.lower()))
        for a, b in pairs
        if None not in (a, b)
    ]
    expected = [
        (a, b, float(distance), distance <= Fraction(1, 20))
        for a, b, distance in scored_pairs
    ]
    assert_rows(texts.score_name_pairs(spark, tables.folder), expected, tolerance=0)


def test_approx_wide_fuzzy_match_has_full_recall(spark, tables):
    names = {place.geographical_name for place in tables.place_names} - {None}
    unmatched_locations = (
        {record.project_location for record in tables.authorizations} - names - {None}
    )
    similar_names = matching.find_similar_names(
        unmatched_locations, names, Fraction(1, 10)
    )
    assert_rows(
        texts.approx_wide_fuzzy_match(spark, tables.folder),
        [
            (location, name, float(d))
            for location in similar_names
            for d, name in similar_names[location]
        ],
    )


def test_place_name_variants(spark, world):
    counts = Counter(
        place.geographical_name
        for place in world.place_names
        if place.geographical_name is not None
    )
    matches = matching.find_similar_names(counts, counts, Fraction(1, 20))
    groups = connected_components(
        counts, [(name, other) for name in matches for _, other in matches[name]]
    )
    expected = [
        (name, min(group, key=lambda member: (-counts[member], member)), len(group))
        for name, group in groups.items()
    ]
    assert_rows(gazetteer.place_name_variants(spark, world.folder), expected)


def test_geocode_described_locations(spark, tmp_path):
    descriptions = [
        "10 km north of Hope Lake",
        "Camp by Tall Peak, 2.5 miles South-West of hope lake.",
        "1,500 m ESE of Tall Peak",
        "7 km upstream of Tall Peak",
        "Between Hope Lake and Tall Peak",
        "Near Tall Peak",
        "Tall Peak",
        "Tall Peak Cerek",
        "5 km west of Nowhere",
        ".5 km north of Tall Peak",
        "1/2 mile east of Tall Peak",
        "Camp, 2 1/4 km east of Tall Peak",
        "12 km to the north of Tall Peak",
        "Near Tall Peak, office in Hope Lake",
        None,
    ]
    tables = make_tables(
        tmp_path,
        place_names=[
            (1, "Hope Lake", 58.0, -130.0),
            (2, "Hope Lake", 50.0, -120.0),
            (3, "Tall Peak", 50.2, -120.4),
        ],
        authorizations=[
            (i, i, text, None, None, "South") for i, text in enumerate(descriptions)
        ],
    )
    rows = sorted(geocode_described_locations(spark, tables.folder).collect())
    assert [
        (row.method, row.place_name, row.distance_m, row.bearing_degrees)
        for row in rows
    ] == [
        ("offset", "Hope Lake", 10000.0, 0.0),
        ("offset", "Hope Lake", 4023.36, 225.0),
        ("offset", "Tall Peak", 1500.0, 112.5),
        ("distance", "Tall Peak", 7000.0, None),
        ("between", "Hope Lake", None, None),
        ("near", "Tall Peak", None, None),
        ("offset", "Tall Peak", 500.0, 0.0),
        ("offset", "Tall Peak", 804.672, 90.0),
        ("offset", "Tall Peak", 2250.0, 90.0),
        ("offset", "Tall Peak", 12000.0, 0.0),
        ("near", "Tall Peak", None, None),
    ]
    positions = [(row.latitude, row.longitude) for row in rows]
    assert positions[0] == pytest.approx((50.089932, -120.0))
    assert positions[1] < (50.0, -120.0) and geometry.great_circle_distance(
        *positions[1], 50.0, -120.0
    ) == pytest.approx(4023.36)
    assert positions[3:6] == [
        (50.2, -120.4),
        pytest.approx((50.1, -120.2)),
        (50.2, -120.4),
    ]


def test_each_distance_is_paired_with_its_reference_place(spark, tmp_path):
    expected = {
        "5 km west of Nowhere and 3 km north of Tall Peak": ("Tall Peak", 3000.0, 0.0),
        "40 km east of Hope Lake, 2 km south of Tall Peak": (
            "Tall Peak",
            2000.0,
            180.0,
        ),
        "2 km south of Tall Peak,\n40 km east of Hope Lake": (
            "Tall Peak",
            2000.0,
            180.0,
        ),
        "9 km east of Hope Lake, 200 m from the old road to Tall Peak": (
            "Hope Lake",
            9000.0,
            90.0,
        ),
        "9 km east of Hope Lake, 8 km north of Nowhere, 200 m from the Tall Peak": (
            "Tall Peak",
            200.0,
            None,
        ),
        "Near Hope Lake, 5 km west of Nowhere": ("Hope Lake", None, None),
    }
    tables = make_tables(
        tmp_path,
        place_names=[(1, "Hope Lake", 50.0, -120.0), (2, "Tall Peak", 50.2, -120.4)],
        authorizations=[
            (i, i, text, None, None, "South") for i, text in enumerate(expected)
        ],
    )
    rows = geocode_described_locations(spark, tables.folder).collect()
    assert {
        row.project_location: (row.place_name, row.distance_m, row.bearing_degrees)
        for row in rows
    } == expected
