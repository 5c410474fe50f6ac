"""Test the mapping jobs against JTS and Python references, on the sample tables and edge-case lattice shapes."""

import json
import math
from random import Random

import numpy as np
import pytest

from landloom.plans.mapping import claims, districts, points, proximity, upkeep
from landloom.plans.warehouse.ingest import ingest_wkt
from landloom.sources.datasets import read_table
from tests.support import geometry, lattice
from tests.support.compare import assert_rows, connected_components, group_by_key
from tests.support.matching import first_row_per_key, layer
from tests.support.plans import sum_shuffle_metric
from tests.support.tables import make_tables

AREA_TOLERANCE = 1e-4

# Synthetic WKT that is null, empty, truncated or of an unsupported geometry type.
UNUSABLE_WKT = [
    None,
    "",
    "POLYGON EMPTY",
    "LINESTRING (1 2, 3",
    "CIRCULARSTRING (0 0, 1 1, 2 0)",
]


@pytest.fixture(scope="module")
def lattice_tables(spark, jts, tmp_path_factory):
    rng = Random(7)

    def make_wkt(shape_factory, grid_size=5):
        return shape_factory(
            rng,
            scale=1500,
            origin=(
                1_000_000 + 7500 * rng.randrange(grid_size),
                600_000 + 7500 * rng.randrange(grid_size),
            ),
        )

    def make_wkt_rows(shape_factory, count):
        wkts = [make_wkt(shape_factory) for _ in range(count)]
        return list(enumerate(wkts + wkts[:3] * 5 + UNUSABLE_WKT, start=1))

    boundary_wkts = [
        wkt
        for wkt in (make_wkt(lattice.polygon) for _ in range(400))
        if jts.is_valid_polygon(wkt)
    ]
    return make_tables(
        tmp_path_factory.mktemp("lattice"),
        harvest_shapes=[
            (i, rng.choice([None, 1, 1, i // 4, i]), 0, None, None, wkt)
            for i, wkt in make_wkt_rows(lattice.shape, 500)
        ],
        road_shapes=[
            (i, rng.choice([None, "ab", "AB"]), wkt)
            for i, wkt in make_wkt_rows(lattice.shape, 300)
        ],
        parcels=[
            (i, rng.choice([None, i, i, 1]), wkt)
            for i, wkt in make_wkt_rows(lattice.polygon, 400)
        ],
        boundaries=[
            (i, "district" if i % 4 else "region", f"R{i}", f"D{i}", wkt)
            for i, wkt in enumerate(boundary_wkts)
        ],
        place_names=[
            (
                i,
                f"P{i}",
                rng.choice([50.4, 50.5, 50.6, None]),
                rng.choice([-126.0, -125.7, 170.0]),
            )
            for i in range(30)
        ],
    )


@pytest.fixture(params=["sample", "lattice"])
def world(request, monkeypatch):
    """Return the sample tables, or the lattice tables with the code paths for large, dense inputs forced."""
    if request.param == "sample":
        return request.getfixturevalue("tables")
    request.getfixturevalue("as_if_large")
    monkeypatch.setattr("landloom.operators.box_join.CROWD", 8)
    return request.getfixturevalue("lattice_tables")


def get_wkt_rows(tables, *table_names):
    return [
        (name, row.src_ord, row[-1])
        for name in table_names
        for row in getattr(tables, name)
    ]


def get_feature_rows(tables):
    return get_wkt_rows(tables, "harvest_shapes", "road_shapes")


def usable_harvest_shapes(tables):
    return [row for row in tables.harvest_shapes if geometry.is_usable(row.geometry)]


def test_ingest_wkt(spark, world):
    def describe_shape(wkt):
        shape = geometry.parse(wkt)
        if not shape:
            return (None,) * 8
        return (
            shape.kind,
            len(shape.members),
            len(shape.paths) - len(shape.members),
            len(shape.points),
            *shape.box,
        )

    rows = get_wkt_rows(world, "harvest_shapes", "road_shapes", "parcels")
    assert_rows(
        ingest_wkt(spark, world.folder),
        [(*key, geometry.status(wkt), *describe_shape(wkt)) for *key, wkt in rows],
        tolerance=0,
    )


@pytest.mark.parametrize(
    "job, formula",
    [
        (points.feature_centroids, geometry.centroid),
        (points.surface_points, geometry.surface_point),
    ],
)
def test_points_of_usable_shapes(spark, world, job, formula):
    assert_rows(
        job(spark, world.folder),
        [
            (*key, *formula(wkt))
            for *key, wkt in get_feature_rows(world)
            if geometry.is_usable(wkt)
        ],
    )


def test_representative_points(spark, world):
    expected_points = [
        (key, *geometry.method_and_point(wkt)) for *key, wkt in get_feature_rows(world)
    ]
    assert_rows(
        points.representative_points(spark, world.folder),
        [
            (*key, method, *(point or (None, None)))
            for key, method, point in expected_points
        ],
    )


def test_reproject_points(spark, world):
    expected = [
        (road.src_ord, position, *point, *reversed(geometry.to_degrees(point)))
        for road in world.road_shapes
        if geometry.is_usable(road.geometry)
        for position, point in enumerate(geometry.parse(road.geometry).points, start=1)
    ]
    assert_rows(points.reproject_points(spark, world.folder), expected, tolerance=1e-10)


def expected_labels(tables, jts, wkt):
    point = geometry.representative_point(wkt)
    region_names = [
        row.region_name
        for row in layer(tables, "region")
        if jts.holds(row.geometry, point)
    ]
    district_names = [
        row.district_name
        for row in layer(tables, "district")
        if jts.holds(row.geometry, point)
    ]
    return [
        (region, district, *geometry.to_degrees(point))
        for region in region_names or [None]
        for district in district_names or [None]
    ]


def test_feature_points_by_region(spark, world, jts):
    expected = [
        (*row[:5], *labels)
        for row in world.harvest_shapes
        for labels in expected_labels(world, jts, row.geometry)
    ]
    assert_rows(points.feature_points_by_region(spark, world.folder), expected)


def test_json_input_gets_same_labels_as_table_input(spark, tables, jts, tmp_path):
    rows = tables.harvest_shapes
    records = [{"SRC_ORD": row.src_ord, "GEOMETRY": row.geometry} for row in rows]
    (tmp_path / "features.json").write_text(json.dumps(records, indent=1))
    boundaries_df = read_table(spark, tables.folder, "boundaries")
    layer_dfs = (
        boundaries_df.where(f"layer = '{name}'") for name in ("region", "district")
    )
    expected = [
        (row.src_ord, *[None] * 4, *labels)
        for row in rows
        for labels in expected_labels(tables, jts, row.geometry)
    ]
    assert_rows(
        points.label_points_from_json(spark, str(tmp_path), *layer_dfs), expected
    )


def test_road_points_by_region(spark, tables, jts):
    expected = [
        (src_ord, guid and guid.lower(), *labels)
        for src_ord, guid, wkt in tables.road_shapes
        for labels in expected_labels(tables, jts, wkt)
    ]
    assert_rows(points.road_points_by_region(spark, tables.folder), expected)


def test_export_point_layers(spark, tables, jts):
    expected = [
        (row.src_ord, row.hva_skey, region, district, longitude, latitude)
        for row in usable_harvest_shapes(tables)
        for region, district, latitude, longitude in expected_labels(
            tables, jts, row.geometry
        )
    ]
    assert_rows(points.export_point_layers(spark, tables.folder), expected)


def containing(tables, jts, wkt):
    return [row for row in layer(tables, "district") if jts.contains(row.geometry, wkt)]


def test_shapes_in_districts(spark, world, jts):
    expected = [
        (*key, *labels)
        for *key, wkt in get_feature_rows(world)
        for labels in [
            (row.src_ord, row.region_name, row.district_name)
            for row in containing(world, jts, wkt)
        ]
        or [(None,) * 3]
    ]
    assert_rows(districts.shapes_in_districts(spark, world.folder), expected)


def test_straddling_shapes(spark, world, jts):
    expected = []
    for *key, wkt in get_feature_rows(world):
        containing_districts = containing(world, jts, wkt)
        point_only_districts = [
            row
            for row in layer(world, "district")
            if row not in containing_districts
            and jts.holds(row.geometry, geometry.representative_point(wkt))
        ]
        expected += [
            (*key, row.src_ord, row.district_name, bool(containing_districts))
            for row in point_only_districts
        ]
    assert_rows(districts.straddling_shapes(spark, world.folder), expected)


def test_harvest_area_by_district(spark, world, jts):
    valid_polygons = [
        row for row in world.harvest_shapes if jts.is_valid_polygon(row.geometry)
    ]
    expected = [
        (
            row.src_ord,
            district.src_ord,
            district.district_name,
            overlap,
            overlap / geometry.area(row.geometry),
        )
        for row, district in geometry.nearby_pairs(
            valid_polygons, layer(world, "district")
        )
        if (overlap := jts.common_area(row.geometry, district.geometry)) > 1
    ]
    assert_rows(
        districts.harvest_area_by_district(spark, world.folder),
        expected,
        AREA_TOLERANCE,
    )


def test_road_length_by_district(spark, world, jts):
    def get_clipped_length(district_wkt, road_wkt):
        if not jts.intersects(district_wkt, road_wkt):
            return 0.0
        if jts.contains(district_wkt, road_wkt):
            return geometry.length(road_wkt)
        segments = (
            "LINESTRING ({} {}, {} {})".format(*a, *b)
            for a, b in geometry.edges(geometry.parse(road_wkt).paths)
            if a != b
        )
        return sum(
            jts.intersection(district_wkt, segment).getLength() for segment in segments
        )

    sections = {
        (guid and guid.lower(), wkt)
        for _, guid, wkt in world.road_shapes
        if geometry.is_line(wkt)
    }
    expected = []
    for district in layer(world, "district"):
        lengths = [get_clipped_length(district.geometry, wkt) for _, wkt in sections]
        expected.append(
            (
                district.src_ord,
                district.district_name,
                math.fsum(lengths),
                sum(length > 0.001 for length in lengths),
            )
        )
    assert_rows(districts.road_length_by_district(spark, world.folder), expected)


def test_geometry_validity_report(spark, world, jts):
    report = upkeep.geometry_validity_report(spark, world.folder).collect()
    polygons = [
        row
        for row in get_wkt_rows(world, "harvest_shapes", "parcels")
        if geometry.is_polygon(row[-1])
    ]
    assert_rows(
        [row[:3] for row in report],
        [(*key, jts.is_valid_polygon(wkt)) for *key, wkt in polygons],
    )
    assert all(row.is_valid == (row.reason is None) for row in report)


def test_repair_invalid_shapes(spark, world, jts):
    polygons = [
        row
        for row in get_wkt_rows(world, "harvest_shapes", "parcels")
        if geometry.is_polygon(row[-1])
    ]
    invalid_wkts = {
        (name, src_ord): wkt
        for name, src_ord, wkt in polygons
        if not jts.is_valid_polygon(wkt)
    }
    repairs = upkeep.repair_invalid_shapes(spark, world.folder).collect()
    assert sorted(row[:2] for row in repairs) == sorted(invalid_wkts)
    rng = Random(1)
    for row in repairs:
        assert jts.read(row.repaired).isValid()
        assert row.area_m2 == pytest.approx(
            geometry.area(row.repaired), abs=AREA_TOLERANCE
        )
        west, south, east, north = geometry.parse(invalid_wkts[row[:2]]).box
        for point in [
            (rng.uniform(west, east), rng.uniform(south, north)) for _ in range(100)
        ]:
            assert geometry.covers(row.repaired, point) == geometry.covers(
                invalid_wkts[row[:2]], point
            )


def test_feature_measure_check(spark, world):
    def check_measure(declared, measured):
        return (
            "undeclared"
            if declared is None
            else "ok" if abs(float(declared) - measured) <= 0.01 * measured else "off"
        )

    measurements = [
        (row, geometry.area(row.geometry), geometry.length(row.geometry))
        for row in world.harvest_shapes
        if geometry.is_polygon(row.geometry)
    ]
    expected = [
        (
            *row[:2],
            area,
            length,
            check_measure(row.feature_area, area),
            check_measure(row.feature_perimeter, length),
        )
        for row, area, length in measurements
    ]
    assert_rows(
        upkeep.feature_measure_check(spark, world.folder), expected, AREA_TOLERANCE
    )


def douglas_peucker_size(path):
    if len(path) < 3:
        return len(path)
    farthest = max(
        range(1, len(path) - 1),
        key=lambda i: geometry.distance_to_edge(path[i], path[0], path[-1]),
    )
    if geometry.distance_to_edge(path[farthest], path[0], path[-1]) <= 10:
        return 2
    return (
        douglas_peucker_size(path[: farthest + 1])
        + douglas_peucker_size(path[farthest:])
        - 1
    )


def is_faithful_thinning(path, thinned):
    """Return whether ``thinned`` simplifies ``path``, keeping its endpoints and dropping only vertices within 10 m."""
    reachable = {0} if path[0] == thinned[0] else set()
    for start, end in geometry.edges([thinned]):
        next_reachable = set()
        for start_index in reachable:
            for i in range(start_index + 1, len(path)):
                if geometry.distance_to_edge(path[i], start, end) > 10:
                    break
                next_reachable |= {i} if path[i] == end else set()
        reachable = next_reachable
    return len(path) - 1 in reachable


def test_simplify_shapes(spark, world):
    originals = {
        (name, src_ord): geometry.parse(wkt)
        for name, src_ord, wkt in get_feature_rows(world)
        if geometry.is_usable(wkt)
    }
    results = upkeep.simplify_shapes(spark, world.folder).collect()
    assert sorted(row[:2] for row in results) == sorted(originals)
    reference_size = 0
    for row in results:
        before, after = originals[row[:2]], geometry.parse(row.simplified)
        assert (after.kind, list(map(len, after.members))) == (
            before.kind,
            list(map(len, before.members)),
        )
        assert (row.points_before, row.points_after) == (
            len(before.points),
            len(after.points),
        )
        assert all(map(is_faithful_thinning, before.paths, after.paths))
        reference_size += sum(
            max(douglas_peucker_size(path), 4 * before.kind.endswith("POLYGON"))
            for path in before.paths
        )
    assert sum(row.points_after for row in results) <= 1.01 * reference_size


def keyed_valid_polygons(tables, jts):
    return [
        row
        for row in tables.harvest_shapes
        if row.hva_skey is not None and jts.is_valid_polygon(row.geometry)
    ]


def test_harvest_overlaps(spark, world, jts):
    valid_polygons = keyed_valid_polygons(world, jts)
    expected = [
        (a.src_ord, b.src_ord, a.hva_skey, b.hva_skey, overlap)
        for a, b in geometry.nearby_pairs(valid_polygons, valid_polygons)
        if a.src_ord < b.src_ord
        and a.hva_skey != b.hva_skey
        and (overlap := jts.common_area(a.geometry, b.geometry)) > 1
    ]
    assert_rows(claims.harvest_overlaps(spark, world.folder), expected, AREA_TOLERANCE)


def test_overlaps_skip_null_keys_and_unusable_shapes_and_keep_duplicate_ids(
    spark, tmp_path
):
    large = "POLYGON ((0 0, 900 0, 900 900, 0 900, 0 0))"
    small = "POLYGON ((5 5, 9 5, 9 9, 5 9, 5 5))"
    rows = [
        (1, 7, large),
        (1, 7, large),
        (1, 8, small),
        (2, 9, small),
        (3, None, large),
    ]
    rows += [(4, 6, wkt) for wkt in UNUSABLE_WKT]
    shapes = [dict(zip(("src_ord", "hva_skey", "geometry"), row)) for row in rows]
    expected = [(1, 1, 7, 8, 16.0), (1, 2, 7, 9, 16.0)] * 2 + [(1, 2, 8, 9, 16.0)]
    assert_rows(
        claims.harvest_overlaps(
            spark, make_tables(tmp_path, harvest_shapes=shapes).folder
        ),
        expected,
    )


def test_overlaps_shuffle_wkt_once(spark, tables, monkeypatch):
    original_overlaps = claims.overlay.contested_overlaps
    captured_dfs = []

    def overlaps_spy(polygons, owner):
        captured_dfs.append(polygons)
        return original_overlaps(polygons, owner)

    monkeypatch.setattr(claims.overlay, "contested_overlaps", overlaps_spy)
    claims.harvest_overlaps(spark, tables.folder)
    assert (
        0
        < sum_shuffle_metric(
            captured_dfs[0].select("shape_id"), "shuffleRecordsWritten"
        )
        <= len(tables.harvest_shapes)
    )


def test_harvest_parcel_conflicts(spark, world, jts):
    parcels = [
        row
        for row in first_row_per_key(world.parcels, lambda row: row.pid).values()
        if geometry.is_usable(row.shape)
    ]
    expected = [
        (row.src_ord, parcel.pid, row.hva_skey, parcel.src_ord)
        for row, parcel in geometry.nearby_pairs(usable_harvest_shapes(world), parcels)
        if jts.intersects(row.geometry, parcel.shape)
    ]
    assert_rows(claims.harvest_parcel_conflicts(spark, world.folder), expected)


def test_dissolve_harvest_authorities(spark, world, jts):
    polygons_by_authority = group_by_key(
        keyed_valid_polygons(world, jts), lambda row: row.hva_skey
    )
    footprints = claims.dissolve_harvest_authorities(spark, world.folder).collect()
    assert sorted(row.hva_skey for row in footprints) == sorted(polygons_by_authority)
    for row in footprints:
        wkts = [polygon.geometry for polygon in polygons_by_authority[row.hva_skey]]
        union = jts.union(wkts)
        assert jts.is_valid_polygon(row.footprint)
        assert jts.area_between(row.footprint, union) < AREA_TOLERANCE
        expected = (len(wkts), sum(map(geometry.area, wkts)), union.getArea())
        assert (
            row.shape_count,
            row.summed_area_m2,
            row.footprint_area_m2,
        ) == pytest.approx(expected, abs=AREA_TOLERANCE)


def test_harvest_openings(spark, world, jts):
    polygons = [
        row for row in world.harvest_shapes if geometry.is_polygon(row.geometry)
    ]
    intersecting_pairs = [
        (a, b)
        for a, b in geometry.nearby_pairs(polygons, polygons)
        if a.src_ord < b.src_ord and jts.intersects(a.geometry, b.geometry)
    ]
    expected = [
        (
            row.src_ord,
            min(opening).src_ord,
            len(opening),
            len({member.hva_skey for member in opening} - {None}),
        )
        for row, opening in connected_components(polygons, intersecting_pairs).items()
    ]
    assert_rows(claims.harvest_openings(spark, world.folder), expected)


def test_nearest_place(spark, world):
    places = sorted(place for place in world.place_names if None not in place)
    latitudes, longitudes = np.array([place[2:] for place in places]).T
    expected = []
    for row in usable_harvest_shapes(world):
        distances = geometry.great_circle_distance(
            *geometry.to_degrees(geometry.representative_point(row.geometry)),
            latitudes,
            longitudes,
        )
        nearest_index = np.argmax(distances <= distances.min() + geometry.TIE_TOLERANCE)
        expected.append(
            (row.src_ord, *places[nearest_index][:2], float(distances[nearest_index]))
        )
    assert_rows(proximity.nearest_place(spark, world.folder), expected)


def test_nearest_road(spark, world):
    shapes = usable_harvest_shapes(world)
    roads = [road for road in world.road_shapes if geometry.is_line(road.geometry)]
    candidate_pairs = group_by_key(
        geometry.nearby_pairs(shapes, roads, margin=2000), lambda pair: pair[0].src_ord
    )
    expected = []
    for row in shapes:
        road_distances = [
            (
                road.src_ord,
                geometry.distance_to_outline(
                    geometry.representative_point(row.geometry), road.geometry
                ),
            )
            for _, road in candidate_pairs[row.src_ord]
        ]
        in_range = [
            (src_ord, distance)
            for src_ord, distance in road_distances
            if distance <= 2000 + 1e-8
        ]
        min_distance = min((distance for _, distance in in_range), default=0)
        expected.append(
            (
                row.src_ord,
                *min(
                    (
                        road
                        for road in in_range
                        if road[1] <= min_distance + geometry.TIE_TOLERANCE
                    ),
                    default=(None, None),
                ),
                len(in_range),
            )
        )
    assert_rows(proximity.nearest_road(spark, world.folder), expected)


def test_road_networks(spark, world):
    lines = [road for road in world.road_shapes if geometry.is_line(road.geometry)]
    lengths = {road.src_ord: geometry.length(road.geometry) for road in lines}
    endpoints = [
        (path[end], road.src_ord)
        for road in lines
        for path in geometry.parse(road.geometry).paths
        for end in (0, -1)
    ]
    last_road_by_endpoint = dict(endpoints)
    networks = connected_components(
        lengths, [(src_ord, last_road_by_endpoint[end]) for end, src_ord in endpoints]
    )
    expected = [
        (src_ord, min(network), len(network), math.fsum(map(lengths.get, network)))
        for src_ord, network in networks.items()
    ]
    assert_rows(proximity.road_networks(spark, world.folder), expected)


def test_harvest_hotspots(spark, world):
    points_by_id = {
        row.src_ord: geometry.representative_point(row.geometry)
        for row in usable_harvest_shapes(world)
    }
    assert_rows(
        proximity.harvest_hotspots(spark, world.folder),
        geometry.dbscan(points_by_id, 500, 3),
    )
