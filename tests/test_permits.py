"""Test permit geolocation and reporting against row-by-row Python reference implementations."""

import math
from collections import Counter
from datetime import date

import pytest

from landloom.plans.permits import dashboard, estimates, locations, quality, workload
from landloom.plans.permits.locator import (
    union_keyed_shapes,
    locate_permits,
    update_located_permits,
)
from landloom.sources.datasets import read_table
from landloom.sources.stored import Batch, StoredTable
from tests.support import geometry, matching
from tests.support.compare import assert_rows, connected_components, group_by_key
from tests.support.plans import sum_shuffle_metric
from tests.support.tables import make_tables, write_rows


def square(x, y, side):
    return f"POLYGON (({x} {y}, {x + side} {y}, {x + side} {y + side}, {x} {y + side}, {x} {y}))"


@pytest.fixture(scope="module")
def awkward_tables(spark, tmp_path_factory):
    """Build edge-case tables with every combination of zero, one and many shape, district and name matches."""
    harvest_shapes = [
        (1, square(1010000, 510000, 500)),
        (2, square(1099900, 510000, 500)),
        (3, "POLYGON EMPTY"),
        (4, None),
        (4, square(1060000, 560000, 90)),
        (5, "POLYGON (("),
        (None, square(1010000, 510000, 9)),
    ]
    road_shapes = [
        ("AB01", "LINESTRING (1060000 560000, 1060400 560300)"),
        ("ab01", "LINESTRING (1150000 510000, 1150000 590000)"),
        ("cd", None),
        (None, "POINT (1 1)"),
    ]
    join_keys = [
        (key, guid, location)
        for key in (None, 1, 1, 2, 3, 4, 5, 9)
        for guid in (None, b"\xab\x01", b"\xcd", b"")
        for location in (None, "twin", "Lot A1", "Half", "near Twin")
    ]
    return make_tables(
        tmp_path_factory.mktemp("permits"),
        permits=[
            {
                "permit_id": f"P{i // 2}" if i % 11 else None,
                "hva_skey": key,
                "road_section_guid": guid,
                "location": location,
                "ats_region_name": [None, " WEST", "East"][i % 3],
            }
            for i, (key, guid, location) in enumerate(join_keys)
        ],
        harvest_shapes=[
            {"src_ord": i, "hva_skey": key, "geometry": wkt}
            for i, (key, wkt) in enumerate(harvest_shapes)
        ],
        road_shapes=[(i, *road) for i, road in enumerate(road_shapes)],
        boundaries=[
            (1, "district", "West", "A", square(1000000, 500000, 100000)),
            (2, "district", "East", "B", square(1100000, 500000, 100000)),
            (3, "district", "East", None, square(1050000, 550000, 20000)),
            (4, "region", "All", None, square(0, 0, 2000000)),
        ],
        place_names=[
            (1, "Twin", 52.0, -120.0),
            (2, "Twin", None, -122.0),
            (3, "TWIN", 53.0, -119.0),
            (4, "Lot _1", 55.0, -125.0),
            (5, "Half", 50.0, None),
            (6, None, 1.0, 1.0),
        ],
    )


@pytest.fixture(params=["sample", "awkward"])
def world(request):
    """Return the sample tables, or the edge-case tables with the large-table code paths forced."""
    if request.param == "sample":
        return request.getfixturevalue("tables")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("awkward_tables")


def located_rows_with_id(tables, jts):
    return [
        row
        for row in matching.located_rows(tables, jts)
        if row.permit.permit_id is not None
    ]


def grade(row):
    return 0 if row.by_shape else 2 if None in (row.latitude, row.longitude) else 1


def test_permit_locations(spark, world, jts):
    assert_rows(
        locations.permit_locations(spark, world.folder),
        matching.located_table(world, jts),
        tolerance=1e-9,
    )


def test_permit_shapes(spark, world):
    expected = []
    for permit, combinations in matching.shape_pairs(world):
        guid = (
            None if permit.road_section_guid is None else permit.road_section_guid.hex()
        )
        for harvest, road, wkt in combinations:
            source = (
                "none"
                if wkt is None
                else (
                    "harvest"
                    if harvest and geometry.parse(harvest.geometry)
                    else "road"
                )
            )
            expected.append(
                (
                    permit.permit_id,
                    permit.hva_skey,
                    guid,
                    harvest and harvest.src_ord,
                    road and road.src_ord,
                    source,
                    wkt and geometry.parse(wkt).kind,
                )
            )
    assert_rows(locations.permit_shapes(spark, world.folder), expected)


@pytest.mark.parametrize("first_file_rows, is_shuffled", [(0, False), (20_000, True)])
def test_shape_wkt_is_shuffled_only_when_input_files_are_skewed(
    spark, tmp_path, monkeypatch, first_file_rows, is_shuffled
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 4)
    harvest_df = read_table(
        spark, make_tables(tmp_path / "empty").folder, "harvest_shapes"
    )
    roads_dir = tmp_path / "road_shapes.parquet"
    roads_dir.mkdir()
    edge_cases = [
        (1, "ab", "POINT (1 1)"),
        (1, "ab", "POINT (1 1)"),
        (2, None, "POINT (1 1)"),
        (3, "cd", None),
        (4, "", ""),
    ]
    extra_rows = [(5 + i, "ef", f"POINT ({i} 0)") for i in range(first_file_rows)]
    for file_index, rows in enumerate(
        [edge_cases + extra_rows, edge_cases, edge_cases, edge_cases]
    ):
        write_rows(roads_dir / f"{file_index}.parquet", "road_shapes", rows)
    df = union_keyed_shapes(
        harvest_df, read_table(spark, str(tmp_path), "road_shapes")
    ).select("src_ord", "usable")
    assert (sum_shuffle_metric(df, "shuffleRecordsWritten") > 0) == is_shuffled
    assert_rows(
        df,
        [(1, True), (1, True), (3, False), (4, False)] * 4
        + [(row[0], True) for row in extra_rows],
    )


def test_permit_place_names(spark, tables):
    match_names = matching.build_name_matcher(tables)
    expected = [
        (permit.permit_id, permit.source_system_acronym, permit.location, *place)
        for permit in tables.permits
        for place in match_names(permit.location) or [(None, None, None)]
    ]
    assert_rows(locations.permit_place_names(spark, tables.folder), expected)


def test_incremental_update_is_idempotent_and_matches_full_refresh(
    spark, awkward_tables, jts, tmp_path
):
    permits_df = read_table(spark, awkward_tables.folder, "permits")
    tables = locations.read_map_tables(spark, awkward_tables.folder)
    is_new = "location <=> 'Half'"
    is_late = "src_ord IN (0, 4)"
    initial_tables = tables | {
        "permits": permits_df.where(f"NOT {is_new}"),
        "harvest_shapes": tables["harvest_shapes"].where(f"NOT {is_late}"),
    }
    target_table = StoredTable(spark, str(tmp_path))
    target_table.replace(locate_permits(**initial_tables))
    for _ in range(2):
        update_located_permits(
            target_table,
            Batch("night"),
            new_permits=permits_df.where(is_new),
            new_harvest_shapes=tables["harvest_shapes"].where(is_late),
            **initial_tables,
        )
        assert_rows(target_table.read(), matching.located_table(awkward_tables, jts))


def test_permit_map_pins(spark, world, jts):
    def get_sort_key(row):
        tiebreakers = [
            source and source.src_ord
            for source in (row.harvest, row.road, row.district)
        ] + [row.name, row.nr_region]
        return grade(row), [(value is None, value) for value in tiebreakers]

    expected = []
    for permit_id, rows in group_by_key(
        located_rows_with_id(world, jts), lambda row: row.permit.permit_id
    ).items():
        pin = min(rows, key=get_sort_key)
        position = pin[-2:] if grade(pin) < 2 else (None, None)
        expected.append(
            (
                permit_id,
                ["shape", "name", "none"][grade(pin)],
                pin.nr_region,
                pin.nr_district,
                *position,
                len(rows),
            )
        )
    assert_rows(dashboard.permit_map_pins(spark, world.folder), expected)


def make_location_tables(data_dir, permits, names):
    """Build tables where key 1's geometry is inside a district, key 2's is in no district and key 3's is EMPTY."""
    wkt_by_key = {
        1: "POINT (1000000 0)",
        2: square(999000, -1000, 2000),
        3: "POLYGON EMPTY",
    }
    return make_tables(
        data_dir,
        permits=[
            dict(zip(("permit_id", "hva_skey", "location", "ats_region_name"), row))
            for row in permits
        ],
        harvest_shapes=[
            {"src_ord": key, "hva_skey": key, "geometry": wkt}
            for key, wkt in wkt_by_key.items()
        ],
        boundaries=[(1, "district", "West", "A", square(999900, -100, 200))],
        place_names=[(i, name, 50.0 + i, -120.0) for i, name in enumerate(names)],
    )


def test_map_pins_fall_back_to_names_only_for_fields_unresolved_by_shape(
    spark, tmp_path
):
    sections = [
        ("Alder", "North"),
        ("Alder", "North"),
        ("Alder", None),
        ("Birch", "East"),
        (None, "East"),
    ]
    permits = [
        (f"P{key}", key, *section) for key in (1, 2, 3, None) for section in sections
    ]
    permits += [(None, 1, "Alder", "East"), ("", None, "", None)]
    expected = [
        ("P1", "shape", "West", "A", 45.0, -126.0, 5),
        ("P2", "shape", "North", None, 45.0, -126.0, 5),
        ("P3", "name", "North", None, 51.0, -120.0, 5),
        ("PNone", "name", "North", None, 51.0, -120.0, 5),
        ("", "none", None, None, None, None, 1),
    ]
    assert_rows(
        dashboard.permit_map_pins(
            spark, make_location_tables(tmp_path, permits, ["Birch", "Alder"]).folder
        ),
        expected,
    )


def test_map_pins_do_not_shuffle_unused_place_names(spark, tmp_path):
    name = "Long" * 500
    tables = make_location_tables(
        tmp_path, [(f"P{i}", 1, name, None) for i in range(50)], [name]
    )
    assert (
        0
        < sum_shuffle_metric(
            dashboard.permit_map_pins(spark, tables.folder), "dataSize"
        )
        < 50 * len(name)
    )


def test_location_coverage(spark, world, jts):
    def get_system_and_year(rows):
        return (
            rows[0].permit.source_system_acronym,
            rows[0].permit.received_date and rows[0].permit.received_date.year,
        )

    expected = []
    for group_key, permits in group_by_key(
        matching.located_permits(world, jts), get_system_and_year
    ).items():
        counts = Counter(min(map(grade, rows)) for rows in permits)
        expected.append(
            (
                *group_key,
                len(permits),
                counts[0],
                counts[1],
                counts[2],
                1 - counts[2] / len(permits),
            )
        )
    assert_rows(dashboard.location_coverage(spark, world.folder), expected)


def test_region_disagreement(spark, tables, jts):
    pairs = {
        (
            row.permit.ats_region_name.strip(" ").lower(),
            row.nr_region.strip(" ").lower(),
            row.permit.permit_id,
        )
        for row in located_rows_with_id(tables, jts)
        if row.district and row.permit.ats_region_name is not None
    }
    totals = Counter(pair[0] for pair in pairs)
    expected = [
        (a, b, count, a == b, count / totals[a])
        for (a, b), count in Counter(pair[:2] for pair in pairs).items()
    ]
    assert_rows(dashboard.region_disagreement(spark, tables.folder), expected)


def test_permit_region_rollup(spark, tables, jts):
    rollup_rows = [
        (
            (
                level,
                *[row.nr_region, row.nr_district, row.permit.business_area][:level],
                *[None] * (3 - level),
            ),
            row.permit,
        )
        for row in located_rows_with_id(tables, jts)
        for level in range(4)
    ]
    expected = [
        (
            *group_key,
            len({permit.permit_id for _, permit in rows}),
            len(
                {permit.permit_id for _, permit in rows if not permit.app_decision_date}
            ),
        )
        for group_key, rows in group_by_key(rollup_rows, lambda item: item[0]).items()
    ]
    assert_rows(dashboard.permit_region_rollup(spark, tables.folder), expected)


def test_permit_map_tiles(spark, tables, jts, tmp_path):
    def compute_tile(row, zoom):
        northing = math.asinh(math.tan(math.radians(row.latitude)))
        return (
            zoom,
            math.floor(2**zoom * (row.longitude + 180) / 360),
            math.floor(2**zoom * (1 - northing / math.pi) / 2),
        )

    tile_permit_pairs = {
        (compute_tile(row, zoom), row.permit.permit_id)
        for row in located_rows_with_id(tables, jts)
        if grade(row) < 2
        for zoom in (6, 9, 12)
    }
    expected = [
        (*tile, count)
        for tile, count in Counter(tile for tile, _ in tile_permit_pairs).items()
    ]
    assert_rows(
        dashboard.permit_map_tiles(spark, tables.folder, str(tmp_path)), expected
    )
    assert {path.name for path in tmp_path.glob("permit_tiles/*/zoom=*")} == {
        "zoom=6",
        "zoom=9",
        "zoom=12",
    }


def test_validation_preserves_all_rows_across_valid_and_quarantine_tables(
    spark, tables, tmp_path
):
    quality.permit_validation(spark, tables.folder, str(tmp_path))
    valid_df, quarantined_df = (
        StoredTable(spark, f"{tmp_path}/{name}_permits").read()
        for name in ("valid", "quarantined")
    )
    assert_rows(
        valid_df.unionByName(quarantined_df.drop("reasons")),
        tables.permits,
        tolerance=0,
    )


def test_source_column_profile(spark, world):
    expected = []
    for position, (name, values) in enumerate(
        zip(world.permits[0]._fields, zip(*world.permits)), start=1
    ):
        distinct = set(values) - {None}
        lengths = [len(value) for value in distinct if isinstance(value, str | bytes)]
        orderable = [value for value in distinct if isinstance(value, int | date)]
        min_max = (
            (str(min(orderable)), str(max(orderable))) if orderable else (None, None)
        )
        expected.append(
            (
                name,
                position,
                len(values),
                values.count(None),
                len(distinct),
                max(lengths, default=None),
                *min_max,
            )
        )
    assert_rows(quality.source_column_profile(spark, world.folder), expected)


def test_linked_permit_cases(spark, world):
    rows_by_id = group_by_key(
        (permit for permit in world.permits if permit.permit_id is not None),
        lambda permit: permit.permit_id,
    )
    key_id_pairs = [
        (key, permit_id)
        for permit_id in rows_by_id
        for permit in rows_by_id[permit_id]
        for key in enumerate(
            (permit.authorization_id, permit.hva_skey, permit.road_section_guid)
        )
        if key[1] is not None
    ]
    last_id_by_key = dict(key_id_pairs)
    cases = {
        id(case): case
        for case in connected_components(
            rows_by_id,
            [(permit_id, last_id_by_key[key]) for key, permit_id in key_id_pairs],
        ).values()
    }
    expected = []
    for case in cases.values():
        case_summary = (
            min(case),
            len(case),
            len(
                {
                    permit.source_system_acronym
                    for member in case
                    for permit in rows_by_id[member]
                }
                - {None}
            ),
        )
        expected += [(member, *case_summary) for member in case]
    assert_rows(workload.linked_permit_cases(spark, world.folder), expected)


def test_approx_distinct_counts_are_within_five_percent(spark, world):
    rollup_rows = [
        (
            (
                level,
                *[
                    permit.business_area,
                    permit.received_date and permit.received_date.year,
                ][:level],
                *[None] * (2 - level),
            ),
            permit,
        )
        for permit in world.permits
        for level in range(3)
    ]
    groups = group_by_key(rollup_rows, lambda item: item[0])
    rows = estimates.approx_distinct_permits(spark, world.folder).collect()
    assert_rows(
        [row[:4] for row in rows],
        [(*group_key, len(members)) for group_key, members in groups.items()],
    )
    for row in rows:
        for estimate, column in (
            (row.permit_estimate, "permit_id"),
            (row.project_estimate, "project_id"),
        ):
            exact_count = len(
                {getattr(permit, column) for _, permit in groups[row[:3]]} - {None}
            )
            assert abs(estimate - exact_count) <= 0.05 * exact_count


def test_approx_quantiles_are_within_one_percentage_point(spark, tables):
    decided_permits = [
        p
        for p in tables.permits
        if p.received_date
        and p.app_decision_date
        and p.app_decision_date >= p.received_date
    ]
    by_office = group_by_key(
        decided_permits, lambda permit: permit.organization_unit_name
    )
    rows = estimates.approx_processing_quantiles(spark, tables.folder).collect()
    assert_rows(
        [row[:3] for row in rows],
        [
            (office, percentile, len(by_office[office]))
            for office in by_office
            for percentile in (50, 90, 99)
        ],
    )
    for office, percentile, count, estimate in rows:
        processing_days = sorted(
            (permit.app_decision_date - permit.received_date).days
            for permit in by_office[office]
        )
        assert (
            processing_days[max(1, count * (percentile - 1) // 100) - 1]
            <= estimate
            <= processing_days[math.ceil(count * (percentile + 1) / 100) - 1]
        )


def test_approx_frequent_locations_include_all_heavy_hitters(spark, tables):
    counts = Counter(
        permit.location.strip(" ").lower()
        for permit in tables.permits
        if permit.location is not None
    )
    tolerance = 0.001 * counts.total()
    actual = dict(estimates.approx_frequent_locations(spark, tables.folder).collect())
    assert actual.keys() >= {
        text for text, count in counts.items() if count >= 2 * tolerance
    }
    assert all(
        counts[text] >= tolerance and abs(estimate - counts[text]) <= tolerance
        for text, estimate in actual.items()
    )
