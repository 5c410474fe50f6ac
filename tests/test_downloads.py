"""Tests that geocoding and labelling give the same results for file and table inputs."""

import json

import pytest

from landloom.plans import downloads
from landloom.sources.json_files import read_files, read_records
from landloom.sources.stored import StoredTable
from tests.support import geometry, matching
from tests.support.compare import assert_rows
from tests.support.tables import make_tables
from tests.test_sources import (
    make_feature_collection,
    expected_features,
    expected_records,
)


def square(x, y, side):
    return "Polygon", [
        [[x, y], [x + side, y], [x + side, y + side], [x, y + side], [x, y]]
    ]


@pytest.fixture
def files(spark, tmp_path):
    def write_and_load(name, *contents):
        (tmp_path / name).mkdir()
        for file_id, content in enumerate(contents, start=9):
            (tmp_path / name / f"{file_id}.json").write_text(content)
        return read_files(spark, str(tmp_path / name))

    return write_and_load


def test_geocoding_sample_files_matches_table_reference(spark, tables, tmp_path):
    records, features = (
        sorted(row for row in parse(tables.export_files) if row[1])
        for parse in (expected_records, expected_features)
    )
    reference_tables = make_tables(
        tmp_path,
        authorizations=[(i, *record[3:5]) for i, record in enumerate(records)],
        parcels=[(i, feature[3], str(i)) for i, feature in enumerate(features)],
        place_names=tables.place_names,
    )
    expected = []
    for match in matching.reference_cascade(reference_tables):
        record, feature = records[match.record_ord], (
            features[int(match.shape)] if match.shape else [None] * 6
        )
        expected.append(
            (
                match.stage,
                *record[:2],
                *record[3:],
                *match[4:9],
                *feature[:2],
                feature[5],
            )
        )
    assert_rows(downloads.geocode_exported_files(spark, tables.folder), expected)


def test_breaks_ties_by_file_order_and_accepts_geojson_gazetteer(
    spark, files, tmp_path
):
    def make_place_layer(latitude):
        return make_feature_collection(
            None,
            properties={
                "GEOGRAPHICAL_NAME": "Kamloops",
                "LATITUDE": latitude,
                "LONGITUDE": -120,
            },
        )

    def make_records(*locations):
        return json.dumps(
            [
                {"AUTHORIZATION_ID": "unfit", "PROJECT_LOCATION": location}
                for location in locations
            ]
        )

    parcel_location = "Private Land - Parcel ID: 000-000-007 - Legal Description: LOT 1"
    # The empty and truncated files are synthetic test cases.
    exact_df, fuzzy_df, parcel_df = downloads.geocode_files(
        files(
            "records",
            make_records("junk", "Kamlops"),
            make_records("Kamlops", parcel_location),
            "",
        ),
        files(
            "parcels",
            *(
                make_feature_collection(square(0, 0, side), properties={"PID": 7})
                for side in (4, 5)
            ),
            "{",
        ),
        files("places", make_place_layer(50.5), make_place_layer(60)),
        str(tmp_path),
    )
    assert exact_df.isEmpty()
    assert_rows(
        fuzzy_df.select("file_id", "position", "latitude", "longitude"),
        [(9, 2, 50.5, -120.0)],
    )
    assert_rows(
        parcel_df.select("file_id", "shape.file_id", "shape.geometry.max_x"),
        [(10, 9, 4.0)],
    )
    assert_rows(StoredTable(spark, f"{tmp_path}/records_quarantine").read(), [(11, "")])
    assert_rows(
        StoredTable(spark, f"{tmp_path}/parcel_layer_quarantine").read(), [(11, "{")]
    )


def test_labels_features_using_boundary_files(files):
    lots = make_feature_collection(
        square(10, 10, 2),
        square(99, 10, 2),
        None,
        ("Point", [5, 5]),
        properties={"PID": 7},
    )
    labelled_df = downloads.label_layer_files(
        files("lots", lots, "[]"),
        files(
            "regions",
            make_feature_collection(
                square(0, 0, 100), properties={"REGION_NAME": "West"}
            ),
        ),
        files(
            "districts",
            make_feature_collection(
                square(0, 0, 50), square(0, 0, 200), properties={"DISTRICT_NAME": "A"}
            ),
        ),
    )
    inside, on_border = (
        geometry.to_degrees(point) for point in ((11.0, 11.0), (100.0, 11.0))
    )
    unlabelled_rows = [(9, position, 7, *[None] * 4) for position in (3, 4)]
    assert_rows(
        labelled_df,
        [(9, 1, 7, "West", "A", *inside)] * 2
        + [(9, 2, 7, None, "A", *on_border), *unlabelled_rows],
    )


def test_type_mismatch_nulls_only_the_affected_field(spark, tmp_path):
    (tmp_path / "an export.json").write_text('[{"ID": "x", "NAME": "a"}, {"ID": 2}]')
    records_df = read_records(spark, str(tmp_path), "ID bigint, NAME string")
    assert_rows(records_df.drop("file_id"), [(1, None, "a"), (2, 2, None)])
