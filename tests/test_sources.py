"""Tests for stored tables and for JSON, GeoJSON and manifest sources."""

import json
import re
from datetime import date
from random import Random
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from landloom.functions import wkt
from landloom.plans.warehouse import ingest
from landloom.sources import geojson, stored
from landloom.sources.stored import Batch, StoredTable
from tests.support.compare import assert_rows
from tests.support.tables import make_tables


def try_parse_json(body):
    try:
        return json.loads(body)
    except ValueError:
        return None


def expected_records(files):
    def try_parse_date(value):
        try:
            return (
                date.fromisoformat(value)
                if re.fullmatch(r"\d{4}-\d\d-\d\d", value)
                else None
            )
        except (TypeError, ValueError):
            return None

    for file_id, _, body in (
        file for file in files if file.dataset == "authorizations"
    ):
        records = try_parse_json(body)
        if not isinstance(records, list) or not all(
            isinstance(record, dict) for record in records
        ):
            yield file_id, 0, "bad_file", None, None, None
            continue
        for position, record in enumerate(records, start=1):
            auth_id, location, received_date = raw_values = [
                record.get(field)
                for field in ("AUTHORIZATION_ID", "PROJECT_LOCATION", "RECEIVED_DATE")
            ]
            parsed = [
                (
                    auth_id
                    if type(auth_id) is int and -(2**63) <= auth_id < 2**63
                    else None
                ),
                location if isinstance(location, str) else None,
                try_parse_date(received_date),
            ]
            yield file_id, position, (
                "ok" if parsed.count(None) == raw_values.count(None) else "bad_field"
            ), *parsed


def expected_features(files):
    for file_id, _, body in (file for file in files if file.dataset == "parcels"):
        layer = try_parse_json(body)
        if (
            not isinstance(layer, dict)
            or layer.get("type") != "FeatureCollection"
            or not isinstance(layer.get("features"), list)
        ):
            yield file_id, 0, "bad_file", *[None] * 7
            continue
        for position, feature in enumerate(layer["features"], start=1):
            pid = (feature.get("properties") or {}).get("PID")
            geometry = feature.get("geometry") or {}
            geometry_summary = [None] * 6
            if geometry.get("type") in ("Polygon", "MultiPolygon"):
                polygons = (
                    [geometry["coordinates"]]
                    if geometry["type"] == "Polygon"
                    else geometry["coordinates"]
                )
                xs, ys = zip(
                    *(
                        map(float, point)
                        for polygon in polygons
                        for ring in polygon
                        for point in ring
                    )
                )
                geometry_summary = [
                    geometry["type"].upper(),
                    len(xs),
                    min(xs),
                    min(ys),
                    max(xs),
                    max(ys),
                ]
            yield file_id, position, "ok", (
                pid if type(pid) is int else None
            ), *geometry_summary


def test_scans_parse_sample_exports(spark, tables):
    assert_rows(
        ingest.json_records_scan(spark, tables.folder),
        expected_records(tables.export_files),
    )
    assert_rows(
        ingest.layer_scan(spark, tables.folder),
        expected_features(tables.export_files),
        tolerance=0,
    )


def test_records_scan_flags_invalid_fields_and_quarantines_malformed_files(
    spark, tmp_path
):
    # Synthetic, intentionally malformed files.
    malformed_bodies = [
        "",
        "null",
        "{}",
        "[1]",
        "[null]",
        "[{}, []]",
        "[{}] x",
        "[{}], [{}]",
        "[{},]",
        "[{'PROJECT_LOCATION': 'a'}]",
        '[{"PROJECT_LOCATION": "a',
        "[{}",
    ]
    fields = {
        "AUTHORIZATION_ID": [
            "null",
            "-7",
            "7.0",
            "7e0",
            '"7"',
            "true",
            str(2**63 - 1),
            str(2**63),
            "[7]",
        ],
        "PROJECT_LOCATION": ['""', '" \\u00e9\\n\\ud83c\\udf32"', "7", '{"a": 1}'],
        "RECEIVED_DATE": [
            '"2024-02-29"',
            '"2023-02-29"',
            '"2024-2-9"',
            '"2024-02-29T00:00"',
            '""',
            "20240229",
            '"0000-01-01"',
        ],
        "authorization_id": ["7"],
    }
    bodies = [
        *malformed_bodies,
        " [ ] ",
        *(
            f'[{{"{field}": {value}, "EXTRA": [{{}}]}}, {{}}]'
            for field in fields
            for value in fields[field]
        ),
    ]
    tables = make_tables(
        tmp_path / "in",
        export_files=[
            (file_id, "authorizations", body) for file_id, body in enumerate(bodies)
        ],
    )
    assert_rows(
        ingest.json_records_scan(spark, tables.folder, str(tmp_path)),
        expected_records(tables.export_files),
    )
    assert_rows(
        StoredTable(spark, f"{tmp_path}/records_quarantine").read(),
        enumerate(malformed_bodies),
    )


def make_feature_collection(*geometries, properties=None):
    features = [
        {
            "type": "Feature",
            "properties": properties,
            "geometry": geom and {"coordinates": geom[1], "type": geom[0]},
        }
        for geom in geometries
    ]
    return json.dumps({"features": features, "type": "FeatureCollection"})


def test_layer_scan_handles_edge_case_features_and_malformed_files(spark, tmp_path):
    ring = [[0, 0], [4, 0], [4.5, 3e2], [0, 0]]
    geometries = (
        ("Polygon", [ring]),
        None,
        ("Point", [1, 2]),
        ("MultiPolygon", [[ring], [ring, ring]]),
    )
    # The last four files are synthetic and intentionally malformed.
    bodies = [
        make_feature_collection(*geometries, properties={"PID": pid})
        for pid in (5, "5", 5.5, None)
    ]
    bodies += [
        make_feature_collection(
            *geometries, properties={"PID": 5, "A": 1, "B": 2}
        ).replace('"B"', '"A"'),
        make_feature_collection(*geometries, properties=[]),
        make_feature_collection(),
        make_feature_collection(*geometries)[:-1],
        '{"type": "FeatureCollection"}',
        '{"type": "Feature", "features": []}',
        f"[{make_feature_collection()}]",
    ]
    tables = make_tables(
        tmp_path,
        export_files=[
            (file_id, "parcels", body) for file_id, body in enumerate(bodies)
        ],
    )
    assert_rows(
        ingest.layer_scan(spark, tables.folder), expected_features(tables.export_files)
    )


def test_parse_layer_supports_mixed_geometry_types(spark):
    line = [[1, 2], [3, 4]]
    body = make_feature_collection(
        ("Point", line[0]),
        ("MultiPoint", line),
        ("LineString", line),
        ("MultiLineString", [line]),
        ("Polygon", []),
        ("Polygon", line),
    )
    features_df = geojson.parse_layer(
        spark.createDataFrame([(1, body)], "file_id bigint, body string"), {}
    )
    assert [
        row[0]
        for row in features_df.selectExpr(
            wkt.write("shape.kind", "shape.members")
        ).collect()
    ] == [
        "POINT (1.0 2.0)",
        "MULTIPOINT ((1.0 2.0), (3.0 4.0))",
        "LINESTRING (1.0 2.0, 3.0 4.0)",
        "MULTILINESTRING ((1.0 2.0, 3.0 4.0))",
        "POLYGON EMPTY",
        None,
    ]


def test_export_writes_complete_feature_collections_partitioned_by_layer(
    spark, tmp_path
):
    export = StoredTable(spark, str(tmp_path), "json")
    rows = [
        (2**63 - 1 - i, [None, "", 'a/b "c"'][i % 3], -120.5, 50.25) for i in range(30)
    ]
    points_df = spark.createDataFrame(
        rows, "id bigint, region string, longitude double, latitude double"
    )
    geojson.write_point_layers(points_df, "region", export, features_per_file=10)
    files = list(tmp_path.glob("data-*/layer=*/part-*"))
    assert len({file.parent for file in files}) == 3 < len(files)
    features = [
        feature
        for file in files
        for feature in json.loads(file.read_text())["features"]
    ]
    assert_rows(
        [
            (*feature["properties"].values(), *feature["geometry"]["coordinates"])
            for feature in features
        ],
        rows,
    )

    def read_via_index():
        for layer, urls in json.loads(
            (tmp_path / geojson.INDEX_FILE).read_text()
        ).items():
            for url in urls:
                for feature in json.loads((tmp_path / unquote(url)).read_text())[
                    "features"
                ]:
                    yield feature["properties"]["id"], layer

    assert_rows(
        read_via_index(),
        [(row[0], "outside" if row[1] is None else f"in-{row[1]}") for row in rows],
    )
    geojson.write_point_layers(points_df.where("region = ''"), "region", export)
    assert_rows(read_via_index(), [(row[0], "in-") for row in rows[1::3]])
    assert_rows(geojson.read_point_layers(export), rows[1::3])


def test_manifest_scan(spark, tmp_path):
    init = {"source_schema": "Src", "target_schema": "dst", "source_table": "Lots"}
    manifests = {
        "tables": json.dumps(
            {
                "init": init,
                "sor_object": [{"obj": "One", "cdc_column": "Edited"}, {"other": 1}],
                "source_columns": "a",
            }
        ),
        "bare": json.dumps({"sor_object": [{"obj": "one"}]}),
        "nothing": json.dumps({"init": init, "sor_object": []}),
        "shapes": json.dumps({"init": init, "source_columns": " A ,b"}),
        "neither": json.dumps({"init": init, "source_columns": 5}),
        # Synthetic, intentionally malformed manifests.
        "cut": json.dumps({"init": init, "sor_object": [{"obj": "one"}]})[:-1],
        "blank": " ",
    }
    assert_rows(
        ingest.manifest_scan(
            spark, make_tables(tmp_path, manifests=list(manifests.items())).folder
        ),
        [
            ("tables", 1, "table", "Src", "dst", "ONE", "One", "Edited"),
            ("tables", 2, "table", "Src", "dst", None, None, None),
            ("bare", 1, "table", None, None, "ONE", "one", None),
            ("shapes", 1, "geometry", "Src", "dst", "Lots", "lots", "a"),
            ("shapes", 2, "geometry", "Src", "dst", "Lots", "lots", "b"),
            *[
                (name, 0, "unreadable", *[None] * 5)
                for name in ("neither", "cut", "blank")
            ],
        ],
    )


def numbers(table):
    return sorted(row.id for row in table.read().collect())


def test_failed_write_leaves_stored_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(1000, numPartitions=4).where("assert_true(id != 900) IS NULL")
        )
    assert numbers(StoredTable(spark, str(tmp_path))) == [0, 1, 2]


def test_reader_keeps_snapshot_when_table_is_replaced(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    snapshot_df = table.read()
    snapshot_paths = table.locations()
    table.replace(spark.range(1))
    assert (snapshot_df.count(), numbers(table), table.superseded()) == (
        3,
        [0],
        snapshot_paths,
    )


def test_batch_append_is_idempotent_across_restarts(spark, tmp_path):
    for batch_id in (0, 0, 1, 2, 1, 3, 4, 4):
        StoredTable(spark, str(tmp_path)).append(
            spark.range(batch_id, batch_id + 1, numPartitions=1),
            Batch("feed", batch_id),
        )
    assert numbers(StoredTable(spark, str(tmp_path))) == [0, 1, 2, 3, 4]


def test_upsert_writes_only_incoming_rows(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path / "with space"))
    table.upsert(
        spark.range(20_000).selectExpr("id", "1 AS version"), ["id"], ["version"]
    )
    table.upsert(
        spark.range(0, 20_000, 1000).selectExpr("id", "IF(id = 0, 0, 2) AS version"),
        ["id"],
        ["version"],
    )
    assert_rows(table.read().groupBy("version").count(), [(1, 19_981), (2, 19)])
    assert (
        sum(
            pq.read_metadata(file).num_rows for file in tmp_path.rglob("part-*.parquet")
        )
        == 20_020
    )
    with pytest.raises(ValueError, match="other keys"):
        table.substitute(spark.range(1), table.read())


@pytest.mark.parametrize("by_version", [True, False])
def test_compaction_preserves_rows_and_skips_largest_layer(
    spark, tmp_path, monkeypatch, by_version
):
    monkeypatch.setattr(stored, "MAX_LAYERS", 2)
    rng, table, expected = (
        Random(0),
        StoredTable(spark, str(tmp_path)),
        dict.fromkeys(range(100), 0),
    )
    table.replace(spark.range(100, numPartitions=1).selectExpr("id", "0 AS version"))
    largest_layer_path = table.locations()[0]
    for version in (3, 1, 4, 2):
        keys = [None, *rng.sample(range(5), 2)]
        updates_df = spark.sql(
            f"SELECT explode(array(NULL, {keys[1]}L, {keys[2]}L)) AS id, {version} AS version"
        )
        if by_version:
            table.upsert(updates_df, ["id"], ["version"])
            expected |= {key: max(version, expected.get(key, 0)) for key in keys}
        else:
            table.substitute(
                updates_df.select("id"),
                updates_df.where(f"id IS DISTINCT FROM {keys[2]}"),
            )
            expected |= dict.fromkeys(keys, version)
            del expected[keys[2]]
    assert_rows(StoredTable(spark, str(tmp_path)).read(), expected.items())
    assert table.locations()[0] == largest_layer_path and len(table.locations()) <= 3


def test_conflicting_write_fails_without_overwriting_concurrent_commit(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(1))

    def simulate_concurrent_append(df):
        StoredTable(spark, str(tmp_path)).append(spark.range(5, 6))
        return df

    with pytest.raises(FileExistsError):
        table.revise(simulate_concurrent_append)
    assert numbers(table) == [0, 5]
