"""Test table refreshes in a file-based warehouse and an embedded database."""

import json
from datetime import date

import pytest

from landloom.plans.warehouse import extracts, nightly
from landloom.workspace import run_concurrently
from tests.support import geometry, matching
from tests.support.compare import assert_rows, group_by_key
from tests.support.tables import make_tables

TODAY = date(2024, 12, 31)
YESTERDAY = date(2024, 12, 30)
ROWS = [(1, "a"), (1, "a"), (None, None), (2, ""), (90, " it's é🌲 " + "x" * 40_000)]
OLD_ROWS = [(0, "old")]


def make_control_row(
    table,
    order=1,
    query=None,
    custom=None,
    application="app",
    active="Y",
    target_schema="Copy",
):
    custom = custom or ("Y" if query else "N")
    return (
        application,
        "SRC",
        table,
        target_schema,
        "ignored",
        "N",
        "Y",
        "I",
        None,
        order,
        custom,
        query,
        active,
    )


def execute(database, *statements):
    with database.transaction() as connection:
        for statement in statements:
            connection.createStatement().execute(statement)


def test_custom_sql_dry_run_reports_same_errors_as_nightly_run(spark, tmp_path):
    queries = [
        "SELECT src_ord, pid, CAST(shape AS BIGINT) FROM parcels",
        "SELECT * FROM boundaries",
    ]
    control_rows = [
        make_control_row("parcels", query=query, application="permit")
        for query in queries
    ]
    tables = make_tables(
        tmp_path, replication_control=control_rows, parcels=[(1, 1, "POINT (1 1)")]
    )
    errors_df = extracts.custom_sql_scan(spark, tables.folder).select("error")
    assert_rows(errors_df, [("CAST_INVALID_INPUT",), ("TABLE_OR_VIEW_NOT_FOUND",)])


GEOMETRY_MANIFEST = json.dumps(
    {
        "init": {
            "source_schema": "SRC",
            "target_schema": "maps",
            "source_table": "Lots",
        },
        "source_columns": " NOTE,ID",
    }
)


def test_replicate_geometry(spark, tables):
    shapes = [
        (row, geometry.parse(row.geometry))
        for row in tables.harvest_shapes
        if row.geometry is not None
    ]
    expected = [
        (*row[:5], shape.kind, 3005, len(shape.points), *shape.box)
        for row, shape in shapes
    ]
    assert_rows(nightly.replicate_geometry(spark, tables.folder), expected, tolerance=0)


def test_geometry_scan(spark, tables):
    assert_rows(
        extracts.geometry_scan(spark, tables.folder),
        [
            (road.geometry, *road[:2])
            for road in tables.road_shapes
            if road.geometry is not None
        ],
    )


def count_columns_and_rows(connection, sql):
    try:
        result = connection.execute(sql)
        return len(result.description), len(result.fetchall())
    except Exception:
        return None, None


def test_custom_sql_scan(spark, tables, duck):
    control_rows = [
        row
        for row in tables.replication_control
        if row.active_ind == row.customsql_ind == "Y" and row.application_name
    ]
    results = extracts.custom_sql_scan(spark, tables.folder).collect()
    expected = [
        (
            row.application_name,
            row.source_table_name,
            *count_columns_and_rows(duck, row.customsql_query),
        )
        for row in control_rows
    ]
    assert_rows(
        [
            (row.application_name, row.table_name, row.column_count, row.row_count)
            for row in results
        ],
        expected,
    )
    assert all((row.error is None) != (row.row_count is None) for row in results)


def test_replicate_audited(spark, tables, duck):
    expected = [
        (*row, None)
        for row in tables.replication_audit
        if (row.application_name, row.batch_run_date) != ("permit", TODAY)
    ]
    for row in tables.replication_control:
        if (row.application_name, row.active_ind) == ("permit", "Y"):
            default_query = f"SELECT * FROM {row.source_table_name}"
            column_count, row_count = count_columns_and_rows(
                duck, row.customsql_query if row.customsql_ind == "Y" else default_query
            )
            should_succeed = (
                row_count
                and column_count == count_columns_and_rows(duck, default_query)[0]
            )
            if row_count != 0:
                expected.append(
                    (
                        row.source_table_name,
                        "permit",
                        "replication",
                        "success" if should_succeed else "failed",
                        TODAY,
                        row_count if should_succeed else None,
                    )
                )
    assert_rows(
        nightly.replicate_audited(spark, tables.folder, run_date=TODAY), expected
    )


def test_nightly_dashboard_refresh(spark, tables, jts):
    control_rows = [
        row
        for row in tables.replication_control
        if (row.application_name, row.active_ind) == ("dashboard", "Y")
    ]
    published_rows = (
        matching.located_rows(tables, jts)
        if all(all(row[1:4]) for row in control_rows)
        else []
    )
    expected = []
    for key, rows in group_by_key(
        published_rows,
        lambda row: (row.permit.source_system_acronym, row.nr_region, row.nr_district),
    ).items():
        positions = [row[-2:] for row in rows if None not in row[-2:]]
        means = [
            matching.mean(position[axis] for position in positions) for axis in (0, 1)
        ]
        expected.append(
            (
                *key,
                len(rows),
                len({row.permit.permit_id for row in rows} - {None}),
                len(positions),
                *means,
            )
        )
    assert_rows(nightly.nightly_dashboard_refresh(spark, tables.folder), expected)


def test_replication_failure_blocks_dashboard_refresh(spark, tmp_path):
    def refresh(run_number, permit_count, table_names):
        control_rows = [
            ("dashboard", "registry", name, "dashboard_copy", *[None] * 8, "Y")
            for name in table_names
        ]
        tables = make_tables(
            tmp_path / f"night{run_number}",
            permits=[{"permit_id": "P"}] * permit_count,
            replication_control=control_rows,
        )
        return (
            nightly.nightly_dashboard_refresh(
                spark, tables.folder, str(tmp_path / "warehouse")
            )
            .first()
            .row_count
        )

    assert [
        refresh(1, 2, ["permits"]),
        refresh(2, 3, ["permits", "absent"]),
        refresh(3, 4, ["permits"]),
    ] == [2, 2, 4]
