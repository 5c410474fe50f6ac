"""Tests for report business rules, using small inputs and hand-calculated expected results."""

import math
from datetime import date, datetime

from landloom.plans.geocoding import gazetteer
from landloom.plans.permits import quality, workload
from landloom.plans.warehouse import audit_reports, changes, nightly
from tests.support.compare import assert_rows
from tests.support.tables import make_tables

METERS_PER_DEGREE = 6371008.8 * math.pi / 180


def make_date(day, month=1):
    return date(2024, month, day)


def make_timestamp(day, month=1):
    return datetime(2024, month, day)


def make_change_row(
    change_id, key, status, edited_at, extracted_at=make_timestamp(20), area=None
):
    return change_id, key, status, area, None, None, edited_at, extracted_at


def make_audit_row(table, day, status, process="replication"):
    return table, "app", process, status, make_date(day)


def make_control_row(
    application, table, order=None, target="copy", custom=None, query=None, active="Y"
):
    return (
        application,
        "src",
        table,
        target,
        "ignored",
        None,
        None,
        None,
        None,
        order,
        custom,
        query,
        active,
    )


AUDIT_ROWS = [
    *[
        make_audit_row("a", 1, "failed"),
        make_audit_row("a", 3, "failed"),
        make_audit_row("a", 3, "failed"),
    ],
    *[
        make_audit_row("a", 4, "failed"),
        make_audit_row("a", 4, "success"),
        make_audit_row("a", 5, "Success"),
        make_audit_row("a", 9, "success"),
    ],
    *[make_audit_row("b", 1, "failed"), make_audit_row("b", 2, "success", "export")],
]


def test_tenure_history_skips_no_op_updates_and_versions_reverted_values(
    spark, tmp_path
):
    rows = [
        make_change_row(1, 7, "A", make_timestamp(1)),
        make_change_row(2, 7, "A", make_timestamp(2)),
        make_change_row(3, 7, "X", make_timestamp(3)),
        make_change_row(4, 7, None, make_timestamp(3)),
    ]
    rows += [
        make_change_row(5, 7, None, make_timestamp(4)),
        make_change_row(0, 7, "A", make_timestamp(5)),
        make_change_row(9, 7, "Z", None),
        rows[0],
    ]
    history_df = changes.tenure_history(
        spark, make_tables(tmp_path, tenure_changes=rows).folder
    )
    assert_rows(
        history_df.select("version", "harvest_auth_status", "valid_from", "valid_to"),
        [
            (1, "A", make_timestamp(1), make_timestamp(3)),
            (2, None, make_timestamp(3), make_timestamp(5)),
            (3, "A", make_timestamp(5), None),
        ],
    )


def test_high_water_mark_misses_equal_older_and_null_timestamps(spark, tmp_path):
    rows = [
        make_change_row(1, 1, "A", None, make_timestamp(9)),
        make_change_row(2, 1, "A", make_timestamp(5), make_timestamp(10)),
    ]
    rows += [
        make_change_row(3 + i, 1, "A", edited_at, make_timestamp(11))
        for i, edited_at in enumerate(
            [make_timestamp(5), make_timestamp(3), None, make_timestamp(6)]
        )
    ] * 2
    assert_rows(
        changes.high_water_mark_extract(
            spark, make_tables(tmp_path, tenure_changes=rows).folder
        ),
        [
            (make_timestamp(9), None, 1, 0, None),
            (make_timestamp(10), None, 1, 0, None),
            (make_timestamp(11), make_timestamp(5), 1, 3, 2 * 86400),
        ],
    )


def test_snapshot_diff_treats_closed_tenures_as_absent(spark, tmp_path):
    initial_rows = [
        make_change_row(key, key, status, make_timestamp(1))
        for key, status in enumerate(["A", "A", "Closed", "A", "A"])
    ]
    updates = [
        (0, "A", make_timestamp(2), None),
        (1, "Closed", make_timestamp(2), None),
        (2, "A", make_timestamp(2), None),
        (3, "a", make_timestamp(2), 1.0),
    ]
    updates += [(4, "Closed", None, None)]
    rows = initial_rows + [
        make_change_row(10 + key, key, status, edited_at, make_timestamp(1, 7), area)
        for key, status, edited_at, area in updates
    ]
    assert_rows(
        changes.snapshot_diff(spark, make_tables(tmp_path, tenure_changes=rows).folder),
        [
            (1, "removed", 1, None, None),
            (2, "added", None, 12, None),
            (3, "changed", 3, 13, "harvest_auth_status,harvest_area"),
        ],
    )


def test_freshness_counts_days_up_to_as_of_date(spark, tmp_path):
    assert_rows(
        audit_reports.replication_freshness(
            spark,
            make_tables(tmp_path, replication_audit=AUDIT_ROWS).folder,
            make_date(7),
        ),
        [
            ("app", "a", make_date(5), make_date(4), 3, 4, 3, 1),
            ("app", "b", make_date(1), None, None, 1, 1, 1),
        ],
    )


def test_failure_streaks_ignore_days_without_audit_rows(spark, tmp_path):
    streaks_df = audit_reports.audit_failure_streaks(
        spark, make_tables(tmp_path, replication_audit=AUDIT_ROWS).folder
    )
    assert_rows(
        streaks_df.drop("application_name"),
        [
            ("a", make_date(1), make_date(3), 2, make_date(4)),
            ("a", make_date(5), make_date(5), 1, make_date(9)),
            ("b", make_date(1), make_date(1), 1, None),
        ],
    )


def test_missing_runs_start_from_first_audit_date_per_application(spark, tmp_path):
    control_rows = [make_control_row("app", name) for name in ("a", "b", "b", None)]
    control_rows += [
        make_control_row("new", "c"),
        make_control_row("app", "d", active="y"),
    ]
    tables = make_tables(
        tmp_path, replication_audit=AUDIT_ROWS, replication_control=control_rows
    )
    assert_rows(
        audit_reports.audit_missing_runs(spark, tables.folder, make_date(3)).drop(
            "application_name"
        ),
        [
            ("a", make_date(2), False),
            ("b", make_date(2), False),
            ("b", make_date(3), True),
            ("c", make_date(3), False),
        ],
    )


def test_replication_plan_breaks_ties_by_name_and_flags_target_collisions(
    spark, tmp_path
):
    control_rows = [
        make_control_row("app", "b", 9),
        make_control_row("app", "B", 9, custom="y", query="Q"),
        make_control_row("app", None),
    ]
    control_rows += [
        make_control_row("app", "a", 10, target=None, custom="Y", query="Q")
    ] * 2 + [make_control_row(None, "x")]
    tables = make_tables(tmp_path, replication_control=control_rows)
    assert_rows(
        nightly.replication_plan(spark, tables.folder).drop("application_name"),
        [
            (1, "src.B", "copy.B", "SELECT * FROM src.B", True),
            (2, "src.b", "copy.b", "SELECT * FROM src.b", True),
            *[(3, "src.a", None, "Q", False)] * 2,
            (5, None, None, None, False),
        ],
    )


def make_application_row(permit_id, received_date, decision_date=None, **extra_columns):
    return {
        "permit_id": permit_id,
        "received_date": received_date,
        "app_decision_date": decision_date,
        **extra_columns,
    }


def test_backlog_carries_open_applications_through_months_without_activity(
    spark, tmp_path
):
    rows = [
        make_application_row("old", date(2018, 12, 22), date(2019, 3, 31)),
        make_application_row("bad", make_date(2), make_date(1)),
    ]
    rows += [make_application_row("open", date(2019, 1, 31))] * 2 + [
        make_application_row("undated", None, make_date(1))
    ]
    backlog_df = workload.permit_backlog_monthly(
        spark, make_tables(tmp_path, permits=rows).folder
    )
    months = sorted(row[1:] for row in backlog_df.collect())
    assert len(months) == 72
    assert [month[1:] for month in months[:3]] == [
        (1, 0, 2, 20.0),
        (0, 0, 2, 48.0),
        (0, 1, 1, 59.0),
    ]


def test_processing_time_percentiles_are_not_interpolated(spark, tmp_path):
    rows = [
        make_application_row(str(days), make_date(1), make_date(1 + days))
        for days in (0, 2, 10, 20, 20)
    ]
    rows += [
        make_application_row("bad", make_date(2), make_date(1)),
        make_application_row("open", make_date(1)),
    ]
    processing_times_df = workload.permit_processing_times(
        spark, make_tables(tmp_path, permits=rows).folder
    )
    assert_rows(processing_times_df, [(None, 2024, 4, 8.0, 2, 20, 20)])


def test_validation_reports_all_violations_and_accepts_boundary_values(spark, tmp_path):
    def make_permit_row(permit_id, end_date, area, guid_length):
        dates = {"issue_date": make_date(2), "current_expiry_date_calc": end_date}
        return make_application_row(
            permit_id,
            make_date(2),
            end_date,
            harvest_area=area,
            road_section_guid=bytes(guid_length),
            **dates
        )

    rows = [
        make_permit_row("  ", make_date(1), -0.1, 15),
        make_permit_row("limits", make_date(2), 0.0, 16),
        {"permit_id": "\t"},
        {},
        {},
    ]
    assert_rows(
        quality.permit_validation(
            spark, make_tables(tmp_path, permits=rows).folder
        ).select("permit_id", "reasons"),
        [
            (
                "  ",
                "no_id,decided_before_received,expires_before_issued,negative_area,bad_guid",
            ),
            *[("limits", None), ("\t", None), (None, "no_id"), (None, "no_id")],
        ],
    )


def test_project_overview_uses_latest_non_null_name(spark, tmp_path):
    def make_row(permit_id, decision_date, source_system, project_name, update_date):
        columns = {
            "source_system_acronym": source_system,
            "project_name": project_name,
            "update_date": update_date,
        }
        return make_application_row(
            permit_id, update_date, decision_date, project_id=1, **columns
        )

    rows = [
        make_row("p", make_date(8), "RDW", "b", make_date(2)),
        make_row("p", None, "AZN", "C", make_date(2)),
    ]
    rows += [
        make_row("q", make_date(9), "AZN", None, make_date(3)),
        make_row(None, None, None, "A", None),
    ]
    rows += [{"project_id": 2}, {"permit_id": "r"}]
    assert_rows(
        workload.project_overview(spark, make_tables(tmp_path, permits=rows).folder),
        [
            (1, "C", 2, "AZN,RDW", 1, make_date(2), make_date(9)),
            (2, None, 0, "", 0, None, None),
        ],
    )


def test_shape_link_check_reports_only_unmatched_and_fan_out_join_keys(spark, tmp_path):
    tables = make_tables(
        tmp_path,
        permits=[{"hva_skey": key} for key in (1, 2, 2, 3, None)]
        + [{"road_section_guid": b"\xab"}],
        harvest_shapes=list(enumerate([1, 2, 2, 2, None])),
        road_shapes=list(enumerate(["AB", "ab", "ab "])),
    )
    assert_rows(
        quality.shape_link_check(spark, tables.folder),
        [
            ("harvest", "2", 2, 3, "multiplies", 4),
            ("harvest", "3", 1, 0, "no_shape", 0),
            ("road", "ab", 1, 2, "multiplies", 1),
            ("road", "ab ", 0, 1, "no_permit", 0),
        ],
    )


def test_ambiguous_place_names_reports_distances_along_meridian(spark, tmp_path):
    places = [("Twin", latitude, -120.0) for latitude in (None, 55.0, 50.0, 51.0)] + [
        ("Same", 50.0, -120.0)
    ] * 2
    tables = make_tables(
        tmp_path,
        place_names=[(ordinal, *place) for ordinal, place in enumerate(places)],
        permits=[{"location": location} for location in ("TWIN", "TWIN", "Twin ")],
    )
    ambiguous_df = gazetteer.ambiguous_place_names(spark, tables.folder)
    assert_rows(
        ambiguous_df,
        [
            (
                "Twin",
                3,
                5 * METERS_PER_DEGREE,
                METERS_PER_DEGREE,
                3 * METERS_PER_DEGREE,
                2,
            )
        ],
    )


def test_place_lookup_keeps_first_row_with_null_coordinates(spark, tmp_path):
    places = [
        (5, "A", 50.0, -120.0),
        (2, "A", None, -124.0),
        (3, "a", 1.0, None),
        (4, None, 2.0, 3.0),
    ]
    assert_rows(
        gazetteer.place_lookup(spark, make_tables(tmp_path, place_names=places).folder),
        [
            ("A", 2, 50.0, -122.0, 2, None, -124.0),
            ("a", 1, 1.0, None, 3, 1.0, None),
            (None, 1, 2.0, 3.0, 4, 2.0, 3.0),
        ],
    )


def test_parcel_deduplication_keeps_first_row_with_null_geometry(spark, tmp_path):
    parcels = [
        (9, 1, "POINT (1 1)"),
        (8, 1, "POINT (1 1)"),
        (7, 1, "point (1 1)"),
        (2, 1, None),
        (3, None, "?"),
    ]
    deduplicated_df = gazetteer.parcel_first(
        spark, make_tables(tmp_path, parcels=parcels).folder
    )
    assert_rows(deduplicated_df, [(1, 2, None, 4, 2), (None, 3, "?", 1, 1)])
