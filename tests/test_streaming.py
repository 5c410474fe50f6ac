"""Streaming tests that restart the query for each input batch and simulate crashes to force batch replay."""

from datetime import date, datetime, timedelta
from itertools import count

import pytest

from landloom.plans.geocoding.geocoder import Geocoder
from landloom.plans.mapping.boundaries import index_boundaries
from landloom.plans.permits.locations import read_map_tables
from landloom.plans.permits.locator import PermitLocator
from landloom.plans.warehouse.changes import incremental_upsert
from landloom.sources.datasets import read_table
from landloom.sources.stored import StoredTable
from landloom.streaming import loading, locating, replicas
from landloom.streaming.feeds import Feed, read_file_stream, read_table_stream
from tests.support.compare import assert_rows
from tests.support.tables import make_tables, write_rows

BASE_TIMESTAMP = datetime(2024, 3, 1, 12)
ONE_DAY = timedelta(days=1)
DISTRICT_ROW = (
    1,
    "district",
    "West",
    "A",
    "POLYGON ((0 -10, 2000000 -10, 2000000 10, 0 10, 0 -10))",
)


class StreamingHarness:
    """Manage a stream's input directory, checkpoint and output tables under one root directory."""

    def __init__(self, spark, root_dir):
        self.spark = spark
        self.folder = root_dir
        self.inbox = root_dir / "inbox"
        self.feed = Feed(str(root_dir / "progress"))
        self.inbox.mkdir()
        self._numbers = count()

    def table(self, name):
        return StoredTable(self.spark, str(self.folder / name))

    def deliver(self, table_name, rows, start_query, crash=False):
        write_rows(self.inbox / f"{next(self._numbers)}.parquet", table_name, rows)
        self.run(
            read_table_stream(self.spark, str(self.inbox), table_name),
            start_query,
            crash,
        )

    def run(self, stream, start_query, crash=False):
        if crash:
            with pytest.raises(Exception, match="crashed on purpose"):
                start_query(
                    stream, CrashingFeed(self.feed.checkpoint)
                ).awaitTermination()
        start_query(stream, self.feed).awaitTermination()


class CrashingFeed(Feed):
    """Feed that fails after writing a micro-batch, before Spark commits it to the checkpoint."""

    def start(self, stream, write_batch):
        def write_and_crash(batch_df, batch):
            write_batch(batch_df, batch)
            raise RuntimeError("crashed on purpose")

        return super().start(stream, write_and_crash)


@pytest.fixture
def bench(spark, tmp_path):
    return StreamingHarness(spark, tmp_path)


def make_change_row(
    change_id, key, edited_at, extracted_at=BASE_TIMESTAMP, status="Open"
):
    return change_id, key, status, None, None, None, edited_at, extracted_at


def test_late_and_duplicate_changes_do_not_overwrite_newer_rows(bench):
    def start_query(stream, feed):
        return replicas.upsert_tenure_change_stream(
            stream, bench.table("replica"), feed
        )

    latest_rows = [
        make_change_row(1, 1, BASE_TIMESTAMP + ONE_DAY, status=None),
        make_change_row(5, 2, BASE_TIMESTAMP),
        make_change_row(6, 3, None),
    ]
    bench.deliver(
        "tenure_changes",
        [
            make_change_row(9, 1, BASE_TIMESTAMP),
            make_change_row(4, 2, BASE_TIMESTAMP),
            latest_rows[2],
        ],
        start_query,
    )
    bench.deliver(
        "tenure_changes",
        [*latest_rows[:2], make_change_row(7, 2, None)],
        start_query,
        crash=True,
    )
    bench.deliver(
        "tenure_changes", [make_change_row(9, 1, BASE_TIMESTAMP)], start_query
    )
    assert_rows(bench.table("replica").read(), latest_rows)


def test_incremental_upsert_resumes_and_reprocesses_quarter_with_new_rows(
    spark, tmp_path
):
    changes = [
        make_change_row(1, 1, BASE_TIMESTAMP),
        make_change_row(2, 2, BASE_TIMESTAMP, BASE_TIMESTAMP + 100 * ONE_DAY),
        make_change_row(3, 1, BASE_TIMESTAMP + ONE_DAY, BASE_TIMESTAMP + 101 * ONE_DAY),
    ]
    for run, source_rows in enumerate([changes[:2], changes, changes]):
        replica_df = incremental_upsert(
            spark,
            make_tables(tmp_path / f"run{run}", tenure_changes=source_rows).folder,
            str(tmp_path),
        )
    assert_rows(replica_df.select("hva_skey", "change_id"), [(1, 3), (2, 2)])
    assert len(list(tmp_path.glob("tenures/data-*"))) == 3


def test_incremental_upsert_merges_new_batch_with_same_row_count(spark, tmp_path):
    batches = [
        [make_change_row(1, 1, BASE_TIMESTAMP), make_change_row(2, 2, BASE_TIMESTAMP)],
        [
            make_change_row(3, 1, BASE_TIMESTAMP + ONE_DAY),
            make_change_row(4, 3, BASE_TIMESTAMP),
        ],
    ]
    for run, changes in enumerate(batches):
        tables = make_tables(tmp_path / str(run), tenure_changes=changes)
        replica_df = incremental_upsert(spark, tables.folder, str(tmp_path))
    assert_rows(replica_df.select("hva_skey", "change_id"), [(1, 3), (2, 2), (3, 4)])


def test_recreating_checkpoint_at_same_path_does_not_skip_batches(bench):
    def start_query(stream, feed):
        return replicas.upsert_tenure_change_stream(
            stream, bench.table("replica"), feed
        )

    bench.deliver(
        "tenure_changes", [make_change_row(1, 1, BASE_TIMESTAMP)], start_query
    )
    (bench.folder / "progress").rename(bench.folder / "old progress")
    bench.deliver(
        "tenure_changes", [make_change_row(2, 2, BASE_TIMESTAMP)], start_query
    )
    assert_rows(
        bench.table("replica").read(),
        [make_change_row(1, 1, BASE_TIMESTAMP), make_change_row(2, 2, BASE_TIMESTAMP)],
    )


def test_daily_counts_include_change_arriving_a_month_out_of_order(bench):
    def start_query(stream, feed):
        return replicas.count_changes_by_day(
            stream, bench.table("tallies"), bench.table("late"), feed
        )

    bench.deliver(
        "tenure_changes",
        [make_change_row(1, 1, BASE_TIMESTAMP, BASE_TIMESTAMP + 30 * ONE_DAY)],
        start_query,
    )
    bench.deliver(
        "tenure_changes", [make_change_row(2, 1, BASE_TIMESTAMP)], start_query
    )
    assert_rows(
        replicas.summarize_daily_changes(bench.table("tallies")),
        [(BASE_TIMESTAMP.date(), 1, 1, 1)],
    )


def test_late_audit_success_overrides_failure(bench):
    def start_query(stream, feed):
        return replicas.process_audit_log_stream(
            stream, bench.table("table_days"), bench.table("statuses"), feed
        )

    def make_row(table, status, process="replication"):
        return table, "app", process, status, BASE_TIMESTAMP.date()

    for rows, expected in [
        (
            [
                make_row("a", "failed"),
                make_row("b", "failed"),
                make_row("c", "success", "export"),
            ],
            (2, 0, 2, "failed"),
        ),
        ([make_row("a", "success"), make_row("a", "success")], (2, 1, 1, "partial")),
        ([make_row("b", "success"), make_row("a", "failed")], (2, 2, 0, "complete")),
    ]:
        bench.deliver(
            "replication_audit", rows, start_query, crash=expected[-1] == "partial"
        )
        assert_rows(
            bench.table("statuses").read(), [("app", BASE_TIMESTAMP.date(), *expected)]
        )


def test_daily_counts_deduplicate_changes_and_store_late_rows_separately(bench):
    def start_query(stream, feed):
        return replicas.count_changes_by_day(
            stream, bench.table("tallies"), bench.table("late"), feed
        )

    on_time_rows = [
        make_change_row(1, 1, BASE_TIMESTAMP),
        make_change_row(2, 1, BASE_TIMESTAMP, BASE_TIMESTAMP + 3 * ONE_DAY),
    ]
    late_rows = [
        make_change_row(
            3,
            2,
            BASE_TIMESTAMP,
            BASE_TIMESTAMP + 3 * ONE_DAY + timedelta(microseconds=1),
        ),
        make_change_row(4, 2, BASE_TIMESTAMP - ONE_DAY, BASE_TIMESTAMP + 40 * ONE_DAY),
    ]
    bench.deliver(
        "tenure_changes",
        [*on_time_rows, *on_time_rows, make_change_row(5, 3, None)],
        start_query,
    )
    bench.deliver(
        "tenure_changes", [*late_rows, on_time_rows[1]], start_query, crash=True
    )
    bench.deliver("tenure_changes", [*late_rows, *on_time_rows], start_query)
    assert_rows(
        replicas.summarize_daily_changes(bench.table("tallies")),
        [(date(2024, 3, 1), 2, 1, 1), (date(2024, 2, 29), 0, 1, 0)],
    )
    assert_rows(bench.table("late").read(), late_rows)


def test_streamed_permits_are_located_exactly_once(spark, bench):
    tables = make_tables(
        bench.folder / "in",
        harvest_shapes=[(1, 7, None, None, None, "POINT (1000000 0)")],
        boundaries=[DISTRICT_ROW],
        place_names=[(1, "Hope", 49.0, -121.0)],
    )
    locator = PermitLocator(**read_map_tables(spark, tables.folder))

    def start_query(stream, feed):
        return locating.locate_permit_stream(
            stream, locator, bench.table("located"), feed
        )

    bench.deliver("permits", [{"hva_skey": 7}, {"location": "HOPE"}], start_query)
    bench.deliver(
        "permits",
        [{"hva_skey": 7}, {"ats_region_name": "East"}],
        start_query,
        crash=True,
    )
    located_df = bench.table("located").read()
    assert_rows(
        located_df.select(located_df.columns[36:]),
        [("West", "A", 45.0, -126.0)] * 2
        + [(None, None, 49.0, -121.0), ("East", None, None, None)],
    )


def test_each_batch_of_permits_is_read_once(spark, bench):
    tables = make_tables(
        bench.folder / "in",
        place_names=[(1, "Hope", 49.0, -121.0), (2, "Hop%", 50.0, -122.0)],
    )
    locator = PermitLocator(**read_map_tables(spark, tables.folder))
    located_table = bench.table("located")
    permits = [
        {"location": location} for location in ("HOPE", "Hope", "Hopper", "", None)
    ]
    for batch_id in range(2):
        write_rows(bench.inbox / f"{batch_id}.parquet", "permits", permits)
        stream = read_table_stream(spark, str(bench.inbox), "permits")
        query = locating.locate_permit_stream(
            stream, locator, located_table, bench.feed
        )
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == len(
            permits
        )
    expected = [
        (location, latitude)
        for location in ("HOPE", "Hope")
        for latitude in (49.0, 50.0)
    ]
    expected += [("Hopper", 50.0), ("", None), (None, None)]
    assert_rows(located_table.read().select("location", "latitude"), expected * 2)


def test_higher_priority_geocode_matches_replace_lower_priority_matches(spark, bench):
    tables = make_tables(
        bench.folder / "in", place_names=[(1, "Kamloops", 50.5, -120.5)]
    )
    geocoder = Geocoder(
        read_table(spark, tables.folder, "place_names"),
        read_table(spark, tables.folder, "parcels"),
    )
    parcel_text = "Private Land - Parcel ID: 012-345-678 - Legal Description: LOT 1"

    def start_query(stream, feed):
        return locating.geocode_record_stream(
            stream, geocoder, bench.table("matches"), feed
        )

    bench.deliver(
        "authorizations",
        [
            (1, None, "Kamlops"),
            (2, None, parcel_text),
            (3, 2, "Kamloops"),
            (4, 3, "Kamlops"),
            (5, 3, parcel_text),
        ],
        start_query,
    )
    assert_rows(
        bench.table("matches").read().select("record_ord"),
        [(1,), (2,), (3,), (4,), (5,)],
    )
    bench.deliver(
        "authorizations",
        [
            (6, None, "Kamloops"),
            (7, 2, parcel_text),
            (8, 2, "KAMLOOPS"),
            (9, 3, "KAMLOOPS"),
        ],
        start_query,
        crash=True,
    )
    assert_rows(
        bench.table("matches").read().select("stage", "record_ord"),
        [("exact", 6), ("exact", 3), ("parcel", 5), ("fuzzy", 9)],
    )


def test_roads_are_loaded_quarantined_and_counted(spark, bench):
    tables = make_tables(
        bench.folder / "in",
        boundaries=[(2, "district", "West", "B", DISTRICT_ROW[-1]), DISTRICT_ROW],
    )
    district_index = index_boundaries(
        read_table(spark, tables.folder, "boundaries"), "district"
    )

    def start_query(stream, feed):
        return loading.load_road_stream(
            stream,
            district_index,
            *map(bench.table, ("roads", "quarantine", "counts")),
            feed,
        )

    # The second WKT string is synthetic and intentionally truncated.
    bench.deliver(
        "road_shapes",
        [(1, "a", "LINESTRING (1 1, 5 5)"), (2, "a", "LINESTRING (1"), (3, None, None)],
        start_query,
    )
    bench.deliver(
        "road_shapes",
        [
            (4, "a", "LINESTRING (1 1, 5 5, 9 1)"),
            (5, "b", "POINT (5 10)"),
            (6, "c", "POINT EMPTY"),
        ],
        start_query,
        crash=True,
    )
    expected_counts = [
        ("usable", "A", 2, 5),
        ("usable", None, 1, 1),
        ("unreadable", None, 1, 0),
        ("missing", None, 1, 0),
        ("empty", None, 1, 0),
    ]
    assert_rows(bench.table("counts").read(), expected_counts)
    assert_rows(
        bench.table("roads").read().select("src_ord", "shape.srid"),
        [(src_ord, 3005) for src_ord in (1, 4, 5, 6)],
    )
    assert_rows(
        bench.table("quarantine").read().select("geometry"),
        [("LINESTRING (1",), (None,)],
    )


def test_each_record_file_is_loaded_exactly_once(spark, bench):
    def start_query(stream, feed):
        return loading.load_record_file_stream(
            stream, bench.table("records"), bench.table("quarantine"), feed
        )

    # Files 2, 4, 5 and 7 are synthetic and intentionally malformed.
    for files in (
        {1: '[{"AUTHORIZATION_ID": 7},\n{"AUTHORIZATION_ID": "x"}]', 2: "[{"},
        {3: '[{"AUTHORIZATION_ID": 7}]', 4: " ", 5: "", 6: "[]"},
        {7: ""},
    ):
        for file_id, body in files.items():
            (bench.inbox / f"{file_id}.json").write_text(body)
        bench.run(
            read_file_stream(spark, str(bench.inbox)), start_query, crash=3 in files
        )
    assert_rows(
        bench.table("records").read().select("file_id", "status", "authorization_id"),
        [(1, "ok", 7), (1, "bad_field", None), (3, "ok", 7)],
    )
    assert_rows(
        bench.table("quarantine").read(), [(2, "[{"), (4, " "), (5, ""), (7, "")]
    )
