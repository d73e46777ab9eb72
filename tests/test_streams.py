"""Streaming ingestion of successive files with duplicate and late-arriving rows, restarting after each file."""

import datetime as dt
import os
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from martwright import files
from martwright.catalog import get_jobs, get_streams
from martwright.runtime import get_shared_dir
from martwright.sources import feeds
from martwright.sources.landing import read_feed_stream
from martwright.streaming.sales import keep_hourly_sales
from tests.support import collect_sorted, make_till_line, write_feeds, write_rows


@pytest.fixture
def land(spark, warehouse, tmp_path):
    """Return a function that adds a file to the landing directory and runs a stream until it has caught up."""
    landing_dir = tmp_path / "landing"

    def land_and_run(stream_name, rows):
        stream = get_streams()[stream_name]
        write_rows(
            landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
            stream.feed,
            rows,
        )
        query = stream.start(
            warehouse, read_feed_stream(spark, stream.feed, str(landing_dir))
        )
        query.awaitTermination()
        return query

    return land_and_run


def test_ingest_deduplicates_lines_and_keeps_first_source_file(land, warehouse):
    land("ingest_till_files", [make_till_line(1), make_till_line(1)])
    land(
        "ingest_till_files",
        [
            make_till_line(1),
            make_till_line(2, sold_at=dt.datetime(2020, 1, 1), unit_price=None),
        ],
    )

    ingested_df = warehouse.sql(
        "SELECT line_id, substring_index(source_file, '/', -1) FROM ingested_sales_lines"
    )
    assert collect_sorted(ingested_df) == [(1, "0.parquet"), (2, "1.parquet")]


def test_running_stream_processes_new_files(spark, tmp_path, warehouse):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    query = keep_hourly_sales(
        warehouse,
        read_feed_stream(spark, feeds.TILL_LINES, str(landing_dir)),
        every="100 milliseconds",
    )
    try:
        for line_id in (1, 2):
            write_rows(
                tmp_path / "draft.parquet", feeds.TILL_LINES, [make_till_line(line_id)]
            )
            (tmp_path / "draft.parquet").rename(landing_dir / f"{line_id}.parquet")
            query.processAllAvailable()
            assert collect_sorted(
                warehouse.sql("SELECT line_count FROM agg_hourly_store_sales")
            ) == [(line_id,)]
    finally:
        query.stop()


def test_lines_are_counted_exactly_once_after_checkpoint_loss(
    land, warehouse, monkeypatch
):
    land("keep_hourly_sales", [make_till_line(1)])
    original_path = warehouse.path
    monkeypatch.setattr(
        warehouse,
        "path",
        lambda *parts: original_path(*parts).replace(
            "stream_progress", "fresh_progress"
        ),
    )
    land("keep_hourly_sales", [make_till_line(2)])

    assert collect_sorted(
        warehouse.sql("SELECT line_count FROM agg_hourly_store_sales")
    ) == [(2,)]
    assert [
        load.load_id[-2:] for load in warehouse.open("agg_hourly_store_sales").loads()
    ] == [":0", ":0"]


def test_micro_batches_clean_up_intermediate_files(spark, land):
    def list_staging_files():
        return set(
            Path(get_shared_dir(spark), "martwright", "stages").rglob("*.parquet")
        )

    files_before = list_staging_files()
    for line_id in (1, 2):
        land("keep_hourly_sales", [make_till_line(line_id)])

    assert list_staging_files() == files_before


def test_late_line_goes_to_side_table_without_changing_hourly_totals(land, warehouse):
    late_line = make_till_line(2, uploaded_at=dt.datetime(2026, 9, 1))
    land("keep_hourly_sales", [make_till_line(1)])
    land("keep_hourly_sales", [late_line, late_line, make_till_line(1)])

    hourly_df = warehouse.open("agg_hourly_store_sales").read()
    assert collect_sorted(hourly_df) == [
        ("S01", dt.datetime(2026, 6, 17, 10), 1, 1, Decimal("2.00"), 1)
    ]
    assert collect_sorted(
        warehouse.sql("SELECT line_id FROM agg_hourly_store_sales_late_lines")
    ) == [(2,)]


@pytest.fixture
def sum_star_sales(spark, tmp_path, warehouse):
    """Return a function that aggregates 1, 2, 4 and 8 units of products A to D against a partial product master."""
    lines = [
        make_till_line(line_id, product_code=code, quantity_sold=2**line_id)
        for line_id, code in enumerate("ABCD")
    ]

    def run_aggregation(known_codes):
        products = [{"product_code": code, "category": "food"} for code in known_codes]
        master_feeds = {
            "product_master": products,
            "store_master": [{"store_code": "S01"}],
        }
        source_dir = write_feeds(
            tmp_path / known_codes, till_lines=lines, **master_feeds
        )
        totals_df = get_jobs()["stream_star_aggregate"](
            spark, source_dir, warehouse.root
        )
        quarantined_df = (
            warehouse.open("agg_monthly_star_quarantine").read().select("product_code")
        )
        return collect_sorted(totals_df.select("category", "total_units")), "".join(
            code for (code,) in collect_sorted(quarantined_df)
        )

    return run_aggregation


def test_quarantined_lines_are_aggregated_once_product_is_in_master(sum_star_sales):
    assert sum_star_sales("A") == ([("food", 1)], "BCD")
    assert sum_star_sales("AB") == ([("food", 3)], "CD")


@pytest.mark.parametrize(
    "stop",
    [
        "agg_monthly_star/000001",
        "agg_monthly_star/000003",
        "agg_monthly_star_quarantine/000003",
    ],
)
def test_lines_are_counted_exactly_once_when_master_grows_during_outage(
    sum_star_sales, monkeypatch, stop
):
    original_create_text = files.create_text

    def create_text_or_fail(session, path, text):
        if path.endswith(f"/{stop}.json"):
            raise InterruptedError("stopped by the test")
        original_create_text(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(
        (InterruptedError, StreamingQueryException), match="stopped by"
    ):
        patch.setattr(files, "create_text", create_text_or_fail)
        sum_star_sales("A")
        sum_star_sales("AB")

    assert sum_star_sales("ABC") == ([("food", 7)], "D")


def test_event_between_two_sessions_merges_them(land, warehouse):
    def timestamp_at(hour):
        return dt.datetime(2026, 1, 1) + dt.timedelta(hours=hour)

    def make_events(*hours):
        return [
            {
                "event_id": hour,
                "user_id": 7,
                "ts": timestamp_at(hour),
                "event_type": "purchase",
            }
            for hour in hours
        ]

    land("keep_sessions", make_events(2, 14, 40))
    land("keep_sessions", make_events(1, 8, 14))

    sessions_table = warehouse.open("fact_session")
    assert collect_sorted(sessions_table.read()) == [
        (7, timestamp_at(1), timestamp_at(14), 4, 4),
        (7, timestamp_at(40), timestamp_at(40), 1, 1),
    ]
    assert [
        (load.rows_written, load.rows_deleted) for load in sessions_table.loads()
    ] == [(3, 0), (1, 2)]


def test_order_snapshot_buffers_early_milestones_and_ignores_stale_messages(
    land, warehouse
):
    def make_message(event_id, status, day):
        return {
            "event_id": event_id,
            "order_id": "A",
            "status": status,
            "event_date": dt.date(2026, 6, day),
        }

    land(
        "keep_order_snapshot",
        [make_message(5, "shipped", 20), make_message(6, "PAID", 18)],
    )
    assert warehouse.open("fact_order_live").read().isEmpty()

    land(
        "keep_order_snapshot",
        [make_message(1, "ordered", 17), make_message(4, "shipped", 25)],
    )
    assert collect_sorted(
        warehouse.sql("SELECT order_status, days_to_ship FROM fact_order_live")
    ) == [("shipped", 3)]
    assert warehouse.open("fact_order_live_waiting").read().isEmpty()
    assert collect_sorted(
        warehouse.sql("SELECT broken_rules FROM fact_order_live_quarantine")
    ) == [(["known_status"],)]


def test_upload_windows_accept_arbitrarily_late_rows(land, warehouse):
    def make_line(day, year=2026):
        return make_till_line(day, sold_at=dt.datetime(year, 6, day, 13))

    land("keep_upload_windows", [make_line(1), make_line(18), make_line(20)])
    land("keep_upload_windows", [make_line(20)])
    land("keep_upload_windows", [make_line(1), make_line(18), make_line(5, year=1960)])

    daily_counts_df = warehouse.sql(
        "SELECT DISTINCT day(window_start), rows_received FROM agg_upload_windows"
    )
    assert sorted(daily_counts_df.collect()) == [(1, 2), (5, 1), (18, 2), (20, 2)]


def test_file_with_old_mtime_is_ingested_after_restart(land, tmp_path, warehouse):
    land("ingest_till_files", [make_till_line(1)])
    old_file = tmp_path / "landing" / "old.parquet"
    write_rows(old_file, feeds.TILL_LINES, [make_till_line(2)])
    old_timestamp = (dt.datetime.now() - dt.timedelta(days=100)).timestamp()
    os.utime(old_file, (old_timestamp, old_timestamp))
    land("ingest_till_files", [])

    assert collect_sorted(
        warehouse.sql("SELECT line_id FROM ingested_sales_lines")
    ) == [(1,), (2,)]
