"""Tests for historical order states, stored as plain rows tagged with their load ID. All events are synthetic."""

import datetime as dt

import pytest

from martwright.plans.orders.loads import (
    order_change_feed,
    order_load_history,
    order_time_travel,
)
from tests.support import assert_matches_sql, collect_sorted, write_feeds


def make_order_event(event_id, order_id, status, year):
    date_fields = {
        "event_date": dt.date(year, 3, event_id),
        "received_at": dt.datetime(year, 3, 20),
    }
    return dict(date_fields, event_id=event_id, order_id=order_id, status=status)


SAMPLE_ORDER_EVENTS = [
    make_order_event(1, "a", "ordered", 2024),
    make_order_event(2, "b", "paid", 2024),
    make_order_event(3, "a", "paid", 2025),
    make_order_event(4, "c", "ordered", 2025),
    make_order_event(5, "b", "ordered", 2026),
    make_order_event(6, "a", "shipped", 2026),
]


@pytest.mark.parametrize(
    "job", [order_time_travel, order_change_feed, order_load_history]
)
def test_reloading_changed_period_is_append_only(spark, tmp_path, warehouse, job):
    full_source = write_feeds(tmp_path / "whole", order_events=SAMPLE_ORDER_EVENTS)
    revised_source = write_feeds(
        tmp_path / "withdrawn",
        order_events=[row for row in SAMPLE_ORDER_EVENTS if row["event_id"] != 3],
    )
    for source in (full_source, revised_source):
        assert_matches_sql(job(spark, source, warehouse.root), job, source)
    operations = collect_sorted(warehouse.history().select("operation"))

    assert set(operations) == {("INSERT",)}
    assert_matches_sql(job(spark, full_source, warehouse.root), job, full_source)
    assert warehouse.history().count() == len(operations)


def test_every_state_can_be_read_as_plain_parquet(spark, tmp_path, warehouse):
    order_time_travel(
        spark,
        write_feeds(tmp_path / "source", order_events=SAMPLE_ORDER_EVENTS),
        warehouse.root,
    )

    states_df = spark.read.parquet(warehouse.path("fact_order_yearly_states"))

    assert collect_sorted(
        states_df.filter("ordered_seq IS NOT NULL").select(
            "load_number", "order_id", "order_status"
        )
    ) == [
        (1, "a", "ordered"),
        (2, "a", "paid"),
        (2, "c", "ordered"),
        (3, "a", "shipped"),
        (3, "b", "paid"),
    ]
