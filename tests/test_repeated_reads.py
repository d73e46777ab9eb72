"""Tests that jobs avoid redundant scans of feeds and fact tables. All rows are synthetic."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from martwright import sizing
from martwright.operators.quality import DataQualityError
from martwright.plans.enterprise import consolidation
from martwright.plans.enterprise.consolidation import (
    FACT_CONSOLIDATED_SALES,
    consolidated_sales_run,
)
from martwright.plans.enterprise.reports import stored_fact_reports
from martwright.plans.sales.adjustments import (
    FACT_SALES_ENTRIES,
    read_entries,
    late_sales_adjustments,
    net_sales,
)
from martwright.sources.batches import yearly_batches
from martwright.sources.feeds import TILL_LINES
from martwright.warehouse.staging import stage_batches
from tests.support import (
    assert_matches_sql,
    get_physical_plan,
    collect_sorted,
    make_till_line,
    write_feeds,
    write_rows,
)

MASTER_FEEDS = {
    "product_master": [{"product_code": "P001"}],
    "store_master": [{"store_code": "S01"}],
}


@pytest.fixture
def actions(spark, configure, monkeypatch):
    """Force large-table query plans and record the input files of every write, count and collect."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(sizing, "LARGE_INPUT_BYTES", 0)
    input_paths = []

    def patch_action(cls, name, get_df):
        action = getattr(cls, name)

        def wrapper(self, *args, **kwargs):
            input_paths.append(" ".join(get_df(self).inputFiles()))
            return action(self, *args, **kwargs)

        monkeypatch.setattr(cls, name, wrapper)

    patch_action(DataFrameWriter, "parquet", lambda writer: writer._df)
    for name in ("collect", "count"):
        patch_action(type(spark.range(0)), name, lambda df: df)
    return input_paths


def count_reads(actions, name):
    return sum(f"/{name}" in paths for paths in actions)


def make_edge_case_lines(first_id, **overrides):
    """Build a till line, its duplicate, a return, and lines with null, empty and unknown values."""
    edge_cases = [
        {"quantity_sold": -3},
        {"quantity_sold": None},
        {"unit_price": None, "customer_key": None},
        {"product_code": None},
        {"product_code": ""},
        {"store_code": "unlisted"},
    ]
    edge_case_lines = [
        make_till_line(first_id + n, **overrides | case)
        for n, case in enumerate(edge_cases, 1)
    ]
    return [make_till_line(first_id, **overrides)] * 2 + edge_case_lines


@pytest.mark.parametrize(
    ("years", "scans"), [(0, 0), (1, 1), (3, 1), (sizing.OPEN_FILES_PER_TASK + 2, 2)]
)
def test_staged_batches_contain_rows_for_pending_periods(
    spark, tmp_path, actions, years, scans
):
    year_ends = [dt.datetime(1968 + n, 12, 31, 23, 59, 59) for n in range(years)]
    lines = [
        line
        for year_end in year_ends
        for line in make_edge_case_lines(year_end.year * 10, uploaded_at=year_end)
    ]
    feed_df = TILL_LINES.read(spark, write_feeds(tmp_path, till_lines=lines))
    batches = yearly_batches(feed_df, "uploaded_at", "line_id")
    columns = ["line_id", "product_code"]
    pending = {
        batch.period: collect_sorted(batch.rows.select(columns))
        for batch in batches
        if batch.period != 1969
    }
    actions.clear()

    staged = stage_batches(feed_df, batches, F.year("uploaded_at"), pending, columns)

    assert {year: collect_sorted(df) for year, df in staged.items()} == pending
    assert count_reads(actions, "till_lines") == scans


def test_till_line_scan_count_does_not_grow_with_quarters(spark, tmp_path, actions):
    def run_and_count_reads(*months):
        lines = [
            line
            for month in months
            for line in make_edge_case_lines(
                month * 10, uploaded_at=dt.datetime(2026, month, 1)
            )
        ]
        source = write_feeds(
            tmp_path / str(len(months)), till_lines=lines, **MASTER_FEEDS
        )
        actions.clear()
        assert_matches_sql(
            late_sales_adjustments(spark, source), late_sales_adjustments, source
        )
        return count_reads(actions, "till_lines")

    assert run_and_count_reads(1, 6) == run_and_count_reads(1, 6, 10)


def test_corrected_quarter_is_netted_and_ordered_in_one_shuffle(
    spark, tmp_path, warehouse
):
    source = write_feeds(tmp_path / "source", **MASTER_FEEDS)
    for uploaded_at in (dt.datetime(2026, 7, 1), dt.datetime(2026, 9, 30, 23, 59, 59)):
        write_rows(
            Path(TILL_LINES.path(source)),
            TILL_LINES,
            [*make_edge_case_lines(10), make_till_line(1, uploaded_at=uploaded_at)],
        )
        assert_matches_sql(
            late_sales_adjustments(spark, source, warehouse.root),
            late_sales_adjustments,
            source,
        )

    fact = warehouse.table(FACT_SALES_ENTRIES)
    assert [load.rows_written for load in fact.loads()] == [1, 1, 2]
    assert collect_sorted(
        net_sales(fact).select("line_count", "quantity_sold", "sales_amount")
    ) == [(5, 0, -2)]
    assert collect_sorted(
        read_entries(fact).select("entry_type", "restated_amount")
    ) == [("adjustment", -2), ("original", -4)]
    assert get_physical_plan(read_entries(fact)).count(") Exchange") == 1


def test_duplicate_line_id_on_different_days_fails_reconciliation(spark, tmp_path):
    late = {"uploaded_at": dt.datetime(2026, 7, 1)}
    lines = [
        make_till_line(1),
        make_till_line(2, **late),
        make_till_line(2, sold_at=dt.datetime(2026, 6, 18), **late),
    ]

    with pytest.raises(DataQualityError, match="do not balance"):
        late_sales_adjustments(
            spark, write_feeds(tmp_path, till_lines=lines, **MASTER_FEEDS)
        )


def test_report_fact_tables_share_one_summary_per_feed(
    spark, tmp_path, warehouse, actions
):
    day = dt.date(2026, 6, 17)
    overflow_values = {"quantity_sold": 2, "unit_price": Decimal("99999999.99")}
    move = {
        "move_date": day,
        "store_code": "S01",
        "move_type": "receipt",
        "quantity": 5,
    }
    codes = ["P001", "unlisted", "", None]
    events = [
        {"order_id": f"O{n}", "status": "ordered", "product_code": code}
        for n, code in enumerate(codes)
    ]
    events.append({"order_id": "O0", "status": "paid", "product_code": "unlisted"})
    source = write_feeds(
        tmp_path / "source",
        # The earliest year and the latest week appear only in rows with a null product code.
        till_lines=[
            *make_edge_case_lines(10),
            make_till_line(1, sold_at=dt.datetime(2025, 12, 31), product_code=None),
            make_till_line(2, sold_at=dt.datetime(2026, 6, 18), **overflow_values),
        ],
        stock_moves=[
            dict(move, move_id=1, product_code="P001"),
            dict(move, move_id=2, move_date=day.replace(day=30)),
        ],
        order_events=[
            dict(event, event_id=n, event_date=day) for n, event in enumerate(events)
        ]
        * 2,
        **MASTER_FEEDS,
    )

    assert_matches_sql(
        stored_fact_reports(spark, source, warehouse.root), stored_fact_reports, source
    )
    # Three scans (feed summary, aggregation, quarantine), plus samples for three lookups and two partitioning keys.
    assert count_reads(actions, "till_lines") == 3 + 5
    expected = {
        "min(year), max(year) FROM dim_date WHERE year > 0": [(2025, 2026)],
        "week_key FROM fact_inventory_snapshot": [(202625,), (202626,), (202627,)],
        "line_id FROM fact_sales_transaction_quarantine": [(1,), (14,), (15,), (16,)],
        "move_id FROM fact_inventory_snapshot_quarantine": [(2,)],
        "event_id FROM fact_order_fulfilment_quarantine": [(1,), (2,), (3,)],
        "overflow.* FROM fact_sales_transaction_overflows": [
            (2, Decimal("199999999.98"))
        ],
    }
    assert {
        query: collect_sorted(warehouse.sql(f"SELECT {query}")) for query in expected
    } == expected


def test_empty_feed_summaries_produce_empty_reports(spark, empty_source, as_if_large):
    assert stored_fact_reports(spark, empty_source).isEmpty()
