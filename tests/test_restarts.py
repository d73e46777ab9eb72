"""Tests for job recovery after a failure, idempotent reruns and incremental loads of new source data."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest

from martwright import files
from martwright.catalog import get_jobs
from martwright.plans.customers.history import CustomerHistory
from martwright.plans.sales.daily_facts import HELD_BACK_SALES, sales_transaction_load
from martwright.plans.sales.reconciliation import sales_load_reconciliation
from martwright.sources.feeds import TILL_LINES
from tests.awkward import generate_edge_case_feeds
from tests.support import (
    ARBITRARY_SURROGATE_KEYS,
    assert_matches_sql,
    make_df,
    collect_sorted,
    make_till_line,
    write_feeds,
    write_rows,
)

JOBS = get_jobs()
# The table and version at which each job is interrupted, after the write but before it is published.
FAILURE_POINTS = {
    "all_facts_refresh": ("fact_inventory_snapshot", 1),
    "conformed_warehouse_build": ("mart_orders", 1),
    "consolidated_sales_run": ("agg_consolidated_sales", 2),
    "customer_apply_changes": ("customer_replica", 2),
    "customer_scd2_incremental": ("dim_customer", 2),
    "inventory_roll_forward": ("fact_inventory_roll_forward", 2),
    "late_sales_adjustments": ("fact_sales_entries", 2),
    "late_sales_restatement": ("agg_daily_store_sales", 2),
    "medallion_sales_layers": ("silver_till_lines", 1),
    "merge_conflict_refusal": ("fact_order_screened_payment", 2),
    "order_fulfilment_load": ("fact_order_fulfilment", 2),
    "order_load_history": ("fact_order_quarterly_states_audit", 2),
    "order_time_travel": ("fact_order_yearly_states", 2),
    "product_upsert": ("product_catalogue", 3),
    "sales_quarantine_release": ("agg_monthly_category_sales", 2),
    "sales_transaction_load": ("fact_sales_transaction_overflows", 1),
    "surrogate_key_assignment": ("product_key_map", 2),
    "stream_click_sessions": ("fact_session", 2),
    "stream_customer_changes": ("customer_replica", 2),
    "stream_customer_history": ("dim_customer", 1),
    "stream_hourly_store_sales": ("agg_hourly_store_sales_late_lines", 1),
    "stream_order_fulfilment": ("fact_order_live_waiting", 2),
    "stream_sales_file_ingest": ("ingested_sales_lines", 2),
    "stream_star_aggregate": ("agg_monthly_star", 1),
    "stream_stock_balances": ("stock_balances", 1),
    "stream_upload_monitor": ("agg_upload_windows", 1),
}


def run_and_compare(name, source, warehouse):
    result_df = JOBS[name](warehouse.spark, source, warehouse.root)
    assert_matches_sql(
        result_df.drop(*ARBITRARY_SURROGATE_KEYS.get(name, {})), JOBS[name], source
    )


def load_counts(warehouse):
    return {name: len(warehouse.open(name).loads()) for name in warehouse.table_names()}


@pytest.fixture(scope="module")
def earlier_source(spark, tmp_path_factory):
    """Write the first half of each edge-case feed to simulate an earlier state of the source."""
    feeds = {
        name: rows[: len(rows) // 2]
        for name, rows in generate_edge_case_feeds(seed=1).items()
    }
    return write_feeds(tmp_path_factory.mktemp("earlier"), **feeds)


def test_late_arriving_lines_do_not_update_existing_transactions(
    spark, tmp_path, warehouse
):
    masters = {
        "product_master": [{"product_code": "P001"}],
        "store_master": [{"store_code": "S01"}],
    }
    initial_lines = [make_till_line(1), make_till_line(2, product_code="unlisted")]
    all_lines = [
        *initial_lines,
        make_till_line(3),
        make_till_line(4, sold_at=dt.datetime(2026, 6, 18)),
    ]
    sales_transaction_load(
        spark,
        write_feeds(tmp_path / "first", till_lines=initial_lines, **masters),
        warehouse.root,
    )
    fact_df = sales_transaction_load(
        spark,
        write_feeds(tmp_path / "second", till_lines=all_lines, **masters),
        warehouse.root,
    )

    assert collect_sorted(fact_df.select("date_key", "quantity_sold")) == [
        (20260617, 1),
        (20260618, 1),
    ]
    held_back_df = (
        warehouse.table(HELD_BACK_SALES).read().select("date_key", "sales_amount")
    )
    assert collect_sorted(held_back_df) == [(20260617, Decimal("4.00"))]
    quarantine_df = warehouse.sql(
        "SELECT line_id, broken_rules FROM fact_sales_transaction_quarantine"
    )
    assert collect_sorted(quarantine_df) == [(2, ["unknown_product"])]
    reconciliation_df = sales_load_reconciliation(
        spark, str(tmp_path / "second"), warehouse.root
    )
    assert collect_sorted(reconciliation_df) == [(202606, 8, 6, 2, 0, True)]


def test_quarantined_rows_are_released_when_product_is_added_to_master(
    spark, tmp_path, warehouse
):
    day = dt.date(2026, 6, 17)
    codes = ["new", "unlisted"]
    order = {"status": "ordered", "event_date": day}
    promotion = {"promotion_key": 1, "start_date": day, "end_date": day}
    feeds = {
        "store_master": [{"store_code": "S01"}],
        "till_lines": [
            make_till_line(n, product_code=code) for n, code in enumerate(codes)
        ],
        "order_events": [
            dict(order, event_id=n, order_id=code, product_code=code)
            for n, code in enumerate(codes)
        ],
        "promo_calendar": [dict(promotion, product_code=code) for code in codes],
    }
    for name, master in (("before", []), ("after", [{"product_code": "new"}])):
        JOBS["all_facts_refresh"](
            spark,
            write_feeds(tmp_path / name, product_master=master, **feeds),
            warehouse.root,
        )

    for fact in (
        "fact_sales_transaction",
        "fact_order_fulfilment",
        "fact_promotion_eligibility",
    ):
        assert collect_sorted(
            warehouse.sql(f"SELECT product_code FROM {fact} NATURAL JOIN dim_product")
        ) == [("new",)]
        assert collect_sorted(
            warehouse.sql(f"SELECT product_code FROM {fact}_quarantine")
        ) == [("unlisted",)]


def test_each_inventory_week_is_appended_once(spark, awkward_source, warehouse):
    weeks = [202625, 202626, 202625]
    [row_count] = {
        JOBS["inventory_week_append"](
            spark, awkward_source, warehouse.root, week
        ).count()
        for week in weeks
    }

    counts_df = warehouse.sql(
        "SELECT week_key, count(*) FROM fact_inventory_full_range GROUP BY week_key"
    )
    assert collect_sorted(counts_df) == [(202625, row_count), (202626, row_count)]


def test_modified_part_file_with_same_size_is_reloaded(spark, tmp_path, warehouse):
    part_file = Path(TILL_LINES.path(tmp_path)) / "part.parquet"
    for quantity in (1, 7):
        write_rows(part_file, TILL_LINES, [make_till_line(1, quantity_sold=quantity)])
        daily_sales_df = JOBS["late_sales_restatement"](
            spark, str(tmp_path), warehouse.root
        )

        assert collect_sorted(daily_sales_df.select("final_revenue")) == [
            (2 * quantity,)
        ]


def test_backdated_changes_split_and_merge_versions_preserving_surrogate_keys(
    spark, warehouse
):
    schema = "change_seq bigint, customer_key bigint, op string, effective_date date, segment string"
    history = CustomerHistory(warehouse, tracked=["segment"])

    def apply_changes(*changes):
        rows = [
            (seq, customer, "U", dt.date(2026, 1, day), segment)
            for seq, customer, day, segment in changes
        ]
        load = history.merge(make_df(spark, schema, rows), load_id=str(changes))
        versions = history.dimension.read().filter("customer_key = 1").collect()
        return load, {
            (row.valid_from.day, row.segment): row.version_key for row in versions
        }

    _, initial_versions = apply_changes(
        (1, 1, 1, "a"), (2, 1, 20, "a"), (3, 2, 1, "other")
    )
    split_load, split_versions = apply_changes((4, 1, 10, "b"))
    _, merged_versions = apply_changes((5, 1, 10, "a"))

    assert split_versions.keys() == {(1, "a"), (10, "b"), (20, "a")}
    assert initial_versions == merged_versions == {(1, "a"): split_versions[1, "a"]}
    assert history.dimension.read_load(split_load).filter("customer_key = 2").isEmpty()
