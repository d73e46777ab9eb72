"""End-to-end job tests on a small synthetic dataset with hand-calculated expected results."""

import datetime as dt
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal
from numbers import Number

import pytest

from martwright.catalog import get_jobs
from martwright.functions.dates import OPEN_END_DATE
from tests.support import collect_sorted, make_till_line, write_feeds

JOBS = get_jobs()


def may(day):
    return dt.date(2026, 5, day)


def june(day):
    """Return a date in June 2026. The 15th is the Monday of ISO week 25."""
    return dt.date(2026, 6, day)


def table(columns, *rows, **constants):
    return [dict(zip(columns.split(), row), **constants) for row in rows]


LAST_YEAR = dt.datetime(2025, 6, 17, 10)
MORNING = dt.datetime(2026, 6, 10, 10)
EVENING = dt.datetime(2026, 6, 17, 20)
FEEDS = {
    "product_master": table(
        "product_code category suppliers",
        ("A", "food", [("X", 3), ("Y", 1)]),
        ("B", "toys"),
    ),
    "store_master": table(
        "store_code region state time_zone", ("S01", "north", "N1", "Asia/Kolkata")
    ),
    "till_lines": [
        make_till_line(1, product_code="A", customer_key=1, sold_at=LAST_YEAR),
        *[
            make_till_line(
                2, product_code="A", customer_key=1, sold_at=MORNING, quantity_sold=2
            )
        ]
        * 2,
        make_till_line(
            3, product_code="A", customer_key=1, sold_at=EVENING, quantity_sold=3
        ),
        make_till_line(
            4,
            product_code="B",
            receipt_no="R3",
            sold_at=EVENING,
            quantity_sold=-1,
            unit_price=Decimal(5),
        ),
    ],
    "promo_calendar": table(
        "promotion_key product_code start_date end_date",
        (1, "A", june(17), june(18)),
        (2, "B", june(1), june(2)),
        (2, "B", june(2), june(3)),
    ),
    # Daily stock balances starting June 15 are 0, 4, 4, -1, -1, -1, -1 and 2.
    "stock_moves": table(
        "move_id move_date move_type quantity po_number",
        (1, june(15), "order", 10, "PO"),
        (2, june(16), "receipt", 4, "PO"),
        (3, june(18), "sale", 5),
        (4, june(22), "receipt", 3, "PO"),
        product_code="A",
        store_code="S01",
        posted_date=june(1),
    ),
    "order_events": table(
        "event_id order_id status event_date freight order_lines",
        (1, "O1", "ordered", june(15), Decimal(1), [("A", 2, Decimal("2.50"))]),
        (2, "O1", "paid", june(16)),
        (3, "O1", "paid", june(16)),
        (4, "O1", "shipped", june(17)),
        (5, "O2", "ordered", june(16)),
        received_at=EVENING,
        customer_key=1,
        service_level="express",
        currency="EUR",
    ),
    "fx_rates": table(
        "rate_id usd_rate",
        (1, Decimal(9)),
        (2, Decimal("1.251")),
        currency="EUR",
        rate_date=june(12),
    ),
    "customer_feed": table(
        "change_seq customer_key op effective_date segment city credit_score interests",
        (1, 1, "I", may(1), "basic", "Oslo", 500, ["golf"]),
        (2, 1, "U", june(15), "gold", "Oslo", 700, ["golf", "tea"]),
        (3, 2, "I", may(10), "basic", "Rome", 600),
        (4, 2, "D", june(1)),
        received_at=EVENING,
    ),
    "org_units": table(
        "unit_id parent_id own_cost",
        (1, None, Decimal(9)),
        (2, 1, Decimal(5)),
        (3, 2),
        (4, 5),
        (5, 4),
        (6, 5),
        (7, 99),
    ),
    "attendance_scans": table(
        "date_key student_key", (20260615, 1), (20260616, 9), (20260617, 9), class_key=8
    ),
    "class_enrolments": table(
        "student_key class_key enrolled_from", (1, 8, june(15)), (2, 8, june(20))
    ),
    "product_extracts": table(
        "record_id extract_date product_code category",
        (1, may(31), "A", "old"),
        (2, may(31), "B", "old"),
        (3, june(30), "A", "new"),
        source_system="depot",
    ),
    "events": table(
        "event_id ts event_type",
        (1, MORNING, "view"),
        *[(2, MORNING + dt.timedelta(hours=6), "purchase")] * 2,
        (3, EVENING, "view"),
        (4, EVENING, "purchase"),
        (5, None, "click"),
        user_id=7,
    ),
    "orders": table("o_orderkey o_totalprice", (1, 1.005), (2, 3.0)),
    "lineitem": table("l_orderkey l_extendedprice", (1, 1.01), (3, 2.0)),
}

# Expected rows, keyed by "job_name" for the full result or "job_name: condition" for a filtered subset.
EXPECTED = {
    "additivity_guard: grouped_by = 'product'": [
        ("quantity_on_hand", "product", "A", False, None, 1),
        ("quantity_sold_wtd", "product", "A", True, 5, 5),
    ],
    "attendance_rates": [(1, 8, 3, 1, 1 / 3, 2), (2, 8, 0, 0, None, 0)],
    "bus_matrix: process IN ('inventory', 'orders')": [
        ("inventory", "product", True, 1, 0, 1, True),
        ("inventory", "store", True, 1, 0, 0, True),
        ("inventory", "customer", False, None, None, None, None),
        ("orders", "product", True, 0, 0, 2, True),
        ("orders", "store", False, None, None, None, None),
        ("orders", "customer", True, 1, 0, 1, True),
    ],
    "category_stock_summary": [("food", 2, 3, 0.5, 5, 0)],
    "click_sessions": [
        (7, 1, MORNING, MORNING + dt.timedelta(hours=6), 2, 1, 0, 1, True),
        (7, 2, EVENING, EVENING, 2, 1, 0, 1, False),
    ],
    "constraint_check: column_name LIKE 'till%'": [
        ("till_lines.product_code", 5, 0, 0, 0, True),
        ("till_lines.store_code", 5, 0, 0, 0, True),
        ("till_lines.customer_key", 5, 1, 0, 0, False),
    ],
    "consolidated_sales_run: month_key = 202606": [
        (202606, "store", "basic", 1, 0, 4),
        (202606, "store", "gold", 1, 0, 6),
        (202606, "store", None, 1, 0, -5),
        (202606, "web", "gold", 1, 0, 6.26),
    ],
    "customer_aggregated_attributes": [
        (1, "gold", LAST_YEAR.date(), june(17), 3, 12, "S01")
    ],
    "customer_cohort_retention": [(202506, 0, 1, 1, 2), (202506, 12, 1, 1, 10)],
    "customer_scd0_original": [
        (1, may(1), "basic", "Oslo", 500),
        (2, may(10), "basic", "Rome", 600),
    ],
    "customer_scd3_prior_value": [
        (1, "gold", "basic", june(15)),
        (2, "basic", None, None),
    ],
    "customer_scd6_hybrid": [
        (1, 1, "basic", None, "gold", may(1), june(15), False),
        (1, 2, "gold", "basic", "gold", june(15), OPEN_END_DATE, True),
        (2, 1, "basic", None, "basic", may(10), june(1), False),
    ],
    "customer_scd7_dual_views": [
        ("Unknown", "gold", 1, 2),
        ("basic", "gold", 1, 4),
        ("gold", "gold", 1, 6),
        ("Unknown", "Unknown", 1, -5),
    ],
    "customer_segment_moves": [
        (dt.date(2026, 4, 1), "I", None, "basic", 2),
        (dt.date(2026, 4, 1), "U", "basic", "gold", 1),
        (dt.date(2026, 4, 1), "D", "basic", None, 1),
    ],
    "daily_order_backlog": [
        (june(15), 1, 0, 1, 0),
        (june(16), 1, 0, 2, 0.5),
        (june(17), 0, 1, 1, 1),
    ],
    "date_dimension_build: date_key IN (20241231, 20250101, 20251229, 20261231, 20270101)": [
        (20250101, dt.date(2025, 1, 1), "Wednesday", "January", 1, 2025, 202501),
        (20251229, dt.date(2025, 12, 29), "Monday", "December", 4, 2025, 202601),
        (20261231, dt.date(2026, 12, 31), "Thursday", "December", 4, 2026, 202653),
    ],
    "dated_bridge_revenue: sale_year = 2026": [
        (2026, "golf", 2, 7, 10),
        (2026, "tea", 1, 3, 6),
        (2026, None, 1, -5, -5),
    ],
    "dependent_tables_with_expectations": [
        ("messages", "has_order_id", "fail", 5, 0, 5),
        ("messages", "has_date", "drop", 5, 0, 5),
        ("messages", "known_status", "drop", 5, 0, 5),
        ("order_dates", "was_placed", "drop", 2, 0, 2),
        ("order_dates", "ships_after_order", "warn", 2, 0, 2),
        ("daily_orders", "all_delivered", "warn", 2, 2, 2),
    ],
    "drill_across_sales_receipts: week_key >= 202625": [
        ("A", 202625, 3, None, 4),
        ("A", 202626, None, None, 3),
        ("B", 202625, None, 1, None),
    ],
    "fulfilment_lag_averages": [(202606, "express", 2, 1, 1, 0, 1, 2, None)],
    "header_line_reconcile": [
        (1, 1, 1.01, 1.01, 0, "balanced"),
        (2, 0, 3, 0, 3, "no_lines"),
        (3, 1, None, 2, None, "no_header"),
    ],
    "hot_swap_product_view: variant != 'master'": [
        ("depot", True, "new", 1, 12),
        ("depot", False, None, 1, -5),
        ("web", False, None, 2, 7),
    ],
    "inventory_turns": [("A", dt.date(2026, 4, 1), 8, 5, 0.75, 2, 5 / 0.75, 3.2)],
    "local_time_keys: line_id = 3": [(3, 20260617, 1200, 20260618, 90, False)],
    "merge_conflict_refusal": [
        ("O1", "ordered", None, None, 2, 2026),
        ("O2", "ordered", None, None, 0, None),
    ],
    "milestone_merge_conditional: order_id = 'O1'": [
        ("O1", "shipped", 20260615, None, 20260617, None, 2)
    ],
    "month_end_customer_counts": [
        (may(31), "basic", 2, 550),
        (june(30), "gold", 1, 700),
    ],
    "order_currency_conversion": [
        ("O1", "EUR", 6, june(12), 1.251, 7.51),
        ("O2", "EUR", 0, june(12), 1.251, 0),
    ],
    "order_header_line_facts": [(202606, "EUR", "express", 2, 1, 1, 1, 2, 5)],
    "order_status_timespans": [
        ("O1", "ordered", june(15), june(16), False),
        ("O1", "paid", june(16), june(17), False),
        ("O1", "shipped", june(17), OPEN_END_DATE, True),
        ("O2", "ordered", june(16), OPEN_END_DATE, True),
    ],
    "org_closure_bridge: descendant_id = 3": [
        (1, 3, 2, True, True),
        (2, 3, 1, False, True),
        (3, 3, 0, False, True),
    ],
    "org_cost_rollup": [(1, 3, 1, 2, 14), (2, 2, 1, 1, 5), (3, 1, 1, 0, 0)],
    "org_fixed_levels": [(1, 0, 1, 1, 1, 1), (2, 1, 1, 2, 2, 2), (3, 2, 1, 2, 3, 3)],
    "org_hierarchy_check": [
        (4, "on_loop", 4),
        (5, "on_loop", 4),
        (6, "below_loop", 4),
        (7, "orphaned", 99),
    ],
    "prior_year_comparison": [
        ("S01", 202506, 2, 2, None, None, None),
        ("S01", 202606, 5, 5, 2, 2, 1.5),
    ],
    "product_snapshot_diff": [
        ("depot", june(30), "A", "U", None, None, "old", "new", None, None),
        ("depot", june(30), "B", "D", None, None, "old", None, None, None),
    ],
    "promotion_lift": [(1, "A", 2, 3, 28, 2, 21), (2, "B", 3, 0, 28, 0, None)],
    "promotion_unsold_products": [(2, "B", june(1), june(3), 3)],
    "purchase_order_snapshot": [
        ("PO", june(15), june(16), june(22), 10, 7, 1, "partial")
    ],
    "receipt_totals: receipt_no > 'R1'": [
        ("R2", MORNING, 1, 1, 2, 4, False),
        ("R3", EVENING, 2, 2, 2, 1, True),
    ],
    "revenue_year_to_date: month_key IN (202512, 202601, 202606)": [
        ("A", 202512, 0, 0, 1, 2),
        ("A", 202601, 0, 0, 0, 0),
        ("A", 202606, 5, 10, 5, 10),
        ("B", 202606, -1, -5, -1, -5),
    ],
    "role_playing_order_dates": [
        (2026, 2, "Tuesday", "Wednesday", None, 1),
        (2026, 2, None, None, None, 1),
    ],
    "sales_cube: rolled_up IN (5, 7)": [
        (5, None, "food", None, 3, 6, 12, 3),
        (5, None, "toys", None, 1, -1, -5, 1),
        (7, None, None, None, 4, 5, 7, 3),
    ],
    "sales_version_lookup": [
        (1, 1, -1, None, None, None),
        (2, 1, 1, may(1), "basic", "Oslo"),
        (3, 1, 2, june(15), "gold", "Oslo"),
        (4, None, -1, None, None, None),
    ],
    "stock_average_over_weeks": [("A", 2, 0.5, -1, 2, 2)],
    "stock_lot_snapshot": [
        (2, "A", "S01", june(16), 4, 0, june(18), june(18), 2),
        (4, "A", "S01", june(22), 3, 2, june(22), None, 0),
    ],
    "stockout_spans": [("A", "S01", june(18), june(22), 4, -1)],
    "store_hierarchy_rollup: level IN (0, 2)": [
        (0, None, None, None, 1, 5, 7),
        (2, "north", "N1", None, 1, 5, 7),
    ],
    "student_absences": [(20260616, 8, 1), (20260617, 8, 1)],
    "supplier_bridge_revenue": [("X", 1, 9, 12), ("Y", 1, 3, 12), (None, 1, -5, -5)],
}


def normalize_rows(rows):
    return Counter(
        tuple(
            round(float(cell), 9) if isinstance(cell, Number) else cell for cell in row
        )
        for row in rows
    )


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    """Map each case to a future of its result rows. Jobs on small tables are mostly idle, so they run concurrently."""
    source_dir = write_feeds(tmp_path_factory.mktemp("business"), **FEEDS)

    def run_case(case):
        job_name, _, condition = case.partition(": ")
        return JOBS[job_name](spark, source_dir).filter(condition or "TRUE").collect()

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {case: pool.submit(run_case, case) for case in EXPECTED}


@pytest.mark.parametrize("case", EXPECTED)
def test_job_returns_expected_rows(outcomes, case):
    assert normalize_rows(outcomes[case].result()) == normalize_rows(EXPECTED[case])


def test_constant_sales_have_same_weekly_rate_in_partial_period(spark, tmp_path):
    lines = [
        make_till_line(day, sold_at=dt.datetime(2026, 5, 25) + dt.timedelta(day))
        for day in range(37)
    ]

    periods = JOBS["fiscal_period_sales"](
        spark, write_feeds(tmp_path, till_lines=lines)
    )

    rates = periods.select("fiscal_period", "revenue_per_week", "is_part_period")
    assert collect_sorted(rates) == [(6, 14, False), (7, 14, True)]


def test_basket_affinity_requires_three_baskets_and_excludes_returns(spark, tmp_path):
    purchases = [
        (receipt, code)
        for receipt, codes in enumerate(["AB", "ABB", "ABC", "AC", "C"])
        for code in codes
    ]
    lines = [
        make_till_line(line_id, receipt_no=f"R{receipt}", product_code=code)
        for line_id, (receipt, code) in enumerate(purchases)
    ]
    return_line = make_till_line(99, product_code="B", quantity_sold=-1)

    pairs = JOBS["basket_affinity"](
        spark, write_feeds(tmp_path, till_lines=[*lines, return_line])
    )

    assert collect_sorted(pairs) == [("A", "B", 3, 4, 3, 1.25)]


def test_volume_screen_flags_duplicate_daily_upload(spark, tmp_path):
    lines = [
        make_till_line(line_id, sold_at=dt.datetime(2026, 6, 1 + line_id // 10))
        for line_id in range(30)
    ]

    findings = JOBS["store_volume_screen"](
        spark, write_feeds(tmp_path, till_lines=[*lines, lines[0], *lines[10:20]])
    )

    assert collect_sorted(findings) == [("S01", june(2), 10, 20, None, "resent")]
