"""End-to-end tests on a hand-verifiable coffee shop dataset with three products and two stores."""

import datetime as dt
from decimal import Decimal

import pytest

from martwright.operators.additivity import AdditivityError, sum_additive_measures
from martwright.plans.attendance.classes import (
    attendance_fact_load,
    class_attendance_count,
)
from martwright.plans.dimensions.shared import (
    load_products_and_stores,
    with_surrogate_keys,
)
from martwright.plans.enterprise.refresh import all_facts_refresh
from martwright.plans.inventory.snapshots import ON_HAND
from martwright.plans.inventory.summaries import summarise_stock
from martwright.plans.orders.merges import (
    FACT_ORDER_DISPATCH,
    merge_milestones,
    load_placed_orders,
)
from martwright.plans.promotions.coverage import promoted_zero_sellers
from martwright.plans.sales.daily_facts import sales_transaction_load, star_schema_build
from martwright.plans.sales.reports import category_sales_totals
from tests.support import make_df, collect_sorted, make_till_line, write_feeds

# The shop's products (code, name, category) and stores (code, region).
PRODUCTS = [
    ("P001", "Espresso Beans 1kg", "Coffee"),
    ("P002", "Oat Milk 1L", "Dairy Alt"),
    ("P003", "Ceramic Mug", "Merchandise"),
]
STORES = [("S01", "Prairies"), ("S02", "Prairies")]
PRICES = {"P001": Decimal("17.99"), "P002": Decimal("4.99"), "P003": Decimal("14.99")}
# Two sales datasets: day of June 2026, product, store, quantity.
STAR_SALES = [
    (17, "P001", "S01", 12),
    (17, "P002", "S01", 8),
    (18, "P003", "S02", 3),
    (19, "P001", "S02", 20),
]
TRANSACTIONS = [
    (17, "P001", "S01", 12),
    (17, "P002", "S01", 8),
    (18, "P001", "S02", 5),
    (19, "P003", "S02", 3),
]
# Weekly inventory snapshots: week, product, store, on hand, on order, sold.
STOCK = [
    (202625, "P001", "S01", 120, 0, 12),
    (202625, "P002", "S01", 45, 100, 8),
    (202625, "P001", "S02", 80, 0, 5),
    (202626, "P001", "S01", 108, 0, 0),
    (202626, "P002", "S01", 137, 0, 3),
    (202626, "P001", "S02", 75, 0, 5),
]
# Attendance scans: date key, student key, class key, teacher key.
SCANS = [
    (20260617, 2001, 301, 401),
    (20260617, 2002, 301, 401),
    (20260618, 2001, 302, 402),
]


def june(day):
    return dt.date(2026, 6, day)


def make_records(column_names, rows):
    return [dict(zip(column_names.split(), row)) for row in rows]


def write_sales_feeds(source_dir, sales):
    till_lines = [
        make_till_line(
            line_id,
            sold_at=dt.datetime(2026, 6, day, 12),
            product_code=product,
            store_code=store,
            quantity_sold=quantity,
            unit_price=PRICES[product],
        )
        for line_id, (day, product, store, quantity) in enumerate(sales)
    ]
    promotions = [(9001, code, june(17), june(17)) for code in PRICES]
    return write_feeds(
        source_dir,
        product_master=make_records("product_code product_name category", PRODUCTS),
        store_master=make_records("store_code region", STORES),
        till_lines=till_lines,
        attendance_scans=make_records(
            "date_key student_key class_key teacher_key", SCANS
        ),
        promo_calendar=make_records(
            "promotion_key product_code start_date end_date", promotions
        ),
    )


def test_star_schema_sales_report(spark, tmp_path, warehouse):
    report_df = star_schema_build(
        spark, write_sales_feeds(tmp_path, STAR_SALES), warehouse.root
    )

    assert [tuple(row) for row in report_df.collect()] == [
        ("June", "Coffee", "Prairies", 32, Decimal("575.68")),
        ("June", "Merchandise", "Prairies", 3, Decimal("44.97")),
        ("June", "Dairy Alt", "Prairies", 8, Decimal("39.92")),
    ]
    sales_by_day_query = "SELECT day_of_week, quarter, sum(quantity_sold) FROM fact_sales NATURAL JOIN dim_date GROUP BY ALL"
    assert collect_sorted(warehouse.sql(sales_by_day_query)) == [
        ("Friday", 2, 20),
        ("Thursday", 2, 3),
        ("Wednesday", 2, 20),
    ]


def test_transaction_fact_and_category_totals(spark, tmp_path):
    source_dir = write_sales_feeds(tmp_path, TRANSACTIONS)

    assert collect_sorted(
        sales_transaction_load(spark, source_dir).drop("product_key", "store_key")
    ) == [
        (
            20260600 + day,
            product,
            store,
            quantity,
            PRICES[product],
            quantity * PRICES[product],
        )
        for day, product, store, quantity in TRANSACTIONS
    ]
    assert [
        tuple(row) for row in category_sales_totals(spark, source_dir).collect()
    ] == [
        ("Coffee", 17, Decimal("305.83")),
        ("Merchandise", 3, Decimal("44.97")),
        ("Dairy Alt", 8, Decimal("39.92")),
    ]


def test_stock_is_additive_across_stores_but_not_weeks(spark, tmp_path, warehouse):
    products_df, stores_df = load_products_and_stores(
        warehouse, write_sales_feeds(tmp_path, [])
    )
    schema = """week_key int, product_code string, store_code string, quantity_on_hand int, quantity_on_order int,
        quantity_sold_wtd int, revenue_wtd decimal(10,2)"""
    snapshot_df = with_surrogate_keys(
        make_df(spark, schema, [(*row, row[5] * PRICES[row[1]]) for row in STOCK]),
        products_df,
        stores_df,
    )

    assert collect_sorted(
        summarise_stock(snapshot_df, products_df, "product_name", 202626)
    ) == [
        ("Espresso Beans 1kg", 183, 0, 191.5, 22, Decimal("395.78")),
        ("Oat Milk 1L", 137, 0, 91.0, 11, Decimal("54.89")),
    ]
    with pytest.raises(AdditivityError, match="balance"):
        sum_additive_measures(snapshot_df, ["product_code"], [ON_HAND])


def test_order_milestones_merge_incrementally_and_support_time_travel(spark, warehouse):
    def make_order_events(*rows):
        schema = "event_id bigint, order_id string, status string, event_date date"
        return make_df(
            spark, schema, [(event_id, *row) for event_id, row in enumerate(rows)]
        )

    orders_table = warehouse.table(FACT_ORDER_DISPATCH)
    load_placed_orders(
        orders_table,
        make_order_events(
            ("ORD-001", "ordered", june(17)), ("ORD-002", "ordered", june(17))
        ),
    )
    payment_commit = merge_milestones(
        orders_table, make_order_events(("ORD-001", "paid", june(18))), ["paid"]
    )
    mixed_events_df = make_order_events(
        ("ORD-001", "shipped", june(20)), ("ORD-002", "paid", june(19))
    )
    merge_milestones(orders_table, mixed_events_df, ["paid", "shipped"])

    assert collect_sorted(orders_table.read(as_of=payment_commit)) == [
        ("ORD-001", "paid", 20260617, 20260618, None, 1, None),
        ("ORD-002", "ordered", 20260617, None, None, None, None),
    ]
    assert collect_sorted(orders_table.read()) == [
        ("ORD-001", "shipped", 20260617, 20260618, 20260620, 1, 3),
        ("ORD-002", "paid", 20260617, 20260619, None, 2, None),
    ]
    history_df = warehouse.history().select("version", "operation", "rows_written")
    assert collect_sorted(history_df) == [
        (1, "REPLACE", 2),
        (2, "MERGE", 1),
        (3, "MERGE", 2),
    ]
    assert (
        merge_milestones(
            orders_table, mixed_events_df, ["paid", "shipped"]
        ).rows_written
        == 0
    )


def test_factless_facts(spark, tmp_path):
    source_dir = write_sales_feeds(tmp_path, TRANSACTIONS)

    assert collect_sorted(attendance_fact_load(spark, source_dir)) == SCANS
    assert collect_sorted(class_attendance_count(spark, source_dir, june(17))) == [
        (301, 2)
    ]
    assert collect_sorted(promoted_zero_sellers(spark, source_dir, june(17))) == [
        ("P003", "Ceramic Mug", 0, False)
    ]


def test_refreshed_facts_join_on_conformed_keys_in_sql(spark, tmp_path, warehouse):
    all_facts_refresh(spark, write_sales_feeds(tmp_path, TRANSACTIONS), warehouse.root)

    unsold_products_query = """SELECT product_name, day_of_week
        FROM fact_promotion_eligibility ANTI JOIN fact_sales_transaction USING (date_key, product_key)
        NATURAL JOIN dim_product NATURAL JOIN dim_date"""
    assert collect_sorted(warehouse.sql(unsold_products_query)) == [
        ("Ceramic Mug", "Wednesday")
    ]
    attendance_by_day_query = "SELECT day_of_week, count(*) FROM fact_student_attendance NATURAL JOIN dim_date GROUP BY ALL"
    assert collect_sorted(warehouse.sql(attendance_by_day_query)) == [
        ("Thursday", 1),
        ("Wednesday", 2),
    ]
