"""Cross-process reports that drill across fact tables on conformed dimensions."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit, when

from martwright.catalog import job
from martwright.functions.dates import MONTH, date_key, month_of_date_key, week_key
from martwright.functions.money import TOTAL_TYPE, revenue
from martwright.functions.text import coalesce_unknown
from martwright.operators.keys import find_missing_members
from martwright.operators.periodic import build_periodic_snapshot
from martwright.operators.quality import require_none
from martwright.operators.star import drill_across, star_join, union_all
from martwright.plans.dimensions.shared import (
    load_dates,
    load_products,
    with_product_key,
)
from martwright.plans.inventory.ledger import MOVE_COLUMNS, last_period, on_hand_delta
from martwright.plans.orders.process import get_latest_order_headers
from martwright.plans.sales.lines import MEASURES, sale_date_key
from martwright.runtime import run_concurrently
from martwright.sources.feeds import (
    ORDER_EVENTS,
    PRODUCT_MASTER,
    STOCK_MOVES,
    TILL_LINES,
    source_version,
)
from martwright.warehouse import TableSpec, Warehouse


def _mart_spec(name: str, grain: str, columns: str, key: tuple[str, ...]) -> TableSpec:
    shared_cols = (
        "date_key int NOT NULL, month_key int NOT NULL, product_key bigint NOT NULL"
    )
    return TableSpec(
        name,
        grain,
        f"{shared_cols}, {columns}",
        key,
        verify_key=True,
        partition_by="month_key",
    )


MART_SALES = _mart_spec(
    "mart_sales",
    "one product on one day",
    "till_revenue decimal(20,2) NOT NULL",
    ("date_key", "product_key"),
)
MART_ORDERS = _mart_spec(
    "mart_orders",
    "one order",
    "order_id string NOT NULL, orders_placed int NOT NULL",
    ("order_id",),
)
MART_INVENTORY = _mart_spec(
    "mart_inventory",
    "one product at one month's end",
    "closing_on_hand bigint NOT NULL",
    ("date_key", "product_key"),
)
_MART_MEASURES = ("till_revenue", "orders_placed", "closing_on_hand")


@job
def conformed_warehouse_build(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build sales, order and inventory marts on conformed dimensions, and report all three by category and month.

    Unmatched products map to the unknown member, so no rows are dropped. A mart is published only
    if it passes its grain and foreign key checks. A restart skips completed marts.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    load_id = source_version(
        spark, source_dir, TILL_LINES, ORDER_EVENTS, STOCK_MOVES, PRODUCT_MASTER
    )
    lines, events, moves = (
        feed.read(spark, source_dir) for feed in (TILL_LINES, ORDER_EVENTS, STOCK_MOVES)
    )
    date_dfs = [
        lines.select("sold_at"),
        events.select("event_date"),
        moves.select("move_date"),
    ]
    products, dates = run_concurrently(
        spark,
        lambda: load_products(warehouse, source_dir),
        lambda: load_dates(warehouse, *date_dfs, load_id=load_id),
    )

    def check_foreign_keys(fact: DataFrame) -> None:
        orphans = [
            find_missing_members(fact, dates, ["date_key"]),
            find_missing_members(fact, products, ["product_key"]),
        ]
        require_none(union_all(orphans), "a mart has keys that its dimensions lack")

    def load_mart(
        spec: TableSpec, transform: Callable[[DataFrame], DataFrame], df: DataFrame
    ) -> DataFrame:
        facts = transform(with_product_key(df, products, on_missing="unknown"))
        mart = warehouse.table(spec)
        mart.replace(
            facts.withColumn("month_key", month_of_date_key("date_key")),
            load_id,
            audit=check_foreign_keys,
        )
        return mart.read()

    marts = run_concurrently(
        spark,
        partial(load_mart, MART_SALES, _daily_revenue, lines),
        partial(load_mart, MART_ORDERS, _get_placed_orders, events),
        partial(load_mart, MART_INVENTORY, _month_end_stock, moves),
    )
    categories = products.select(
        "product_key", coalesce_unknown("category").alias("category")
    )
    grain = ["category", "month_key"]
    facts = [
        star_join(mart, {"product_key": categories}, ["category"]) for mart in marts
    ]
    report = drill_across(
        grain,
        *[fact.select(*grain, measure) for fact, measure in zip(facts, _MART_MEASURES)],
    )
    return report.withColumn("till_revenue", col("till_revenue").cast(TOTAL_TYPE))


@job
def drill_across_sales_receipts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report units sold, returned and received into stock per product and ISO week."""
    quantity = col("quantity_sold").cast("long")
    lines = TILL_LINES.read(spark, source_dir).filter(quantity != 0)
    sales = TILL_LINES.once(
        lines, "product_code", week_key("sold_at").alias("week_key"), "quantity_sold"
    )
    moves = STOCK_MOVES.read(spark, source_dir).filter(
        (col("move_type") == "receipt") & isnotnull("quantity")
    )
    receipts = STOCK_MOVES.once(
        moves, "product_code", week_key("move_date").alias("week_key"), "quantity"
    )
    grain = ["product_code", "week_key"]
    units_sold = when(quantity > 0, quantity)
    units_returned = when(quantity < 0, -quantity)
    return drill_across(
        grain,
        sales.select(
            *grain,
            units_sold.alias("units_sold"),
            units_returned.alias("units_returned"),
        ),
        receipts.select(*grain, col("quantity").alias("units_received")),
    )


def _daily_revenue(lines: DataFrame) -> DataFrame:
    deduplicated = TILL_LINES.once(lines, sale_date_key(), "product_key", *MEASURES)
    return deduplicated.groupBy("date_key", "product_key").agg(
        revenue().alias("till_revenue")
    )


def _get_placed_orders(messages: DataFrame) -> DataFrame:
    orders = get_latest_order_headers(
        messages.filter(isnotnull("event_date")), "event_date", "product_key"
    )
    return orders.withColumns(
        {"date_key": date_key("event_date"), "orders_placed": lit(1)}
    )


def _month_end_stock(moves: DataFrame) -> DataFrame:
    snapshot = build_periodic_snapshot(
        STOCK_MOVES.once(moves, "product_key", *MOVE_COLUMNS),
        subject=["product_key"],
        period=MONTH.number("move_date"),
        last_period=last_period(moves, MONTH),
        balances={"closing_on_hand": on_hand_delta()},
    )
    return snapshot.withColumn("date_key", date_key(MONTH.last_day("period")))
