"""Nightly refresh of every fact table type against the conformed dimensions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, explode, lit

from martwright.catalog import job
from martwright.functions.dates import parse_date_key
from martwright.operators.quality import get_accepted_rows
from martwright.operators.star import union_all
from martwright.plans.attendance.classes import load_attendance
from martwright.plans.dimensions.shared import (
    DIM_PRODUCT,
    DIM_STORE,
    load_dates,
    load_active_members,
    profile_feed,
    prepare_product_validation,
    with_product_key,
)
from martwright.plans.inventory.snapshots import load_inventory_snapshot
from martwright.plans.orders.fulfilment import fulfilment_snapshot
from martwright.plans.promotions.coverage import PERIOD_RULES, load_eligibility
from martwright.plans.sales.daily_facts import load_sales_transactions
from martwright.runtime import run_concurrently
from martwright.sources import feeds
from martwright.warehouse import StoredTable, Warehouse
from martwright.warehouse.history import INSERT, MERGE

_FACT_FEEDS = (
    feeds.TILL_LINES,
    feeds.STOCK_MOVES,
    feeds.ORDER_EVENTS,
    feeds.ATTENDANCE_SCANS,
    feeds.PROMO_CALENDAR,
)


@job
def all_facts_refresh(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the conformed dimensions and then all five facts, and return each fact's write pattern and row count.

    The facts are the sales transactions, the weekly inventory snapshot, the accumulating order
    snapshot, and the factless attendance and promotion tables. They load concurrently under a load ID
    derived from the state of the source files, so a restart writes only the unfinished tables.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    load_id = feeds.source_version(
        spark, source_dir, *_FACT_FEEDS, feeds.PRODUCT_MASTER, feeds.STORE_MASTER
    )
    lines, moves, events, scans, promo_periods = (
        feed.read(spark, source_dir) for feed in _FACT_FEEDS
    )
    active_members = load_active_members(warehouse, source_dir)
    products = warehouse.table(DIM_PRODUCT).read()
    stores = warehouse.table(DIM_STORE).read()
    lines_profile, moves_profile, events_profile = run_concurrently(
        spark,
        lambda: profile_feed(lines, "sold_at", products),
        lambda: profile_feed(moves, "move_date", products),
        lambda: profile_feed(events, "event_date", products),
    )
    date_dfs = [
        lines_profile.rows.select("sold_at"),
        moves_profile.rows.select("move_date"),
        events_profile.rows.select("event_date"),
        scans.select("date_key")
        .distinct()
        .select(parse_date_key("date_key").alias("day")),
        get_accepted_rows(promo_periods, PERIOD_RULES).select(
            explode(array("start_date", "end_date"))
        ),
    ]
    load_dates(warehouse, *date_dfs, load_id=load_id)

    order_snapshot = fulfilment_snapshot(warehouse)

    def load_orders() -> StoredTable:
        validation_df = prepare_product_validation(events, products, events_profile)
        order_snapshot.merge(with_product_key(events, products), load_id, validation_df)
        return order_snapshot.fact

    facts = run_concurrently(
        spark,
        lambda: load_sales_transactions(
            warehouse, lines, products, stores, load_id, lines_profile
        ),
        lambda: load_inventory_snapshot(
            warehouse, moves, *active_members, load_id, moves_profile
        ),
        load_orders,
        lambda: load_attendance(warehouse, scans, load_id),
        lambda: load_eligibility(warehouse, promo_periods, products, load_id),
    )
    return union_all(
        _summarise_fact(fact, MERGE if fact is order_snapshot.fact else INSERT)
        for fact in facts
    )


def _summarise_fact(fact: StoredTable, write_pattern: str) -> DataFrame:
    labels = [
        lit(fact.spec.name).alias("table_name"),
        lit(write_pattern).alias("write_pattern"),
    ]
    return fact.read().agg(*labels, count("*").alias("row_count"))
