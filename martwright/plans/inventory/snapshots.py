"""Inventory fact loads: the weekly periodic snapshot and the purchase order snapshot."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    datediff,
    expr,
    isnotnull,
    isnull,
    lit,
    shiftright,
    when,
)

from martwright.catalog import job
from martwright.functions.columns import total
from martwright.functions.dates import WEEK, month_key, week_key
from martwright.functions.money import PRICE_TYPE, cast_state, to_money
from martwright.operators.additivity import Additivity, Measure
from martwright.operators.periodic import build_periodic_snapshot
from martwright.operators.quality import get_rejected_rows
from martwright.plans.dimensions.shared import (
    CODE_COLUMNS,
    UNKNOWN_CODE_RULES,
    FeedProfile,
    resolve_aggregate_keys,
    load_active_members,
    profile_feed,
    prepare_code_validation,
    with_natural_keys,
)
from martwright.plans.inventory.ledger import (
    MOVE_COLUMNS,
    balance_deltas,
    last_period,
    quantity_for_move_types,
    weekly_flows,
)
from martwright.runtime import materialize_with_metrics, run_concurrently
from martwright.sizing import repartition_if_large
from martwright.sources.feeds import (
    PRODUCT_MASTER,
    STOCK_MOVES,
    STORE_MASTER,
    source_version,
)
from martwright.warehouse import StoredTable, TableSpec, Warehouse, quarantine_spec

REPORT_WEEK = 202626

ON_HAND = Measure("quantity_on_hand", Additivity.SEMI_ADDITIVE, period="week_key")
ON_ORDER = Measure("quantity_on_order", Additivity.SEMI_ADDITIVE, period="week_key")
UNITS_SOLD = Measure("quantity_sold_wtd", Additivity.ADDITIVE)
REVENUE = Measure("revenue_wtd", Additivity.ADDITIVE)
_MEASURE_TYPES = {
    ON_HAND.name: "int",
    ON_ORDER.name: "int",
    UNITS_SOLD.name: "int",
    REVENUE.name: PRICE_TYPE,
}
PRODUCT_STORE_KEYS = ("product_key", "store_key")


def pairs_with_uneven_weeks(snapshot: DataFrame) -> DataFrame:
    """Find product-store pairs with missing or duplicate weeks between their first week and the snapshot's last.

    Both checks run in a single pass that shuffles one bitmask per pair for every 64 weeks.
    """
    weeks = snapshot.select(
        *PRODUCT_STORE_KEYS, WEEK.number("week_start").alias("week")
    )
    masks = weeks.groupBy(*PRODUCT_STORE_KEYS, shiftright("week", 6)).agg(
        F.min("week").alias("first"),
        F.max("week").alias("last"),
        count("*").alias("rows"),
        expr("bit_or(shiftleft(1L, week & 63)) AS mask"),
    )
    pair_stats = masks.groupBy(*PRODUCT_STORE_KEYS).agg(
        F.min("first").alias("first"),
        F.max("last").alias("last"),
        F.sum("rows").alias("rows"),
        F.sum(bit_count("mask")).alias("weeks"),
    )
    pair_stats, metrics = materialize_with_metrics(pair_stats, last=F.max("last"))
    expected_weeks = lit(metrics["last"]) - col("first") + 1
    return pair_stats.filter(
        (col("weeks") != expected_weeks) | (col("rows") != col("weeks"))
    ).drop("last")


FACT_INVENTORY_SNAPSHOT = TableSpec(
    name="fact_inventory_snapshot",
    grain="one product in one store at the end of one ISO week",
    columns="""week_key int NOT NULL, week_start date NOT NULL, product_key bigint NOT NULL, store_key bigint NOT NULL,
        quantity_on_hand int, quantity_on_order int, quantity_sold_wtd int, revenue_wtd decimal(10,2),
        month_key int NOT NULL""",
    key=("week_key", *PRODUCT_STORE_KEYS),
    partition_by="month_key",
    checks={"has missing weeks or breaks its grain": pairs_with_uneven_weeks},
)
INVENTORY_QUARANTINE = quarantine_spec(
    "fact_inventory_snapshot_quarantine", STOCK_MOVES, ["move_id"]
)
INVALID_SALE_VALUES = TableSpec(
    name="fact_inventory_snapshot_unusable_values",
    grain="one sale move whose value could not be turned into money",
    columns="move_id bigint NOT NULL, sale_value double, cast_state string NOT NULL",
    key=("move_id",),
)
FACT_PURCHASE_ORDER = TableSpec(
    name="fact_purchase_order",
    grain="one purchase order, from ordering to its last delivery",
    columns="""po_number string NOT NULL, ordered_on date, first_receipt_on date, last_receipt_on date,
        quantity_ordered bigint NOT NULL, quantity_received bigint NOT NULL, days_to_first_receipt int,
        po_status string NOT NULL""",
    key=("po_number",),
)


@job
def inventory_snapshot_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replay the whole stock ledger into ``fact_inventory_snapshot`` and return it with its codes.

    A product in a store has a row for every week from its first move to the end of the ledger,
    whether or not anything moved.
    """
    return snapshot_with_natural_keys(
        *load_inventory_star(Warehouse(spark, warehouse_dir), source_dir)
    )


def load_inventory_star(
    warehouse: Warehouse, source_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Refresh the snapshot and the product and store dimensions from the source, and return all three."""
    spark = warehouse.spark
    products, stores = load_active_members(warehouse, source_dir)
    load_id = source_version(
        spark, source_dir, STOCK_MOVES, PRODUCT_MASTER, STORE_MASTER
    )
    fact = load_inventory_snapshot(
        warehouse, STOCK_MOVES.read(spark, source_dir), products, stores, load_id
    )
    return fact.read(), products, stores


def load_inventory_snapshot(
    warehouse: Warehouse,
    moves: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    load_id: str,
    outline: FeedProfile | None = None,
) -> StoredTable:
    """Rebuild the snapshot with its quarantine and invalid sale value tables, and return the snapshot table.

    Pass an existing feed profile as ``outline`` to avoid profiling the moves again.
    """
    outline = outline or profile_feed(moves, "move_date", products)
    moves_to_validate = prepare_code_validation(moves, products, stores, outline)
    weekly_snapshot = build_periodic_snapshot(
        repartition_if_large(
            weekly_sums(moves, WEEK.number("move_date"), products, stores, outline),
            PRODUCT_STORE_KEYS,
            outline.size,
        ),
        subject=PRODUCT_STORE_KEYS,
        period=col("week"),
        last_period=last_period(outline.rows, WEEK),
        balances={name: name for name in balance_deltas()},
        flows={name: name for name in weekly_flows()},
    )
    invalid_sales = _parse_sale_amounts(moves).filter(col("cast_state") != "ok")
    fact = warehouse.table(FACT_INVENTORY_SNAPSHOT)
    run_concurrently(
        warehouse.spark,
        lambda: fact.replace(
            to_snapshot_rows(weekly_snapshot, WEEK.first_day("period")), load_id
        ),
        lambda: warehouse.table(INVENTORY_QUARANTINE).replace(
            get_rejected_rows(moves_to_validate, UNKNOWN_CODE_RULES).distinct(), load_id
        ),
        lambda: warehouse.table(INVALID_SALE_VALUES).replace(invalid_sales, load_id),
    )
    return fact


@job
def purchase_order_snapshot(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return the accumulating snapshot of purchase orders, each of which may have multiple receipts."""
    moves = STOCK_MOVES.read_once(spark, source_dir, "po_number", *MOVE_COLUMNS)
    order_date, receipt_date = (
        when(col("move_type") == move_type, col("move_date"))
        for move_type in ("order", "receipt")
    )
    orders = (
        moves.filter(isnotnull("po_number") & col("move_type").isin("order", "receipt"))
        .groupBy("po_number")
        .agg(
            F.min(order_date).alias("ordered_on"),
            F.min(receipt_date).alias("first_receipt_on"),
            F.max(receipt_date).alias("last_receipt_on"),
            total(quantity_for_move_types("order")).alias("quantity_ordered"),
            total(quantity_for_move_types("receipt")).alias("quantity_received"),
        )
    )
    status = (
        when(isnull("ordered_on"), "unordered")
        .when(col("quantity_received") >= col("quantity_ordered"), "complete")
        .when(isnull("first_receipt_on"), "open")
        .otherwise("partial")
    )
    lead_time_days = datediff("first_receipt_on", "ordered_on")
    fact = Warehouse(spark, warehouse_dir).table(FACT_PURCHASE_ORDER)
    fact.replace(
        orders.withColumns(
            {"days_to_first_receipt": lead_time_days, "po_status": status}
        )
    )
    return fact.read()


@job
def money_cast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast each sale's floating-point value to a decimal amount, reporting the reason for any failed cast."""
    return _parse_sale_amounts(STOCK_MOVES.read(spark, source_dir)).select(
        "move_id", "amount", "cast_state"
    )


def iso_week_bounds(week: int) -> tuple[datetime.date, datetime.date]:
    """Return the Monday and Sunday of an ISO week (yyyyww). Raise ``ValueError`` if the week does not exist."""
    year, week_number = divmod(week, 100)
    return datetime.date.fromisocalendar(
        year, week_number, 1
    ), datetime.date.fromisocalendar(year, week_number, 7)


def weekly_sums(
    moves: DataFrame,
    week: Column,
    products: DataFrame,
    stores: DataFrame,
    outline: FeedProfile | None = None,
) -> DataFrame:
    """Sum balance deltas and flows by ``week``, product and store. Surrogate keys are resolved after aggregation."""
    grain = [*CODE_COLUMNS, "week"]
    deduplicated_moves = STOCK_MOVES.once(
        moves,
        *CODE_COLUMNS,
        week.alias("week"),
        *MOVE_COLUMNS,
        "sale_value",
        grouped_by=grain
    )
    aggregations = [
        F.sum(delta).alias(name)
        for name, delta in (balance_deltas() | weekly_flows()).items()
    ]
    return resolve_aggregate_keys(
        deduplicated_moves.groupBy(*grain).agg(*aggregations),
        products,
        stores,
        summed=outline.size if outline else moves,
    )


def to_snapshot_rows(totals: DataFrame, week_start: Column) -> DataFrame:
    """Convert exact totals to the snapshot schema. Missing totals become 0 and totals that overflow become null."""
    measures = [
        coalesce(name, lit(0)).try_cast(data_type).alias(name)
        for name, data_type in _MEASURE_TYPES.items()
    ]
    with_week_start = totals.withColumn("week_start", week_start)
    date_keys = [
        week_key("week_start").alias("week_key"),
        month_key("week_start").alias("month_key"),
    ]
    return with_week_start.select(
        *date_keys, "week_start", *PRODUCT_STORE_KEYS, *measures
    )


def snapshot_with_natural_keys(
    snapshot: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Replace the snapshot's surrogate keys with natural keys for reporting."""
    return with_natural_keys(snapshot, products, stores).select(
        "week_key", *CODE_COLUMNS, *_MEASURE_TYPES
    )


def _parse_sale_amounts(moves: DataFrame) -> DataFrame:
    sales = STOCK_MOVES.once(moves.filter(col("move_type") == "sale"), "sale_value")
    return sales.withColumns(
        {"amount": to_money("sale_value"), "cast_state": cast_state("sale_value")}
    )
