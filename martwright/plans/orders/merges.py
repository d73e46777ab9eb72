"""Batch updates to existing orders with SQL ``MERGE ... WHEN MATCHED`` semantics."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, isnotnull, lit

from martwright.catalog import job
from martwright.functions.dates import date_from_key, date_key
from martwright.operators.joins import lookup
from martwright.operators.merge import (
    WhenMatched,
    latest_per_key,
    merge_changes,
    source,
    target,
)
from martwright.plans.orders.process import (
    DATE_KEYS,
    LAG_COLUMNS,
    get_latest_order_headers,
)
from martwright.runtime import materialize
from martwright.sources.batches import yearly_batches
from martwright.sources.feeds import ORDER_EVENTS, source_version
from martwright.warehouse import Load, StoredTable, TableSpec, Warehouse
from martwright.warehouse.merging import (
    AmbiguousMergeError,
    find_ambiguous_keys,
    merge_into,
)

_ORDER_DDL = "order_id string NOT NULL, order_status string NOT NULL, date_ordered_key int NOT NULL"
FACT_ORDER_PAYMENT = TableSpec(
    name="fact_order_payment",
    grain="one order, from placement to payment",
    columns=f"{_ORDER_DDL}, date_payment_key int, days_to_payment int",
    key=("order_id",),
    sort_by_key=True,
)
FACT_ORDER_DISPATCH = TableSpec(
    name="fact_order_dispatch",
    grain="one order, from placement to shipping",
    columns=f"{_ORDER_DDL}, date_payment_key int, date_shipped_key int, days_to_payment int, days_to_ship int",
    key=("order_id",),
    sort_by_key=True,
)
FACT_ORDER_SCREENED_PAYMENT = replace(
    FACT_ORDER_PAYMENT, name="fact_order_screened_payment"
)
CONFLICTING_PAYMENTS = TableSpec(
    name="fact_order_screened_payment_conflicts",
    grain="one payment that shared its batch with another for the same order",
    columns=f"{ORDER_EVENTS.columns}, batch_year int NOT NULL",
    key=("event_id",),
)


@job
def payment_merge(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load placed orders, merge in their payments and return the table. Unmatched payments are dropped."""
    orders = Warehouse(spark, warehouse_dir).table(FACT_ORDER_PAYMENT)
    messages = ORDER_EVENTS.read(spark, source_dir)
    load_placed_orders(
        orders, messages, source_version(spark, source_dir, ORDER_EVENTS)
    )
    merge_milestones(orders, messages.filter(col("status") == "paid"), ["paid"])
    return orders.read()


@job
def milestone_merge_conditional(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load placed orders, merge a batch of mixed-status updates as a single load and return the table.

    Only the latest update per order is applied. Its status determines whether the payment or shipping
    columns are updated; any other status, such as a cancellation, leaves the order unchanged.
    """
    orders = Warehouse(spark, warehouse_dir).table(FACT_ORDER_DISPATCH)
    messages = ORDER_EVENTS.read(spark, source_dir)
    load_placed_orders(
        orders, messages, source_version(spark, source_dir, ORDER_EVENTS)
    )
    merge_milestones(
        orders,
        messages.filter(~col("status").isin("ordered", "delivered")),
        ["paid", "shipped"],
    )
    return orders.read()


@job
def merge_conflict_refusal(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge yearly payment batches into the orders table, quarantining conflicting payments.

    If multiple payments match one order, the merge rejects the whole batch rather than choosing one.
    The conflicting rows are then written to :data:`CONFLICTING_PAYMENTS` and the rest are merged.
    Returns each order with its rejected row count and the year of its first rejection.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    orders = warehouse.table(FACT_ORDER_SCREENED_PAYMENT)
    conflicts = warehouse.table(CONFLICTING_PAYMENTS)
    messages = ORDER_EVENTS.read(spark, source_dir)
    version = source_version(spark, source_dir, ORDER_EVENTS)
    load_placed_orders(orders, messages, version)
    conflicts.replace(conflicts.empty(), version)

    payments = messages.filter((col("status") == "paid") & isnotnull("event_date"))
    for batch in yearly_batches(payments, "received_at", "event_id"):
        try:
            merge_into(
                orders, batch.rows, [_milestone_update_clause("paid")], batch.load_id
            )
        except AmbiguousMergeError:
            conflicting_rows = lookup(
                batch.rows,
                materialize(find_ambiguous_keys(orders, batch.rows)),
                ["order_id"],
                "semi",
            )
            conflict_load = conflicts.append(
                conflicting_rows.withColumn("batch_year", lit(batch.period)),
                batch.load_id,
            )
            remaining_rows = batch.rows.join(
                conflicts.read_load(conflict_load), "event_id", "anti"
            )
            merge_into(
                orders,
                remaining_rows,
                [_milestone_update_clause("paid")],
                batch.load_id,
            )

    conflict_aggs = [
        count("*").alias("refused_rows"),
        F.min("batch_year").alias("first_refused_year"),
    ]
    report = orders.read().join(
        conflicts.read().groupBy("order_id").agg(*conflict_aggs), "order_id", "left"
    )
    return report.drop(DATE_KEYS["ordered"]).fillna({"refused_rows": 0})


def load_placed_orders(
    orders: StoredTable, messages: DataFrame, load_id: str | None = None
) -> Load:
    """Overwrite the table with each order's latest dated ``ordered`` message, leaving later milestones null."""
    placed = get_latest_order_headers(
        messages.filter(isnotnull("event_date")), "event_date"
    ).select(
        "order_id",
        lit("ordered").alias("order_status"),
        date_key("event_date").alias(DATE_KEYS["ordered"]),
    )
    null_columns = {
        name: lit(None) for name in orders.spec.names if name not in placed.columns
    }
    return orders.replace(placed.withColumns(null_columns), load_id)


def merge_milestones(
    orders: StoredTable, updates: DataFrame, milestones: Sequence[str]
) -> Load:
    """Apply each existing order's latest dated update if its status is in ``milestones``. A replay writes no rows."""
    dated_updates = updates.filter(isnotnull("event_date")).select(
        "order_id", "event_id", "status", "event_date"
    )
    latest_updates = latest_per_key(dated_updates, ["order_id"], "event_id")
    clauses = [_milestone_update_clause(name) for name in milestones]
    return orders.upsert(
        merge_changes(
            orders.read_near(dated_updates), latest_updates, ["order_id"], clauses
        )
    )


def _milestone_update_clause(milestone: str) -> WhenMatched:
    event_date = source("event_date")
    assignments = {
        DATE_KEYS[milestone]: date_key(event_date),
        LAG_COLUMNS[milestone]: datediff(
            event_date, date_from_key(target(DATE_KEYS["ordered"]))
        ),
        "order_status": source("status"),
    }
    return WhenMatched(assignments, condition=source("status") == milestone)
