"""Streaming jobs for order events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.catalog import register_stream, job
from martwright.plans.orders.fulfilment import OrderSnapshot
from martwright.plans.orders.process import DATE_KEYS, LAG_COLUMNS
from martwright.sources.feeds import ORDER_EVENTS
from martwright.streaming.runner import create_backfill_stream, start_stream
from martwright.warehouse import Warehouse

LIVE_ORDERS = "fact_order_live"


@job
def stream_order_fulfilment(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build and return the accumulating order snapshot from the full order event stream."""
    warehouse = Warehouse(spark, warehouse_dir)
    fact_table = OrderSnapshot(warehouse, LIVE_ORDERS).fact
    keep_order_snapshot(
        warehouse, create_backfill_stream(fact_table, ORDER_EVENTS, source_dir)
    ).awaitTermination()
    return fact_table.read().select(
        "order_id", *DATE_KEYS.values(), *LAG_COLUMNS.values(), "order_status"
    )


@register_stream(ORDER_EVENTS)
def keep_order_snapshot(
    warehouse: Warehouse, messages: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the accumulating order snapshot. Milestones awaiting their order never expire."""
    snapshot = OrderSnapshot(warehouse, LIVE_ORDERS)
    return start_stream(messages, snapshot.fact, snapshot.merge, every)
