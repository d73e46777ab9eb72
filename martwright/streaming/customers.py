"""Streaming jobs for the customer change data capture (CDC) feed."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from martwright.catalog import register_stream, job
from martwright.plans.customers.changes import (
    CUSTOMER_REPLICA,
    merge_into_replica,
    get_active_customers,
)
from martwright.plans.customers.history import TRACKED_ATTRIBUTES, CustomerHistory
from martwright.sources.feeds import CUSTOMER_FEED
from martwright.streaming.runner import create_backfill_stream, start_stream
from martwright.warehouse import Warehouse


@job
def stream_customer_changes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the full CDC stream to the customer replica and return the active customers."""
    warehouse = Warehouse(spark, warehouse_dir)
    replica = warehouse.table(CUSTOMER_REPLICA)
    keep_customer_replica(
        warehouse, create_backfill_stream(replica, CUSTOMER_FEED, source_dir)
    ).awaitTermination()
    return get_active_customers(replica)


@register_stream(CUSTOMER_FEED)
def keep_customer_replica(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that applies inserts, updates and deletes to the replica, using the batch job's merge logic."""
    replica = warehouse.table(CUSTOMER_REPLICA)
    return start_stream(changes, replica, partial(merge_into_replica, replica), every)


@job
def stream_customer_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 customer dimension from the full CDC stream and return all versions."""
    warehouse = Warehouse(spark, warehouse_dir)
    dimension = CustomerHistory(warehouse).dimension
    keep_customer_history(
        warehouse, create_backfill_stream(dimension, CUSTOMER_FEED, source_dir)
    ).awaitTermination()
    return dimension.read().select(
        "customer_key", "valid_from", "valid_to", *TRACKED_ATTRIBUTES, "is_current"
    )


@register_stream(CUSTOMER_FEED)
def keep_customer_history(
    warehouse: Warehouse, changes: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that maintains the SCD Type 2 ``dim_customer``. Late changes correct the affected history."""
    history = CustomerHistory(warehouse)
    return start_stream(changes, history.dimension, history.merge, every)
