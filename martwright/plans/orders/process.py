"""Milestones, message quality rules and derived columns of the order process."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.functions.dates import date_key
from martwright.operators.accumulating import Milestones
from martwright.operators.merge import latest_per_key
from martwright.operators.quality import QualityRule
from martwright.sources.feeds import ORDER_EVENTS

ORDER_PROCESS = Milestones(
    key="order_id",
    names=("ordered", "paid", "shipped", "delivered"),
    status="status",
    day="event_date",
    sequence="event_id",
)
DATE_KEYS = {
    "ordered": "date_ordered_key",
    "paid": "date_payment_key",
    "shipped": "date_shipped_key",
    "delivered": "date_delivered_key",
}
LAG_COLUMNS = {
    "paid": "days_to_payment",
    "shipped": "days_to_ship",
    "delivered": "days_to_deliver",
}

HAS_DATE = QualityRule("has_date", "event_date IS NULL")
KNOWN_STATUS = QualityRule(
    "known_status", f"status NOT IN {tuple(ORDER_PROCESS.names)}"
)
MESSAGE_RULES = (HAS_DATE, KNOWN_STATUS)


def read_order_progress(
    spark: SparkSession, source_dir: str, *details: str
) -> DataFrame:
    """Return one row per placed order with its milestone dates and ``details`` from its ``ordered`` message."""
    return ORDER_PROCESS.snapshot(ORDER_EVENTS.read(spark, source_dir), details)


def get_latest_order_headers(messages: DataFrame, *columns: str) -> DataFrame:
    """Return ``order_id`` and the given columns from each order's latest ``ordered`` message."""
    headers = messages.filter(col("status") == "ordered").select(
        "order_id", "event_id", *columns
    )
    return latest_per_key(headers, ["order_id"], "event_id").drop("event_id")


def fact_columns() -> dict[str, Column]:
    """Return the expressions that derive an order fact's date keys, lags and status from a progress row."""
    return {
        **{
            column: date_key(f"{milestone}_on")
            for milestone, column in DATE_KEYS.items()
        },
        **{
            column: ORDER_PROCESS.lag(milestone)
            for milestone, column in LAG_COLUMNS.items()
        },
        "order_status": ORDER_PROCESS.furthest(),
    }
