"""A timespan fact table of order statuses for point-in-time queries."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.catalog import job
from martwright.functions.dates import OPEN_END_DATE
from martwright.operators.scd import overlapping_versions
from martwright.plans.orders.process import ORDER_PROCESS, read_order_progress
from martwright.warehouse import TableSpec, Warehouse

FACT_ORDER_TIMESPAN = TableSpec(
    name="fact_order_timespan",
    grain="one order while it had one status",
    columns="""order_id string NOT NULL, order_status string NOT NULL, valid_from date NOT NULL,
        valid_to date NOT NULL, is_current boolean NOT NULL""",
    key=("order_id", "valid_from"),
    checks={"has overlapping spans": partial(overlapping_versions, key="order_id")},
)


@job
def order_status_timespans(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store and return the validity interval of each status of every order.

    The accumulating snapshot holds only an order's current status. In this table, filtering on
    ``valid_from <= day AND day < valid_to`` gives each order's single status as of that day.
    """
    timespans = ORDER_PROCESS.timespans(read_order_progress(spark, source_dir))
    fact = Warehouse(spark, warehouse_dir).table(FACT_ORDER_TIMESPAN)
    fact.replace(
        timespans.withColumns(
            {
                "order_status": col("milestone"),
                "is_current": col("valid_to") == OPEN_END_DATE,
            }
        )
    )
    return fact.read()
