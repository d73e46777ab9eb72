"""Predict days to delivery at the time an order is placed.

The model is a lookup table of medians, which minimize absolute error and are robust to outliers such
as stalled orders. Orders are segmented hierarchically by feature, and each prediction is the median
of the most specific segment with enough training orders.
"""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    avg,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    percentile,
    sequence,
    size,
    when,
)

from martwright.catalog import job
from martwright.operators.joins import lookup
from martwright.plans.orders.amounts import STANDARD_CURRENCY
from martwright.plans.orders.process import ORDER_PROCESS
from martwright.runtime import materialize
from martwright.sources.feeds import ORDER_EVENTS
from martwright.warehouse import TableSpec, Warehouse
from martwright.warehouse.model_errors import record_errors

TRAINING_CUTOFF = datetime.date(2026, 1, 1)
MIN_SEGMENT_ORDERS = 15
LARGE_ORDER_LINES = 5

DELIVERY_MODEL = TableSpec(
    name="model_delivery_days",
    grain="one segment of orders, named by its first few feature values; the empty one is all orders",
    columns="segment array<string> NOT NULL, order_count bigint NOT NULL, median_days double NOT NULL",
    key=("segment",),
)


@job
def delivery_days_model(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime.date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train on orders completed before ``cutoff``, and predict days to delivery for orders placed on or after it.

    Stores the model and its error on the holdout orders, alongside that of a baseline that predicts the mean.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    events = ORDER_EVENTS.read(spark, source_dir).withColumn(
        "line_count", array_size("order_lines")
    )
    snapshot = ORDER_PROCESS.snapshot(
        events, ["service_level", "currency", "line_count"]
    )
    orders = materialize(
        snapshot.withColumn("actual_days", ORDER_PROCESS.lag("delivered"))
    )
    training_orders = orders.filter(
        (col("ordered_on") < cutoff) & (col("delivered_on") < cutoff)
    )

    model = warehouse.table(DELIVERY_MODEL)
    model.replace(train_delivery_model(training_orders))
    predictions = predict_delivery_days(
        orders.filter(col("ordered_on") >= cutoff), model.read()
    )

    evaluation_set = predictions.filter(col("actual_days") >= 0).withColumn(
        "mean", training_orders.agg(avg("actual_days")).scalar()
    )
    record_errors(
        warehouse,
        DELIVERY_MODEL.name,
        evaluation_set,
        "actual_days",
        "predicted_days",
        baseline="mean",
    )
    return predictions.select("order_id", "actual_days", "predicted_days")


def train_delivery_model(training_orders: DataFrame) -> DataFrame:
    """Build the rows of :data:`DELIVERY_MODEL`, computing exact medians from a histogram of delivery days."""
    features = _features()
    valid_orders = training_orders.filter(col("actual_days") >= 0)
    histogram = valid_orders.groupBy(
        array(*features).alias("features"), "actual_days"
    ).count()
    segments = (
        histogram.withColumn("depth", explode(sequence(lit(0), lit(len(features)))))
        .groupBy(F.slice("features", 1, col("depth")).alias("segment"))
        .agg(
            F.sum("count").alias("order_count"),
            percentile("actual_days", 0.5, col("count")).alias("median_days"),
        )
    )
    return segments.filter(
        (col("order_count") >= MIN_SEGMENT_ORDERS) | (size("segment") == 0)
    )


def predict_delivery_days(orders: DataFrame, model: DataFrame) -> DataFrame:
    """Add a ``predicted_days`` column based on ``service_level``, ``currency`` and ``line_count``.

    Unseen feature values fall back to a broader segment, and an empty model predicts 0.
    """
    features = _features()
    global_median = (
        model.filter(size("segment") == 0).agg(F.max("median_days")).scalar()
    )
    predictions = orders.withColumn("predicted_days", coalesce(global_median, lit(0.0)))
    for depth in range(1, len(features) + 1):
        segmented_orders = predictions.withColumn("segment", array(*features[:depth]))
        predictions = (
            lookup(
                segmented_orders, model.select("segment", "median_days"), ["segment"]
            )
            .withColumn("predicted_days", coalesce("median_days", "predicted_days"))
            .drop("segment", "median_days")
        )
    return predictions


def _features() -> list[Column]:
    """Return the features available when an order is placed, most predictive first."""
    return [
        col("service_level"),
        when(col("currency") == STANDARD_CURRENCY, "domestic").when(
            isnotnull("currency"), "abroad"
        ),
        when(col("line_count") >= LARGE_ORDER_LINES, "large").otherwise("small"),
    ]
