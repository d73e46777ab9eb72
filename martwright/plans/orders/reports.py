"""Reports on order status, fulfilment lag and backlog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    stack,
    when,
)

from martwright.catalog import job
from martwright.functions.columns import alias_columns, total
from martwright.functions.dates import DAY, date_key, month_key
from martwright.functions.money import safe_divide
from martwright.operators.additivity import Additivity, Measure, average_measures
from martwright.operators.ordering import with_running_totals
from martwright.operators.star import role_playing_dimension, star_query, union_all
from martwright.plans.dimensions.shared import load_dates
from martwright.plans.orders.process import (
    LAG_COLUMNS,
    ORDER_PROCESS,
    read_order_progress,
)
from martwright.runtime import materialize
from martwright.sources.feeds import ORDER_EVENTS
from martwright.warehouse import Warehouse

LAG_MEASURES = tuple(
    Measure(name, Additivity.NON_ADDITIVE) for name in LAG_COLUMNS.values()
)


@job
def order_status_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each order's furthest milestone, days per stage and, for open orders, days in the current status.

    Waiting time is measured as of the latest event date, so the report does not depend on the system clock.
    """
    as_of_date = ORDER_EVENTS.read(spark, source_dir).agg(F.max("event_date")).scalar()
    status_date = ORDER_PROCESS.furthest_day()
    report = read_order_progress(spark, source_dir).select(
        "order_id",
        ORDER_PROCESS.furthest().alias("order_status"),
        status_date.alias("status_date"),
        ORDER_PROCESS.lag("paid").alias("payment_days"),
        ORDER_PROCESS.lag("shipped", since="paid").alias("shipping_days"),
        ORDER_PROCESS.lag("delivered", since="shipped").alias("delivery_days"),
        when(isnull("delivered_on"), datediff(as_of_date, status_date)).alias(
            "days_waiting"
        ),
    )
    return report.orderBy("order_id")


@job
def fulfilment_lag_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the average days from order placement to each later milestone, by order month and service level.

    Lags are non-additive, and each average includes only the orders that have reached that milestone.
    """
    lags = {
        column: ORDER_PROCESS.lag(milestone)
        for milestone, column in LAG_COLUMNS.items()
    }
    progress = read_order_progress(spark, source_dir, "service_level")
    orders = progress.withColumns({"month_key": month_key("ordered_on"), **lags})
    count_aliases = {
        f"count_{column}": f"{milestone}_count"
        for milestone, column in LAG_COLUMNS.items()
    }
    averages = average_measures(orders, ["month_key", "service_level"], LAG_MEASURES)
    return averages.withColumnsRenamed({"row_count": "order_count", **count_aliases})


@job
def role_playing_order_dates(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count orders by calendar attributes of all four milestones, using ``dim_date`` as a role-playing dimension."""
    dates = load_dates(
        Warehouse(spark, warehouse_dir),
        ORDER_EVENTS.read(spark, source_dir).select("event_date"),
    )
    roles = ORDER_PROCESS.names
    date_keys = {f"{role}_date_key": date_key(f"{role}_on") for role in roles}
    orders = read_order_progress(spark, source_dir).select(*alias_columns(date_keys))
    attributes = {
        "ordered_year": "ordered_year",
        "ordered_quarter": "ordered_quarter",
        "payment_day": "paid_day_of_week",
        "shipped_day": "shipped_day_of_week",
        "delivered_month": "delivered_month_name",
    }
    counts = star_query(
        orders,
        {f"{role}_date_key": role_playing_dimension(dates, role) for role in roles},
        by=list(attributes.values()),
        sums={"order_count": lit(1)},
        how="left",
    )
    return counts.select(*alias_columns(attributes), "order_count")


@job
def daily_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily counts of incoming, outgoing and unshipped orders, with the average age of the backlog.

    To avoid exploding orders into one row per open day, each order adds its count and order day on entering
    the backlog and subtracts them on exit. Running totals of these deltas give the backlog size and age.
    """
    entry_day = DAY.number("ordered_on")
    shipped_day = DAY.number(least("shipped_on", "delivered_on"))
    exit_day = when(shipped_day < entry_day, entry_day).otherwise(shipped_day)
    deltas = read_order_progress(spark, source_dir).select(
        entry_day.alias("entered"),
        stack(lit(2), entry_day, lit(1), exit_day, lit(-1)).alias("day", "step"),
    )
    daily_deltas = materialize(
        deltas.filter(isnotnull("day"))
        .groupBy("day")
        .agg(
            count_if(col("step") > 0).alias("orders_in"),
            count_if(col("step") < 0).alias("orders_out"),
            F.sum(col("step") * col("entered")).alias("order_days"),
        )
    )
    day_range = daily_deltas.agg(sequence(F.min("day"), F.max("day")).alias("days"))
    date_spine = day_range.select(explode("days").alias("day"))
    sums = [
        total(name).alias(name) for name in ("orders_in", "orders_out", "order_days")
    ]
    daily_backlog = with_running_totals(
        union_all([daily_deltas, date_spine]).groupBy("day").agg(*sums),
        ["day"],
        {
            "backlog": col("orders_in") - col("orders_out"),
            "waiting_order_days": "order_days",
        },
    )
    avg_age = safe_divide(
        col("backlog") * col("day") - col("waiting_order_days"), "backlog"
    )
    return daily_backlog.select(
        DAY.first_day("day").alias("snapshot_date"),
        "orders_in",
        "orders_out",
        "backlog",
        avg_age.alias("avg_age_days"),
    )
