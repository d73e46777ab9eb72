"""Standard read-only reports over the fact tables of a loaded warehouse."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from martwright.catalog import job
from martwright.functions.dates import DAY, date_key, month_key
from martwright.operators.coverage import filter_zero_net_amount
from martwright.operators.star import star_join, star_query, union_all
from martwright.plans.attendance.classes import FACT_STUDENT_ATTENDANCE, REPORT_DAY
from martwright.plans.dimensions.shared import DIM_PRODUCT
from martwright.plans.enterprise.refresh import all_facts_refresh
from martwright.plans.inventory.snapshots import (
    FACT_INVENTORY_SNAPSHOT,
    REPORT_WEEK,
    iso_week_bounds,
)
from martwright.plans.inventory.weekly import week_filter
from martwright.plans.orders.fulfilment import fulfilment_snapshot
from martwright.plans.orders.process import DATE_KEYS, LAG_COLUMNS
from martwright.plans.promotions.coverage import FACT_PROMOTION_ELIGIBILITY
from martwright.plans.sales.daily_facts import FACT_SALES_TRANSACTION, get_current_sales
from martwright.runtime import materialize
from martwright.warehouse import Warehouse

_FACTS = (
    FACT_SALES_TRANSACTION,
    FACT_INVENTORY_SNAPSHOT,
    FACT_STUDENT_ATTENDANCE,
    FACT_PROMOTION_ELIGIBILITY,
)


@job
def stored_fact_reports(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    day: datetime.date = REPORT_DAY,
    week: int = REPORT_WEEK,
) -> DataFrame:
    """Run the five standard reports on the stored facts and union them as ``report``, ``label`` and ``value``.

    The source is read only if a fact has not been loaded yet. To report on newer data, run
    ``all_facts_refresh`` first.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    if not all(
        fact.version()
        for fact in (*map(warehouse.table, _FACTS), fulfilment_snapshot(warehouse).fact)
    ):
        all_facts_refresh(spark, source_dir, warehouse.root)
    reports = {
        "sales": sales_by_category(warehouse),
        "stock": stock_by_product_name(warehouse, week),
        "orders": orders_by_status(warehouse),
        "attendance": attendance_by_class(warehouse, day),
        "zero_sellers": zero_sellers(warehouse, day),
    }
    columns = [
        col("label").cast("string"),
        coalesce("value", lit(0)).cast("decimal(22,2)").alias("value"),
    ]
    return union_all(
        df.toDF("label", "value").select(lit(name).alias("report"), *columns)
        for name, df in reports.items()
    )


def sales_by_category(warehouse: Warehouse) -> DataFrame:
    """Return ``revenue`` per category, including late-arriving lines."""
    sales = get_current_sales(warehouse, warehouse.table(FACT_SALES_TRANSACTION).read())
    return star_query(
        sales,
        _read_product_dimension(warehouse),
        ["category"],
        {"revenue": "sales_amount"},
    )


def stock_by_product_name(warehouse: Warehouse, week: int = REPORT_WEEK) -> DataFrame:
    """Return an ISO week's closing ``on_hand`` stock across all stores, falling back to the latest earlier week."""
    snapshot = warehouse.table(FACT_INVENTORY_SNAPSHOT).read()
    week_start = lit(iso_week_bounds(week)[0])
    if snapshot.filter(week_filter(week_start)).isEmpty():
        latest_month = (
            snapshot.filter(col("month_key") <= month_key(week_start))
            .agg(F.max("month_key"))
            .first()[0]
        )
        prior_weeks = snapshot.filter(
            (col("month_key") == lit(latest_month)) & (col("week_start") <= week_start)
        )
        week_start = DAY.first_day(
            lit(prior_weeks.agg(DAY.number(F.max("week_start"))).first()[0]).cast("int")
        )
    balances = snapshot.filter(week_filter(week_start))
    return star_query(
        balances,
        _read_product_dimension(warehouse),
        ["product_name"],
        {"on_hand": "quantity_on_hand"},
    )


def order_milestone_report(warehouse: Warehouse) -> DataFrame:
    """Return each order's furthest milestone, its milestone dates and the lags between them in days."""
    orders = fulfilment_snapshot(warehouse).fact.read()
    return orders.select(
        "order_id", "order_status", *DATE_KEYS.values(), *LAG_COLUMNS.values()
    )


def orders_by_status(warehouse: Warehouse) -> DataFrame:
    """Count ``orders`` by the furthest milestone reached."""
    return (
        order_milestone_report(warehouse)
        .groupBy("order_status")
        .agg(count("*").alias("orders"))
    )


def attendance_by_class(
    warehouse: Warehouse, day: datetime.date = REPORT_DAY
) -> DataFrame:
    """Count the ``students`` who attended each class on ``day``."""
    attendance = (
        warehouse.table(FACT_STUDENT_ATTENDANCE).read().filter(_date_filter(day))
    )
    return attendance.groupBy("class_key").agg(count("*").alias("students"))


def zero_sellers(warehouse: Warehouse, day: datetime.date = REPORT_DAY) -> DataFrame:
    """Return products promoted on ``day`` with zero net sales; ``sales_amount`` is null if there were no sales."""
    promoted = (
        warehouse.table(FACT_PROMOTION_ELIGIBILITY)
        .read()
        .filter(_date_filter(day))
        .select("product_key")
        .distinct()
    )
    sales = get_current_sales(
        warehouse,
        warehouse.table(FACT_SALES_TRANSACTION).read().filter(_date_filter(day)),
    )
    # Materialize to avoid reading both facts twice, since a lookup against a large dimension samples its input.
    unsold = materialize(
        filter_zero_net_amount(promoted, sales, ["product_key"], "sales_amount")
    )
    return star_join(
        unsold, _read_product_dimension(warehouse), ["product_code"]
    ).select("product_code", "sales_amount")


def _read_product_dimension(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {"product_key": warehouse.table(DIM_PRODUCT).read()}


def _date_filter(day: datetime.date) -> Column:
    return (col("month_key") == month_key(lit(day))) & (
        col("date_key") == date_key(lit(day))
    )
