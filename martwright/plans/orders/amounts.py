"""Order amounts: header and line facts, freight allocation, and currency conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    size,
    when,
)

from martwright.catalog import job
from martwright.functions.dates import date_key, month_key
from martwright.functions.money import (
    TOTAL_TYPE,
    line_amount,
    money_or_zero,
    sum_money,
    to_money,
)
from martwright.operators.allocation import allocate
from martwright.operators.merge import latest_per_key
from martwright.operators.star import drill_across, union_all
from martwright.operators.temporal import join_as_of
from martwright.plans.orders.process import get_latest_order_headers
from martwright.runtime import run_concurrently
from martwright.sources.feeds import (
    FX_RATES,
    ORDER_EVENTS,
    WHOLESALE_HEADERS,
    WHOLESALE_LINES,
)
from martwright.warehouse import TableSpec, Warehouse

STANDARD_CURRENCY = "USD"
_WHOLESALE_MONEY_TYPE = "decimal(12,2)"
_HEADER_DIMENSIONS_DDL = "date_key int, month_key int, customer_key bigint, currency string, service_level string"

FACT_ORDER_HEADER = TableSpec(
    name="fact_order_header",
    grain="one order",
    columns=f"order_id string NOT NULL, {_HEADER_DIMENSIONS_DDL}, freight decimal(10,2), has_lines boolean NOT NULL",
    key=("order_id",),
    partition_by="month_key",
)
FACT_ORDER_LINE = TableSpec(
    name="fact_order_line",
    grain="one line of one order",
    columns=f"""order_id string NOT NULL, line_no int NOT NULL, {_HEADER_DIMENSIONS_DDL},
        product_code string, quantity int, unit_price decimal(10,2)""",
    key=("order_id", "line_no"),
    partition_by="month_key",
)


@job
def order_header_line_facts(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the order header and line facts, and report both by month, currency and service level.

    Lines inherit their header's dimensions, so the report drills across the two facts, summing each
    separately. Joining them directly would count the freight once per line.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    order_columns = [
        "event_date",
        "customer_key",
        "currency",
        "service_level",
        "freight",
        "order_lines",
    ]
    orders = get_latest_order_headers(
        ORDER_EVENTS.read(spark, source_dir), *order_columns
    ).withColumns(
        {"date_key": date_key("event_date"), "month_key": month_key("event_date")}
    )
    has_lines = coalesce(size("order_lines") > 0, lit(False))
    header_fact = warehouse.table(FACT_ORDER_HEADER)
    line_fact = warehouse.table(FACT_ORDER_LINE)
    run_concurrently(
        spark,
        lambda: header_fact.replace(orders.withColumn("has_lines", has_lines)),
        lambda: line_fact.replace(_explode_order_lines(orders.filter(has_lines))),
    )

    grain = ["month_key", "currency", "service_level"]
    no_lines_flag = (~col("has_lines")).cast("int").alias("orders_without_lines")
    amount = line_amount("quantity", "unit_price").alias("line_amount")
    report = drill_across(
        grain,
        header_fact.read().select(
            *grain, lit(1).alias("order_count"), no_lines_flag, "freight"
        ),
        line_fact.read().select(
            *grain, lit(1).alias("line_count"), col("quantity").alias("units"), amount
        ),
    )
    amounts = {name: money_or_zero(name) for name in ("freight", "line_amount")}
    return report.fillna(0, ["line_count", "units"]).withColumns(amounts)


@job
def freight_allocation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allocate each order's freight to its lines in proportion to their value, preserving the total to the cent.

    An order without lines keeps all its freight on an unallocated row with ``line_no`` 0. Orders are
    deduplicated before their lines are exploded, so ranking never covers more than one event's lines.
    """
    orders = get_latest_order_headers(
        ORDER_EVENTS.read(spark, source_dir), "freight", "order_lines"
    )
    lines = _explode_order_lines(orders.filter(isnotnull("freight")))
    line_value = line_amount("quantity", "unit_price")
    allocated = allocate(
        lines, ["order_id"], "line_no", "freight", line_value, "allocated_freight"
    )
    return allocated.select("order_id", "line_no", "product_code", "allocated_freight")


@job
def order_currency_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order's total in local currency and USD, using the latest exchange rate as of its order date.

    The USD amount is null if no such rate exists.
    """

    def add_line_amount(acc, line):
        return (
            acc + money_or_zero(line_amount(line["quantity"], line["unit_price"]))
        ).cast(TOTAL_TYPE)

    local_amount = coalesce(
        aggregate("order_lines", money_or_zero("freight"), add_line_amount),
        money_or_zero("freight"),
    )
    events = ORDER_EVENTS.read(spark, source_dir).withColumn(
        "local_amount", local_amount
    )
    orders = get_latest_order_headers(events, "event_date", "currency", "local_amount")

    is_standard_currency = col("currency") == STANDARD_CURRENCY
    quotes = FX_RATES.read(spark, source_dir).filter(
        isnotnull("usd_rate") & ~is_standard_currency
    )
    rates = latest_per_key(quotes, ["currency", "rate_date"], "rate_id")
    rate = (
        when(is_standard_currency, 1).otherwise(col("usd_rate")).cast("decimal(12,6)")
    )
    return join_as_of(
        orders, rates, "currency", "event_date", since="rate_date"
    ).select(
        "order_id",
        "currency",
        "local_amount",
        "rate_date",
        rate.alias("usd_rate"),
        (col("local_amount") * rate).cast("decimal(26,2)").alias("usd_amount"),
    )


@job
def header_line_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reconcile each wholesale order's header total with the sum of its lines, flagging missing data and mismatches.

    Headers and lines are unioned and grouped, which needs one shuffle and no outer join.
    """
    headers = WHOLESALE_HEADERS.read(spark, source_dir).select(
        col("o_orderkey").alias("order_key"),
        lit(True).alias("is_header"),
        to_money("o_totalprice", _WHOLESALE_MONEY_TYPE).alias("header_amount"),
    )
    lines = WHOLESALE_LINES.read(spark, source_dir).select(
        col("l_orderkey").alias("order_key"),
        lit(False).alias("is_header"),
        to_money("l_extendedprice", _WHOLESALE_MONEY_TYPE).alias("line_amount"),
    )
    orders = (
        union_all([headers, lines])
        .groupBy("order_key")
        .agg(
            bool_or("is_header").alias("has_header"),
            count_if(~col("is_header")).alias("line_count"),
            F.max("header_amount").alias("header_amount"),
            sum_money("line_amount").alias("line_amount"),
        )
        .withColumn(
            "difference", (col("header_amount") - col("line_amount")).cast(TOTAL_TYPE)
        )
    )
    match_state = (
        when(~col("has_header"), "no_header")
        .when(col("line_count") == 0, "no_lines")
        .when(isnull("header_amount"), "no_amount")
        .when(col("difference") == 0, "balanced")
        .otherwise("unbalanced")
    )
    return orders.withColumn("match_state", match_state).drop("has_header")


def _explode_order_lines(orders: DataFrame) -> DataFrame:
    """Explode ``order_lines`` into rows numbered from 1. An order without lines yields one null line numbered 0."""
    header_columns = [name for name in orders.columns if name != "order_lines"]
    exploded_lines = orders.select(
        *header_columns, posexplode_outer("order_lines").alias("position", "line")
    )
    return exploded_lines.select(
        *header_columns,
        coalesce(col("position") + 1, lit(0)).alias("line_no"),
        "line.*",
    )
