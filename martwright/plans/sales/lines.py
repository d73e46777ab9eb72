"""Shared helpers for jobs that read till lines."""

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from martwright.functions.dates import date_key, day_of, month_key
from martwright.functions.money import revenue
from martwright.operators.temporal import join_as_of
from martwright.sources.feeds import TILL_LINES
from martwright.warehouse import TableSpec

LATE_ARRIVAL_THRESHOLD = datetime.timedelta(hours=24)
MEASURES = ("quantity_sold", "unit_price")


def is_late() -> Column:
    """Return whether a line was uploaded more than :data:`LATE_ARRIVAL_THRESHOLD` after the sale."""
    return col("uploaded_at") > col("sold_at") + lit(LATE_ARRIVAL_THRESHOLD)


def sale_date_key() -> Column:
    """Derive a line's ``date_key`` from ``sold_at``."""
    return date_key("sold_at").alias("date_key")


def sale_month_key() -> Column:
    """Derive a line's ``month_key`` from ``sold_at``."""
    return month_key("sold_at").alias("month_key")


def line_totals() -> list[Column]:
    """Return the aggregate expressions for ``line_count`` and ``revenue``."""
    return [count("*").alias("line_count"), revenue().alias("revenue")]


def line_fact_spec(name: str, keys_ddl: str) -> TableSpec:
    """Define a fact table at till line grain with the dimension key columns in ``keys_ddl``."""
    return TableSpec(
        name=name,
        grain="one till line",
        columns=f"""line_id bigint NOT NULL, date_key int NOT NULL, {keys_ddl},
            quantity_sold int, unit_price decimal(10,2), month_key int NOT NULL""",
        key=("line_id",),
        partition_by="month_key",
    )


def to_line_facts(lines: DataFrame, *dimension_keys: str) -> DataFrame:
    """Deduplicate raw lines that already have ``dimension_keys`` and select the :func:`line_fact_spec` columns."""
    return TILL_LINES.once(
        lines, sale_date_key(), sale_month_key(), *dimension_keys, *MEASURES
    )


def with_customer_state(
    lines: DataFrame, states: DataFrame, until: str | None = None
) -> DataFrame:
    """Return each deduplicated line's id, customer, ``sale_day``, measures and customer state as of that day."""
    dated = lines.select(
        TILL_LINES.copy_key,
        "customer_key",
        day_of("sold_at").alias("sale_day"),
        *MEASURES,
    )
    return join_as_of(
        dated,
        states,
        "customer_key",
        "sale_day",
        until=until,
        copy_key=TILL_LINES.copy_key,
    )


def revenue_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the total ``revenue`` for each ``product_code`` with sales."""
    lines = TILL_LINES.read_once(spark, source_dir, "product_code", *MEASURES)
    return lines.groupBy("product_code").agg(revenue().alias("revenue"))
