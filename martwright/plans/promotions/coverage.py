"""Promotion coverage fact table: the products on promotion each day, whether or not they sold."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, sequence

from martwright.catalog import job
from martwright.functions.dates import date_key, day_of, month_key
from martwright.functions.money import line_amount, money_or_zero
from martwright.operators.coverage import filter_zero_net_amount
from martwright.operators.quality import QualityRule, get_accepted_rows
from martwright.operators.star import star_join
from martwright.operators.temporal import merge_periods
from martwright.plans.dimensions.shared import (
    UNKNOWN_PRODUCT,
    join_store_master,
    load_products,
    with_product_key,
)
from martwright.plans.sales.lines import MEASURES
from martwright.runtime import run_concurrently
from martwright.sources.feeds import (
    PRODUCT_MASTER,
    PROMO_CALENDAR,
    TILL_LINES,
    source_version,
)
from martwright.warehouse import (
    StoredTable,
    TableSpec,
    Warehouse,
    quarantine_spec,
    update_quarantine,
)

REPORT_DAY = datetime.date(2026, 6, 17)
PERIOD_RULES = (
    QualityRule("missing_end", "end_date IS NULL"),
    QualityRule("ends_before_start", "end_date < start_date"),
)

FACT_PROMOTION_ELIGIBILITY = TableSpec(
    name="fact_promotion_eligibility",
    grain="one product eligible for one promotion on one day",
    columns="date_key int NOT NULL, product_key bigint NOT NULL, promotion_key bigint NOT NULL, month_key int NOT NULL",
    key=("date_key", "product_key", "promotion_key"),
    verify_key=True,
    partition_by="month_key",
)
ELIGIBILITY_QUARANTINE = quarantine_spec(
    "fact_promotion_eligibility_quarantine",
    PROMO_CALENDAR,
    ["promotion_key", "product_code", "start_date", "end_date"],
)


@job
def promotion_eligibility_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append daily eligibility rows to the factless ``fact_promotion_eligibility`` and return it with product codes."""
    warehouse = Warehouse(spark, warehouse_dir)
    products = load_products(warehouse, source_dir)
    load_id = source_version(spark, source_dir, PROMO_CALENDAR, PRODUCT_MASTER)
    fact = load_eligibility(
        warehouse, PROMO_CALENDAR.read(spark, source_dir), products, load_id
    )
    fact_with_codes = star_join(
        fact.read(), {"product_key": products}, ["product_code"]
    )
    return fact_with_codes.select(
        "date_key", "product_code", "promotion_key", "product_key"
    )


def load_eligibility(
    warehouse: Warehouse, periods: DataFrame, products: DataFrame, load_id: str
) -> StoredTable:
    """Append new daily eligibility rows, quarantine invalid periods, and return the fact table."""
    rules = [*PERIOD_RULES, UNKNOWN_PRODUCT]
    keyed_periods = with_product_key(periods, products)
    # Merge overlapping periods first so the exploded daily rows need no deduplication.
    merged_periods = merge_periods(
        get_accepted_rows(keyed_periods, rules),
        ["promotion_key", "product_key"],
        "start_date",
        "end_date",
    )
    daily_rows = merged_periods.withColumn(
        "day", explode(sequence("start_date", "end_date"))
    )
    fact_rows = daily_rows.withColumns(
        {"date_key": date_key("day"), "month_key": month_key("day")}
    )
    fact = warehouse.table(FACT_PROMOTION_ELIGIBILITY)
    run_concurrently(
        warehouse.spark,
        lambda: fact.append_new(fact_rows, load_id),
        lambda: update_quarantine(
            warehouse.table(ELIGIBILITY_QUARANTINE), keyed_periods, rules, load_id
        ),
    )
    return fact


@job
def promoted_zero_sellers(
    spark: SparkSession, source_dir: str, day: datetime.date = REPORT_DAY
) -> DataFrame:
    """Return the products that were on promotion on ``day`` and had zero net sales.

    ``had_lines`` distinguishes sales that net to zero from no sales at all. Coverage and sales are each
    reduced to one row per product first, so a product in two promotions is not double-counted.
    """
    active_promotions = PROMO_CALENDAR.read(spark, source_dir).filter(
        lit(day).between(col("start_date"), col("end_date"))
    )
    eligible_products = PRODUCT_MASTER.read(spark, source_dir).join(
        active_promotions.select("product_code").distinct(), "product_code"
    )
    lines = join_store_master(
        TILL_LINES.read(spark, source_dir).filter(day_of("sold_at") == day), source_dir
    )
    sales = TILL_LINES.once(lines, "product_code", *MEASURES).withColumn(
        "amount", line_amount()
    )
    return filter_zero_net_amount(
        eligible_products, sales, ["product_code"], "amount"
    ).select(
        "product_code",
        "product_name",
        money_or_zero("amount").alias("sales_during_promo"),
        col("had_events").alias("had_lines"),
    )
