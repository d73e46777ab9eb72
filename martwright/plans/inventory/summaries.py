"""Reports on the stored weekly snapshot that aggregate each measure according to its additivity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.catalog import job
from martwright.functions.money import TOTAL_TYPE
from martwright.operators.additivity import (
    summarize_balance,
    sum_additive_measures,
    sum_balances_at_period,
)
from martwright.operators.star import drill_across, star_join
from martwright.plans.inventory.snapshots import (
    ON_HAND,
    ON_ORDER,
    REPORT_WEEK,
    REVENUE,
    UNITS_SOLD,
    load_inventory_star,
)
from martwright.runtime import materialize
from martwright.warehouse import Warehouse


@job
def category_stock_summary(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    week: int = REPORT_WEEK,
) -> DataFrame:
    """Stock and sales of every category, from ``fact_inventory_snapshot``, which is loaded first if it is stale."""
    snapshot, products, _ = load_inventory_star(
        Warehouse(spark, warehouse_dir), source_dir
    )
    return summarise_stock(snapshot, products, "category", week)


def summarise_stock(
    snapshot: DataFrame, products: DataFrame, attribute: str, week: int
) -> DataFrame:
    """Aggregate a weekly snapshot by one product attribute across all stores.

    Sales are summed over all weeks. Balances are summed within ``week`` only, and are null if the
    group has no row for that week; ``avg_on_hand`` is the mean of the group's weekly totals.
    """
    group_columns = [attribute]
    enriched_snapshot = star_join(snapshot, {"product_key": products}, group_columns)
    weekly_totals = materialize(
        sum_additive_measures(
            enriched_snapshot,
            [*group_columns, "week_key"],
            [ON_HAND, ON_ORDER, UNITS_SOLD, REVENUE],
        )
    )
    summary = drill_across(
        group_columns,
        sum_balances_at_period(weekly_totals, group_columns, [ON_HAND, ON_ORDER], week),
        summarize_balance(weekly_totals, group_columns, ON_HAND).select(
            *group_columns, col("mean").alias("avg_on_hand")
        ),
        sum_additive_measures(weekly_totals, group_columns, [UNITS_SOLD, REVENUE]).toDF(
            *group_columns, "units_sold", "revenue"
        ),
    )
    return summary.withColumn("revenue", col("revenue").cast(TOTAL_TYPE))
