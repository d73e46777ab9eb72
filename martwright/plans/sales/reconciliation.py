"""Source-to-target reconciliation of the sales load: warehouse revenue must match the source to the cent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from martwright.catalog import job
from martwright.functions.money import TOTAL_TYPE, line_amount, money_or_zero
from martwright.operators.star import drill_across
from martwright.plans.sales.daily_facts import (
    FACT_SALES_TRANSACTION,
    get_current_sales,
    get_quarantine_table,
    sales_transaction_load,
)
from martwright.plans.sales.lines import MEASURES, sale_month_key
from martwright.sources.feeds import TILL_LINES
from martwright.warehouse import StoredTable, Warehouse


@job
def sales_load_reconciliation(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the sales transaction fact and reconcile each month against the till lines.

    Late-arriving lines are counted using the overflow amounts held for their fact rows. A month is out of
    balance if lines were deleted from the source or lost in a load; ``unaccounted_revenue`` is the difference.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    sales_transaction_load(spark, source_dir, warehouse.root)
    return reconcile_revenue_by_month(
        TILL_LINES.read(spark, source_dir), warehouse.table(FACT_SALES_TRANSACTION)
    )


def reconcile_revenue_by_month(lines: DataFrame, fact: StoredTable) -> DataFrame:
    """Compare monthly revenue in the raw lines with the transaction fact and its quarantine table."""
    effective_amount = coalesce("overflow.sales_amount", "sales_amount")
    source = TILL_LINES.once(lines, sale_month_key(), *MEASURES)
    monthly_totals = drill_across(
        ["month_key"],
        source.select("month_key", line_amount().alias("source_revenue")),
        get_current_sales(fact.warehouse, fact.read()).select(
            "month_key", effective_amount.alias("loaded_revenue")
        ),
        get_quarantine_table(fact)
        .read()
        .select(sale_month_key(), line_amount().alias("quarantined_revenue")),
    )
    zero_filled = monthly_totals.withColumns(
        {name: money_or_zero(name) for name in monthly_totals.columns[1:]}
    )
    difference = (
        col("source_revenue") - col("loaded_revenue") - col("quarantined_revenue")
    )
    return zero_filled.withColumns(
        {
            "unaccounted_revenue": difference.cast(TOTAL_TYPE),
            "balanced": difference == 0,
        }
    )
