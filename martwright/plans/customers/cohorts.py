"""Customer cohort retention and segment transitions."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, isnotnull

from martwright.catalog import job
from martwright.functions.dates import MONTH, QUARTER, month_key
from martwright.functions.money import sum_money, safe_divide, revenue
from martwright.operators import scd
from martwright.plans.customers.changes import read_timeline
from martwright.plans.sales.lines import MEASURES
from martwright.sources.feeds import TILL_LINES


@job
def customer_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group buyers into cohorts by first purchase month and compute monthly retention.

    ``retention`` is the share of the cohort that was active. Months with no active customers are omitted.
    """
    customer_lines = TILL_LINES.read(spark, source_dir).filter(
        isnotnull("customer_key")
    )
    activity = (
        TILL_LINES.once(
            customer_lines,
            "customer_key",
            MONTH.number("sold_at").alias("month"),
            *MEASURES
        )
        .groupBy("customer_key", "month")
        .agg(revenue().alias("revenue"))
        .withColumn("cohort", F.min("month").over(Window.partitionBy("customer_key")))
        .groupBy("cohort", "month")
        .agg(
            count("*").alias("active_customers"), sum_money("revenue").alias("revenue")
        )
    )
    cohort_size = first("active_customers").over(
        Window.partitionBy("cohort").orderBy("month")
    )
    return activity.select(
        month_key(MONTH.first_day("cohort")).alias("cohort_month_key"),
        (col("month") - col("cohort")).alias("months_since_first"),
        "active_customers",
        safe_divide("active_customers", cohort_size).alias("retention"),
        "revenue",
    )


@job
def customer_segment_moves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count segment transitions per quarter: entries (I), moves between segments (U) and exits (D).

    These transitions reconcile the customer counts between two quarter ends.
    """
    transitions = scd.get_transitions(
        read_timeline(spark, source_dir, "segment"), "customer_key", ["segment"]
    )
    quarter_start = QUARTER.start("valid_from").alias("quarter_start")
    return transitions.groupBy(
        quarter_start, "change_type", "old_segment", "new_segment"
    ).agg(count("*").alias("moves"))
