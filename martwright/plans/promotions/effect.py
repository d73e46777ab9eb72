"""The effect of promotions on sales.

Periods are never exploded into daily rows. Cumulative totals are computed per product, and the
total for any period is the difference between the values at its two boundaries.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnotnull,
    lead,
    least,
    lit,
    stack,
    when,
)

from martwright.catalog import job
from martwright.functions.columns import ColumnOrName, as_column, total
from martwright.functions.dates import DAY
from martwright.functions.money import safe_divide
from martwright.operators.joins import lookup
from martwright.operators.quality import get_accepted_rows
from martwright.operators.star import union_all
from martwright.operators.temporal import flag_in_period, merge_periods
from martwright.plans.promotions.coverage import PERIOD_RULES
from martwright.runtime import materialize
from martwright.sources.feeds import PROMO_CALENDAR, TILL_LINES

PROMOTION_PRODUCT_KEY = ("promotion_key", "product_code")


@job
def promotion_unsold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the promotion-product pairs with no till lines on any eligible day."""
    periods = _read_promotion_periods(spark, source_dir)
    sales = _filter_promoted_lines(
        TILL_LINES.read(spark, source_dir), periods
    ).withColumn("units", lit(1))
    promotion_totals = (
        _with_cumulative_totals(_promotion_boundaries(periods), sales)
        .groupBy(*PROMOTION_PRODUCT_KEY)
        .agg(
            DAY.first_day(F.min("day")).alias("first_day"),
            DAY.first_day(F.max("day") - 1).alias("last_day"),
            _sum_between_boundaries("day").cast("int").alias("eligible_days"),
            _sum_between_boundaries("units_before").alias("lines"),
        )
    )
    return promotion_totals.filter(col("lines") == 0).drop("lines")


@job
def promotion_lift(
    spark: SparkSession, source_dir: str, baseline_days: int = 28
) -> DataFrame:
    """Compare each promoted product's units per day with those of the ``baseline_days`` before its promotion.

    The baseline excludes days when the product was on any promotion, and days before the first
    recorded sale. ``lift`` is null if the baseline has no sales.
    """
    lines = TILL_LINES.read(spark, source_dir)
    periods = _read_promotion_periods(spark, source_dir)
    first_sale_day = lines.agg(DAY.number(F.min("sold_at"))).scalar()
    baselines = (
        periods.groupBy(*PROMOTION_PRODUCT_KEY)
        .agg(F.min("first").alias("opens"))
        .withColumn(
            "first",
            least("opens", greatest(col("opens") - baseline_days, first_sale_day)),
        )
        .withColumn("last", col("opens") - 1)
    )
    boundaries = union_all(
        [_promotion_boundaries(periods), _period_boundaries(baselines)]
    )
    lines_in_range = _filter_promoted_lines(
        lines, periods.withColumn("first", col("first") - baseline_days)
    )
    sales = TILL_LINES.once(
        lines_in_range, "product_code", "day", col("quantity_sold").alias("units")
    )

    is_promoted = isnotnull("promotions")
    promotion_totals = (
        _with_cumulative_totals(boundaries, sales)
        .groupBy(*PROMOTION_PRODUCT_KEY)
        .agg(
            _sum_between_boundaries(when(is_promoted, col("day")))
            .cast("int")
            .alias("promo_days"),
            _sum_between_boundaries(when(is_promoted, col("units_before"))).alias(
                "promo_units"
            ),
            _sum_between_boundaries(when(~is_promoted, col("plain_days_before")))
            .cast("int")
            .alias("base_days"),
            _sum_between_boundaries(
                when(~is_promoted, col("plain_units_before"))
            ).alias("base_units"),
        )
    )
    return promotion_totals.withColumn(
        "lift",
        safe_divide(
            safe_divide("promo_units", "promo_days"),
            safe_divide("base_units", "base_days"),
        ),
    )


def _read_promotion_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return non-overlapping periods per promotion and product, with ``first`` and ``last`` as day numbers."""
    valid_rows = get_accepted_rows(
        PROMO_CALENDAR.read(spark, source_dir), PERIOD_RULES
    ).filter(isnotnull("product_code"))
    periods = valid_rows.select(
        *PROMOTION_PRODUCT_KEY,
        DAY.number("start_date").alias("first"),
        DAY.number("end_date").alias("last"),
    )
    return materialize(merge_periods(periods, PROMOTION_PRODUCT_KEY, "first", "last"))


def _filter_promoted_lines(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the ``day`` number and keep lines within any period for their product. This filters out most lines."""
    merged_periods = merge_periods(periods, ["product_code"], "first", "last")
    dated_lines = lines.withColumn("day", DAY.number("sold_at"))
    return flag_in_period(
        dated_lines, merged_periods, "product_code", "day", "first", "last"
    ).filter("in_period")


def _period_boundaries(periods: DataFrame) -> DataFrame:
    """Return two rows per period: the start ``day`` with ``sign`` -1, and the exclusive end day with +1."""
    stacked_boundaries = stack(lit(2), col("first"), lit(-1), col("last") + 1, lit(1))
    return periods.select(
        *PROMOTION_PRODUCT_KEY, stacked_boundaries.alias("day", "sign")
    )


def _promotion_boundaries(periods: DataFrame) -> DataFrame:
    """Return period boundaries with ``promotions``, the change in the product's active promotion count."""
    return _period_boundaries(periods).withColumn("promotions", -col("sign"))


def _sum_between_boundaries(running_total: ColumnOrName) -> Column:
    """Return an aggregate that computes the total within periods from the running total at their boundaries."""
    return total(col("sign") * as_column(running_total))


def _with_cumulative_totals(boundaries: DataFrame, sales: DataFrame) -> DataFrame:
    """Add the product's cumulative totals over all preceding days to each boundary row.

    ``units_before`` covers all days; ``plain_units_before`` and ``plain_days_before`` cover only days
    without a promotion.
    """
    product_day_key = ["product_code", "day"]
    events = union_all(
        [
            boundaries.select(*product_day_key, "promotions"),
            sales.select(*product_day_key, "units"),
        ]
    )
    daily_totals = events.groupBy(*product_day_key).agg(
        total("promotions").alias("promotions"), total("units").alias("units")
    )
    product_window = Window.partitionBy("product_code").orderBy("day")
    intervals = daily_totals.withColumns(
        {
            "is_plain": F.sum("promotions").over(product_window) == 0,
            "length": lead("day").over(product_window) - col("day"),
        }
    )

    def sum_preceding(value: Column) -> Column:
        return coalesce(
            F.sum(value).over(
                product_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            lit(0),
        )

    cumulative_totals = intervals.select(
        *product_day_key,
        sum_preceding(col("units")).alias("units_before"),
        sum_preceding(when(col("is_plain"), col("units"))).alias("plain_units_before"),
        sum_preceding(when(col("is_plain"), col("length"))).alias("plain_days_before"),
    )
    return lookup(boundaries, cumulative_totals, product_day_key, "inner")
