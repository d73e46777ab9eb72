"""Daily volume anomaly detection, for missing or duplicated uploads that row-level rules cannot catch."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, pmod, when

from martwright.catalog import job
from martwright.functions.dates import DAY
from martwright.functions.money import safe_divide
from martwright.operators.periodic import build_periodic_snapshot
from martwright.sources.feeds import TILL_LINES

# A day is an outlier if its line count is more than this many standard deviations from the baseline mean.
TOLERANCE = 3


@job
def store_volume_screen(
    spark: SparkSession, source_dir: str, weeks: int = 8
) -> DataFrame:
    """Return the days when a store's line count is an outlier for that weekday over the preceding ``weeks``.

    An outlier's ``finding`` is ``silent`` if it has no lines, otherwise ``low`` or ``high``. Outlier
    detection starts once a store has that many weeks of history. Even normal counts have a variance
    of at least their mean, so the variance is floored at the mean, and at 1.

    Duplicates are excluded from the line count. A non-outlier day is ``resent`` if ``rows_received``
    includes at least as many duplicates as lines, or half as many and at least :data:`TOLERANCE`.
    """
    lines = TILL_LINES.read(spark, source_dir).withColumn("day", DAY.number("sold_at"))
    daily_counts = build_periodic_snapshot(
        lines.groupBy("line_id", "store_code", "day").count(),
        subject=["store_code"],
        period=col("day"),
        last_period=lines.agg(DAY.number(F.max("sold_at"))).scalar(),
        flows={"line_count": lit(1), "rows_received": "count"},
    )
    baseline_window = (
        Window.partitionBy("store_code", pmod("period", 7))
        .orderBy("period")
        .rowsBetween(-weeks, -1)
    )
    count = col("line_count").cast("decimal(15,0)")
    moments = {
        "seen": F.count("*"),
        "sum": F.sum(count),
        "squares": F.sum(count * count),
    }
    with_baseline = daily_counts.withColumns(
        {name: moment.over(baseline_window) for name, moment in moments.items()}
    )

    # Scale both sides by the square of ``weeks`` to keep the comparison in integer arithmetic.
    deviation = count * weeks - col("sum")
    variance = greatest(
        col("squares") * weeks - col("sum") * col("sum"),
        col("sum") * weeks,
        lit(weeks**2),
    )
    is_outlier = (col("seen") == weeks) & (
        deviation * deviation > variance * TOLERANCE**2
    )
    duplicates = col("rows_received") - count
    is_resent = (count > 0) & (
        (duplicates >= count) | ((2 * duplicates >= count) & (duplicates >= TOLERANCE))
    )
    finding = (
        when(~is_outlier, "resent")
        .when(count == 0, "silent")
        .when(deviation < 0, "low")
        .otherwise("high")
    )
    return with_baseline.filter(is_outlier | is_resent).select(
        "store_code",
        DAY.first_day("period").alias("sale_date"),
        "line_count",
        "rows_received",
        safe_divide("sum", "seen").alias("usual_lines"),
        finding.alias("finding"),
    )
