"""Weekly demand forecasts per product, for replenishment.

A forecast multiplies three factors fitted on sales history::

    the product's share of demand  x  the overall demand level  x  the effect of its planned promotions

Shares change slowly, so they are exponentially smoothed over many weeks. The level is seasonal, so
it is estimated from the last few weeks and adjusted by the change over the same weeks a year earlier.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    when,
)

from martwright.catalog import job
from martwright.functions.columns import total
from martwright.functions.dates import WEEK, day_of, week_key
from martwright.functions.money import safe_divide
from martwright.operators.quality import get_accepted_rows
from martwright.operators.temporal import flag_in_period, merge_periods
from martwright.plans.promotions.coverage import PERIOD_RULES
from martwright.runtime import materialize, run_concurrently
from martwright.sources.feeds import PRODUCT_MASTER, PROMO_CALENDAR, TILL_LINES
from martwright.warehouse import TableSpec, Warehouse
from martwright.warehouse.model_errors import record_errors

WEEKLY_DECAY = 0.93
LEVEL_WEEKS = 4
WEEKS_PER_YEAR = 52
# The seasonal factor is clamped to this range, since last year's change may include a one-off event.
SEASONAL_RANGE = (0.75, 1.35)
# Fractions are summed as decimals because floating-point sums depend on row order.
_DECIMAL_TYPE = "decimal(28,6)"

DEMAND_FORECAST = TableSpec(
    name="weekly_demand_forecast",
    grain="one product in one forecast week",
    columns="""product_code string NOT NULL, week_key int NOT NULL, actual_units bigint NOT NULL,
        forecast_units double NOT NULL, last_week_units bigint NOT NULL""",
    key=("product_code", "week_key"),
)


@dataclass(frozen=True)
class _MarketFactors:
    """Factors shared by all products: the promotional uplift, and the scale that converts demand shares to units."""

    uplift: float
    scale: float


@job
def weekly_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    horizon: int = 4,
) -> DataFrame:
    """Backtest the forecast on the last ``horizon`` complete weeks and return it alongside actual sales.

    Stores the forecast, its error, and the error of a naive baseline that repeats each product's last known week.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    lines = TILL_LINES.read(spark, source_dir)
    products = PRODUCT_MASTER.read(spark, source_dir).select("product_code")
    valid_promotions = get_accepted_rows(
        PROMO_CALENDAR.read(spark, source_dir), PERIOD_RULES
    )
    (current_week,), promotions = run_concurrently(
        spark,
        lines.agg(WEEK.number(F.max("sold_at"))).first,
        lambda: materialize(
            merge_periods(valid_promotions, ["product_code"], "start_date", "end_date")
        ),
    )
    table = warehouse.table(DEMAND_FORECAST)
    if current_week is not None:
        table.replace(
            forecast_demand(
                lines, products, promotions, range(current_week - horizon, current_week)
            )
        )
        record_errors(
            warehouse,
            table.spec.name,
            table.read(),
            "actual_units",
            "forecast_units",
            "last_week_units",
        )
    return table.read().drop("last_week_units")


def forecast_demand(
    lines: DataFrame, products: DataFrame, promotions: DataFrame, weeks: range
) -> DataFrame:
    """Build the :data:`DEMAND_FORECAST` rows for a range of week numbers, fitting only on earlier sales.

    ``promotions`` holds the non-overlapping promotion periods of each product, both past and planned.
    """
    weekly = materialize(
        _weekly_sales(lines, promotions).join(products, "product_code", "semi")
    )
    history = weekly.withColumn("age", weeks.start - col("week")).filter(col("age") > 0)
    profiles = materialize(
        _product_profiles(history, promotions, WEEK.first_day(lit(weeks.start)))
    )
    factors = _fit_market_factors(history, profiles, len(weeks))

    forecast_weeks = explode(lit(list(weeks)))
    planned_days = (
        promotions.withColumn("week", forecast_weeks)
        .groupBy("product_code", "week")
        .agg(
            F.sum(
                _promotion_overlap_days(WEEK.first_day("week"), WEEK.last_day("week"))
            ).alias("planned_days")
        )
    )
    actuals = weekly.filter(col("week") >= weeks.start).select(
        "product_code", "week", _units().alias("actual_units")
    )
    product_weeks = (
        products.join(profiles, "product_code", "left")
        .withColumn("week", forecast_weeks)
        .join(planned_days, ["product_code", "week"], "left")
        .join(actuals, ["product_code", "week"], "left")
        .fillna(0)
    )
    promotion_effect = 1 + (factors.uplift - 1) * col("planned_days") / 7
    forecast = _baseline_weekly_units(factors.uplift) * factors.scale * promotion_effect
    return product_weeks.withColumns(
        {"week_key": week_key(WEEK.first_day("week")), "forecast_units": forecast}
    )


def _weekly_sales(lines: DataFrame, promotions: DataFrame) -> DataFrame:
    """Aggregate ``plain_units`` (non-promoted) and ``promoted_units`` by product and ``week``."""
    dated = lines.withColumn("day", day_of("sold_at"))
    flagged = flag_in_period(
        dated, promotions, "product_code", "day", "start_date", "end_date"
    )
    return (
        TILL_LINES.once(
            flagged,
            "product_code",
            WEEK.number("day").alias("week"),
            "in_period",
            "quantity_sold",
        )
        .groupBy("product_code", "week")
        .agg(
            total(when(~col("in_period"), col("quantity_sold"))).alias("plain_units"),
            total(when(col("in_period"), col("quantity_sold"))).alias("promoted_units"),
        )
    )


def _product_profiles(
    history: DataFrame, promotions: DataFrame, cutoff: Column
) -> DataFrame:
    """Compute each product's units, days and smoothed weekly sales rates, with and without promotion."""
    weight = F.pow(lit(WEEKLY_DECAY), col("age") - 1)
    # Weeks without sales have no rows but still carry weight, so sum the weights as a geometric series.
    total_weight = (1 - F.pow(lit(WEEKLY_DECAY), F.max("age"))) / (1 - WEEKLY_DECAY)
    product_sales = history.groupBy("product_code").agg(
        (F.max("age") * 7).alias("days_on_sale"),
        total(when(col("age") == 1, _units())).alias("last_week_units"),
        *[
            F.sum(f"{kind}_units").alias(f"{kind}_units")
            for kind in ("plain", "promoted")
        ],
        *[
            (
                F.sum((weight * col(f"{kind}_units")).cast(_DECIMAL_TYPE))
                / total_weight
            ).alias(f"{kind}_rate")
            for kind in ("plain", "promoted")
        ],
    )
    promoted_days = _promotion_overlap_days(
        date_sub(cutoff, col("days_on_sale")), date_sub(cutoff, 1)
    )
    return (
        product_sales.join(promotions, "product_code", "left")
        .groupBy(*product_sales.columns)
        .agg(total(when(isnotnull("start_date"), promoted_days)).alias("promoted_days"))
    )


def _fit_market_factors(
    history: DataFrame, profiles: DataFrame, horizon: int
) -> _MarketFactors:
    # The Mantel-Haenszel rate ratio is stratified by product, so each product acts as its own control.
    promoted_share = col("promoted_days") / col("days_on_sale")
    (uplift,) = profiles.agg(
        safe_divide(
            F.sum((col("promoted_units") * (1 - promoted_share)).cast(_DECIMAL_TYPE)),
            F.sum((col("plain_units") * promoted_share).cast(_DECIMAL_TYPE)),
        )
    ).first()
    uplift = uplift if uplift and uplift > 0 else 1.0

    def estimate_level(min_age: int, num_weeks: int) -> Column:
        in_range = col("age").between(min_age, min_age + num_weeks - 1)
        plain, promoted = (
            total(when(in_range, col(name)))
            for name in ("plain_units", "promoted_units")
        )
        return (plain + promoted / uplift) / num_weeks

    levels = history.agg(
        estimate_level(1, LEVEL_WEEKS),
        estimate_level(WEEKS_PER_YEAR + 1, LEVEL_WEEKS),
        estimate_level(WEEKS_PER_YEAR + 1 - horizon, horizon),
        F.max("age"),
    )
    (level, prior_level, prior_horizon_level, max_age), (total_baseline,) = (
        run_concurrently(
            history.sparkSession,
            levels.first,
            profiles.agg(
                total(_baseline_weekly_units(uplift).cast(_DECIMAL_TYPE))
            ).first,
        )
    )
    has_prior_year = (max_age or 0) > WEEKS_PER_YEAR + LEVEL_WEEKS and prior_level > 0
    seasonality = (
        min(
            max(prior_horizon_level / prior_level, SEASONAL_RANGE[0]), SEASONAL_RANGE[1]
        )
        if has_prior_year
        else 1.0
    )
    return _MarketFactors(
        uplift,
        (
            max(level, 0.0) * seasonality / float(total_baseline)
            if total_baseline
            else 0.0
        ),
    )


def _baseline_weekly_units(uplift: float) -> Column:
    """Return a product's smoothed weekly units with the promotional uplift removed."""
    return greatest(col("plain_rate") + col("promoted_rate") / uplift, lit(0.0))


def _units() -> Column:
    return col("plain_units") + col("promoted_units")


def _promotion_overlap_days(first_day: Column, last_day: Column) -> Column:
    """Count the days of a promotion period that fall between ``first_day`` and ``last_day``, inclusive."""
    return greatest(
        datediff(least("end_date", last_day), greatest("start_date", first_day)) + 1,
        lit(0),
    )
