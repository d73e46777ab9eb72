"""The 4-4-5 retail calendar, as an outrigger of the date dimension.

A fiscal year is an ISO week-year. Each quarter has periods of 4, 4 and 5 whole weeks, and a 53rd
week goes to the last period. Unlike months, periods therefore contain the same number of each weekday.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    col,
    count,
    floor,
    get,
    lit,
    make_date,
    weekofyear,
)

from martwright.catalog import job
from martwright.functions.columns import total
from martwright.functions.money import TOTAL_TYPE, safe_divide, revenue
from martwright.operators.ordering import band_number
from martwright.operators.star import star_query
from martwright.plans.dimensions.shared import date_dimension_build
from martwright.plans.sales.lines import MEASURES, sale_date_key
from martwright.runtime import materialize, run_concurrently
from martwright.sources.feeds import TILL_LINES
from martwright.warehouse import TableSpec, Warehouse

# The last ISO week of periods 1 to 11; period 12 runs to the end of the year.
PERIOD_END_WEEKS = (4, 8, 13, 17, 21, 26, 30, 34, 39, 43, 47)

DIM_FISCAL_DATE = TableSpec(
    name="dim_fiscal_date",
    grain="one calendar day",
    columns="""date_key int NOT NULL, fiscal_year int NOT NULL, fiscal_quarter int NOT NULL,
        fiscal_period int NOT NULL, weeks_in_period int NOT NULL""",
    key=("date_key",),
)


@job
def fiscal_period_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the 4-4-5 fiscal calendar and report sales per period, with a weekly rate to make periods comparable.

    The weekly rate is based on ``days_covered``: the period's days that fall between the first and
    last sale dates in the data. ``is_part_period`` flags periods that this range only partly covers.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    fiscal_dates = warehouse.table(DIM_FISCAL_DATE)
    daily_totals = (
        TILL_LINES.read_once(spark, source_dir, sale_date_key(), *MEASURES)
        .groupBy("date_key")
        .agg(total("quantity_sold").alias("units"), revenue().alias("revenue"))
    )
    daily_sales, _ = run_concurrently(
        spark,
        lambda: materialize(daily_totals),
        lambda: fiscal_dates.append_new(
            with_fiscal_calendar(
                date_dimension_build(spark, source_dir, warehouse.root)
            )
        ),
    )
    measures = {"units": "units", "revenue": "revenue"}
    periods = star_query(
        daily_sales,
        {"date_key": fiscal_dates.read()},
        DIM_FISCAL_DATE.attributes,
        measures,
    )
    min_key, max_key = (
        daily_sales.agg(agg_fn("date_key")).scalar() for agg_fn in (F.min, F.max)
    )
    covered = (
        fiscal_dates.read()
        .filter(col("date_key").between(min_key, max_key))
        .groupBy(*DIM_FISCAL_DATE.attributes)
    )
    return periods.join(
        covered.agg(count("*").alias("days_covered")), DIM_FISCAL_DATE.attributes
    ).withColumns(
        {
            "revenue": col("revenue").cast(TOTAL_TYPE),
            "revenue_per_week": 7 * safe_divide("revenue", "days_covered"),
            "is_part_period": col("days_covered") < 7 * col("weeks_in_period"),
        }
    )


def with_fiscal_calendar(dates: DataFrame) -> DataFrame:
    """Add the columns of :data:`DIM_FISCAL_DATE` to rows of the date dimension."""
    year = floor(col("week_key") / 100).cast("int")
    period = band_number(col("week_key") % 100, PERIOD_END_WEEKS)
    # 28 December always falls in the last ISO week of its year.
    last_week = weekofyear(make_date(year, lit(12), lit(28)))
    end_weeks = array_append(lit([0, *PERIOD_END_WEEKS]), last_week)
    return dates.withColumns(
        {
            "fiscal_year": year,
            "fiscal_quarter": ceil(period / 3).cast("int"),
            "fiscal_period": period,
            "weeks_in_period": get(end_weeks, period) - get(end_weeks, period - 1),
        }
    )
