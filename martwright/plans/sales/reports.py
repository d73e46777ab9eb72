"""Sales totals by category, receipt, geography and time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    isnotnull,
    lit,
)

from martwright.catalog import job
from martwright.functions.columns import total
from martwright.functions.dates import MONTH, month_key
from martwright.functions.money import (
    TOTAL_TYPE,
    line_amount,
    money_or_zero,
    safe_divide,
    revenue,
)
from martwright.operators.periodic import (
    build_periodic_snapshot,
    with_prior_year,
    with_year_to_date,
)
from martwright.operators.star import (
    cube_distinct_count,
    cube_sums,
    drill_across,
    rollup_hierarchy,
)
from martwright.plans.dimensions.shared import join_store_master, join_product_master
from martwright.plans.sales.lines import MEASURES, sale_month_key
from martwright.runtime import materialize
from martwright.sources.feeds import PRODUCT_MASTER, STORE_MASTER, TILL_LINES
from martwright.warehouse import TableSpec, Warehouse

CUBE_DIMENSIONS = ("month_key", "category", "region")
AGG_SALES_CUBE = TableSpec(
    name="agg_sales_cube",
    grain="one cell of the cube over month, category and region",
    columns="""rolled_up int NOT NULL, month_key int, category string, region string, line_count bigint NOT NULL,
        units bigint NOT NULL, revenue decimal(20,2) NOT NULL, receipt_count bigint NOT NULL""",
    key=("rolled_up", *CUBE_DIMENSIONS),
)


@job
def category_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return units and revenue by product category, highest revenue first.

    Like the sales fact, this excludes lines whose product or store is missing from the master data.
    """
    lines = join_store_master(TILL_LINES.read(spark, source_dir), source_dir)
    product_totals = (
        TILL_LINES.once(lines, "product_code", *MEASURES)
        .groupBy("product_code")
        .agg(
            F.sum("quantity_sold").alias("units"), F.sum(line_amount()).alias("amount")
        )
    )
    return (
        product_totals.join(PRODUCT_MASTER.read(spark, source_dir), "product_code")
        .groupBy("category")
        .agg(
            F.sum("units").alias("total_units"),
            F.sum("amount").cast(TOTAL_TYPE).alias("total_revenue"),
        )
        .orderBy(desc("total_revenue"))
    )


@job
def receipt_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate till lines by receipt number, a degenerate dimension."""
    lines = TILL_LINES.read_once(
        spark, source_dir, "receipt_no", "sold_at", "product_code", *MEASURES
    )
    return lines.groupBy("receipt_no").agg(
        F.min("sold_at").alias("sold_at"),
        count("*").alias("line_count"),
        count_distinct("product_code").alias("product_count"),
        total("quantity_sold").alias("units"),
        revenue().alias("amount"),
        coalesce(F.min("quantity_sold") < 0, lit(False)).alias("has_return"),
    )


@job
def store_hierarchy_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up sales by store (level 3), state (2) and region (1), with a grand total (0)."""
    store_totals = (
        TILL_LINES.read_once(spark, source_dir, "store_code", *MEASURES)
        .groupBy("store_code")
        .agg(
            lit(1).alias("store_count"),
            total("quantity_sold").alias("units"),
            revenue().alias("revenue"),
        )
    )
    levels = ["region", "state", "store_code"]
    stores = store_totals.join(STORE_MASTER.read(spark, source_dir), "store_code")
    rollup = rollup_hierarchy(stores, levels, ["store_count", "units", "revenue"])
    return rollup.select(
        "level", *levels, "store_count", "units", col("revenue").cast(TOTAL_TYPE)
    )


@job
def sales_cube(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store and return the sales cube over month, category and region.

    ``rolled_up`` is a grouping id bitmask (4 for month, 2 for category, 1 for region) that distinguishes
    subtotals from null attributes. Receipts span cells, so their distinct count is computed for each cell.
    """
    lines = join_store_master(TILL_LINES.read(spark, source_dir), source_dir, "region")
    lines = lines.select(
        TILL_LINES.copy_key,
        "receipt_no",
        "product_code",
        sale_month_key(),
        "region",
        *MEASURES
    )
    lines = join_product_master(
        lines, source_dir, "category", copy_key=TILL_LINES.copy_key
    )
    lines = materialize(lines.select("receipt_no", *CUBE_DIMENSIONS, *MEASURES))
    sums = cube_sums(
        lines,
        CUBE_DIMENSIONS,
        {"line_count": lit(1), "units": "quantity_sold", "revenue": line_amount()},
    )
    receipt_counts = cube_distinct_count(
        lines, CUBE_DIMENSIONS, "receipt_no", "receipt_count"
    )
    cells = drill_across(AGG_SALES_CUBE.key, sums, receipt_counts)
    cube = Warehouse(spark, warehouse_dir).table(AGG_SALES_CUBE)
    cube.replace(
        cells.fillna({"units": 0}).withColumn("revenue", money_or_zero("revenue"))
    )
    return cube.read()


@job
def revenue_year_to_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly and year-to-date sales per product through the latest sales month, including zero-sales months."""
    lines = TILL_LINES.read(spark, source_dir).withColumn(
        "month", MONTH.number("sold_at")
    )
    monthly = build_periodic_snapshot(
        TILL_LINES.once(
            lines.filter(isnotnull("product_code")), "product_code", "month", *MEASURES
        ),
        subject=["product_code"],
        period=col("month"),
        last_period=lines.agg(MONTH.number(F.max("sold_at"))).scalar(),
        flows={"units": "quantity_sold", "revenue": line_amount()},
    ).withColumn("month_key", month_key(MONTH.first_day("period")))
    return (
        with_year_to_date(monthly, ["product_code"], ["units", "revenue"])
        .withColumns(
            {name: col(name).cast(TOTAL_TYPE) for name in ("revenue", "revenue_ytd")}
        )
        .select(
            "product_code", "month_key", "units", "revenue", "units_ytd", "revenue_ytd"
        )
    )


@job
def prior_year_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each store's monthly and year-to-date revenue with the same period in the prior year."""
    monthly = (
        TILL_LINES.read_once(
            spark, source_dir, "store_code", sale_month_key(), *MEASURES
        )
        .groupBy("store_code", "month_key")
        .agg(revenue().alias("revenue"))
    )
    comparison = with_prior_year(
        with_year_to_date(monthly, ["store_code"], ["revenue"]),
        ["store_code"],
        "revenue",
    )
    amounts = [
        col(name).cast(TOTAL_TYPE)
        for name in ("revenue", "revenue_ytd", "prior_revenue", "prior_revenue_ytd")
    ]
    growth = safe_divide(
        col("revenue_ytd") - col("prior_revenue_ytd"), "prior_revenue_ytd"
    )
    return comparison.select(
        "store_code", "month_key", *amounts, growth.alias("ytd_growth")
    )
