"""Approximate non-additive measures using sketches of bounded size."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from martwright.catalog import job
from martwright.functions.columns import any_of, alias_columns
from martwright.functions.money import TOTAL_TYPE, revenue
from martwright.operators.joins import lookup
from martwright.plans.sales.lines import MEASURES, sale_month_key
from martwright.runtime import materialize_with_metrics
from martwright.sources.feeds import TILL_LINES
from martwright.warehouse import TableSpec, Warehouse

# A HyperLogLog sketch with 2 ** 14 registers takes at most 16 KiB and has a standard error of 0.8%.
SKETCH_BITS = 14
# A percentile's rank error is at most the number of values divided by this accuracy.
PERCENTILE_ACCURACY = 2000
PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Amounts below this have at most 15 digits and round-trip through a double without losing precision.
_MAX_EXACT_DOUBLE = 1e13

AGG_CUSTOMER_SKETCHES = TableSpec(
    name="agg_customer_sketches",
    grain="the customers of one store in one month",
    columns="store_code string NOT NULL, month_key int NOT NULL, customers binary NOT NULL",
    key=("store_code", "month_key"),
)


@job
def approx_distinct_customers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Estimate distinct customer counts per store and month, per store, per month and overall.

    Distinct counts are not additive, but their sketches can be merged. One sketch is stored per
    store and month, and all coarser grains are rolled up from those without rescanning the lines.
    """
    sketch_table = Warehouse(spark, warehouse_dir).table(AGG_CUSTOMER_SKETCHES)
    sketch_table.replace(
        TILL_LINES.read(spark, source_dir)
        .filter(isnotnull("customer_key"))
        .groupBy("store_code", sale_month_key())
        .agg(hll_sketch_agg("customer_key", SKETCH_BITS).alias("customers"))
    )
    estimate = hll_sketch_estimate(hll_union_agg("customers"))
    return (
        sketch_table.read()
        .cube("store_code", "month_key")
        .agg(estimate.alias("customer_estimate"))
    )


@job
def approx_receipt_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of receipt value per store, without a full sort."""
    receipt_key = ["store_code", "receipt_no"]
    lines = TILL_LINES.read_once(
        spark, source_dir, *receipt_key, *MEASURES, grouped_by=receipt_key
    )
    receipts = lines.groupBy(*receipt_key).agg(revenue().alias("value"))
    as_double = col("value").cast("double")
    estimates = {
        name: col("estimates")[index] for index, name in enumerate(PERCENTILES)
    }
    store_stats, metrics = materialize_with_metrics(
        receipts.groupBy("store_code").agg(
            count("*").alias("receipt_count"),
            percentile_approx(
                as_double, list(PERCENTILES.values()), PERCENTILE_ACCURACY
            ).alias("estimates"),
        ),
        too_large=count_if(
            any_of(
                F.abs(estimate) >= _MAX_EXACT_DOUBLE for estimate in estimates.values()
            )
        ),
    )
    if not metrics["too_large"]:
        amounts = {
            name: estimate.cast(TOTAL_TYPE) for name, estimate in estimates.items()
        }
        return store_stats.select(
            "store_code", "receipt_count", *alias_columns(amounts)
        )
    # The doubles may have lost cent precision, so a second pass takes the exact value from a matching receipt.
    amounts = {
        name: F.min(when(as_double == estimate, col("value")))
        for name, estimate in estimates.items()
    }
    return (
        lookup(receipts, store_stats, ["store_code"])
        .groupBy("store_code", "receipt_count")
        .agg(*alias_columns(amounts))
    )


@job
def approx_source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the raw till lines in one scan: exact null counts and approximate distinct counts."""
    lines = TILL_LINES.read(spark, source_dir)
    profiles = []
    for name in lines.columns:
        # Hash the values first, because HLL sketches support only some types and ignore empty strings.
        sketch = hll_sketch_agg(when(isnotnull(name), xxhash64(name)), SKETCH_BITS)
        profiles.append(
            struct(
                lit(name).alias("column_name"),
                count("*").alias("row_count"),
                count_if(isnull(name)).alias("null_count"),
                hll_sketch_estimate(sketch).alias("distinct_estimate"),
            )
        )
    return lines.agg(array(*profiles).alias("profiles")).select(inline("profiles"))
