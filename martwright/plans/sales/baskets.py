"""Market basket analysis: products that are frequently bought together."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from martwright.catalog import job
from martwright.operators.affinity import find_frequent_pairs
from martwright.sources.feeds import TILL_LINES


@job
def basket_affinity(
    spark: SparkSession, source_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Return the product pairs bought together on at least ``min_baskets`` receipts.

    ``lift`` is the ratio of observed co-occurrence to that expected if the two sold independently.
    Return and void lines are excluded.
    """
    basket_items = (
        TILL_LINES.read(spark, source_dir)
        .filter(isnotnull("product_code") & (col("quantity_sold") > 0))
        .select(col("receipt_no").alias("basket"), col("product_code").alias("item"))
    )
    lift = (col("baskets_both") / col("baskets_a")) * (
        col("baskets_all") / col("baskets_b")
    )
    return find_frequent_pairs(basket_items, min_baskets).select(
        col("item_a").alias("product_a"),
        col("item_b").alias("product_b"),
        "baskets_both",
        "baskets_a",
        "baskets_b",
        lift.alias("lift"),
    )
