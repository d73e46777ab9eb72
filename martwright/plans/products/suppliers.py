"""Bridge table for the many-to-many relationship between products and suppliers."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.catalog import job
from martwright.functions.money import money_or_zero
from martwright.operators.bridges import (
    aggregate_bridged_revenue,
    unbalanced_groups,
    weight,
    build_weighted_bridge,
)
from martwright.plans.sales.lines import revenue_by_product
from martwright.sources.feeds import PRODUCT_MASTER
from martwright.warehouse import TableSpec, Warehouse

BRIDGE_PRODUCT_SUPPLIER = TableSpec(
    name="bridge_product_supplier",
    grain="one supplier of one product; a null supplier where the product has none",
    columns="""product_code string NOT NULL, supplier_code string, share bigint NOT NULL,
        total_share bigint NOT NULL, weight double NOT NULL""",
    key=("product_code", "supplier_code"),
    checks={
        "has products whose weights do not add up to 1": partial(
            unbalanced_groups, key="product_code"
        )
    },
)


@job
def supplier_bridge_revenue(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the weighted product-supplier bridge table and use it to report revenue per supplier.

    ``weighted_revenue`` sums to the true total, while ``impact_revenue`` credits each supplier with
    the full revenue of its products. Sales are aggregated per product before the join to the bridge.
    """
    master = PRODUCT_MASTER.read(spark, source_dir)
    bridge_rows = build_weighted_bridge(
        master, "product_code", "suppliers", "supplier_code", "share"
    )
    bridge = Warehouse(spark, warehouse_dir).table(BRIDGE_PRODUCT_SUPPLIER)
    bridge.replace(bridge_rows.withColumn("weight", weight()))

    sales = bridge.read().join(
        revenue_by_product(spark, source_dir), "product_code", "left"
    )
    bridged_sales = sales.withColumn("revenue", money_or_zero("revenue"))
    return aggregate_bridged_revenue(
        bridged_sales, ["supplier_code"], "revenue", count_as="product_count"
    )
