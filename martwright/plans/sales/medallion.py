"""Medallion pipeline for till lines: raw (bronze), cleaned (silver) and star schema (gold)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from martwright.catalog import job
from martwright.functions.money import revenue
from martwright.functions.text import normalize_code, coalesce_unknown
from martwright.operators.quality import (
    DataQualityError,
    QualityRule,
    get_accepted_rows,
    count_distinct_ids,
    get_rejected_rows,
)
from martwright.operators.star import star_join
from martwright.plans.dimensions.shared import (
    load_dates,
    load_products,
    load_stores,
    with_surrogate_keys,
)
from martwright.plans.sales.lines import line_fact_spec, sale_date_key, sale_month_key
from martwright.runtime import run_concurrently
from martwright.sizing import repartition_by_balanced_key
from martwright.sources.feeds import (
    PRODUCT_MASTER,
    STORE_MASTER,
    TILL_LINES,
    source_version,
)
from martwright.warehouse import Load, TableSpec, Warehouse, quarantine_spec

BRONZE_LINES = TableSpec(
    "bronze_till_lines",
    "one till line as it was received, copies included",
    TILL_LINES.columns,
)
SILVER_LINES = TableSpec(
    "silver_till_lines",
    "one usable line, with clean codes",
    TILL_LINES.columns,
    ("line_id",),
)
SILVER_QUARANTINE = quarantine_spec(
    "silver_till_lines_quarantine", TILL_LINES, ["line_id"]
)
GOLD_LINES = line_fact_spec(
    "gold_fact_sales_line", "product_key bigint NOT NULL, store_key bigint NOT NULL"
)

SILVER_RULES = (
    QualityRule("missing_product", "product_code IS NULL"),
    QualityRule("missing_measure", "quantity_sold IS NULL OR unit_price IS NULL"),
    QualityRule("negative_price", "unit_price < 0"),
)


@job
def medallion_sales_layers(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the till lines through bronze, silver and gold, and report gold by month, category and region.

    Each layer is built from the previous persisted layer, and the run fails if row counts do not
    reconcile between layers. A rerun on the same source skips completed layers.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    load_id = source_version(
        spark, source_dir, TILL_LINES, PRODUCT_MASTER, STORE_MASTER
    )
    bronze_load, products, stores = run_concurrently(
        spark,
        lambda: warehouse.table(BRONZE_LINES).replace(
            TILL_LINES.read(spark, source_dir), load_id
        ),
        lambda: load_products(warehouse, source_dir),
        lambda: load_stores(warehouse, source_dir),
    )
    gold = _load_gold(warehouse, _load_silver(warehouse, bronze_load), products, stores)
    return (
        star_join(
            gold, {"store_key": stores, "product_key": products}, ["category", "region"]
        )
        .groupBy(
            "month_key",
            coalesce_unknown("category").alias("category"),
            coalesce_unknown("region").alias("region"),
        )
        .agg(
            count("*").alias("line_count"),
            F.sum("quantity_sold").alias("units"),
            revenue().alias("revenue"),
        )
    )


def _load_silver(warehouse: Warehouse, bronze_load: Load) -> Load:
    bronze = warehouse.table(BRONZE_LINES).read()
    lines = repartition_by_balanced_key(bronze, [TILL_LINES.copy_key]).distinct()
    normalized_codes = {
        name: normalize_code(name) for name in ("product_code", "store_code")
    }
    cleaned = get_accepted_rows(lines, SILVER_RULES).withColumns(normalized_codes)
    silver_load, quarantine_load, distinct_id_count = run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(SILVER_LINES).replace(cleaned, bronze_load.load_id),
        lambda: warehouse.table(SILVER_QUARANTINE).replace(
            get_rejected_rows(lines, SILVER_RULES), bronze_load.load_id
        ),
        lambda: count_distinct_ids(bronze, "line_id"),
    )
    # Duplicates are counted by id, independently of the writes, so different lines sharing an id fail reconciliation.
    duplicate_count = bronze_load.rows_written - distinct_id_count
    _reconcile(
        bronze_load,
        silver=silver_load.rows_written,
        quarantined=quarantine_load.rows_written,
        repeats=duplicate_count,
    )
    return silver_load


def _load_gold(
    warehouse: Warehouse, silver_load: Load, products: DataFrame, stores: DataFrame
) -> DataFrame:
    silver = warehouse.table(SILVER_LINES).read()
    gold = warehouse.table(GOLD_LINES)
    facts = with_surrogate_keys(silver, products, stores, on_missing="unknown").select(
        "*", sale_date_key(), sale_month_key()
    )
    run_concurrently(
        warehouse.spark,
        lambda: gold.replace(
            facts,
            silver_load.load_id,
            audit=lambda df: _reconcile(silver_load, gold=df.count()),
        ),
        lambda: load_dates(
            warehouse, silver.select("sold_at"), load_id=silver_load.load_id
        ),
    )
    return gold.read()


def _reconcile(upstream: Load, **row_counts: int) -> None:
    if upstream.rows_written != sum(row_counts.values()):
        raise DataQualityError(
            f"{upstream.table_name} has {upstream.rows_written} rows, but they became {row_counts}"
        )
