"""Sales fact tables at product, store and day grain, and their star schema."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, isnotnull, struct, try_divide, when

from martwright.catalog import job
from martwright.functions.dates import month_of_date_key
from martwright.functions.money import PRICE_TYPE, TOTAL_TYPE, line_amount
from martwright.operators.merge import merge_changes, overwrite_clause
from martwright.operators.quality import get_rejected_rows
from martwright.operators.star import star_query
from martwright.plans.dimensions.shared import (
    CODE_COLUMNS,
    UNKNOWN_CODE_RULES,
    FeedProfile,
    resolve_aggregate_keys,
    load_dates,
    load_active_members,
    load_products_and_stores,
    profile_feed,
    prepare_code_validation,
    with_natural_keys,
)
from martwright.plans.sales.lines import MEASURES, sale_date_key
from martwright.runtime import materialize, run_concurrently
from martwright.sources.feeds import (
    PRODUCT_MASTER,
    STORE_MASTER,
    TILL_LINES,
    source_version,
)
from martwright.warehouse import (
    StoredTable,
    TableSpec,
    Warehouse,
    quarantine_spec,
    update_quarantine,
)

_KEYS_DDL = (
    "date_key int NOT NULL, product_key bigint NOT NULL, store_key bigint NOT NULL"
)
# Holds the exact totals when a sum overflows its column type. Null on nearly every row.
_OVERFLOW_DDL = "overflow struct<quantity_sold bigint, sales_amount decimal(38,2)>"

FACT_SALES = TableSpec(
    name="fact_sales",
    grain="one product sold in one store on one day",
    columns=f"{_KEYS_DDL}, quantity_sold int, sales_amount decimal(10,2), {_OVERFLOW_DDL}, month_key int NOT NULL",
    key=("date_key", "product_key", "store_key"),
    verify_key=True,
    partition_by="month_key",
)
FACT_SALES_TRANSACTION = replace(
    FACT_SALES,
    name="fact_sales_transaction",
    columns=f"{FACT_SALES.columns}, unit_price decimal(10,2)",
)
HELD_BACK_SALES = TableSpec(
    name="fact_sales_transaction_held_back",
    grain="one product, store and day that a later load saw with other figures than those stored",
    columns=FACT_SALES_TRANSACTION.columns,
    key=FACT_SALES.key,
)


@job
def star_schema_build(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the sales star schema from raw data and report units and revenue by month, category and region.

    Writes the three dimensions, ``fact_sales``, a quarantine table for lines with unknown codes, and
    a table for sums that overflow. A rerun overwrites the fact, quarantine and overflow tables. The
    dimensions are shared with other facts, so they are updated without removing any member, key or
    date. The report is queried from the stored tables and sorted by revenue descending.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    lines = TILL_LINES.read(spark, source_dir)
    fact = warehouse.table(FACT_SALES)

    def write_fact(products: DataFrame, stores: DataFrame) -> None:
        fact.replace(aggregate_daily_sales(lines, products, stores))
        get_overflow_table(fact).replace(fact.read().filter(isnotnull("overflow")))

    def write_quarantine(products: DataFrame, stores: DataFrame) -> None:
        get_quarantine_table(fact).replace(
            get_rejected_rows(
                prepare_code_validation(lines, products, stores), UNKNOWN_CODE_RULES
            ).distinct()
        )

    dimensions = load_active_members(warehouse, source_dir)
    dates, *_ = run_concurrently(
        spark,
        lambda: load_dates(warehouse, lines.select("sold_at")),
        lambda: write_fact(*dimensions),
        lambda: write_quarantine(*dimensions),
    )
    return star_report(fact.read(), dates, *dimensions)


def star_report(
    fact: DataFrame, dates: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Aggregate a daily sales fact's units and revenue by month name, category and region, highest revenue first."""
    report = star_query(
        fact,
        {"date_key": dates, "store_key": stores, "product_key": products},
        by=["month_name", "category", "region"],
        sums={"total_units": "quantity_sold", "total_revenue": "sales_amount"},
        stored=True,
    )
    return report.withColumn(
        "total_revenue", col("total_revenue").cast(TOTAL_TYPE)
    ).orderBy(desc("total_revenue"))


@job
def sales_transaction_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the till lines into the insert-only ``fact_sales_transaction`` and return it with its natural keys."""
    warehouse = Warehouse(spark, warehouse_dir)
    products, stores = load_products_and_stores(warehouse, source_dir)
    load_id = source_version(
        spark, source_dir, TILL_LINES, PRODUCT_MASTER, STORE_MASTER
    )
    fact = load_sales_transactions(
        warehouse, TILL_LINES.read(spark, source_dir), products, stores, load_id
    )
    return with_natural_keys(fact.read(), products, stores).select(
        "date_key",
        *CODE_COLUMNS,
        "product_key",
        "store_key",
        "quantity_sold",
        "unit_price",
        "sales_amount",
    )


def load_sales_transactions(
    warehouse: Warehouse,
    lines: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    load_id: str,
    feed_profile: FeedProfile | None = None,
) -> StoredTable:
    """Append new rows to ``fact_sales_transaction`` and return the table.

    Existing rows are never updated. If a load produces different measures for one, e.g. due to
    late-arriving lines, the revised row is upserted into :data:`HELD_BACK_SALES` and returned by
    :func:`get_current_sales`. Pass ``feed_profile`` to reuse a precomputed profile of the lines.
    """
    fact = warehouse.table(FACT_SALES_TRANSACTION)
    feed_profile = feed_profile or profile_feed(lines, "sold_at", products)
    lines_to_validate = prepare_code_validation(lines, products, stores, feed_profile)

    def write_fact() -> None:
        daily_sales = aggregate_daily_sales(lines, products, stores, feed_profile)
        if fact.version() and not fact.find_load(load_id):
            daily_sales = materialize(daily_sales)
            current_rows = get_current_sales(warehouse, fact.read_near(daily_sales))
            changed_rows = merge_changes(
                current_rows,
                daily_sales,
                fact.spec.key,
                [overwrite_clause(daily_sales.columns)],
            )
            warehouse.table(HELD_BACK_SALES).upsert(changed_rows, load_id)
        load = fact.append_new(daily_sales, load_id)
        # Every overflow has a quantity. Parquet can skip data using that field's null counts, but not the whole struct's.
        get_overflow_table(fact).append(
            fact.read_load(load).filter(col("overflow.quantity_sold").isNotNull()),
            load_id,
        )

    quarantine = get_quarantine_table(fact)
    run_concurrently(
        warehouse.spark,
        write_fact,
        lambda: update_quarantine(
            quarantine, lines_to_validate, UNKNOWN_CODE_RULES, load_id
        ),
    )
    return fact


def get_current_sales(warehouse: Warehouse, transactions: DataFrame) -> DataFrame:
    """Return the given ``fact_sales_transaction`` rows, each replaced by its latest held-back revision, if any."""
    held_back = warehouse.table(HELD_BACK_SALES).read()
    key = list(FACT_SALES.key)
    return transactions.join(held_back, key, "anti").unionByName(
        held_back.join(transactions, key, "semi")
    )


def aggregate_daily_sales(
    lines: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    feed_profile: FeedProfile | None = None,
) -> DataFrame:
    """Aggregate raw lines to one row per day, product and store before resolving surrogate keys.

    A sum that overflows its column type is set to null. ``unit_price`` is the day's average price.
    """
    daily_totals = (
        TILL_LINES.once(
            lines,
            sale_date_key(),
            *CODE_COLUMNS,
            *MEASURES,
            grouped_by=["date_key", *CODE_COLUMNS],
        )
        .groupBy("date_key", *CODE_COLUMNS)
        .agg(
            F.sum("quantity_sold").alias("units"), F.sum(line_amount()).alias("amount")
        )
    )
    quantity = col("units").try_cast("int")
    amount = col("amount").try_cast(PRICE_TYPE)
    is_in_range = quantity.eqNullSafe(col("units")) & amount.eqNullSafe(col("amount"))
    return resolve_aggregate_keys(
        daily_totals,
        products,
        stores,
        summed=feed_profile.size if feed_profile else lines,
    ).select(
        *FACT_SALES.key,
        quantity.alias("quantity_sold"),
        try_divide(amount, quantity).cast(PRICE_TYPE).alias("unit_price"),
        amount.alias("sales_amount"),
        when(~is_in_range, struct("units", "amount")).alias("overflow"),
        month_of_date_key("date_key").alias("month_key"),
    )


def get_quarantine_table(fact: StoredTable) -> StoredTable:
    """Return the quarantine table for till lines rejected from a daily sales fact."""
    return fact.warehouse.table(
        quarantine_spec(f"{fact.spec.name}_quarantine", TILL_LINES, ["line_id"])
    )


def get_overflow_table(fact: StoredTable) -> StoredTable:
    """Return the table of daily sales fact rows whose sums overflowed their column types."""
    spec = TableSpec(
        f"{fact.spec.name}_overflows",
        fact.spec.grain,
        f"{_KEYS_DDL}, {_OVERFLOW_DDL}",
        fact.spec.key,
    )
    return fact.warehouse.table(spec)
