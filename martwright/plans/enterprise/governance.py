"""Checks across all sources: declared grains, foreign keys and the bus matrix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, least, lit, struct, to_json

from martwright.catalog import job
from martwright.functions.columns import total
from martwright.operators.quality import profile_key_coverage, repeated_keys
from martwright.operators.star import union_all
from martwright.sources import feeds
from martwright.warehouse import TableSpec, Warehouse

DECLARED_GRAINS = {
    feeds.TILL_LINES: ("line_id",),
    feeds.ATTENDANCE_SCANS: ("date_key", "student_key", "class_key"),
    feeds.ORDER_EVENTS: ("order_id", "status"),
    feeds.PRODUCT_EXTRACTS: ("source_system", "extract_date", "product_code"),
    feeds.PRODUCT_MASTER: ("product_code",),
}
# Maps each conformed dimension to its master feed and natural key column.
DIMENSIONS = {
    "product": (feeds.PRODUCT_MASTER, "product_code"),
    "store": (feeds.STORE_MASTER, "store_code"),
    "customer": (feeds.CUSTOMER_FEED, "customer_key"),
}
PROCESSES = {
    "sales": feeds.TILL_LINES,
    "inventory": feeds.STOCK_MOVES,
    "orders": feeds.ORDER_EVENTS,
    "promotions": feeds.PROMO_CALENDAR,
}
REQUIRED_DIMENSIONS = {
    feeds.TILL_LINES: ("product", "store", "customer"),
    feeds.STOCK_MOVES: ("product", "store"),
    feeds.PROMO_CALENDAR: ("product",),
}

GRAIN_VIOLATIONS = TableSpec(
    name="grain_violations",
    grain="one key that a source table has more than once",
    columns="table_name string NOT NULL, key_json string NOT NULL, row_count bigint NOT NULL",
    key=("table_name", "key_json"),
)


@job
def grain_check(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarise violations of each source's declared grain and store the duplicate keys.

    The summary is derived from the stored keys and a plain row count, so each source is grouped only once.
    """
    duplicate_dfs, count_dfs = [], []
    for feed, key in DECLARED_GRAINS.items():
        df = feed.read(spark, source_dir)
        table_name = lit(feed.name).alias("table_name")
        key_json = to_json(struct(*key), {"ignoreNullFields": "false"}).alias(
            "key_json"
        )
        duplicate_dfs.append(
            repeated_keys(df, key).select(table_name, key_json, "row_count")
        )
        count_dfs.append(df.agg(table_name, count("*").alias("table_rows")))
    violations = Warehouse(spark, warehouse_dir).table(GRAIN_VIOLATIONS)
    violations.replace(union_all(duplicate_dfs))

    table_rows = F.max("table_rows")
    duplicate_count = total(col("row_count") - 1)
    return (
        union_all([violations.read(), *count_dfs])
        .groupBy("table_name")
        .agg(
            table_rows.alias("row_count"),
            (table_rows - duplicate_count).alias("key_count"),
            count("row_count").alias("repeated_keys"),
            duplicate_count.alias("surplus_rows"),
            coalesce(F.max("row_count"), least(table_rows, lit(1))).alias(
                "largest_group"
            ),
            (duplicate_count == 0).alias("passed"),
        )
    )


@job
def constraint_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count null and orphaned values in each required foreign key of the fact sources."""
    checks = []
    for feed, dimensions in REQUIRED_DIMENSIONS.items():
        for master, key_col in (DIMENSIONS[name] for name in dimensions):
            coverage = profile_key_coverage(
                feed.read(spark, source_dir), master.read(spark, source_dir), key_col
            )
            checks.append(
                coverage.withColumn("column_name", lit(f"{feed.name}.{key_col}"))
            )
    passed = (col("null_rows") == 0) & (col("orphan_rows") == 0)
    return union_all(checks).select(
        "column_name",
        "row_count",
        "null_rows",
        "orphan_rows",
        "orphan_values",
        passed.alias("passed"),
    )


@job
def bus_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which conformed dimensions each business process uses and whether all referenced members exist."""
    cells = []
    for process, feed in PROCESSES.items():
        df = feed.read(spark, source_dir)
        for dimension, (master, key_col) in DIMENSIONS.items():
            is_used = key_col in df.columns
            cell = (
                profile_key_coverage(df, master.read(spark, source_dir), key_col)
                if is_used
                else spark.range(0, 1, 1, 1)
            )
            labels = {"process": process, "dimension": dimension, "is_used": is_used}
            cells.append(
                cell.withColumns({name: lit(value) for name, value in labels.items()})
            )
    return union_all(cells).select(
        "process",
        "dimension",
        "is_used",
        col("used_members").alias("members_used"),
        col("orphan_values").alias("members_unknown"),
        col("unused_members").alias("members_unused"),
        (col("orphan_values") == 0).alias("conformed"),
    )
