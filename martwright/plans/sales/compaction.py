"""File layout of the stored till lines: small-file compaction and the effect of clustering on data skipping."""

import math
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.catalog import job
from martwright.functions.dates import day_of
from martwright.functions.money import safe_divide
from martwright.operators.layout import profile_data_skipping
from martwright.operators.star import union_all
from martwright.runtime import run_concurrently
from martwright.sources.feeds import TILL_LINES, source_version
from martwright.warehouse import Load, TableSpec, Warehouse
from martwright.warehouse.compaction import compact

ARRIVAL_FILES = 64
CLUSTER_COLUMNS = ("product_code", "sold_at")

SALES_LINES = TableSpec(
    "sales_lines",
    "one till line as it was received, copies included",
    TILL_LINES.columns,
)


@job
def sales_fact_compaction(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    file_count: int = 8,
) -> DataFrame:
    """Write the lines as small files in arrival order, compact them into ``file_count`` files, and return the rows.

    The compacted files are clustered by product and sale time, and contain exactly the original rows.
    """
    table = Warehouse(spark, warehouse_dir).table(SALES_LINES)
    _write_in_arrival_order(table.warehouse, source_dir)
    compact(table, CLUSTER_COLUMNS, file_count)
    return table.read().select(
        "line_id",
        "receipt_no",
        "sold_at",
        "store_code",
        "product_code",
        "quantity_sold",
        "unit_price",
    )


@job
def file_skipping_report(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the files and rows scanned by a filter on one product or one day, before and after clustering.

    Both layouts have the same file count to isolate the effect of clustering. Metrics are
    averaged over every product and every day in the table, not over a sample.
    """
    table = Warehouse(spark, warehouse_dir).table(SALES_LINES)
    unclustered = table.read(as_of=_write_in_arrival_order(table.warehouse, source_dir))
    clustered = table.read(
        as_of=compact(table, CLUSTER_COLUMNS, max(len(unclustered.inputFiles()), 1))
    )
    filter_columns = {
        "product_code": col("product_code"),
        "sale_date": day_of("sold_at"),
    }

    def profile_column(column: str) -> DataFrame:
        metrics = profile_data_skipping(
            {"arrival": unclustered, "clustered": clustered}, filter_columns[column]
        )
        return metrics.select(lit(column).alias("filter_column"), "*")

    profiles = run_concurrently(
        spark, *[partial(profile_column, column) for column in filter_columns]
    )
    return union_all(profiles).withColumn(
        "share_skipped", 1 - safe_divide("avg_rows_read", "rows_total")
    )


def _write_in_arrival_order(warehouse: Warehouse, source_dir: str) -> Load:
    """Write the lines as many small files in arrival order to simulate frequent incremental loads."""
    lines = TILL_LINES.read(warehouse.spark, source_dir)
    small_file_spec = replace(
        SALES_LINES, rows_per_file=math.ceil(lines.count() / ARRIVAL_FILES)
    )
    return warehouse.table(small_file_spec).replace(
        lines, source_version(warehouse.spark, source_dir, TILL_LINES)
    )
