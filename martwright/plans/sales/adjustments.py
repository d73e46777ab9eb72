"""Append-only sales ledger: late-arriving lines add adjustment entries for their sale date."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, row_number, when

from martwright.catalog import job
from martwright.functions.columns import any_of, total
from martwright.functions.dates import QUARTER, day_of
from martwright.functions.money import TOTAL_TYPE, line_amount, sum_money
from martwright.operators.quality import require_none
from martwright.operators.star import drill_across
from martwright.plans.dimensions.shared import (
    CODE_COLUMNS,
    UNKNOWN_CODE_RULES,
    resolve_aggregate_keys,
    load_products_and_stores,
    prepare_code_validation,
    with_natural_keys,
)
from martwright.plans.sales.daily_facts import FACT_SALES, get_quarantine_table
from martwright.plans.sales.lines import MEASURES, sale_date_key
from martwright.runtime import passing_stages, run_concurrently
from martwright.sizing import ROWS_PER_TASK
from martwright.sources.batches import calendar_batches
from martwright.sources.feeds import (
    PRODUCT_MASTER,
    STORE_MASTER,
    TILL_LINES,
    source_version,
)
from martwright.warehouse import StoredTable, TableSpec, Warehouse, update_quarantine
from martwright.warehouse.staging import stage_batches

_ENTRY_KEY = (*FACT_SALES.key, "posted_on")
_MEASURE_COLUMNS = ("line_count", "quantity_sold", "sales_amount")
# A task that nets and sorts entries buffers each one in the partial aggregate, the final aggregate and the sort.
_TIMES_HELD = 3

FACT_SALES_ENTRIES = TableSpec(
    name="fact_sales_entries",
    grain="what one load added for one product, store, day of sale and day of upload",
    columns="""date_key int NOT NULL, product_key bigint NOT NULL, store_key bigint NOT NULL, posted_on date NOT NULL,
        line_count bigint NOT NULL, quantity_sold bigint NOT NULL, sales_amount decimal(20,2) NOT NULL,
        posted_quarter int NOT NULL""",
    partition_by="posted_quarter",
    rebalance=False,
)


@job
def late_sales_adjustments(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Post till lines by upload date, one quarter per load, and return the entries with their running totals.

    The first entry for a product, store and sale date is the original; later ones are adjustments. If a
    quarter changes after it was loaded, only the delta is appended. The job fails unless the entries plus
    the quarantined lines reconcile with the source.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    dimensions = load_products_and_stores(warehouse, source_dir)
    fact = warehouse.table(FACT_SALES_ENTRIES)
    lines = TILL_LINES.read(spark, source_dir)
    master_version = source_version(spark, source_dir, PRODUCT_MASTER, STORE_MASTER)

    def post_quarters() -> None:
        projected_lines = lines.select(
            "line_id", "sold_at", "uploaded_at", *CODE_COLUMNS, *MEASURES
        )
        batches = calendar_batches(projected_lines, "uploaded_at", "line_id", QUARTER)
        load_ids = {
            batch.period: f"{batch.load_id}:{master_version}" for batch in batches
        }
        pending_quarters = [
            quarter
            for quarter, load_id in load_ids.items()
            if not fact.find_load(load_id)
        ]
        # Each load writes only to its own quarter's partition, so one snapshot serves all loads in this run.
        existing_entries = fact.read()
        # Only dates are needed downstream, and they take much less space to stage than timestamps.
        columns = [
            "line_id",
            *[day_of(name).alias(name) for name in ("sold_at", "uploaded_at")],
            *CODE_COLUMNS,
            *MEASURES,
        ]
        with passing_stages(spark):
            staged_batches = stage_batches(
                projected_lines,
                batches,
                QUARTER.number("uploaded_at"),
                pending_quarters,
                columns,
            )
            for quarter, rows in staged_batches.items():
                posted = existing_entries.filter(col("posted_quarter") == quarter)
                expected = resolve_aggregate_keys(
                    _aggregate_lines(rows, "date_key", "posted_on", *CODE_COLUMNS),
                    *dimensions,
                    summed=rows,
                )
                new_entries = (
                    expected
                    if posted.isEmpty()
                    else _compute_adjustments(expected, posted, *_ENTRY_KEY)
                )
                fact.append(
                    new_entries.withColumn("posted_quarter", lit(quarter)),
                    load_ids[quarter],
                )

    def write_quarantine() -> None:
        load_id = f"{source_version(spark, source_dir, TILL_LINES)}:{master_version}"
        update_quarantine(
            get_quarantine_table(fact),
            prepare_code_validation(lines, *dimensions),
            UNKNOWN_CODE_RULES,
            load_id,
        )

    run_concurrently(spark, post_quarters, write_quarantine)
    stored_totals = (
        fact.read()
        .select("posted_on", *_MEASURE_COLUMNS)
        .unionByName(_aggregate_lines(get_quarantine_table(fact).read(), "posted_on"))
    )
    require_none(
        _compute_adjustments(
            _aggregate_lines(lines, "posted_on"), stored_totals, "posted_on"
        ),
        "the sales entries do not balance",
    )
    return read_entries(fact, *dimensions).select(
        "date_key",
        *CODE_COLUMNS,
        "posted_on",
        "entry_type",
        *_MEASURE_COLUMNS,
        "restated_amount",
    )


def read_entries(fact: StoredTable, *dimensions: DataFrame) -> DataFrame:
    """Return the stored entries with their ``entry_type`` and ``restated_amount``, the sale date's running total.

    If the product and store ``dimensions`` are given, natural keys replace the surrogate keys.
    """
    # A lookup samples its input, so apply it before netting to avoid computing the aggregation twice.
    entries = with_natural_keys(fact.read(), *dimensions) if dimensions else fact.read()
    daily_key = ("date_key", *CODE_COLUMNS) if dimensions else FACT_SALES.key
    # The aggregation and the window share one shuffle. Rows per key are bounded by the number of upload dates.
    num_partitions = max(
        math.ceil(fact.stored_rows() * _TIMES_HELD / ROWS_PER_TASK),
        fact.spark.sparkContext.defaultParallelism,
    )
    posting_window = Window.partitionBy(*daily_key).orderBy("posted_on")
    entry_type = when(row_number().over(posting_window) == 1, "original").otherwise(
        "adjustment"
    )
    restated_amount = F.sum("sales_amount").over(posting_window).cast(TOTAL_TYPE)
    netted_entries = _net_entries(
        entries.repartition(num_partitions, *daily_key), *daily_key, "posted_on"
    )
    return netted_entries.withColumns(
        {"entry_type": entry_type, "restated_amount": restated_amount}
    )


def net_sales(fact: StoredTable) -> DataFrame:
    """Return net sales per day, product and store, including all adjustments."""
    return _net_entries(fact.read(), *FACT_SALES.key)


def _net_entries(entries: DataFrame, *group_by: str) -> DataFrame:
    totals = drill_across(group_by, entries.select(*group_by, *_MEASURE_COLUMNS))
    return totals.filter("line_count > 0").withColumn(
        "sales_amount", col("sales_amount").cast(TOTAL_TYPE)
    )


def _aggregate_lines(lines: DataFrame, *group_by: str) -> DataFrame:
    dated_lines = lines.select(
        "*", sale_date_key(), day_of("uploaded_at").alias("posted_on")
    )
    aggregations = [count("*"), total("quantity_sold"), sum_money(line_amount())]
    return (
        TILL_LINES.once(dated_lines, *group_by, *MEASURES)
        .groupBy(*group_by)
        .agg(*aggregations)
        .toDF(*group_by, *_MEASURE_COLUMNS)
    )


def _compute_adjustments(
    expected: DataFrame, posted: DataFrame, *group_by: str
) -> DataFrame:
    reversals = posted.select(
        *group_by, *[(-col(name)).alias(name) for name in _MEASURE_COLUMNS]
    )
    return drill_across(group_by, expected, reversals).filter(
        any_of(col(name) != 0 for name in _MEASURE_COLUMNS)
    )
