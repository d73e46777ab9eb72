"""Resolve the dimension keys of till lines: product, store, junk (flags), audit and time of day."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnull, lit, when

from martwright.catalog import job
from martwright.functions.dates import date_key, day_of, minute_of_day
from martwright.functions.zones import resolve_iana_zone, utc_to_local
from martwright.operators.joins import lookup
from martwright.operators.keys import UNKNOWN_KEY, resolve_surrogate_key
from martwright.operators.star import union_all
from martwright.plans.dimensions.shared import (
    DIM_PRODUCT,
    DIM_STORE,
    with_surrogate_keys,
)
from martwright.plans.sales.lines import (
    is_late,
    line_fact_spec,
    to_line_facts,
    line_totals,
    sale_date_key,
)
from martwright.plans.sales.screening import with_master_match_flags
from martwright.runtime import run_concurrently
from martwright.sources.feeds import (
    PRODUCT_MASTER,
    STORE_MASTER,
    TILL_LINES,
    Feed,
    source_version,
)
from martwright.warehouse import TableSpec, Warehouse
from martwright.warehouse.dimensions import insert_new_combinations, rebuild_dimension

UNRESOLVED_CODES = TableSpec(
    name="unresolved_sales_codes",
    grain="one code that till lines use and its dimension lacks",
    columns="code_column string NOT NULL, code string, line_count bigint NOT NULL",
    key=("code_column", "code"),
)
DIM_SALES_FLAGS = TableSpec(
    name="dim_sales_flags",
    grain="one combination of the flags of a till line",
    columns="payment_type string, channel string, gift_wrap boolean, junk_key bigint NOT NULL",
    key=("payment_type", "channel", "gift_wrap"),
    surrogate_key="junk_key",
)
DIM_AUDIT = TableSpec(
    name="dim_audit",
    grain="one combination of load day and data quality findings",
    columns="""load_date date NOT NULL, is_late boolean NOT NULL, has_unknown_code boolean NOT NULL,
        has_missing_measure boolean NOT NULL, audit_key bigint NOT NULL""",
    key=("load_date", "is_late", "has_unknown_code", "has_missing_measure"),
    surrogate_key="audit_key",
)
FACT_FLAGGED_LINES = line_fact_spec(
    "fact_sales_line_flagged", "junk_key bigint NOT NULL"
)
FACT_AUDITED_LINES = line_fact_spec(
    "fact_sales_line_audited", "audit_key bigint NOT NULL"
)


@job
def fact_key_resolution(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Replace each line's natural keys with surrogate keys, mapping unmatched codes to the unknown member.

    Keys are assigned from 1 to n in code order. The job builds its own dimensions for this, since keys
    in the shared ones must stay stable. No lines are dropped. Unmatched codes are written to
    :data:`UNRESOLVED_CODES` for review.
    """
    warehouse = Warehouse(spark, warehouse_dir)

    def build_dimension(spec: TableSpec, master: Feed) -> DataFrame:
        table = warehouse.table(replace(spec, name=f"{spec.name}_numbered"))
        return rebuild_dimension(
            table,
            master.read(spark, source_dir),
            source_version(spark, source_dir, master),
        )

    products, stores = run_concurrently(
        spark,
        lambda: build_dimension(DIM_PRODUCT, PRODUCT_MASTER),
        lambda: build_dimension(DIM_STORE, STORE_MASTER),
    )
    keyed = with_surrogate_keys(
        TILL_LINES.read(spark, source_dir), products, stores, on_missing="unknown"
    )
    is_unknown_product = col("product_key") == UNKNOWN_KEY
    is_unknown_store = col("store_key") == UNKNOWN_KEY

    unmatched_codes = union_all(
        TILL_LINES.once(
            keyed.filter(is_unknown),
            lit(column).alias("code_column"),
            col(column).alias("code"),
        )
        for column, is_unknown in (
            ("product_code", is_unknown_product),
            ("store_code", is_unknown_store),
        )
    )
    unmatched_counts = unmatched_codes.groupBy(*UNRESOLVED_CODES.key).agg(
        count("*").alias("line_count")
    )
    warehouse.table(UNRESOLVED_CODES).replace(unmatched_counts)

    resolution = (
        when(is_unknown_product & is_unknown_store, "unknown_both")
        .when(is_unknown_product, "unknown_product")
        .when(is_unknown_store, "unknown_store")
        .otherwise("ok")
    )
    return TILL_LINES.once(
        keyed, sale_date_key(), "product_key", "store_key"
    ).withColumn("resolution", resolution)


@job
def junk_dimension_build(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Move the line-level flags into a junk dimension and report the loaded lines by flag combination."""
    lines = TILL_LINES.read(spark, source_dir)
    return _load_junk_dimension_and_fact(
        Warehouse(spark, warehouse_dir), lines, DIM_SALES_FLAGS, FACT_FLAGGED_LINES
    )


@job
def sales_audit_dimension(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign each line an audit key for its load date and data quality flags, and report totals by that key.

    The audit dimension lets reports show how much of a figure comes from late-arriving or suspect data.
    """
    lines = with_master_match_flags(
        TILL_LINES.read(spark, source_dir), source_dir
    ).withColumns(
        {
            "load_date": day_of("uploaded_at"),
            "is_late": is_late(),
            "has_unknown_code": ~(col("product_listed") & col("store_listed")),
            "has_missing_measure": isnull("quantity_sold") | isnull("unit_price"),
        }
    )
    return _load_junk_dimension_and_fact(
        Warehouse(spark, warehouse_dir), lines, DIM_AUDIT, FACT_AUDITED_LINES
    )


@job
def local_time_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each line's date key and minute of day, in both UTC and the store's local time.

    If the store or its time zone is unknown, local time falls back to UTC and ``zone_assumed`` is true.
    """
    zones = STORE_MASTER.read(spark, source_dir).select(
        "store_code", resolve_iana_zone(spark, "time_zone").alias("zone")
    )
    lines = lookup(
        TILL_LINES.read_once(spark, source_dir, "sold_at", "store_code"),
        zones,
        ["store_code"],
    )
    return lines.withColumn("local_time", utc_to_local("sold_at", "zone")).select(
        "line_id",
        date_key("sold_at").alias("utc_date_key"),
        minute_of_day("sold_at").alias("utc_minute"),
        date_key("local_time").alias("local_date_key"),
        minute_of_day("local_time").alias("local_minute"),
        isnull("zone").alias("zone_assumed"),
    )


def _load_junk_dimension_and_fact(
    warehouse: Warehouse, lines: DataFrame, dim_spec: TableSpec, fact_spec: TableSpec
) -> DataFrame:
    """Insert new combinations into the dimension, load the fact with their surrogate keys and return totals per key."""
    key = dim_spec.surrogate_key
    combinations = insert_new_combinations(warehouse.table(dim_spec), lines)
    keyed = resolve_surrogate_key(
        lines,
        combinations,
        dim_spec.key,
        key,
        "fail",
        dim_spec.may_be_null(dim_spec.key),
    )
    fact = warehouse.table(fact_spec)
    fact.replace(to_line_facts(keyed, key))
    totals = fact.read().groupBy(key).agg(*line_totals())
    return combinations.join(totals, key).select(
        *dim_spec.names, "line_count", "revenue"
    )
