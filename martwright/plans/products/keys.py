"""Product surrogate keys: dense assignment across loads, and inferred members for late-arriving products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, collect_set, count, lit

from martwright.catalog import job
from martwright.operators.keys import assign_surrogate_keys, find_missing_members
from martwright.operators.merge import (
    WhenMatched,
    latest_per_key,
    merge_changes,
    source,
)
from martwright.plans.dimensions.shared import DIM_PRODUCT, with_product_key
from martwright.plans.products.extracts import ATTRIBUTES
from martwright.plans.sales.lines import line_fact_spec, to_line_facts
from martwright.runtime import materialize_with_metrics, run_concurrently
from martwright.sources.batches import split_by_arrival_period
from martwright.sources.feeds import (
    PRODUCT_EXTRACTS,
    PRODUCT_MASTER,
    TILL_LINES,
    source_version,
)
from martwright.warehouse import StoredTable, TableSpec, Warehouse
from martwright.warehouse.dimensions import upsert_dimension

PRODUCT_KEY_MAP = TableSpec(
    name="product_key_map",
    grain="one product code that any system has ever sent",
    columns="product_code string NOT NULL, product_key bigint NOT NULL, load_no int NOT NULL",
    key=("product_code",),
    surrogate_key="product_key",
)
DIM_PRODUCT_WITH_PLACEHOLDERS = TableSpec(
    name="dim_product_with_placeholders",
    grain="one product that is listed or has been sold",
    columns=f"{DIM_PRODUCT.columns}, from_sales boolean, still_inferred boolean",
    key=("product_code",),
    surrogate_key="product_key",
)
FACT_LINES_WITH_PLACEHOLDERS = line_fact_spec(
    "fact_sales_line_with_placeholders",
    "product_key bigint NOT NULL, sold_at timestamp_ntz NOT NULL",
)


@job
def surrogate_key_assignment(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Assign surrogate keys 1 to n to product codes in first-seen load order, and return the stored key map.

    Load 0 is the master and each extract date is a subsequent load; within a load, codes are in byte
    order. New codes get their keys in one distributed sort and are then appended to the map one load
    at a time. A restart resumes from the highest stored key and assigns the same keys.
    """
    key_map = Warehouse(spark, warehouse_dir).table(PRODUCT_KEY_MAP)
    extracts = PRODUCT_EXTRACTS.read(spark, source_dir)
    extract_dates = [
        str(batch.period)
        for batch in split_by_arrival_period(extracts, "extract_date", "record_id")
    ]
    extract_no = array_position(
        lit(extract_dates).cast("array<date>"), col("extract_date")
    )
    codes_by_load = (
        PRODUCT_MASTER.read(spark, source_dir)
        .select("product_code", lit(0).alias("load_no"))
        .unionByName(extracts.select("product_code", extract_no.alias("load_no")))
    )
    first_seen = (
        codes_by_load.dropna()
        .groupBy("product_code")
        .agg(F.min("load_no").alias("load_no"))
    )
    new_codes = first_seen.join(key_map.read(), "product_code", "anti")
    new_mappings, metrics = materialize_with_metrics(
        assign_surrogate_keys(
            new_codes,
            ["load_no", "product_code"],
            "product_key",
            key_map.highest_key(),
            dense=True,
        ),
        loads=collect_set("load_no"),
    )
    for load_no in sorted(metrics["loads"]):
        key_map.append(new_mappings.filter(col("load_no") == load_no))
    return key_map.read()


@job
def inferred_product_members(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load sales using inferred members for unknown products, then backfill those from the extracts and return them.

    An inferred member keeps its surrogate key when its attributes arrive, so fact rows need no rewrite.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    dimension = warehouse.table(DIM_PRODUCT_WITH_PLACEHOLDERS)
    fact = warehouse.table(FACT_LINES_WITH_PLACEHOLDERS)
    lines = TILL_LINES.read(spark, source_dir)
    master = _with_inferred_flags(
        PRODUCT_MASTER.read(spark, source_dir), inferred=False
    )
    known_members = upsert_dimension(
        dimension, master, source_version(spark, source_dir, PRODUCT_MASTER)
    )

    missing_members = find_missing_members(lines, known_members, ["product_code"])
    placeholders = assign_surrogate_keys(
        missing_members, ["product_code"], "product_key", dimension.highest_key()
    )
    dimension.append(
        _with_inferred_flags(
            placeholders.withColumns({name: lit(None) for name in ATTRIBUTES}),
            inferred=True,
        )
    )
    fact_rows = to_line_facts(
        with_product_key(lines, dimension.read(), on_missing="unknown"),
        "product_key",
        "sold_at",
    )
    run_concurrently(
        spark,
        lambda: fact.replace(fact_rows),
        lambda: backfill_placeholders(
            dimension, PRODUCT_EXTRACTS.read(spark, source_dir)
        ),
    )

    aggregations = [
        F.min("sold_at").alias("first_sold_at"),
        count("*").alias("line_count"),
    ]
    sales = fact.read().groupBy("product_key").agg(*aggregations)
    inferred = dimension.read().filter("from_sales").join(sales, "product_key")
    return inferred.select(
        "product_code",
        "product_key",
        "first_sold_at",
        "line_count",
        *ATTRIBUTES,
        "still_inferred",
    )


def backfill_placeholders(dimension: StoredTable, extracts: DataFrame) -> None:
    """Update each member inferred from sales with the latest extract record for its product code, if any."""
    latest_records = latest_per_key(
        extracts.select("product_code", "record_id", *ATTRIBUTES),
        ["product_code"],
        "record_id",
    )
    update_clause = WhenMatched(
        {**{name: source(name) for name in ATTRIBUTES}, "still_inferred": lit(False)}
    )
    dimension.upsert(
        merge_changes(
            dimension.read().filter("from_sales"),
            latest_records,
            ["product_code"],
            [update_clause],
        )
    )


def _with_inferred_flags(members: DataFrame, inferred: bool) -> DataFrame:
    return members.withColumns(
        {"from_sales": lit(inferred), "still_inferred": lit(inferred)}
    )
