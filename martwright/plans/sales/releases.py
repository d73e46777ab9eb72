"""Reprocess quarantined sales when new products arrive."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_contains, isnull, lit, when

from martwright.catalog import job
from martwright.operators.joins import lookup
from martwright.operators.keys import assign_surrogate_keys
from martwright.operators.merge import latest_per_key
from martwright.operators.quality import get_rejected_rows
from martwright.operators.star import star_query
from martwright.plans.dimensions.shared import (
    CODE_COLUMNS,
    DIM_PRODUCT,
    UNKNOWN_CODE_RULES,
    UNKNOWN_PRODUCT,
    UNKNOWN_STORE,
    load_stores,
    prepare_code_validation,
)
from martwright.plans.sales.lines import MEASURES, line_totals, sale_month_key
from martwright.runtime import run_concurrently
from martwright.sources.batches import Batch, split_by_arrival_period, chain_batches
from martwright.sources.feeds import (
    PRODUCT_EXTRACTS,
    PRODUCT_MASTER,
    STORE_MASTER,
    TILL_LINES,
    source_version,
)
from martwright.warehouse import TableSpec, Warehouse
from martwright.warehouse.dimensions import overwrite_preserving_keys

# Kept separate from the shared dimension, whose facts accept only products in the product master.
DIM_PRODUCT_EXTENDED = replace(
    DIM_PRODUCT,
    name="dim_product_extended",
    grain="one product that any system has sent",
)
AGG_MONTHLY_SALES = TableSpec(
    name="agg_monthly_category_sales",
    grain="the sales of one category in one month that were loaded at once, or released on one day",
    columns="""month_key int NOT NULL, outcome string NOT NULL, released_on date, category string,
        line_count bigint NOT NULL, revenue decimal(20,2) NOT NULL""",
    key=("month_key", "outcome", "released_on", "category"),
)
MONTHLY_SALES_QUARANTINE = TableSpec(
    name="agg_monthly_category_sales_quarantine",
    grain="one till line that was rejected; it is closed once it has a day of release",
    columns=f"{TILL_LINES.columns}, broken_rules array<string> NOT NULL, released_on date, category string",
    key=("line_id",),
)


@job
def sales_quarantine_release(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the monthly sales, release quarantined lines as each product extract arrives, and account for every line.

    Returns sales totals by outcome: ``loaded``, ``released``, or the rejection reason for lines still in
    quarantine. Each new extract reprocesses only the quarantine table.
    """
    pipeline = MonthlySalesPipeline(Warehouse(spark, warehouse_dir))
    previous_load_id = pipeline.load(source_dir)
    extracts = split_by_arrival_period(
        PRODUCT_EXTRACTS.read(spark, source_dir), "extract_date", "record_id"
    )
    for batch in chain_batches(extracts, previous_load_id):
        pipeline.release(batch, previous_load_id)
        previous_load_id = batch.load_id
    return pipeline.account(previous_load_id)


class MonthlySalesPipeline:
    """Maintains a monthly sales aggregate, its quarantine table and a product dimension extended by extracts.

    Each step writes all three tables under one load id and reads back what it wrote, so a restart
    completes a step exactly as the interrupted run would have.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self._warehouse = warehouse
        self.products = warehouse.table(DIM_PRODUCT_EXTENDED)
        self.totals = warehouse.table(AGG_MONTHLY_SALES)
        self.quarantine = warehouse.table(MONTHLY_SALES_QUARANTINE)

    def load(self, source_dir: str) -> str:
        """Load the tables from the till lines and master data, and return the load id."""
        spark = self._warehouse.spark
        load_id = source_version(
            spark, source_dir, TILL_LINES, PRODUCT_MASTER, STORE_MASTER
        )
        if self.totals.find_load(load_id) and self.quarantine.find_load(load_id):
            return load_id
        master = PRODUCT_MASTER.read(spark, source_dir).drop("suppliers")
        products = self.products.read(
            overwrite_preserving_keys(self.products, master, load_id)
        )
        stores = load_stores(self._warehouse, source_dir)
        lines = TILL_LINES.read(spark, source_dir)

        grain = ["month_key", *CODE_COLUMNS]
        grouped = TILL_LINES.once(
            lines, sale_month_key(), *CODE_COLUMNS, *MEASURES, grouped_by=grain
        ).groupBy(*grain)
        dimensions = {"store_code": stores, "product_code": products}
        measures = {"line_count": "line_count", "revenue": "revenue"}
        loaded = star_query(
            grouped.agg(*line_totals()), dimensions, ["month_key", "category"], measures
        )
        rejected = get_rejected_rows(
            prepare_code_validation(lines, products, stores), UNKNOWN_CODE_RULES
        ).distinct()
        unreleased = {"released_on": lit(None)}
        run_concurrently(
            spark,
            lambda: self.totals.replace(
                loaded.withColumns({**unreleased, "outcome": lit("loaded")}), load_id
            ),
            lambda: self.quarantine.replace(
                rejected.withColumns({**unreleased, "category": lit(None)}), load_id
            ),
        )
        return load_id

    def release(self, extract: Batch, previous_load_id: str) -> None:
        """Insert an extract's new products, and release lines quarantined only for those products into the totals."""
        load_id = extract.load_id
        natural_key = ["product_code"]
        if self.totals.find_load(load_id):
            return
        for table in (self.products, self.quarantine, self.totals):
            table.continue_from(previous_load_id, load_id)
        incoming_products = latest_per_key(
            extract.rows.dropna(subset=natural_key), natural_key, "record_id"
        )
        new_products = incoming_products.join(self.products.read(), natural_key, "anti")
        keyed = assign_surrogate_keys(
            new_products, natural_key, "product_key", self.products.highest_key()
        )
        inserted_products = self.products.read_load(
            self.products.append(keyed, load_id)
        )

        pending_lines = (
            self.quarantine.read()
            .filter(isnull("released_on") & ~_has_unknown_store())
            .drop("category")
        )
        resolved = lookup(
            pending_lines,
            inserted_products.select("product_code", "category"),
            natural_key,
            "inner",
        )
        release_load = self.quarantine.upsert(
            resolved.withColumn("released_on", lit(str(extract.period))), load_id
        )
        self.totals.append(
            _aggregate_by_outcome(
                self.quarantine.read_load(release_load), lit("released")
            ),
            load_id,
        )

    def account(self, load_id: str) -> DataFrame:
        """Return the sales totals as of a load, plus totals for the lines still in quarantine at that point."""
        totals, lines = (
            table.read(table.find_load(load_id))
            for table in (self.totals, self.quarantine)
        )
        reason = when(_has_unknown_store(), UNKNOWN_STORE.name).otherwise(
            UNKNOWN_PRODUCT.name
        )
        return totals.unionByName(
            _aggregate_by_outcome(lines.filter(isnull("released_on")), reason)
        )


def _has_unknown_store() -> Column:
    return array_contains("broken_rules", UNKNOWN_STORE.name)


def _aggregate_by_outcome(lines: DataFrame, outcome: Column) -> DataFrame:
    return lines.groupBy(
        sale_month_key(), outcome.alias("outcome"), "released_on", "category"
    ).agg(*line_totals())
