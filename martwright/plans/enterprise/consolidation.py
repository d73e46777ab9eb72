"""Consolidated fact table of store and web sales in US dollars, with a shared customer history dimension."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from martwright.catalog import job
from martwright.functions.columns import isin_null_safe
from martwright.functions.dates import date_from_key, date_key, month_of_date_key
from martwright.functions.money import line_amount
from martwright.operators import scd
from martwright.operators.joins import lookup
from martwright.operators.keys import UNKNOWN_KEY, find_missing_members
from martwright.operators.merge import get_superseding_changes, latest_per_key
from martwright.operators.quality import compute_content_digest
from martwright.operators.star import union_all
from martwright.operators.temporal import join_as_of
from martwright.plans.customers.changes import read_yearly_change_batches
from martwright.plans.customers.history import HistoryWithUnknownMember
from martwright.plans.dimensions.shared import load_dates
from martwright.plans.orders.amounts import STANDARD_CURRENCY
from martwright.plans.sales.lines import with_customer_state
from martwright.runtime import materialize, materialize_with_metrics, run_concurrently
from martwright.sources.batches import chained_load_id, yearly_batches
from martwright.sources.feeds import (
    CUSTOMER_FEED,
    FX_RATES,
    ORDER_EVENTS,
    TILL_LINES,
    source_version,
)
from martwright.warehouse import DELETED, Load, TableSpec, Warehouse
from martwright.warehouse.merging import add_to_totals

_USD_TYPE = "decimal(28,2)"

FACT_CONSOLIDATED_SALES = TableSpec(
    name="fact_consolidated_sales",
    grain="one till line or one line of a web order",
    columns=f"""sales_source string NOT NULL, document_id string NOT NULL, line_no int NOT NULL, date_key int NOT NULL,
        customer_key bigint, version_key bigint NOT NULL, segment string, currency string,
        local_amount decimal(21,2) NOT NULL, usd_amount {_USD_TYPE}, month_key int NOT NULL""",
    key=("sales_source", "document_id", "line_no"),
    verify_key=True,
    partition_by="month_key",
)
COUNTED_ORDERS = TableSpec(
    name="fact_consolidated_sales_orders",
    grain="one web order, with the message whose lines the fact holds",
    columns="order_id string NOT NULL, event_id bigint NOT NULL",
    key=("order_id",),
    sort_by_key=True,
)
AGG_CONSOLIDATED_SALES = TableSpec(
    name="agg_consolidated_sales",
    grain="the sales of one source to one segment in one month",
    columns=f"""month_key int NOT NULL, sales_source string NOT NULL, segment string, line_count bigint NOT NULL,
        unconverted_lines bigint NOT NULL, usd_revenue {_USD_TYPE} NOT NULL""",
    key=("month_key", "sales_source", "segment"),
)


@job
def consolidated_sales_run(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Consolidate store and web sales, one load per arrival year, and return totals by month and segment.

    Each line is attributed to its customer's segment as of the sale date, based on the latest known
    history. A restart skips completed loads; a year whose data has changed is reloaded along with all
    later years.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    lines = TILL_LINES.read(spark, source_dir)
    changes = CUSTOMER_FEED.read(spark, source_dir)
    orders = ORDER_EVENTS.read(spark, source_dir).filter(
        (col("status") == "ordered") & isnotnull("event_date")
    )
    rates = FX_RATES.read(spark, source_dir).filter(isnotnull("usd_rate"))
    date_load_id = source_version(spark, source_dir, TILL_LINES, ORDER_EVENTS)
    _, sales, *feeds = run_concurrently(
        spark,
        lambda: load_dates(
            warehouse,
            lines.select("sold_at"),
            orders.select("event_date"),
            load_id=date_load_id,
        ),
        lambda: ConsolidatedSales(warehouse),
        lambda: yearly_batches(lines, "uploaded_at", "line_id"),
        lambda: yearly_batches(orders, "received_at", "event_id"),
        lambda: read_yearly_change_batches(spark, source_dir),
    )
    previous_id = sales.history.OPENING
    for year in sorted({batch.period for feed in feeds for batch in feed}):
        batches = [
            next((batch for batch in feed if batch.period == year), None)
            for feed in feeds
        ]
        batch_dfs = [
            batch.rows if batch else df.limit(0)
            for batch, df in zip(batches, (lines, orders, changes))
        ]
        applicable_rates = rates.filter(
            col("rate_date") <= batch_dfs[1].agg(F.max("event_date")).scalar()
        )
        batch_ids = [batch and batch.load_id for batch in batches]
        load_id = chained_load_id(
            previous_id, year, compute_content_digest(applicable_rates), *batch_ids
        )
        sales.load(*batch_dfs, rates, previous_id, load_id)
        previous_id = load_id
    last_load = sales.totals.find_load(previous_id)
    return (
        sales.totals.read(last_load).filter("line_count > 0")
        if last_load
        else sales.totals.empty()
    )


class ConsolidatedSales:
    """Maintains the consolidated sales fact, its customer history, its order tracking table and its aggregate."""

    def __init__(self, warehouse: Warehouse) -> None:
        self.history = HistoryWithUnknownMember(
            warehouse, "dim_customer_consolidated", tracked=["segment"]
        )
        checks = {"has version keys that its dimension lacks": self._unknown_versions}
        self.fact = warehouse.table(replace(FACT_CONSOLIDATED_SALES, checks=checks))
        self.orders = warehouse.table(COUNTED_ORDERS)
        self.totals = warehouse.table(AGG_CONSOLIDATED_SALES)

    def load(
        self,
        lines: DataFrame,
        orders: DataFrame,
        changes: DataFrame,
        rates: DataFrame,
        previous_id: str,
        load_id: str,
    ) -> None:
        """Apply one batch of till lines, ``ordered`` events and customer changes on top of load ``previous_id``."""
        if self.totals.find_load(load_id):
            return
        for table in (
            self.history.change_log,
            self.history.dimension,
            self.orders,
            self.fact,
            self.totals,
        ):
            table.continue_from(previous_id, load_id)

        def upsert_orders() -> Load:
            newer_events = get_superseding_changes(
                self.orders.read_near(orders), orders, ["order_id"], "event_id"
            )
            return self.orders.upsert(newer_events, load_id)

        orders_load, _, stored_days = run_concurrently(
            lines.sparkSession,
            upsert_orders,
            lambda: self.history.merge(changes, load_id),
            lambda: self.fact.values_before("date_key", load_id),
        )
        if not (load := self.fact.find_load(load_id)):
            latest_orders = orders.join(
                self.orders.read_load(orders_load), "event_id", "semi"
            )
            changed_lines = self._changed_lines(
                lines, latest_orders, changes, rates, max(stored_days, default=None)
            )
            load = self.fact.upsert(changed_lines, load_id)
        # A till line's date never changes, so updates can only occur on dates in both this load and the stored fact.
        is_store = col("sales_source") == "store"
        days = {
            day
            for (day,) in self.fact.read_load(load)
            .filter(is_store)
            .select("date_key")
            .distinct()
            .collect()
        }
        is_insert_only = is_store & ~isin_null_safe("date_key", days & stored_days)
        compare_cols = ["month_key", "segment", "usd_amount"]
        store_changes = self.fact.read_changes(
            load, compare_cols, among=is_store, alone=is_insert_only
        )
        summary = _aggregate_changes(
            store_changes.union(
                self.fact.read_changes(load, compare_cols, among=~is_store)
            )
        )
        deltas = summary.select(
            "sales_source",
            inline(array(_aggregate_delta("old", -1), _aggregate_delta("new", 1))),
        )
        add_to_totals(self.totals, deltas.filter(isnotnull("month_key")), load_id)

    def _changed_lines(
        self,
        lines: DataFrame,
        orders: DataFrame,
        changes: DataFrame,
        rates: DataFrame,
        max_date_key: int | None,
    ) -> DataFrame:
        """Return new lines, stored lines whose customer version changed, and deletes caused by order corrections."""
        key = list(self.fact.spec.key)
        spark = lines.sparkSession
        # A customer change cannot affect sales before its effective date.
        earliest = changes.groupBy("customer_key").agg(
            date_key(F.min("effective_date")).alias("since")
        )
        web_lines, order_keys, stored_web, versions, (backdated, metrics) = (
            run_concurrently(
                spark,
                lambda: materialize(_web_lines(orders, rates)),
                lambda: materialize(
                    orders.selectExpr(
                        "'web' AS sales_source", "order_id AS document_id"
                    )
                ),
                lambda: materialize(
                    self.fact.read_part(lambda df: df.filter("sales_source = 'web'"))
                ),
                lambda: materialize(
                    scd.with_open_ended_validity(self.history.dimension.read()).drop(
                        "version"
                    )
                ),
                lambda: materialize_with_metrics(
                    earliest.filter(col("since") <= lit(max_date_key)),
                    first=F.min("since"),
                ),
            )
        )
        deleted = stored_web.join(order_keys, order_keys.columns, "semi").join(
            web_lines, key, "anti"
        )

        def get_rekey_candidates(df: DataFrame) -> DataFrame:
            recent = df.filter(col("date_key") >= lit(metrics["first"])).dropna(
                subset="customer_key"
            )
            return (
                lookup(recent, backdated, ["customer_key"], "inner")
                .filter("date_key >= since")
                .drop("since")
            )

        store_candidates = self.fact.read_part(
            lambda df: get_rekey_candidates(df.filter("sales_source = 'store'"))
        )
        web_candidates = get_rekey_candidates(stored_web).join(
            order_keys, order_keys.columns, "anti"
        )
        version = struct("version_key", "segment")
        candidates = (
            materialize(union_all([store_candidates, web_candidates]))
            .withColumn("was", version)
            .drop("version_key", "segment")
        )

        dated_lines = union_all([web_lines, candidates]).withColumn(
            "day", date_from_key("date_key")
        )
        versioned_dfs = run_concurrently(
            spark,
            lambda: _store_lines(lines, versions),
            lambda: join_as_of(
                dated_lines, versions, "customer_key", "day", until="valid_to"
            ),
        )
        keyed = union_all(versioned_dfs).fillna({"version_key": UNKNOWN_KEY})
        changed = keyed.filter(~version.eqNullSafe(col("was"))).withColumn(
            "month_key", month_of_date_key("date_key")
        )
        return union_all([changed, deleted.withColumn(DELETED, lit(True))])

    def _unknown_versions(self, lines: DataFrame) -> DataFrame:
        return find_missing_members(
            lines, self.history.dimension.read(), ["version_key"]
        )


def _store_lines(lines: DataFrame, versions: DataFrame) -> DataFrame:
    amount = coalesce(line_amount(), lit(0))
    return with_customer_state(lines, versions, until="valid_to").select(
        lit("store").alias("sales_source"),
        col("line_id").cast("string").alias("document_id"),
        lit(1).alias("line_no"),
        date_key("sale_day").alias("date_key"),
        "customer_key",
        "version_key",
        "segment",
        lit(STANDARD_CURRENCY).alias("currency"),
        amount.alias("local_amount"),
        amount.cast(_USD_TYPE).alias("usd_amount"),
    )


def _web_lines(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Explode ``ordered`` events into order lines. ``usd_amount`` is null if a required exchange rate is missing."""
    daily_rates = latest_per_key(rates, ["currency", "rate_date"], "rate_id")
    orders_with_rates = join_as_of(
        orders, daily_rates, "currency", "event_date", since="rate_date"
    )
    amount = coalesce(line_amount("line.quantity", "line.unit_price"), lit(0))
    usd_amount = when(col("currency") == STANDARD_CURRENCY, amount).otherwise(
        amount * col("usd_rate")
    )
    return orders_with_rates.select(
        "*", posexplode("order_lines").alias("position", "line")
    ).select(
        lit("web").alias("sales_source"),
        col("order_id").alias("document_id"),
        (col("position") + 1).alias("line_no"),
        date_key("event_date").alias("date_key"),
        "customer_key",
        "currency",
        amount.alias("local_amount"),
        usd_amount.cast(_USD_TYPE).alias("usd_amount"),
    )


def _aggregate_changes(changes: DataFrame) -> DataFrame:
    """Aggregate changed lines by sales source and by their old and new month and segment."""
    group_cols = [
        f"{side}_{name}" for side in ("old", "new") for name in ("month_key", "segment")
    ]
    return changes.groupBy("sales_source", *group_cols).agg(
        count("*").alias("lines"),
        *[
            count_if(isnull(f"{side}_usd_amount")).alias(f"{side}_unconverted")
            for side in ("old", "new")
        ],
        *[
            F.sum(f"{side}_usd_amount").cast(_USD_TYPE).alias(f"{side}_usd_amount")
            for side in ("old", "new")
        ],
    )


def _aggregate_delta(side: str, sign: int) -> Column:
    """Build the signed aggregate delta for the ``old`` or ``new`` side of an :func:`_aggregate_changes` row."""
    return struct(
        col(f"{side}_month_key").alias("month_key"),
        col(f"{side}_segment").alias("segment"),
        (sign * col("lines")).alias("line_count"),
        (sign * col(f"{side}_unconverted")).alias("unconverted_lines"),
        (sign * coalesce(f"{side}_usd_amount", lit(0)))
        .cast(_USD_TYPE)
        .alias("usd_revenue"),
    )
