"""Incremental loading of the accumulating snapshot fact table for orders."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit

from martwright.catalog import job
from martwright.functions.dates import date_from_key
from martwright.operators.quality import (
    QualityRule,
    get_accepted_rows,
    get_rejected_rows,
)
from martwright.operators.star import star_join, union_all
from martwright.plans.dimensions.shared import (
    UNKNOWN_PRODUCT,
    load_products,
    with_product_key,
)
from martwright.plans.orders.process import (
    DATE_KEYS,
    LAG_COLUMNS,
    MESSAGE_RULES,
    ORDER_PROCESS,
    fact_columns,
)
from martwright.runtime import materialize, run_concurrently
from martwright.sources.batches import Batch, yearly_batches
from martwright.sources.feeds import ORDER_EVENTS, PRODUCT_MASTER, source_version
from martwright.warehouse import (
    DELETED,
    Load,
    TableSpec,
    Warehouse,
    quarantine_spec,
    update_quarantine,
)


class OrderSnapshot:
    """An accumulating snapshot of orders, with its pending-order and quarantine tables.

    Attributes:
        fact: One row per placed order. Each milestone stores the sequence number of the message
            that set it, so a late-arriving older message cannot overwrite a correction.
        waiting: Milestones of pending orders, whose ``ordered`` message has not arrived yet.
        quarantine: Messages that failed a quality rule.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        details: Mapping[str, str] | None = None,
        lookup_rules: Sequence[QualityRule] = (),
    ) -> None:
        """``details`` maps the columns to keep from the ``ordered`` message to their DDL types.

        ``lookup_rules`` are additional quality rules for dimension keys that the caller has looked up.
        """
        details = details or {}
        self._details = list(details)
        self._lookup_rules = lookup_rules
        self._rules = [*MESSAGE_RULES, *lookup_rules]
        self.fact = warehouse.table(order_fact_spec(name, details))
        self.waiting = warehouse.table(_pending_orders_spec(f"{name}_waiting"))
        self.quarantine = warehouse.table(
            quarantine_spec(f"{name}_quarantine", ORDER_EVENTS, ["event_id"])
        )

    def merge(
        self,
        messages: DataFrame,
        load_id: str,
        quarantine_input: DataFrame | None = None,
    ) -> Load:
        """Upsert the orders affected by ``messages``. Other orders are not rewritten.

        The merge is idempotent and independent of how messages are batched. The quarantine needs all message
        columns but no resolved surrogate keys, so ``quarantine_input`` may supply the same messages with
        their keys only checked for existence.
        """
        run_concurrently(
            self.fact.spark,
            lambda: self._merge_progress(
                get_accepted_rows(messages, self._rules), load_id
            ),
            lambda: self._set_aside(
                messages if quarantine_input is None else quarantine_input, load_id
            ),
        )
        return self.fact.find_load(load_id)

    def _set_aside(self, messages: DataFrame, load_id: str) -> None:
        if self._lookup_rules:
            update_quarantine(self.quarantine, messages, self._rules, load_id)
        else:
            self.quarantine.append_new(
                get_rejected_rows(messages, self._rules).distinct(), load_id
            )

    def _merge_progress(self, messages: DataFrame, load_id: str) -> None:
        if self.fact.find_load(load_id) and self.waiting.find_load(load_id):
            return
        updates = ORDER_PROCESS.as_progress(messages, self._details)
        affected_keys = updates.select("order_id")
        dates = {
            f"{milestone}_on": date_from_key(column)
            for milestone, column in DATE_KEYS.items()
        }
        existing = (
            self.fact.read_matching(affected_keys, before=load_id)
            .withColumns(dates)
            .select(updates.columns)
        )
        pending = self.waiting.read_matching(affected_keys, before=load_id).withColumn(
            "waited", lit(True)
        )
        unioned = union_all([updates, existing, pending])
        progress = materialize(
            ORDER_PROCESS.combine(
                unioned, self._details, also=[bool_or("waited").alias("waited")]
            )
        )

        is_placed = ORDER_PROCESS.is_opened()
        pending_changes = progress.filter(~is_placed | col("waited")).withColumn(
            DELETED, is_placed
        )
        run_concurrently(
            self.fact.spark,
            lambda: self.fact.upsert(
                progress.filter(is_placed).withColumns(fact_columns()), load_id
            ),
            lambda: self.waiting.upsert(pending_changes, load_id),
        )


def fulfilment_snapshot(warehouse: Warehouse) -> OrderSnapshot:
    """Return the ``fact_order_fulfilment`` snapshot. Input messages need a ``product_key``, null if unknown."""
    product_rule = QualityRule(
        UNKNOWN_PRODUCT.name, f"status = 'ordered' AND {UNKNOWN_PRODUCT.broken_when}"
    )
    details = {"customer_key": "bigint", "product_key": "bigint NOT NULL"}
    return OrderSnapshot(warehouse, "fact_order_fulfilment", details, [product_rule])


@job
def order_fulfilment_load(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge order messages into ``fact_order_fulfilment``, one load per arrival year, and return the table.

    A restart skips completed loads. A change to the product master reruns them, which reprocesses
    orders that were quarantined for an unknown product.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    products, batches = run_concurrently(
        spark,
        lambda: load_products(warehouse, source_dir),
        lambda: read_yearly_message_batches(spark, source_dir),
    )
    master_version = source_version(spark, source_dir, PRODUCT_MASTER)
    orders = fulfilment_snapshot(warehouse)
    for batch in batches:
        orders.merge(
            with_product_key(batch.rows, products), f"{batch.load_id}:{master_version}"
        )
    return star_join(
        orders.fact.read(), {"product_key": products}, ["product_code"]
    ).select(
        "order_id",
        "customer_key",
        "product_code",
        *DATE_KEYS.values(),
        *LAG_COLUMNS.values(),
        "order_status",
    )


def read_yearly_message_batches(spark: SparkSession, source_dir: str) -> list[Batch]:
    """Read the order messages as one batch per arrival year."""
    return yearly_batches(
        ORDER_EVENTS.read(spark, source_dir), "received_at", "event_id"
    )


def order_fact_spec(name: str, details: Mapping[str, str]) -> TableSpec:
    """Build an order fact table spec. ``details`` maps additional column names to their DDL types."""
    columns = [
        "order_id string NOT NULL",
        *[f"{column} {data_type}" for column, data_type in details.items()],
        *[f"{column} int" for column in (*DATE_KEYS.values(), *LAG_COLUMNS.values())],
        "order_status string NOT NULL",
        *[f"{milestone}_seq bigint" for milestone in ORDER_PROCESS.names],
    ]
    grain = "one order, from placement to delivery"
    return TableSpec(
        name,
        grain,
        ", ".join(columns),
        ("order_id",),
        verify_key=True,
        sort_by_key=True,
    )


def _pending_orders_spec(name: str) -> TableSpec:
    milestone_columns = [
        f"{milestone}_on date, {milestone}_seq bigint"
        for milestone in ORDER_PROCESS.names[1:]
    ]
    columns = ", ".join(["order_id string NOT NULL", *milestone_columns])
    return TableSpec(
        name,
        "one order that has milestones but no ordered message yet",
        columns,
        key=("order_id",),
    )
