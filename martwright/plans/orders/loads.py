"""Load history of the order fact table: time travel, change data feed and audit trail."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from martwright.catalog import job
from martwright.functions.columns import total
from martwright.functions.dates import QUARTER
from martwright.operators.merge import snapshot_diff
from martwright.operators.quality import is_rejected
from martwright.operators.star import drill_across, union_all
from martwright.plans.orders.fulfilment import read_yearly_message_batches
from martwright.plans.orders.process import DATE_KEYS, MESSAGE_RULES
from martwright.plans.orders.states import OrderStates
from martwright.sources.batches import Batch, calendar_batches, chain_batches
from martwright.sources.feeds import ORDER_EVENTS
from martwright.warehouse import TableSpec, Warehouse
from martwright.warehouse.history import INSERT, MERGE

STATE_COLUMNS = ("order_status", *DATE_KEYS.values())

ORDER_LOAD_AUDIT = TableSpec(
    name="fact_order_quarterly_states_audit",
    grain="one quarterly load of the order fact",
    columns="""version int NOT NULL, load_start date NOT NULL, operation string NOT NULL, rows_read bigint NOT NULL,
        rows_rejected bigint NOT NULL, orders_inserted bigint NOT NULL, orders_updated bigint NOT NULL,
        rows_unmatched bigint NOT NULL, table_rows bigint NOT NULL, load_id string NOT NULL,
        previous_load_id string""",
    key=("load_id",),
)


@job
def order_time_travel(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load order milestones by year and return a snapshot of the fact table as of each load."""
    orders, load_ids_by_year = _load_by_year(
        Warehouse(spark, warehouse_dir), source_dir
    )
    return _union_loads(load_ids_by_year, orders.after, orders.fact.empty()).select(
        "load_year", "order_id", *STATE_COLUMNS
    )


@job
def order_change_feed(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load order milestones by year and return each load's inserts and updates, excluding no-op updates.

    Each change includes the status and dates before and after, so downstream consumers can track
    the fact table without a full scan.
    """
    orders, load_ids_by_year = _load_by_year(
        Warehouse(spark, warehouse_dir), source_dir
    )

    def read_changes(load_ids: Sequence[str]) -> DataFrame:
        return snapshot_diff(
            orders.superseded(load_ids),
            orders.written_by(load_ids[-1]),
            ["order_id"],
            STATE_COLUMNS,
        )

    return _union_loads(
        load_ids_by_year,
        read_changes,
        snapshot_diff(
            orders.fact.empty(), orders.fact.empty(), ["order_id"], STATE_COLUMNS
        ),
    )


@job
def order_load_history(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge order messages by quarter and return the audit row written by each load.

    If a quarter has changed since it was loaded, it and all later quarters are reloaded. Audit rows
    of superseded loads are retained but not returned.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    orders = OrderStates(warehouse, "fact_order_quarterly_states")
    audit = warehouse.table(ORDER_LOAD_AUDIT)
    quarterly_batches = calendar_batches(
        ORDER_EVENTS.read(spark, source_dir), "received_at", "event_id", QUARTER
    )
    load_ids: list[str] = []

    def read_audit_rows() -> DataFrame:
        return audit.read().filter(col("load_id").isin(load_ids))

    for batch in chain_batches(quarterly_batches):
        if not audit.find_load(batch.load_id):
            orders.merge(batch, load_ids)
            audit.append(
                _build_audit_row(orders, batch, load_ids, read_audit_rows()),
                batch.load_id,
            )
        load_ids.append(batch.load_id)
    return read_audit_rows().drop("load_id", "previous_load_id")


def _build_audit_row(
    states: OrderStates,
    batch: Batch,
    prior_load_ids: Sequence[str],
    prior_audit: DataFrame,
) -> DataFrame:
    """Build a load's audit row by reconciling its messages with the written and previously existing orders."""
    is_valid = ~is_rejected(MESSAGE_RULES)
    messages = batch.rows.select(
        "order_id", lit(1).alias("read"), is_valid.cast("int").alias("usable")
    )
    written = states.written_by(batch.load_id).select(
        "order_id", lit(1).alias("written")
    )
    existing = states.superseded([*prior_load_ids, batch.load_id])
    orders = drill_across(
        ["order_id"],
        messages,
        written,
        existing.select("order_id", lit(1).alias("existed")),
    )
    counts = orders.agg(
        total("read").alias("rows_read"),
        (total("read") - total("usable")).alias("rows_rejected"),
        (total("written") - total("existed")).alias("orders_inserted"),
        total("existed").alias("orders_updated"),
        total(when(isnull("written"), col("usable"))).alias("rows_unmatched"),
    )
    return counts.withColumns(
        {
            "version": lit(len(prior_load_ids) + 1),
            "load_start": QUARTER.first_day(lit(batch.period)),
            "operation": lit(MERGE if prior_load_ids else INSERT),
            "table_rows": col("orders_inserted")
            + prior_audit.agg(total("orders_inserted")).scalar(),
            "load_id": lit(batch.load_id),
            "previous_load_id": lit(prior_load_ids[-1] if prior_load_ids else None),
        }
    )


def _load_by_year(
    warehouse: Warehouse, source_dir: str
) -> tuple[OrderStates, dict[int, list[str]]]:
    """Load yearly batches and return the order states and the cumulative load IDs for each year.

    If a year has changed, it and all later years are reloaded.
    """
    orders = OrderStates(warehouse, "fact_order_yearly_states")
    load_ids_by_year = {}
    load_ids = []
    for batch in chain_batches(
        read_yearly_message_batches(warehouse.spark, source_dir)
    ):
        orders.merge(batch, load_ids)
        load_ids_by_year[batch.period] = load_ids = [*load_ids, batch.load_id]
    return orders, load_ids_by_year


def _union_loads(
    load_ids_by_year: dict[int, list[str]],
    read: Callable[[list[str]], DataFrame],
    empty_df: DataFrame,
) -> DataFrame:
    """Union the result of ``read`` for each load, tagged with ``load_year``. Use ``empty_df`` if there are no loads."""
    dfs_by_year = {
        year: read(load_ids) for year, load_ids in load_ids_by_year.items()
    } or {None: empty_df}
    return union_all(
        df.select(lit(year).cast("int").alias("load_year"), "*")
        for year, df in dfs_by_year.items()
    )
