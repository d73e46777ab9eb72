"""An order fact table that retains previous versions as regular rows."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from martwright.functions.dates import date_from_key
from martwright.operators.merge import latest_per_key
from martwright.operators.quality import get_accepted_rows, get_rejected_rows
from martwright.plans.orders.fulfilment import order_fact_spec
from martwright.plans.orders.process import (
    DATE_KEYS,
    MESSAGE_RULES,
    ORDER_PROCESS,
    fact_columns,
)
from martwright.runtime import run_concurrently
from martwright.sources.batches import Batch
from martwright.sources.feeds import ORDER_EVENTS
from martwright.warehouse import TableSpec, Warehouse, quarantine_spec

_IS_PLACED = "ordered_seq IS NOT NULL"


class OrderStates:
    """An append-only order fact table. Each load appends the affected orders under its ``load_id``.

    A state is identified by the IDs of the loads that produced it, oldest first. When a period is
    reloaded, the superseded load IDs are left out of that list, so no rollback is needed.

    Attributes:
        fact: One row per order and load. ``ordered_seq`` is null until the ``ordered`` message arrives.
        quarantine: Messages that failed a quality rule.
    """

    def __init__(self, warehouse: Warehouse, name: str) -> None:
        self.fact = warehouse.table(_states_spec(name))
        self.quarantine = warehouse.table(
            quarantine_spec(f"{name}_quarantine", ORDER_EVENTS, ["event_id"])
        )

    def merge(self, batch: Batch, prior_load_ids: Sequence[str]) -> None:
        """Merge a batch into the state as of ``prior_load_ids``. Its load ID must also identify those prior loads."""
        run_concurrently(
            self.fact.spark,
            lambda: self._append_progress(batch, prior_load_ids),
            lambda: self.quarantine.append_new(
                get_rejected_rows(batch.rows, MESSAGE_RULES).distinct(), batch.load_id
            ),
        )

    def after(self, load_ids: Sequence[str]) -> DataFrame:
        """Return the latest version of each placed order as of the given loads."""
        return latest_per_key(self.written_by(*load_ids), ["order_id"], "load_number")

    def written_by(self, *load_ids: str) -> DataFrame:
        """Return the rows of placed orders appended by the given loads."""
        return (
            self.fact.read().filter(col("load_id").isin(*load_ids)).filter(_IS_PLACED)
        )

    def superseded(self, load_ids: Sequence[str]) -> DataFrame:
        """Return the previous version of each already placed order that the last of ``load_ids`` rewrote."""
        *prior_load_ids, last_load_id = load_ids
        return self.after(prior_load_ids).join(
            self.written_by(last_load_id), "order_id", "semi"
        )

    def _append_progress(self, batch: Batch, prior_load_ids: Sequence[str]) -> None:
        if self.fact.find_load(batch.load_id):
            return
        progress = ORDER_PROCESS.as_progress(
            get_accepted_rows(batch.rows, MESSAGE_RULES)
        )
        if prior_load_ids:
            candidates = self.fact.read_near(progress).filter(
                col("load_id").isin(*prior_load_ids)
            )
            existing = candidates.join(
                progress.select("order_id").distinct(), "order_id", "semi"
            )
            dates = {
                f"{milestone}_on": date_from_key(column)
                for milestone, column in DATE_KEYS.items()
            }
            progress = progress.union(
                existing.withColumns(dates).select(progress.columns)
            )
        load_metadata = {
            "load_id": lit(batch.load_id),
            "previous_load_id": lit(prior_load_ids[-1] if prior_load_ids else None),
            "load_number": lit(len(prior_load_ids) + 1),
        }
        self.fact.append(
            ORDER_PROCESS.combine(progress).withColumns(fact_columns() | load_metadata),
            batch.load_id,
        )


def _states_spec(name: str) -> TableSpec:
    spec = order_fact_spec(name, {})
    columns = f"{spec.columns}, load_id string NOT NULL, previous_load_id string, load_number int NOT NULL"
    return replace(
        spec,
        grain="one order as one load left it",
        columns=columns,
        key=("order_id", "load_id"),
    )
