"""Customer dimensions with one row per version: slowly changing dimension (SCD) Types 2 and 6."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lead, lit, stack, when

from martwright.catalog import job
from martwright.functions.dates import MONTH, OPEN_END_DATE
from martwright.functions.money import safe_divide
from martwright.operators import scd
from martwright.operators.keys import UNKNOWN_KEY
from martwright.operators.merge import latest_per_key
from martwright.operators.periodic import build_periodic_snapshot
from martwright.plans.customers.changes import (
    build_customer_timeline,
    read_timeline,
    read_yearly_change_batches,
)
from martwright.sources.feeds import CUSTOMER_FEED
from martwright.sources.literals import create_literal_df
from martwright.warehouse import Load, TableSpec, Warehouse
from martwright.warehouse.dimensions import merge_scd2, overwrite_preserving_keys

TRACKED_ATTRIBUTES = ("segment", "city")


def scd2_spec(name: str, attributes: Sequence[str]) -> TableSpec:
    """Define an SCD Type 2 customer dimension with string attributes. Every load is checked for overlapping versions."""
    return TableSpec(
        name=name,
        grain="one version of one customer",
        columns=f"""customer_key bigint NOT NULL, version int NOT NULL, version_key bigint NOT NULL,
            {_string_columns_ddl(attributes)}, valid_from date NOT NULL, valid_to date NOT NULL,
            is_current boolean NOT NULL""",
        key=("customer_key", "valid_from"),
        surrogate_key="version_key",
        sort_by_key=True,
        checks={
            "has overlapping versions": partial(
                scd.overlapping_versions, key="customer_key"
            )
        },
    )


def _string_columns_ddl(column_names: Sequence[str]) -> str:
    return ", ".join(f"{name} string" for name in column_names)


class CustomerHistory:
    """An SCD Type 2 customer dimension table in which a change to a ``tracked`` attribute starts a new version.

    Load it with either :meth:`rebuild` or :meth:`merge`. Both produce the same versions, and a
    version keeps its ``version_key`` as long as its start date is unchanged.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str = "dim_customer",
        tracked: Sequence[str] = TRACKED_ATTRIBUTES,
    ) -> None:
        self._tracked = tracked
        self.dimension = warehouse.table(scd2_spec(name, tracked))
        self.change_log = warehouse.table(
            TableSpec(
                name=f"{name}_changes",
                grain="the last change of one customer and effective date in one load",
                columns=f"""change_seq bigint NOT NULL, customer_key bigint NOT NULL, op string NOT NULL,
                    effective_date date NOT NULL, {_string_columns_ddl(tracked)}""",
                key=("customer_key", "change_seq"),
                sort_by_key=True,
            )
        )

    def rebuild(self, all_changes: DataFrame) -> Load:
        """Overwrite the dimension with the history built from the full change feed."""
        return overwrite_preserving_keys(self.dimension, self._versions(all_changes))

    def merge(self, changes: DataFrame, load_id: str) -> Load:
        """Merge one batch of changes. Late-arriving and backdated changes split or combine existing versions."""
        log_entries = changes.select(self.change_log.spec.names)
        latest_changes = latest_per_key(
            log_entries, ["customer_key", "effective_date"], "change_seq"
        )
        return merge_scd2(
            self.dimension, self.change_log, latest_changes, self._versions, load_id
        )

    def _versions(self, changes: DataFrame) -> DataFrame:
        return scd.build_versions(
            build_customer_timeline(changes, *self._tracked),
            "customer_key",
            self._tracked,
        )


class HistoryWithUnknownMember(CustomerHistory):
    """A history with an unknown member row for facts without a known customer. Only that row has a null customer key."""

    OPENING = "unknown-member"

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        tracked: Sequence[str] = TRACKED_ATTRIBUTES,
    ) -> None:
        """Define the tables and idempotently insert the unknown member under the load ID ``OPENING``."""
        super().__init__(warehouse, name, tracked)
        columns = self.dimension.spec.columns.replace(
            "customer_key bigint NOT NULL", "customer_key bigint"
        )
        self.dimension = warehouse.table(replace(self.dimension.spec, columns=columns))
        empty_validity = {
            "valid_from": OPEN_END_DATE,
            "valid_to": OPEN_END_DATE,
            "is_current": False,
        }
        unknown_member = {
            "version": UNKNOWN_KEY,
            "version_key": UNKNOWN_KEY,
            **empty_validity,
        }
        self.dimension.append(
            create_literal_df(
                warehouse.spark, [unknown_member], self.dimension.spec.schema
            ),
            self.OPENING,
        )


DIM_CUSTOMER_HYBRID = scd2_spec(
    "dim_customer_hybrid", ["historic_segment", "prior_segment", "current_segment"]
)


@job
def customer_scd2_rebuild(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """SCD Type 2: rebuild and return the full history of every customer's segment and city."""
    history = CustomerHistory(Warehouse(spark, warehouse_dir), "dim_customer_rebuilt")
    history.rebuild(CUSTOMER_FEED.read(spark, source_dir))
    return history.dimension.read()


@job
def customer_scd2_incremental(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """SCD Type 2: merge the change feed into ``dim_customer``, one load per arrival year, and return the dimension.

    Each load writes only the affected customers. A restart skips completed loads.
    """
    history = CustomerHistory(Warehouse(spark, warehouse_dir))
    for batch in read_yearly_change_batches(spark, source_dir):
        history.merge(batch.rows, batch.load_id)
    return history.dimension.read()


@job
def customer_scd6_hybrid(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """SCD Type 6: write and return segment versions that also include the prior and current segment."""
    dimension = Warehouse(spark, warehouse_dir).table(DIM_CUSTOMER_HYBRID)
    timeline = read_timeline(spark, source_dir, "segment")
    overwrite_preserving_keys(
        dimension, scd.build_hybrid_versions(timeline, "customer_key", "segment")
    )
    return dimension.read().drop("version_key")


@job
def month_end_customer_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the active customer count and average credit score per segment at each month end.

    To avoid expanding customers to one row per month, each state contributes +1 to its segment in
    its start month and -1 in its end month. The customer count is the running total of these deltas.
    """
    changes = CUSTOMER_FEED.read(spark, source_dir)
    start_month = MONTH.number("valid_from")
    end_month = lead(start_month).over(
        Window.partitionBy("customer_key").orderBy("valid_from")
    )
    states = (
        build_customer_timeline(changes, "segment", "credit_score")
        .withColumn("ends", end_month)
        .filter(~col("is_deleted"))
    )
    boundary_deltas = stack(lit(2), start_month, lit(1), col("ends"), lit(-1)).alias(
        "month", "step"
    )
    delta = col("step").cast("long")
    monthly_snapshot = build_periodic_snapshot(
        states.select("segment", "credit_score", boundary_deltas).filter(
            isnotnull("month")
        ),
        subject=["segment"],
        period=col("month"),
        last_period=changes.agg(MONTH.number(F.max("effective_date"))).scalar(),
        balances={
            "customer_count": delta,
            "scored_count": when(isnotnull("credit_score"), delta),
            "score_total": delta * col("credit_score"),
        },
    )
    return monthly_snapshot.filter(col("customer_count") > 0).select(
        MONTH.last_day("period").alias("month_end"),
        "segment",
        "customer_count",
        safe_divide("score_total", "scored_count").alias("avg_credit_score"),
    )
