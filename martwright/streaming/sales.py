"""Streaming pipelines for till sales lines."""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, floor, lit, when
from pyspark.sql.streaming import StreamingQuery

from martwright import files
from martwright.catalog import register_stream, job
from martwright.functions.dates import (
    date_key,
    epoch_second,
    from_epoch_second,
    truncate_to_hour,
)
from martwright.functions.money import line_amount, money_or_zero
from martwright.operators.quality import get_accepted_rows, get_rejected_rows
from martwright.operators.star import star_join
from martwright.plans.dimensions.shared import (
    DIM_PRODUCT,
    DIM_STORE,
    UNKNOWN_CODE_RULES,
    load_products_and_stores,
)
from martwright.plans.sales.lines import (
    MEASURES,
    is_late,
    line_fact_spec,
    sale_date_key,
    sale_month_key,
)
from martwright.runtime import run_concurrently
from martwright.sources.feeds import TILL_LINES, source_version
from martwright.sources.landing import write_landing_files, read_replay_stream
from martwright.streaming.runner import (
    create_backfill_stream,
    record_new_rows,
    landing_folder,
    start_stream,
)
from martwright.warehouse import TableSpec, Warehouse
from martwright.warehouse.history import Load
from martwright.warehouse.merging import add_to_totals
from martwright.warehouse.tables import DELETED

LANDED_FILES = 4
_CODES = "store_code string NOT NULL, product_code string"


def _ledger_spec(name: str, columns: str) -> TableSpec:
    """Build the spec for a stream's ledger of processed lines. Duplicates are looked up by original upload date."""
    return replace(
        line_fact_spec(name, f"{columns}, upload_date_key int NOT NULL"),
        search_by="upload_date_key",
    )


INGESTED_LINES = _ledger_spec(
    "ingested_sales_lines",
    f"receipt_no string NOT NULL, {_CODES}, source_file string NOT NULL",
)
AGG_HOURLY_STORE_SALES = TableSpec(
    name="agg_hourly_store_sales",
    grain="one store in one clock hour",
    columns="""store_code string NOT NULL, window_start timestamp_ntz NOT NULL, line_count bigint NOT NULL,
        units bigint NOT NULL, revenue decimal(20,2) NOT NULL, late_lines bigint NOT NULL""",
    key=("store_code", "window_start"),
)
HOURLY_LEDGER = _ledger_spec(
    "agg_hourly_store_sales_lines",
    "store_code string NOT NULL, window_start timestamp_ntz NOT NULL, is_late boolean NOT NULL",
)
LATE_LINES = TableSpec(
    "agg_hourly_store_sales_late_lines",
    "one late till line",
    HOURLY_LEDGER.columns,
    ("line_id",),
)
AGG_MONTHLY_STAR = TableSpec(
    name="agg_monthly_star",
    grain="one category in one region in one month",
    columns="""month_key int NOT NULL, category string, region string, line_count bigint NOT NULL,
        total_units bigint NOT NULL, total_revenue decimal(20,2) NOT NULL""",
    key=("month_key", "category", "region"),
)
STAR_LEDGER = _ledger_spec("agg_monthly_star_lines", _CODES)
STAR_QUARANTINE = TableSpec(
    name="agg_monthly_star_quarantine",
    grain="one till line whose product or store was unknown when it came",
    columns=f"{STAR_LEDGER.columns}, broken_rules array<string> NOT NULL",
    key=("line_id",),
)
STAR_RELEASES = TableSpec(
    name="agg_monthly_star_releases",
    grain="one quarantined till line whose product and store have become known",
    columns=f"{STAR_LEDGER.columns}, category string, region string",
    key=("line_id",),
)


@job
def stream_sales_file_ingest(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest till lines from a landing directory exactly once and return the stored lines.

    A directory feed is used directly as the landing directory. A single-file feed is split into two
    batches, with an ingestion run after each. The checkpoint tracks which files have been processed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(INGESTED_LINES)
    for landing_dir in _land_feed_batches(spark, source_dir, landing_folder(table)):
        ingest_till_files(
            warehouse, read_replay_stream(spark, TILL_LINES, landing_dir)
        ).awaitTermination()
    return table.read().select(
        "line_id", "date_key", "receipt_no", "store_code", "product_code", *MEASURES
    )


@register_stream(TILL_LINES)
def ingest_till_files(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that deduplicates a file stream and stores each line with its first source file."""
    table = warehouse.table(INGESTED_LINES)
    data_columns = [name for name in table.spec.names if name != "source_file"]

    def apply_batch(batch_df: DataFrame, load_id: str) -> None:
        table.append_new(
            batch_df.groupBy(*data_columns).agg(
                F.min("source_file").alias("source_file")
            ),
            load_id,
        )

    with_source_df = lines.withColumn("source_file", col("_metadata.file_path"))
    return start_stream(
        _select_ledger_columns(with_source_df, INGESTED_LINES),
        table,
        apply_batch,
        every,
    )


@job
def stream_hourly_store_sales(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill and return hourly sales per store from all till files, counting late lines separately."""
    warehouse = Warehouse(spark, warehouse_dir)
    totals = warehouse.table(AGG_HOURLY_STORE_SALES)
    keep_hourly_sales(
        warehouse, create_backfill_stream(totals, TILL_LINES, source_dir)
    ).awaitTermination()
    return totals.read()


@register_stream(TILL_LINES)
def keep_hourly_sales(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that incrementally updates hourly sales per store.

    A late-arriving line does not change the sales already reported for its hour. It is counted in that
    hour's ``late_lines`` and stored in :data:`LATE_LINES`.
    """
    totals, ledger, late_lines = (
        warehouse.table(spec)
        for spec in (AGG_HOURLY_STORE_SALES, HOURLY_LEDGER, LATE_LINES)
    )
    is_on_time = ~col("is_late")
    measures = {
        "line_count": is_on_time.cast("long"),
        "units": coalesce(when(is_on_time, col("quantity_sold")), lit(0)),
        "revenue": money_or_zero(when(is_on_time, line_amount())),
        "late_lines": col("is_late").cast("long"),
    }

    def apply_batch(batch_df: DataFrame, load_id: str) -> None:
        new_lines_df = record_new_rows(ledger, batch_df, load_id)
        run_concurrently(
            warehouse.spark,
            lambda: add_to_totals(totals, new_lines_df.withColumns(measures), load_id),
            lambda: late_lines.append(new_lines_df.filter("is_late"), load_id),
        )

    windowed_df = lines.withColumns(
        {"window_start": truncate_to_hour("sold_at"), "is_late": is_late()}
    )
    return start_stream(
        _select_ledger_columns(windowed_df, HOURLY_LEDGER), totals, apply_batch, every
    )


@job
def stream_star_aggregate(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the dimensions, then backfill and return sales by month, category and region from all till files."""
    warehouse = Warehouse(spark, warehouse_dir)
    load_products_and_stores(warehouse, source_dir)
    aggregate = _StarAggregate(warehouse)
    keep_star_aggregate(
        warehouse, create_backfill_stream(aggregate.totals, TILL_LINES, source_dir)
    ).awaitTermination()
    # The master data may contain new codes even if no new file has arrived.
    aggregate.release()
    return aggregate.totals.read()


@register_stream(TILL_LINES)
def keep_star_aggregate(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that aggregates sales by month, category and region, quarantining lines with unknown codes.

    The dimensions are reread for every batch, so new members are picked up without a restart. The first
    batch after a dimension changes also adds the quarantined lines whose codes now resolve.
    """
    aggregate = _StarAggregate(warehouse)
    return start_stream(
        _select_ledger_columns(lines, STAR_LEDGER),
        aggregate.totals,
        aggregate.apply_batch,
        every,
    )


class _StarAggregate:
    """Maintains the monthly aggregate and its quarantine table.

    Quarantine and release decisions are persisted before the totals are updated. Retrying an interrupted
    step therefore reuses those decisions, even if a dimension has since gained members.
    """

    def __init__(self, warehouse: Warehouse) -> None:
        self.totals = warehouse.table(AGG_MONTHLY_STAR)
        self._ledger = warehouse.table(STAR_LEDGER)
        self._quarantine = warehouse.table(STAR_QUARANTINE)
        self._releases = warehouse.table(STAR_RELEASES)
        self._dimensions = {
            "store_code": warehouse.table(DIM_STORE),
            "product_code": warehouse.table(DIM_PRODUCT),
        }

    def apply_batch(self, batch_df: DataFrame, load_id: str) -> None:
        """Route each new line in a batch to either the quarantine table or the totals."""
        resolved_df = self._resolve(record_new_rows(self._ledger, batch_df, load_id))
        quarantined_df = self._quarantine.read_load(
            self._quarantine.append(
                get_rejected_rows(resolved_df, UNKNOWN_CODE_RULES), load_id
            )
        )
        self._add(
            resolved_df.join(quarantined_df.select("line_id"), "line_id", "anti"),
            load_id,
        )
        self.release()

    def release(self) -> None:
        """Move quarantined lines whose codes now resolve into the totals, once per set of dimension versions."""
        if latest_release := self._releases.latest_load():
            self._post(latest_release)
        load_id = "release-" + "-".join(
            str(dimension.version()) for dimension in self._dimensions.values()
        )
        if not self._releases.find_load(load_id):
            accepted_df = get_accepted_rows(
                self._resolve(self._quarantine.read()), UNKNOWN_CODE_RULES
            )
            self._post(self._releases.append(accepted_df, load_id))

    def _post(self, release: Load) -> None:
        if release.row_count and not self._quarantine.find_load(release.load_id):
            released_df = self._releases.read_load(release)
            self._add(released_df, release.load_id)
            tombstones_df = released_df.withColumns(
                {"broken_rules": array(), DELETED: lit(True)}
            )
            self._quarantine.upsert(tombstones_df, release.load_id)

    def _resolve(self, lines: DataFrame) -> DataFrame:
        dimension_dfs = {
            join_key: dimension.read()
            for join_key, dimension in self._dimensions.items()
        }
        return star_join(
            lines,
            dimension_dfs,
            ["store_key", "product_key", "category", "region"],
            how="left",
        )

    def _add(self, lines: DataFrame, load_id: str) -> None:
        measures = {
            "line_count": lit(1),
            "total_units": coalesce("quantity_sold", lit(0)),
            "total_revenue": money_or_zero(line_amount()),
        }
        add_to_totals(self.totals, lines.withColumns(measures), load_id)


def _land_feed_batches(
    spark: SparkSession, source_dir: str, landing_dir: str
) -> Iterator[str]:
    """Yield the directory to ingest from after each batch of the feed has landed."""
    if files.is_directory(spark, TILL_LINES.path(source_dir)):
        yield TILL_LINES.path(source_dir)
        return
    lines_df = TILL_LINES.read(spark, source_dir)
    version = source_version(spark, source_dir, TILL_LINES)
    min_epoch = epoch_second(F.min("uploaded_at"))
    max_epoch = epoch_second(F.max("uploaded_at"))
    midpoint, line_count = lines_df.agg(
        floor((min_epoch + max_epoch) / 2), count("*")
    ).first()
    is_earlier = col("uploaded_at") <= from_epoch_second(lit(midpoint))
    for name, batch_df in (
        ("earlier", lines_df.filter(is_earlier)),
        ("later", lines_df.filter(~is_earlier)),
    ):
        write_landing_files(
            batch_df,
            f"{landing_dir}/{version}-{name}",
            rows_per_file=line_count // LANDED_FILES + 1,
        )
        yield landing_dir


def _select_ledger_columns(lines: DataFrame, ledger: TableSpec) -> DataFrame:
    """Select only the ledger's columns, since Spark cannot push column pruning through ``foreachBatch``."""
    upload_date_key = date_key("uploaded_at").alias("upload_date_key")
    return lines.select("*", sale_date_key(), sale_month_key(), upload_date_key).select(
        ledger.names
    )
