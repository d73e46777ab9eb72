"""Monitor till upload volume and latency in sliding event-time windows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, window
from pyspark.sql.streaming import StreamingQuery

from martwright.catalog import register_stream, job
from martwright.functions.dates import epoch_second
from martwright.plans.sales.lines import is_late
from martwright.sources.feeds import TILL_LINES
from martwright.streaming.runner import create_backfill_stream, start_stream
from martwright.warehouse import TableSpec, Warehouse
from martwright.warehouse.merging import add_to_totals

WINDOW = "24 hours"
SLIDE = "12 hours"

AGG_UPLOAD_WINDOWS = TableSpec(
    name="agg_upload_windows",
    grain="the uploads of one store in one sliding window",
    columns="""store_code string NOT NULL, window_start timestamp_ntz NOT NULL, rows_received bigint NOT NULL,
        late_rows bigint NOT NULL, longest_delay_seconds bigint NOT NULL""",
    key=("store_code", "window_start"),
)


@job
def stream_upload_monitor(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill and return upload counts and delays per store and sliding window from the till files."""
    warehouse = Warehouse(spark, warehouse_dir)
    table = warehouse.table(AGG_UPLOAD_WINDOWS)
    keep_upload_windows(
        warehouse, create_backfill_stream(table, TILL_LINES, source_dir)
    ).awaitTermination()
    return table.read()


@register_stream(TILL_LINES)
def keep_upload_windows(
    warehouse: Warehouse, lines: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that tracks row counts (including duplicates) and upload delays per store and sliding window.

    Windows are never finalized, because the monitor exists to count late-arriving rows.
    """
    table = warehouse.table(AGG_UPLOAD_WINDOWS)
    windowed_df = lines.select(
        "store_code",
        window("uploaded_at", WINDOW, SLIDE)["start"].alias("window_start"),
        lit(1).alias("rows_received"),
        is_late().cast("long").alias("late_rows"),
        (epoch_second("uploaded_at") - epoch_second("sold_at")).alias(
            "longest_delay_seconds"
        ),
    )
    return start_stream(
        windowed_df,
        table,
        partial(add_to_totals, table, folds={"longest_delay_seconds": F.max}),
        every,
    )
