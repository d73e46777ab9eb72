"""Streaming pipeline for stock movements."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from martwright.catalog import register_stream, job
from martwright.functions.dates import date_key, month_key
from martwright.plans.inventory.ledger import PRODUCT_STORE_CODES, balance_deltas
from martwright.sources.feeds import STOCK_MOVES
from martwright.streaming.runner import (
    create_backfill_stream,
    record_new_rows,
    start_stream,
)
from martwright.warehouse import TableSpec, Warehouse
from martwright.warehouse.merging import add_to_totals

STOCK_BALANCES = TableSpec(
    name="stock_balances",
    grain="one product in one store, now",
    columns="""product_code string NOT NULL, store_code string NOT NULL, quantity_on_hand bigint NOT NULL,
        quantity_on_order bigint NOT NULL, move_count bigint NOT NULL, last_move_date date NOT NULL""",
    key=PRODUCT_STORE_CODES,
)
APPLIED_MOVES = TableSpec(
    name="stock_balances_moves",
    grain="one stock move that the balances include",
    columns="""move_id bigint NOT NULL, move_date date NOT NULL, posted_date_key int NOT NULL,
        product_code string NOT NULL, store_code string NOT NULL, move_type string NOT NULL, quantity int,
        posted_month_key int NOT NULL""",
    key=("move_id",),
    partition_by="posted_month_key",
    search_by="posted_date_key",
)


@job
def stream_stock_balances(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill and return on-hand and on-order quantities per product and store from all stock movements."""
    warehouse = Warehouse(spark, warehouse_dir)
    balances = warehouse.table(STOCK_BALANCES)
    keep_stock_balances(
        warehouse, create_backfill_stream(balances, STOCK_MOVES, source_dir)
    ).awaitTermination()
    return balances.read()


@register_stream(STOCK_MOVES)
def keep_stock_balances(
    warehouse: Warehouse, moves: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that applies each movement to the stock balances exactly once, even if duplicated or late."""
    balances = warehouse.table(STOCK_BALANCES)
    ledger = warehouse.table(APPLIED_MOVES)

    def apply_batch(batch_df: DataFrame, load_id: str) -> None:
        new_moves_df = record_new_rows(ledger, batch_df, load_id)
        measures = {
            **balance_deltas(),
            "move_count": lit(1),
            "last_move_date": col("move_date"),
        }
        add_to_totals(
            balances,
            new_moves_df.withColumns(measures),
            load_id,
            folds={"last_move_date": F.max},
        )

    posted_keys = {
        "posted_date_key": date_key("posted_date"),
        "posted_month_key": month_key("posted_date"),
    }
    return start_stream(
        moves.withColumns(posted_keys).select(APPLIED_MOVES.names),
        balances,
        apply_batch,
        every,
    )
