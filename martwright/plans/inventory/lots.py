"""Accumulating snapshot of inventory that tracks each stock lot from arrival to depletion."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    datediff,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from martwright.catalog import job
from martwright.functions.money import safe_divide
from martwright.operators.joins import lookup
from martwright.operators.ordering import with_running_totals
from martwright.plans.inventory.ledger import PRODUCT_STORE_CODES, on_hand_delta
from martwright.runtime import materialize
from martwright.sources.feeds import STOCK_MOVES
from martwright.warehouse import TableSpec, Warehouse

FACT_STOCK_LOT = TableSpec(
    name="fact_stock_lot",
    grain="the units that one move brought into a store",
    columns="""move_id bigint NOT NULL, product_code string NOT NULL, store_code string NOT NULL,
        arrived_on date NOT NULL, quantity_in bigint NOT NULL, quantity_left bigint NOT NULL,
        first_out_on date, depleted_on date, avg_days_held double""",
    key=("move_id",),
)


@job
def stock_lot_snapshot(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return every stock lot with its outflow dates, consuming units in FIFO order.

    A unit issued before it was received is treated as leaving on its arrival date.
    """
    moves = STOCK_MOVES.read_once(
        spark,
        source_dir,
        *PRODUCT_STORE_CODES,
        "move_date",
        on_hand_delta().alias("effect")
    )
    fact = Warehouse(spark, warehouse_dir).table(FACT_STOCK_LOT)
    fact.replace(match_lots_fifo(materialize(moves.filter("effect != 0"))))
    return fact.read()


def match_lots_fifo(moves: DataFrame) -> DataFrame:
    """Match inbound units (positive ``effect``) to outbound units (negative ``effect``) in FIFO order.

    Running totals per product-store pair turn each lot and each day's outflow into a range of units,
    and overlapping ranges match. Outflows are pre-aggregated by day and lot totals use a distributed
    sort, so no single task has to hold all the moves of a high-volume pair.
    """
    lots = with_running_totals(
        moves.filter("effect > 0"),
        [*PRODUCT_STORE_CODES, "move_date", "move_id"],
        {"brought": "effect"},
    )
    daily_outflows = (
        moves.filter("effect < 0")
        .groupBy(*PRODUCT_STORE_CODES, "move_date")
        .agg((-F.sum("effect")).alias("units"))
    )
    cumulative_outflows = daily_outflows.withColumn(
        "through",
        F.sum("units").over(
            Window.partitionBy(*PRODUCT_STORE_CODES).orderBy("move_date")
        ),
    )
    outflow_range = struct(
        "move_date", (col("through") - col("units")).alias("after"), "through"
    )
    outflows = cumulative_outflows.groupBy(*PRODUCT_STORE_CODES).agg(
        sort_array(collect_list(outflow_range)).alias("outflows")
    )
    pair_offsets = lots.groupBy(*PRODUCT_STORE_CODES).agg(
        F.min(col("brought") - col("effect")).alias("of_earlier_pairs")
    )

    lot_end = col("brought") - col("of_earlier_pairs")
    lot_start = lot_end - col("effect")

    def allocate_outflow(outflow: Column) -> Column:
        units = least(outflow["through"], lot_end) - greatest(
            outflow["after"], lot_start
        )
        return struct(
            greatest(outflow["move_date"], col("move_date")).alias("day"),
            units.alias("units"),
        )

    overlapping_outflows = F.filter(
        "outflows",
        lambda outflow: (outflow["through"] > lot_start) & (outflow["after"] < lot_end),
    )
    lots_with_outflows = lookup(
        lots,
        materialize(pair_offsets.join(outflows, list(PRODUCT_STORE_CODES), "left")),
        PRODUCT_STORE_CODES,
    )
    return lots_with_outflows.withColumn(
        "departures", transform(overlapping_outflows, allocate_outflow)
    ).withColumns(_lot_measures())


def _lot_measures() -> dict[str, Column]:
    zero = lit(0).cast("long")
    outflow_dates = col("departures")["day"]
    quantity_out = coalesce(
        aggregate("departures", zero, lambda acc, outflow: acc + outflow["units"]), zero
    )
    unit_days = transform(
        "departures",
        lambda outflow: outflow["units"] * datediff(outflow["day"], "move_date"),
    )
    total_unit_days = aggregate(unit_days, zero, lambda acc, x: acc + x)
    return {
        "arrived_on": col("move_date"),
        "quantity_in": col("effect"),
        "quantity_left": col("effect") - quantity_out,
        "first_out_on": array_min(outflow_dates),
        "depleted_on": when(quantity_out == col("effect"), array_max(outflow_dates)),
        "avg_days_held": safe_divide(total_unit_days, quantity_out),
    }
