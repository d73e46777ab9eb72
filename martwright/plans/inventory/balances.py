"""Reports on semi-additive stock balances, which can be summed across products and stores but not across time."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    isnotnull,
    lead,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from martwright.catalog import job
from martwright.functions.columns import total
from martwright.functions.dates import DAY, QUARTER, WEEK, week_key
from martwright.functions.money import safe_divide
from martwright.operators.additivity import Measure
from martwright.operators.periodic import (
    build_balance_spans,
    build_periodic_snapshot,
    span_length,
)
from martwright.operators.star import union_all
from martwright.plans.dimensions.shared import join_store_master
from martwright.plans.inventory.ledger import (
    MOVE_COLUMNS,
    PRODUCT_STORE_CODES,
    last_period,
    on_hand_delta,
    quantity_for_move_types,
)
from martwright.plans.inventory.snapshots import (
    ON_HAND,
    REPORT_WEEK,
    UNITS_SOLD,
    iso_week_bounds,
)
from martwright.sources.feeds import PRODUCT_MASTER, STOCK_MOVES

_log = logging.getLogger(__name__)


@job
def stock_on_hand_at_week(
    spark: SparkSession, source_dir: str, week: int = REPORT_WEEK
) -> DataFrame:
    """Return stock on hand by product name at the end of an ISO ``week`` (yyyyww), summed across stores."""
    _, week_end = iso_week_bounds(week)
    moves = join_store_master(
        STOCK_MOVES.read(spark, source_dir).filter(col("move_date") <= week_end),
        source_dir,
    )
    closing_balances = (
        STOCK_MOVES.once(moves, "product_code", on_hand_delta().alias("change"))
        .groupBy("product_code")
        .agg(F.sum("change").alias("on_hand"))
    )
    product_balances = closing_balances.join(
        PRODUCT_MASTER.read(spark, source_dir), "product_code"
    )
    return product_balances.groupBy("product_name").agg(
        F.sum("on_hand").alias("total_on_hand_all_stores")
    )


@job
def stock_average_over_weeks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each product's average, minimum, maximum and closing weekly stock, summed across stores first.

    Each balance is weighted by its duration in weeks, so weeks without moves count without generating rows.
    """
    moves = STOCK_MOVES.read(spark, source_dir)
    spans = build_balance_spans(
        STOCK_MOVES.once(
            join_store_master(moves, source_dir), "product_code", *MOVE_COLUMNS
        ),
        subject=["product_code"],
        period=WEEK.number("move_date"),
        last_period=last_period(moves, WEEK),
        balances={"on_hand": on_hand_delta()},
    )
    product_stats = spans.groupBy("product_code").agg(
        F.sum(span_length()).alias("week_count"),
        safe_divide(F.sum(col("on_hand") * span_length()), F.sum(span_length())).alias(
            "avg_on_hand"
        ),
        F.min("on_hand").alias("min_on_hand"),
        F.max("on_hand").alias("max_on_hand"),
        max_by("on_hand", "period").alias("closing_on_hand"),
    )
    return product_stats.join(
        PRODUCT_MASTER.read(spark, source_dir), "product_code", "semi"
    )


@job
def additivity_guard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum a balance and a flow of the weekly snapshot by week and by product, enforcing additivity rules.

    If a measure's declared additivity forbids the sum, ``total`` is null and the reason is
    logged. ``unguarded_total`` shows the misleading value that a plain ``SUM`` would report.
    """
    moves = STOCK_MOVES.read(spark, source_dir)
    # Both measures are additive across stores, so a product-grain snapshot gives the same sums from fewer rows.
    snapshot = build_periodic_snapshot(
        STOCK_MOVES.once(moves, "product_code", *MOVE_COLUMNS),
        subject=["product_code"],
        period=WEEK.number("move_date"),
        last_period=last_period(moves, WEEK),
        balances={ON_HAND.name: on_hand_delta()},
        flows={UNITS_SOLD.name: quantity_for_move_types("sale")},
    ).withColumn("week_key", week_key(WEEK.first_day("period")))
    groupings = {"week": "week_key", "product": "product_code"}
    return union_all(
        _sum_with_additivity_check(snapshot, label, group_column, [ON_HAND, UNITS_SOLD])
        for label, group_column in groupings.items()
    )


@job
def inventory_turns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute quarterly inventory turns (from the average daily balance) and days of supply for each product."""
    spans = _daily_balance_spans(spark, source_dir, ["product_code"])
    quarters = sequence(
        QUARTER.number(DAY.first_day("period")),
        QUARTER.number(DAY.first_day("held_through")),
    )
    first_day = DAY.number(QUARTER.first_day("quarter"))
    last_day = DAY.number(QUARTER.last_day("quarter"))
    quarter_spans = spans.withColumn("quarter", explode(quarters)).withColumns(
        {
            "days": least("held_through", last_day) - greatest("period", first_day) + 1,
            "sold": when(col("period") >= first_day, col("sold")),
        }
    )
    quarterly_stats = quarter_spans.groupBy(
        "product_code", QUARTER.first_day("quarter").alias("quarter_start")
    ).agg(
        F.sum("days").cast("int").alias("day_count"),
        total("sold").alias("units_sold"),
        safe_divide(F.sum(col("on_hand") * col("days")), F.sum("days")).alias(
            "avg_on_hand"
        ),
        max_by("on_hand", "period").alias("closing_on_hand"),
    )
    return quarterly_stats.withColumns(
        {
            "turns": safe_divide("units_sold", "avg_on_hand"),
            "days_of_supply": safe_divide(
                col("closing_on_hand") * col("day_count"), "units_sold"
            ),
        }
    )


@job
def stockout_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find runs of consecutive days on which a previously stocked product-store pair closed at 0 or below."""
    window = Window.partitionBy(*PRODUCT_STORE_CODES).orderBy("period")
    # Consecutive out-of-stock spans follow the same in-stock span, so its period serves as their group key.
    last_stocked = F.max(when(col("on_hand") > 0, col("period"))).over(window)
    spans = _daily_balance_spans(spark, source_dir, PRODUCT_STORE_CODES).withColumns(
        {"last_stocked": last_stocked, "next_move": lead("period").over(window)}
    )
    return (
        spans.filter((col("on_hand") <= 0) & isnotnull("last_stocked"))
        .groupBy(*PRODUCT_STORE_CODES, "last_stocked")
        .agg(
            DAY.first_day(F.min("period")).alias("start_date"),
            DAY.first_day(max_by("next_move", "period")).alias("restocked_on"),
            F.sum(span_length()).cast("int").alias("days_out"),
            F.min("on_hand").alias("lowest_balance"),
        )
        .drop("last_stocked")
    )


def _daily_balance_spans(
    spark: SparkSession, source_dir: str, key_columns: Sequence[str]
) -> DataFrame:
    moves = STOCK_MOVES.read(spark, source_dir)
    return build_balance_spans(
        STOCK_MOVES.once(moves, *key_columns, *MOVE_COLUMNS),
        subject=key_columns,
        period=DAY.number("move_date"),
        last_period=last_period(moves, DAY),
        balances={"on_hand": on_hand_delta()},
        flows={"sold": quantity_for_move_types("sale")},
    )


def _sum_with_additivity_check(
    snapshot: DataFrame, label: str, group_column: str, measures: Sequence[Measure]
) -> DataFrame:
    measure_structs = []
    for measure in measures:
        if violation := measure.refusal([group_column]):
            _log.warning("Refusing the sum by %s: %s", label, violation)
        measure_structs.append(
            struct(
                lit(measure.name).alias("measure"),
                lit(violation is None).alias("allowed"),
                F.sum(measure.name).alias("unguarded_total"),
            )
        )
    totals = (
        snapshot.groupBy(group_column)
        .agg(array(*measure_structs).alias("outcomes"))
        .select(group_column, inline("outcomes"))
    )
    return totals.select(
        "measure",
        lit(label).alias("grouped_by"),
        col(group_column).cast("string").alias("group_value"),
        "allowed",
        when(col("allowed"), col("unguarded_total")).alias("total"),
        "unguarded_total",
    )
