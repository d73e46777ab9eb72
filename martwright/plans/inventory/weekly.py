"""Incremental weekly inventory loads that start from the previous week instead of replaying the full ledger."""

import datetime
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    greatest,
    lit,
    sequence,
    when,
    xxhash64,
)

from martwright.catalog import job
from martwright.functions.dates import DAY, WEEK, month_key, week_key
from martwright.operators.joins import lookup
from martwright.operators.keys import assign_surrogate_keys
from martwright.operators.periodic import build_periodic_snapshot
from martwright.operators.star import drill_across, union_all
from martwright.plans.dimensions.shared import (
    CODE_COLUMNS,
    UNKNOWN_CODE_RULES,
    resolve_aggregate_keys,
    load_active_members,
    load_products_and_stores,
    prepare_code_validation,
    with_natural_keys,
)
from martwright.plans.inventory.ledger import (
    MOVE_COLUMNS,
    balance_deltas,
    on_hand_delta,
    weekly_flows,
)
from martwright.plans.inventory.snapshots import (
    FACT_INVENTORY_SNAPSHOT,
    PRODUCT_STORE_KEYS,
    REPORT_WEEK,
    snapshot_with_natural_keys,
    to_snapshot_rows,
    iso_week_bounds,
    weekly_sums,
)
from martwright.runtime import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
    get_shuffle_partitions,
)
from martwright.sources.batches import split_by_arrival_period, chained_load_id
from martwright.sources.feeds import (
    PRODUCT_MASTER,
    STOCK_MOVES,
    STORE_MASTER,
    source_version,
)
from martwright.warehouse import (
    StoredTable,
    Warehouse,
    quarantine_spec,
    update_quarantine,
)

_BALANCE_COLUMNS = ("quantity_on_hand", "quantity_on_order")

# posted_through and ledger_checksum are constant within a week and identify the moves its balances include.
FACT_INVENTORY_FULL_RANGE = replace(
    FACT_INVENTORY_SNAPSHOT,
    name="fact_inventory_full_range",
    columns=f"{FACT_INVENTORY_SNAPSHOT.columns}, posted_through date, ledger_checksum decimal(30,0)",
    verify_key=True,
    rebalance=False,
    checks={},
)
FACT_INVENTORY_ROLL_FORWARD = replace(
    FACT_INVENTORY_SNAPSHOT,
    name="fact_inventory_roll_forward",
    grain="one product in one store in one ISO week, as it was booked",
    columns="""week_key int NOT NULL, week_start date NOT NULL, product_key bigint NOT NULL, store_key bigint NOT NULL,
        opening_on_hand bigint NOT NULL, week_change bigint NOT NULL, late_change bigint NOT NULL,
        quantity_on_hand bigint NOT NULL, quantity_on_order bigint NOT NULL, month_key int NOT NULL""",
)
ROLL_FORWARD_QUARANTINE = quarantine_spec(
    "fact_inventory_roll_forward_quarantine", STOCK_MOVES, ["move_id"]
)


@job
def inventory_week_append(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    week: int = REPORT_WEEK,
) -> DataFrame:
    """Append and return the end-of-week snapshot of one ISO ``week`` (yyyyww) for every product-store pair.

    Pairs with no moves are zero-filled, so this snapshot has its own table. If the previous week is
    stored, only the moves it does not include are applied, including late postings. Other weeks are
    unchanged, and reruns are idempotent.
    """
    week_start, week_end = iso_week_bounds(week)
    warehouse = Warehouse(spark, warehouse_dir)
    products, stores = load_active_members(warehouse, source_dir)
    fact = warehouse.table(FACT_INVENTORY_FULL_RANGE)
    master_version = source_version(spark, source_dir, PRODUCT_MASTER, STORE_MASTER)
    moves = STOCK_MOVES.read(spark, source_dir).filter(col("move_date") <= week_end)

    def compute_closing_totals() -> DataFrame:
        opening_balances, new_moves = _get_incremental_inputs(
            fact, moves, week_start - datetime.timedelta(weeks=1), master_version
        )
        deltas = weekly_sums(
            new_moves, when(col("move_date") >= week_start, week), products, stores
        )
        current_week_deltas = deltas.withColumns(
            {name: when(col("week") == week, col(name)) for name in weekly_flows()}
        )
        return materialize(
            drill_across(
                PRODUCT_STORE_KEYS, opening_balances, current_week_deltas.drop("week")
            )
        )

    if not fact.find_load(load_id := f"week-{week_start}:{master_version}"):
        pairs, closing_totals, (last_posted_day, checksum) = run_concurrently(
            spark,
            lambda: _cross_join_product_store_keys(products, stores),
            compute_closing_totals,
            moves.agg(DAY.number(F.max("posted_date")), _checksum(moves)).first,
        )
        posted_through = DAY.first_day(lit(last_posted_day).cast("int"))
        audit_columns = {
            "posted_through": posted_through,
            "ledger_checksum": lit(checksum),
        }
        snapshot_rows = to_snapshot_rows(
            pairs.join(closing_totals, list(PRODUCT_STORE_KEYS), "left"),
            lit(week_start),
        )
        fact.append_new(snapshot_rows.withColumns(audit_columns), load_id)
    return snapshot_with_natural_keys(
        fact.read().filter(week_filter(lit(week_start))), products, stores
    )


@job
def inventory_roll_forward(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Append new weeks by applying newly booked moves to the last stored week, and return all weeks.

    A move is booked in the week of the later of ``move_date`` and ``posted_date``. If it occurred before
    that week it counts as ``late_change``, so published weeks never change. A move that arrives after its
    booking week is published counts as ``late_change`` in the next week loaded. The last three weeks are
    loaded individually; all earlier weeks are backfilled in a single load.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    members = load_products_and_stores(warehouse, source_dir)
    fact = warehouse.table(FACT_INVENTORY_ROLL_FORWARD)
    moves = STOCK_MOVES.read(spark, source_dir)
    master_version = source_version(spark, source_dir, PRODUCT_MASTER, STORE_MASTER)
    batches = split_by_arrival_period(
        moves, WEEK.number(greatest("move_date", "posted_date")), "move_id"
    )

    def build_load_id(week: int) -> str:
        return chained_load_id(
            master_version,
            week,
            *[batch.load_id for batch in batches if batch.period <= week],
        )

    if batches:
        last_week = batches[-1].period
        latest_load = fact.latest_load()
        moves_to_validate = prepare_code_validation(moves, *members)
        update_quarantine(
            warehouse.table(ROLL_FORWARD_QUARANTINE),
            moves_to_validate,
            UNKNOWN_CODE_RULES,
            build_load_id(last_week),
        )
        last_stored_week = (
            latest_load
            and fact.read_load(latest_load)
            .agg(WEEK.number(F.max("week_start")))
            .first()[0]
        )
        closed_week = (
            batches[0].period - 1 if last_stored_week is None else last_stored_week
        )
        for week in range(max(last_week - 3, closed_week + 1), last_week + 1):
            is_complete = fact.find_load(build_load_id(closed_week)) is not None
            fact.append(
                _roll_forward_weeks(
                    fact, moves, members, closed_week, week, is_complete
                ),
                build_load_id(week),
            )
            closed_week = week
    return with_natural_keys(fact.read(), *members).select(
        "week_key",
        *CODE_COLUMNS,
        "opening_on_hand",
        "week_change",
        "late_change",
        *_BALANCE_COLUMNS,
    )


def week_filter(week_start: Column) -> Column:
    """Return a predicate for the week starting on ``week_start`` (a Monday), with partition pruning by month."""
    return (col("month_key") == month_key(week_start)) & (
        col("week_start") == week_start
    )


def _roll_forward_weeks(
    fact: StoredTable,
    moves: DataFrame,
    members: list[DataFrame],
    closed_week: int,
    through: int,
    is_complete: bool,
) -> DataFrame:
    """Build snapshot rows for the weeks after ``closed_week``, up to and including ``through``.

    ``is_complete`` indicates that the balances of ``closed_week`` include all moves booked by then.
    """

    def is_booked_by(week: int) -> Column:
        week_end = WEEK.last_day(lit(week))
        return (col("move_date") <= week_end) & (col("posted_date") <= week_end)

    opening_balances = (
        fact.read()
        .filter(week_filter(WEEK.first_day(lit(closed_week))))
        .withColumn("week", lit(closed_week + 1))
    )
    if is_complete:
        moves = moves.filter(~is_booked_by(closed_week))
        opening_balances = opening_balances.select(
            *PRODUCT_STORE_KEYS, "week", *_BALANCE_COLUMNS
        )
    else:
        # Reprocess all earlier moves as late changes, offset by the balances already published.
        opening_balances = opening_balances.select(
            *PRODUCT_STORE_KEYS, "week", (-col("quantity_on_hand")).alias("late_change")
        )

    booking_week = greatest(
        WEEK.number(greatest("move_date", "posted_date")), lit(closed_week + 1)
    )
    is_late = WEEK.number("move_date") < col("week")
    flows = {
        "week_change": when(~is_late, on_hand_delta()),
        "late_change": when(is_late, on_hand_delta()),
    }
    deduplicated_moves = STOCK_MOVES.once(
        moves.filter(is_booked_by(through)),
        *CODE_COLUMNS,
        *MOVE_COLUMNS,
        booking_week.alias("week"),
    )
    aggregations = [
        F.sum(delta).alias(name) for name, delta in (balance_deltas() | flows).items()
    ]
    weekly_snapshot = build_periodic_snapshot(
        union_all(
            [
                resolve_aggregate_keys(
                    deduplicated_moves.groupBy(*CODE_COLUMNS, "week").agg(
                        *aggregations
                    ),
                    *members,
                    summed=moves,
                ),
                opening_balances,
            ]
        ),
        subject=PRODUCT_STORE_KEYS,
        period=col("week"),
        last_period=lit(through),
        balances={name: name for name in _BALANCE_COLUMNS},
        flows={name: name for name in flows},
    )
    return weekly_snapshot.withColumn(
        "week_start", WEEK.first_day("period")
    ).withColumns(
        {
            "week_key": week_key("week_start"),
            "month_key": month_key("week_start"),
            "opening_on_hand": col("quantity_on_hand")
            - col("week_change")
            - col("late_change"),
        }
    )


def _get_incremental_inputs(
    fact: StoredTable, moves: DataFrame, week_start: datetime.date, master_version: str
) -> tuple[DataFrame, DataFrame]:
    """Return the stored balances for the week of ``week_start`` and the moves they do not yet include.

    The week must come from a single load with the same master data version and no overflows, and the
    moves posted by then must be unchanged. Otherwise, fall back to empty balances and all moves.
    """
    if load := fact.find_load(f"week-{week_start}:{master_version}"):
        stored_snapshot = fact.read().filter(week_filter(lit(week_start)))
        count_exprs = [count(name) for name in ("*", *_BALANCE_COLUMNS)]
        last_posted_day, checksum, *counts = stored_snapshot.agg(
            DAY.number(F.max("posted_through")), F.max("ledger_checksum"), *count_exprs
        ).first()
        if last_posted_day is not None and set(counts) == {load.rows_written}:
            occurred_by_week_end = col("move_date") < week_start + datetime.timedelta(
                weeks=1
            )
            is_included = occurred_by_week_end & (
                col("posted_date") <= DAY.first_day(lit(last_posted_day))
            )
            if moves.filter(is_included).agg(_checksum(moves)).first()[0] == checksum:
                return stored_snapshot.select(
                    *PRODUCT_STORE_KEYS, *_BALANCE_COLUMNS
                ), moves.filter(~is_included)
    return fact.empty().select(*PRODUCT_STORE_KEYS, *_BALANCE_COLUMNS), moves


def _checksum(moves: DataFrame) -> Column:
    return F.sum(xxhash64(*moves.columns).cast("decimal(20,0)"))


def _cross_join_product_store_keys(products: DataFrame, stores: DataFrame) -> DataFrame:
    """Return the Cartesian product of product and store keys, which is the declared size of a weekly load.

    Stores are numbered, then each product is exploded over those numbers and equi-joined to the stores.
    This partitions the work by product, and neither dimension has to fit in memory.
    """
    numbered_stores, metrics = materialize_with_metrics(
        assign_surrogate_keys(
            stores.select("store_key"), ["store_key"], "store_no", dense=True
        ),
        stores=count("*"),
    )
    repartitioned_products = products.select("product_key").repartition(
        get_shuffle_partitions(products.sparkSession), "product_key"
    )
    exploded_products = repartitioned_products.withColumn(
        "store_no", explode(sequence(lit(1), lit(max(metrics["stores"], 1))))
    )
    return lookup(exploded_products, numbered_stores, ["store_no"], "inner").drop(
        "store_no"
    )
