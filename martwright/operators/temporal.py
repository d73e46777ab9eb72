"""Point-in-time joins and date ranges.

Per-key arrays and window partitions have at most one entry per day, so their size is bounded by the
date range, even for hot keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from martwright.operators.joins import lookup
from martwright.operators.ordering import with_sorted_position
from martwright.runtime import materialize_with_metrics


def join_as_of(
    fact_df: DataFrame,
    states_df: DataFrame,
    key: str,
    date_col: str,
    since: str = "valid_from",
    until: str | None = None,
    copy_key: str | None = None,
) -> DataFrame:
    """Join each fact row to its key's state as of ``date_col``, with nulls if no state was valid on that date.

    ``states_df`` has one row per key and ``since`` date. A state is valid until the key's next state, or
    until ``until`` (exclusive) if that column is specified and not null.

    A range join would compare every fact of a key with every one of its states, which is quadratic for hot
    keys. Instead, each key's states are collected into a sorted array, joined on the key and binary
    searched. The join never drops or duplicates fact rows. With ``copy_key``, identical fact
    rows are deduplicated, as in :func:`martwright.operators.joins.lookup`.
    """
    state = struct(
        since, *[name for name in states_df.columns if name not in (key, since)]
    )
    timelines_df, metrics = materialize_with_metrics(
        states_df.groupBy(key).agg(sort_array(collect_list(state)).alias("_states")),
        longest=F.max(size("_states")),
    )
    joined_df = lookup(
        fact_df,
        timelines_df.withColumn("_starts", col("_states")[since]),
        [key],
        copy_key=copy_key,
    )
    indexed_df = with_sorted_position(
        joined_df, "_started", "_starts", date_col, metrics["longest"] or 0
    )
    effective_state = get("_states", col("_started") - 1)
    if until:
        effective_state = when(
            effective_state[until].isNull() | (col(date_col) < effective_state[until]),
            effective_state,
        )
    return indexed_df.withColumn("_held", effective_state).select(
        *fact_df.columns, "_held.*"
    )


def merge_periods(
    periods_df: DataFrame, key: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Merge each key's duplicate and overlapping date ranges into disjoint ranges. Both bounds are inclusive."""
    deduped_df = periods_df.groupBy(*key, start_col).agg(F.max(end_col).alias(end_col))
    window = Window.partitionBy(*key).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_range_flag = when(col(start_col) <= max_previous_end, 0).otherwise(1)
    return (
        deduped_df.withColumn("_opens_run", new_range_flag)
        .withColumn("_run", F.sum("_opens_run").over(window))
        .groupBy(*key, "_run")
        .agg(F.min(start_col).alias(start_col), F.max(end_col).alias(end_col))
        .drop("_run")
    )


def flag_in_period(
    fact_df: DataFrame,
    periods_df: DataFrame,
    key: str,
    date_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Add an ``in_period`` flag for whether ``date_col`` falls in one of the key's disjoint, inclusive date ranges."""
    joined_df = join_as_of(
        fact_df,
        periods_df.select(key, start_col, end_col),
        key,
        date_col,
        since=start_col,
    )
    return joined_df.select(
        *fact_df.columns,
        coalesce(col(date_col) <= col(end_col), lit(False)).alias("in_period")
    )
