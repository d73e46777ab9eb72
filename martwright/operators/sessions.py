"""Sessionization: grouping each user's events into sessions based on a maximum inactivity gap."""

import datetime
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    bool_or,
    col,
    collect_list,
    explode,
    floor,
    lit,
    make_dt_interval,
    when,
)

from martwright.functions.dates import epoch_second
from martwright.operators.star import union_all

# Aggregate function for each measure column. It is reapplied to partial results, so it must be sum, min or max.
Aggregations = Mapping[str, Callable[[str], Column]]


def build_activity_spans(
    events_df: DataFrame,
    user_col: str,
    timestamp_col: str,
    gap: datetime.timedelta,
    folds: Aggregations,
) -> DataFrame:
    """Pre-aggregate events into spans from ``session_start`` to ``session_end`` that never cross a session boundary.

    Events are grouped into time buckets of length ``gap``, so a user's events in one bucket always share
    a session. This reduces a skewed user, such as a crawler, to one row per bucket on the map side.
    """
    time_bucket = floor(epoch_second(timestamp_col) / _to_seconds(gap))
    bounds = [
        F.min(timestamp_col).alias("session_start"),
        F.max(timestamp_col).alias("session_end"),
    ]
    return (
        events_df.groupBy(user_col, time_bucket.alias("_slice"))
        .agg(*bounds, *_build_agg_columns(folds))
        .drop("_slice")
    )


def merge_activity_spans(
    spans_df: DataFrame, user_col: str, gap: datetime.timedelta, folds: Aggregations
) -> DataFrame:
    """Merge spans or existing sessions that are at most ``gap`` apart. ``session_no`` starts at 1 for each user."""
    window = Window.partitionBy(user_col).orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_session = col("session_start") <= max_previous_end + make_dt_interval(
        secs=lit(_to_seconds(gap))
    )
    bounds = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
    ]
    return (
        spans_df.withColumn("_opens", when(is_same_session, 0).otherwise(1))
        .withColumn("session_no", F.sum("_opens").over(window).cast("int"))
        .groupBy(user_col, "session_no")
        .agg(*bounds, *_build_agg_columns(folds))
    )


def sessionize(
    events_df: DataFrame,
    user_col: str,
    timestamp_col: str,
    gap: datetime.timedelta,
    folds: Aggregations,
) -> DataFrame:
    """Aggregate events into one row per session. Events exactly ``gap`` apart belong to the same session."""
    return merge_activity_spans(
        build_activity_spans(events_df, user_col, timestamp_col, gap, folds),
        user_col,
        gap,
        folds,
    )


def compute_session_changes(
    existing_df: DataFrame,
    spans_df: DataFrame,
    user_col: str,
    gap: datetime.timedelta,
    folds: Aggregations,
) -> DataFrame:
    """Return the sessions created or extended by ``spans_df``, given those users' sessions in ``existing_df``.

    Sessions are keyed by user and start time. An existing session that was merged into an earlier one is
    also returned, flagged with ``is_absorbed``. Sessions unaffected by the new spans are omitted.
    """
    combined_df = union_all(
        [
            spans_df.withColumn("_is_new", lit(True)),
            existing_df.withColumn("_starts", col("session_start")),
        ]
    )
    # Existing sessions are more than the gap apart, so the time range bounds the size of the collected list.
    affected_df = merge_activity_spans(
        combined_df,
        user_col,
        gap,
        {**folds, "_is_new": bool_or, "_starts": collect_list},
    ).filter("_is_new")
    return affected_df.withColumn(
        "_start", explode(array_union(array("session_start"), "_starts"))
    ).select(
        user_col,
        col("_start").alias("session_start"),
        "session_end",
        *folds,
        (col("_start") != col("session_start")).alias("is_absorbed"),
    )


def _build_agg_columns(folds: Aggregations) -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in folds.items()]


def _to_seconds(gap: datetime.timedelta) -> int:
    if gap.microseconds or gap <= datetime.timedelta(0):
        raise ValueError("the session gap must be a positive whole number of seconds")
    return int(gap.total_seconds())
