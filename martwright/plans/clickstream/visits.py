"""Clickstream session fact for the online store."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from martwright.catalog import job
from martwright.operators.sessions import sessionize
from martwright.sources.feeds import CLICK_EVENTS

SESSION_GAP = datetime.timedelta(hours=6)
COUNTED_TYPES = ("view", "click", "purchase")


@job
def click_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per session, with event counts by type and whether a purchase followed a view.

    A session ends when the user is inactive for longer than :data:`SESSION_GAP`.
    """
    count_columns = [
        "event_count",
        *[f"{event_type}_count" for event_type in COUNTED_TYPES],
    ]
    events = with_event_counters(
        clean_events(CLICK_EVENTS.read(spark, source_dir))
    ).withColumns(
        {
            "first_view": when(col("event_type") == "view", col("ts")),
            "last_purchase": when(col("event_type") == "purchase", col("ts")),
        }
    )
    aggregations = {
        **dict.fromkeys(count_columns, F.sum),
        "first_view": F.min,
        "last_purchase": F.max,
    }
    converted = coalesce(col("last_purchase") > col("first_view"), lit(False))
    return sessionize(events, "user_id", "ts", SESSION_GAP, aggregations).select(
        "user_id",
        "session_no",
        "session_start",
        "session_end",
        *count_columns,
        converted.alias("converted"),
    )


def clean_events(events: DataFrame) -> DataFrame:
    """Drop events with a null user or timestamp. Deduplicate on all columns, because event IDs are reused."""
    return events.dropna(subset=["user_id", "ts"]).distinct()


def with_event_counters(events: DataFrame) -> DataFrame:
    """Add an ``event_count`` of 1 and a 0/1 ``<type>_count`` indicator for each counted event type."""
    indicators = {
        f"{event_type}_count": col("event_type").eqNullSafe(event_type).cast("long")
        for event_type in COUNTED_TYPES
    }
    return events.withColumns({"event_count": lit(1).cast("long"), **indicators})
