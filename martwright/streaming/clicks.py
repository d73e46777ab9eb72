"""Streaming sessionization of click events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from martwright.catalog import register_stream, job
from martwright.functions.dates import date_key, month_key
from martwright.operators.sessions import build_activity_spans, compute_session_changes
from martwright.plans.clickstream.visits import (
    SESSION_GAP,
    clean_events,
    with_event_counters,
)
from martwright.sources.feeds import CLICK_EVENTS
from martwright.streaming.runner import (
    create_backfill_stream,
    record_new_rows,
    start_stream,
)
from martwright.warehouse import DELETED, TableSpec, Warehouse

FACT_SESSION = TableSpec(
    name="fact_session",
    grain="one visit of one user, possibly still going on",
    columns="""user_id bigint NOT NULL, session_start timestamp_ntz NOT NULL, session_end timestamp_ntz NOT NULL,
        event_count bigint NOT NULL, purchase_count bigint NOT NULL""",
    key=("user_id", "session_start"),
)
COUNTED_EVENTS = TableSpec(
    name="fact_session_events",
    grain="one event that the sessions include",
    columns=f"{CLICK_EVENTS.columns}, date_key int NOT NULL, month_key int NOT NULL",
    key=("event_id", "ts", "user_id", "event_type", "value", "props"),
    partition_by="month_key",
    search_by="date_key",
)
_MEASURE_AGGREGATIONS = {"event_count": F.sum, "purchase_count": F.sum}


@job
def stream_click_sessions(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Sessionize the full click event stream and return all sessions, including open ones."""
    warehouse = Warehouse(spark, warehouse_dir)
    sessions = warehouse.table(FACT_SESSION)
    keep_sessions(
        warehouse, create_backfill_stream(sessions, CLICK_EVENTS, source_dir)
    ).awaitTermination()
    return sessions.read()


@register_stream(CLICK_EVENTS)
def keep_sessions(
    warehouse: Warehouse, events: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start a query that incrementally updates user sessions. Events may arrive out of order.

    New events are merged with their users' existing sessions rather than with historical events. If
    an event bridges two sessions, they are merged and the later session's row is deleted.
    """
    sessions = warehouse.table(FACT_SESSION)
    dedup_table = warehouse.table(COUNTED_EVENTS)

    def apply_batch(batch_df: DataFrame, load_id: str) -> None:
        dated_events = clean_events(batch_df).withColumns(
            {"date_key": date_key("ts"), "month_key": month_key("ts")}
        )
        new_events = record_new_rows(dedup_table, dated_events, load_id)
        existing_sessions = sessions.read_matching(new_events.select("user_id"))
        spans = build_activity_spans(
            with_event_counters(new_events),
            "user_id",
            "ts",
            SESSION_GAP,
            _MEASURE_AGGREGATIONS,
        )
        changes = compute_session_changes(
            existing_sessions, spans, "user_id", SESSION_GAP, _MEASURE_AGGREGATIONS
        )
        sessions.upsert(changes.withColumnRenamed("is_absorbed", DELETED), load_id)

    return start_stream(events, sessions, apply_batch, every)
