"""Order message ingestion: dependent tables with data quality expectations, and shipment JSON parsing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from martwright.catalog import job
from martwright.operators.quality import QualityRule
from martwright.plans.orders.process import HAS_DATE, KNOWN_STATUS, ORDER_PROCESS
from martwright.sources.feeds import ORDER_EVENTS
from martwright.sources.json_records import parse_json_records
from martwright.warehouse import TableSpec, Warehouse
from martwright.warehouse.flow import DerivedTable, refresh_tables

# ``insured`` was added later; older messages lack it.
SHIPMENT_FIELDS = {"carrier": "string", "weight_g": "bigint", "insured": "boolean"}

SHIPMENT_DETAILS = TableSpec(
    name="shipment_details",
    grain="one shipped message",
    columns="""event_id bigint NOT NULL, order_id string NOT NULL, parse_state string NOT NULL,
        carrier string, weight_g bigint, insured boolean""",
    key=("event_id",),
)
UNPARSED_SHIPMENT_DETAILS = TableSpec(
    name="shipment_details_unparsed",
    grain="one shipped message whose details are malformed or wrongly typed",
    columns="event_id bigint NOT NULL, parse_state string NOT NULL, details string NOT NULL",
    key=("event_id",),
)


def _order_dates(messages: DataFrame) -> DataFrame:
    return ORDER_PROCESS.combine(ORDER_PROCESS.as_progress(messages))


def _daily_orders(order_dates: DataFrame) -> DataFrame:
    counts = [
        count("*").alias("order_count"),
        count("delivered_on").alias("delivered_count"),
    ]
    return order_dates.groupBy("ordered_on").agg(*counts)


ORDER_TABLES = (
    DerivedTable(
        TableSpec(
            "messages", "one usable order message", ORDER_EVENTS.columns, ("event_id",)
        ),
        inputs=[ORDER_EVENTS.name],
        build=lambda events: events,
        rules=[
            QualityRule("has_order_id", "order_id IS NULL", "fail"),
            HAS_DATE,
            KNOWN_STATUS,
        ],
    ),
    DerivedTable(
        TableSpec(
            "order_dates",
            "one placed order",
            "order_id string NOT NULL, ordered_on date NOT NULL, paid_on date, shipped_on date, delivered_on date",
            ("order_id",),
        ),
        inputs=["messages"],
        build=_order_dates,
        rules=[
            QualityRule("was_placed", "ordered_on IS NULL"),
            QualityRule("ships_after_order", "shipped_on < ordered_on", "warn"),
        ],
    ),
    DerivedTable(
        TableSpec(
            "daily_orders",
            "one day on which orders were placed",
            "ordered_on date NOT NULL, order_count bigint NOT NULL, delivered_count bigint NOT NULL",
            ("ordered_on",),
        ),
        inputs=["order_dates"],
        build=_daily_orders,
        rules=[QualityRule("all_delivered", "delivered_count < order_count", "warn")],
    ),
)


@job
def dependent_tables_with_expectations(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Refresh three order tables in dependency order and return checked and failed row counts per rule."""
    sources = {ORDER_EVENTS.name: ORDER_EVENTS.read(spark, source_dir)}
    return refresh_tables(Warehouse(spark, warehouse_dir), sources, ORDER_TABLES).drop(
        "run_id"
    )


@job
def shipment_details_ingest(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse the JSON details of ``shipped`` messages into typed columns, then store and return them.

    No messages are dropped. Raw JSON that is malformed or does not match the schema is stored in a
    separate table, so it can be reparsed once the producer or the schema is fixed.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    shipped = ORDER_EVENTS.read(spark, source_dir).filter(col("status") == "shipped")
    details_table = warehouse.table(SHIPMENT_DETAILS)
    details_table.replace(parse_json_records(shipped, "details", SHIPMENT_FIELDS))
    # Joining the few parse failures back to the source is much cheaper than reparsing every message.
    failures = (
        details_table.read()
        .filter(col("parse_state").isin("malformed", "rescued"))
        .select("event_id", "parse_state")
    )
    warehouse.table(UNPARSED_SHIPMENT_DETAILS).replace(
        shipped.join(failures, "event_id")
    )
    return details_table.read()
