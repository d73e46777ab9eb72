"""Read the customer change data capture (CDC) feed and maintain a replica of the source table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.catalog import job
from martwright.operators import scd
from martwright.operators.merge import get_superseding_changes
from martwright.sources.batches import Batch, yearly_batches
from martwright.sources.feeds import CUSTOMER_FEED
from martwright.warehouse import Load, StoredTable, TableSpec, Warehouse

DELETE_OP = "D"

CUSTOMER_REPLICA = TableSpec(
    name="customer_replica",
    grain="the last committed change of one customer, which may be a delete",
    columns="""customer_key bigint NOT NULL, change_seq bigint NOT NULL, op string NOT NULL,
        customer_name string, segment string, city string, income int, credit_score int""",
    key=("customer_key",),
    sort_by_key=True,
)


@job
def customer_apply_changes(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the CDC feed to the customer replica, one load per arrival year, and return the active customers.

    Source commit order determines the latest change, regardless of arrival order. A restart skips completed loads.
    """
    replica = Warehouse(spark, warehouse_dir).table(CUSTOMER_REPLICA)
    for batch in read_yearly_change_batches(spark, source_dir):
        merge_into_replica(replica, batch.rows, batch.load_id)
    return get_active_customers(replica)


def merge_into_replica(replica: StoredTable, changes: DataFrame, load_id: str) -> Load:
    """Upsert changes that are newer than the replica's rows. Deletes are stored as tombstones."""
    return replica.upsert(
        get_superseding_changes(
            replica.read_near(changes), changes, replica.spec.key, "change_seq"
        ),
        load_id,
    )


def get_active_customers(replica: StoredTable) -> DataFrame:
    """Return the replica without deleted customers, matching the source table."""
    return replica.read().filter(col("op") != DELETE_OP).drop("op")


def read_yearly_change_batches(spark: SparkSession, source_dir: str) -> list[Batch]:
    """Read the change feed as one batch per arrival year."""
    return yearly_batches(
        CUSTOMER_FEED.read(spark, source_dir), "received_at", "change_seq"
    )


def build_customer_timeline(changes: DataFrame, *attributes: str) -> DataFrame:
    """Build a timeline of ``attributes``, keeping the last committed change per customer and effective date."""
    return scd.build_change_timeline(
        changes,
        "customer_key",
        "effective_date",
        "change_seq",
        col("op") == DELETE_OP,
        attributes,
    )


def read_timeline(spark: SparkSession, source_dir: str, *attributes: str) -> DataFrame:
    """Read the full change feed and apply :func:`build_customer_timeline`."""
    return build_customer_timeline(CUSTOMER_FEED.read(spark, source_dir), *attributes)
