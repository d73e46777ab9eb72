"""Customer dimensions with one row per customer: slowly changing dimension (SCD) Types 0, 1 and 3."""

from pyspark.sql import DataFrame, SparkSession

from martwright.catalog import job
from martwright.operators import scd
from martwright.plans.customers.changes import read_timeline
from martwright.warehouse import TableSpec, Warehouse
from martwright.warehouse.dimensions import upsert_changed_rows

DIM_CUSTOMER_ORIGINAL = TableSpec(
    name="dim_customer_original",
    grain="one customer, as first known",
    columns="""customer_key bigint NOT NULL, first_date date NOT NULL,
        original_segment string, original_city string, original_credit_score int""",
    key=("customer_key",),
)
DIM_CUSTOMER_LATEST = TableSpec(
    name="dim_customer_latest",
    grain="one customer, as last known",
    columns="""customer_key bigint NOT NULL, customer_name string, segment string, city string,
        updated_on date NOT NULL, is_deleted boolean NOT NULL""",
    key=("customer_key",),
)
DIM_CUSTOMER_PRIOR = TableSpec(
    name="dim_customer_prior_segment",
    grain="one customer, with the last change of segment",
    columns="customer_key bigint NOT NULL, current_segment string, prior_segment string, changed_on date",
    key=("customer_key",),
)


@job
def customer_scd0_original(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """SCD Type 0: write and return each customer's attributes as of their earliest effective date."""
    attributes = ("segment", "city", "credit_score")
    original = scd.get_original_values(
        read_timeline(spark, source_dir, *attributes), "customer_key"
    )
    column_renames = {
        "valid_from": "first_date",
        **{name: f"original_{name}" for name in attributes},
    }
    return _write_dimension(
        Warehouse(spark, warehouse_dir),
        DIM_CUSTOMER_ORIGINAL,
        original.withColumnsRenamed(column_renames),
    )


@job
def customer_scd1_overwrite(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """SCD Type 1: write and return each customer's latest effective attributes. Deletes are applied as soft deletes."""
    latest = scd.get_latest_values(
        read_timeline(spark, source_dir, "customer_name", "segment", "city"),
        "customer_key",
    )
    customers = latest.withColumnRenamed("valid_from", "updated_on")
    return _write_dimension(
        Warehouse(spark, warehouse_dir), DIM_CUSTOMER_LATEST, customers
    )


@job
def customer_scd3_prior_value(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """SCD Type 3: write and return each customer's current segment and previous distinct segment."""
    customers = scd.get_prior_values(
        read_timeline(spark, source_dir, "segment"), "customer_key", "segment"
    )
    return _write_dimension(
        Warehouse(spark, warehouse_dir), DIM_CUSTOMER_PRIOR, customers
    )


def _write_dimension(warehouse: Warehouse, spec: TableSpec, df: DataFrame) -> DataFrame:
    dimension = warehouse.table(spec)
    upsert_changed_rows(dimension, df)
    return dimension.read()
