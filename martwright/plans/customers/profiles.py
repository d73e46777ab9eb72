"""Profile mini-dimension that splits rapidly changing attributes out of the customer dimension: SCD Types 4 and 5."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from martwright.catalog import job
from martwright.functions.money import money_or_zero
from martwright.functions.text import Bands
from martwright.operators import scd
from martwright.operators.keys import resolve_surrogate_key
from martwright.operators.star import star_join
from martwright.plans.customers.changes import read_timeline
from martwright.plans.customers.dated_sales import build_line_facts_as_of
from martwright.plans.sales.lines import line_fact_spec, line_totals
from martwright.runtime import materialize
from martwright.sources.feeds import TILL_LINES
from martwright.warehouse import TableSpec, Warehouse
from martwright.warehouse.dimensions import insert_new_combinations

PROFILE_BANDS = {
    "income_band": (
        "income",
        Bands(labels=("low", "middle", "high"), limits=(30_000, 70_000)),
    ),
    "credit_band": (
        "credit_score",
        Bands(labels=("poor", "fair", "good"), limits=(580, 740)),
    ),
}

DIM_PROFILE = TableSpec(
    name="dim_customer_profile",
    grain="one combination of income band and credit band",
    columns="income_band string NOT NULL, credit_band string NOT NULL, profile_key bigint NOT NULL",
    key=tuple(PROFILE_BANDS),
    surrogate_key="profile_key",
)
DIM_CUSTOMER_PROFILED = TableSpec(
    name="dim_customer_profiled",
    grain="one customer who is not deleted",
    columns="""customer_key bigint NOT NULL, customer_name string, current_profile_key bigint NOT NULL,
        profiles_held int NOT NULL""",
    key=("customer_key",),
)
FACT_PROFILED_LINES = line_fact_spec(
    "fact_sales_line_profiled", "customer_key bigint, profile_key bigint NOT NULL"
)


@job
def customer_scd4_mini_dimension(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """SCD Type 4: assign each sales line its customer's profile key as of the sale date, and aggregate sales by profile.

    Lines without a profile are stored with the unknown member key and excluded from the result.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    profiles, timeline = _load_profiles_and_timeline(warehouse, source_dir)
    profile_history = timeline.select("customer_key", "valid_from", "profile_key")
    fact = warehouse.table(FACT_PROFILED_LINES)
    fact.replace(
        build_line_facts_as_of(
            TILL_LINES.read(spark, source_dir), profile_history, "profile_key"
        )
    )
    sales = profiles.join(
        fact.read().groupBy("profile_key").agg(*line_totals()), "profile_key", "left"
    )
    return sales.select(
        *DIM_PROFILE.names, "line_count", money_or_zero("revenue").alias("revenue")
    ).fillna(0)


@job
def customer_scd5_current_profile(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """SCD Type 5: write each customer's current profile key, and return the customers with their profile bands."""
    warehouse = Warehouse(spark, warehouse_dir)
    profiles, timeline = _load_profiles_and_timeline(
        warehouse, source_dir, "customer_name"
    )
    customers = warehouse.table(DIM_CUSTOMER_PROFILED)
    current_profiles = scd.get_current_profiles(timeline, "customer_key", "profile_key")
    customers.replace(
        current_profiles.withColumnRenamed("profile_key", "current_profile_key")
    )
    outrigger = {
        "current_profile_key": profiles.withColumnRenamed(
            "profile_key", "current_profile_key"
        )
    }
    return star_join(customers.read(), outrigger, DIM_PROFILE.key).select(
        "customer_key",
        "customer_name",
        "current_profile_key",
        *DIM_PROFILE.key,
        "profiles_held",
    )


def _load_profiles_and_timeline(
    warehouse: Warehouse, source_dir: str, *attributes: str
) -> tuple[DataFrame, DataFrame]:
    """Load all observed profiles. Return them and the timeline with a ``profile_key`` (the unknown key for deletes)."""
    banded_attributes = [attribute for attribute, _ in PROFILE_BANDS.values()]
    timeline = read_timeline(
        warehouse.spark, source_dir, *banded_attributes, *attributes
    )
    banded_timeline = materialize(
        scd.with_profile_bands(timeline, PROFILE_BANDS).drop(*banded_attributes)
    )
    profiles = insert_new_combinations(
        warehouse.table(DIM_PROFILE), banded_timeline.filter(~col("is_deleted"))
    )
    return profiles, resolve_surrogate_key(
        banded_timeline, profiles, DIM_PROFILE.key, "profile_key"
    ).drop(*DIM_PROFILE.key)
