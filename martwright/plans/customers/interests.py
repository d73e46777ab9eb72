"""Customer interests, modelled as a time-varying multivalued dimension."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, isnotnull, when, year

from martwright.catalog import job
from martwright.functions.money import line_amount, money_or_zero
from martwright.operators.bridges import (
    aggregate_bridged_revenue,
    build_equal_weight_bridge,
    to_member_set,
    unbalanced_groups,
    weight,
)
from martwright.operators.keys import resolve_surrogate_key
from martwright.plans.customers.changes import DELETE_OP, read_timeline
from martwright.plans.sales.lines import with_customer_state
from martwright.runtime import run_concurrently
from martwright.sources.feeds import CUSTOMER_FEED, TILL_LINES
from martwright.warehouse import TableSpec, Warehouse
from martwright.warehouse.dimensions import insert_new_combinations

DIM_INTEREST_GROUP = TableSpec(
    name="dim_interest_group",
    grain="one set of interests",
    columns="group_key bigint NOT NULL, interest_set array<string> NOT NULL",
    key=("interest_set",),
    surrogate_key="group_key",
)
BRIDGE_INTEREST_GROUP = TableSpec(
    name="bridge_interest_group",
    grain="one interest in one group",
    columns="""group_key bigint NOT NULL, interest string NOT NULL, share bigint NOT NULL,
        total_share bigint NOT NULL, weight double NOT NULL""",
    key=("group_key", "interest"),
    checks={
        "has groups whose weights do not add up to 1": partial(
            unbalanced_groups, key="group_key"
        )
    },
)
CHANGE_GROUPS = TableSpec(
    name="customer_change_interest_groups",
    grain="one customer change that names at least one interest",
    columns="change_seq bigint NOT NULL, customer_key bigint NOT NULL, group_key bigint NOT NULL",
    key=("change_seq",),
)


@job
def interest_group_bridge(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write one weighted group per distinct interest set, and return the bridge table with group usage statistics.

    Customers with the same interests share a group, which keeps the table far smaller than a
    per-customer bridge. Each change is stored with its group key.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    changes = (
        CUSTOMER_FEED.read(spark, source_dir)
        .filter(col("op") != DELETE_OP)
        .select(
            "change_seq",
            "customer_key",
            to_member_set("interests").alias("interest_set"),
        )
        .filter(isnotnull("interest_set"))
    )
    groups = insert_new_combinations(warehouse.table(DIM_INTEREST_GROUP), changes)
    keyed_changes = resolve_surrogate_key(
        changes, groups, ["interest_set"], "group_key", on_missing="fail"
    )
    bridge = warehouse.table(BRIDGE_INTEREST_GROUP)
    change_groups = warehouse.table(CHANGE_GROUPS)
    run_concurrently(
        spark,
        lambda: bridge.replace(
            build_equal_weight_bridge(groups, "interest_set", "interest").withColumn(
                "weight", weight()
            )
        ),
        lambda: change_groups.replace(
            CUSTOMER_FEED.once(keyed_changes, "customer_key", "group_key")
        ),
    )
    group_usage = (
        change_groups.read()
        .groupBy("group_key")
        .agg(
            F.min("change_seq").alias("first_change_seq"),
            count_distinct("customer_key").alias("customer_count"),
        )
    )
    member_count = col("total_share").cast("int").alias("member_count")
    bridge_with_usage = bridge.read().join(group_usage, "group_key")
    return bridge_with_usage.select(
        "first_change_seq",
        "interest",
        "group_key",
        member_count,
        "weight",
        "customer_count",
    )


@job
def dated_bridge_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Aggregate yearly revenue by the customer's interests as of the sale date.

    ``weighted_revenue`` allocates each sale equally across interests and sums to the yearly total, while
    ``impact_revenue`` credits every interest in full. Sales with no interests are grouped under a null interest.
    """
    interest_set = when(~col("is_deleted"), to_member_set("interests")).alias(
        "interest_set"
    )
    states = read_timeline(spark, source_dir, "interests").select(
        "customer_key", "valid_from", interest_set
    )
    sales = with_customer_state(TILL_LINES.read(spark, source_dir), states).withColumn(
        "sale_year", year("sale_day")
    )
    bridged_sales = build_equal_weight_bridge(
        sales.withColumn("amount", money_or_zero(line_amount())),
        "interest_set",
        "interest",
    )
    return aggregate_bridged_revenue(
        bridged_sales, ["sale_year", "interest"], "amount", count_as="line_count"
    )
