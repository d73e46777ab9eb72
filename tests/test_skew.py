"""Operators on skewed tables where one key holds a third of the rows, planned as if too large to broadcast."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from martwright.catalog import get_jobs
from martwright.operators.joins import lookup
from martwright.operators.sessions import build_activity_spans
from martwright.operators.temporal import join_as_of
from martwright.plans.orders.fulfilment import read_yearly_message_batches
from tests.support import get_physical_plan, collect_sorted

FACT_ROWS = 48_000
TASKS = 8


def make_skewed_facts(spark, hot_key, num_partitions=48):
    key_expr = f"IF(id % 3 = 0, {hot_key}, id % 5000) AS key"
    return spark.range(0, FACT_ROWS, numPartitions=num_partitions).selectExpr(
        "id", key_expr, "CAST(id % 700 AS INT) AS day"
    )


def max_partition_size(df):
    """Return the row count of the largest partition in the final stage."""
    return max(
        Counter(
            row.task for row in df.withColumn("task", spark_partition_id()).collect()
        ).values()
    )


@pytest.mark.parametrize(
    ("hot_key", "splits", "columns"),
    [("7", 48, "*"), ("NULL", 48, "*"), ("7", 1, "*"), ("7", 48, "key")],
    ids=["a value", "null", "all in one split", "exact copies"],
)
def test_lookup_distributes_hot_key_across_partitions(
    spark, as_if_large, hot_key, splits, columns
):
    fact_df = make_skewed_facts(spark, hot_key, splits).select(columns)
    dim_df = spark.range(4000).selectExpr("id AS key", "-id AS value")

    assert max_partition_size(fact_df.join(dim_df, "key", "left")) > FACT_ROWS / 3
    assert max_partition_size(lookup(fact_df, dim_df, ["key"])) < 2 * FACT_ROWS / TASKS


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how):
    fact_df = make_skewed_facts(spark, "7")
    dim_df = spark.range(4000).selectExpr("INT(id) AS key", "-id AS value")
    expected_df = fact_df.join(dim_df, "key", how)

    assert collect_sorted(
        lookup(fact_df, dim_df, ["key"], how).select(expected_df.columns)
    ) == collect_sorted(expected_df)


def test_dimension_is_broadcast_only_within_size_limit(spark):
    fact_df = spark.range(10**7).withColumnRenamed("id", "key")
    small_dim_plan, large_dim_plan = (
        get_physical_plan(
            lookup(fact_df, spark.range(size).toDF("key"), ["key"], "inner")
        )
        for size in (100, 10**9)
    )

    assert (
        "BroadcastHashJoin Inner" in small_dim_plan
        and "hashpartitioning" not in small_dim_plan
    )
    assert (
        "BroadcastHashJoin Inner" not in large_dim_plan
        and "SortMergeJoin Inner" in large_dim_plan
    )


def test_as_of_join_distributes_key_skewed_on_both_sides(spark, as_if_large):
    states_df = spark.range(700).selectExpr(
        "7L AS key", "INT(id) AS valid_from", "id AS value"
    )
    joined_df = join_as_of(make_skewed_facts(spark, "7"), states_df, "key", "day")

    assert max_partition_size(joined_df) < 2 * FACT_ROWS / TASKS
    assert joined_df.filter("key = 7 AND NOT value <=> day").isEmpty()


def test_high_volume_user_is_preaggregated_per_gap_interval_before_windowing(spark):
    events_df = spark.range(86_400).selectExpr(
        "1 AS user", "TIMESTAMP_NTZ'2026-01-01' + id * INTERVAL 1 SECOND AS ts"
    )

    assert (
        build_activity_spans(events_df, "user", "ts", dt.timedelta(hours=6), {}).count()
        == 4
    )


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("money_cast", "EqualTo(move_type,sale)", "po_number"),
        (
            "promoted_zero_sellers",
            "GreaterThanOrEqual(sold_at,2026-06-17T00:00)",
            "receipt_no",
        ),
        ("stock_on_hand_at_week", "LessThanOrEqual(move_date,2026-06-28)", "suppliers"),
        ("freight_allocation", "EqualTo(status,ordered)", "details"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, usual_source, name, pushed, unread
):
    plan = get_physical_plan(get_jobs()[name](spark, usual_source))

    assert pushed in plan and unread not in plan


def test_yearly_batch_pushes_down_year_filter(spark, usual_source):
    batch = read_yearly_message_batches(spark, usual_source)[0]

    assert f"LessThan(received_at,{batch.period + 1}-01-01T00:00)" in get_physical_plan(
        batch.rows
    )
