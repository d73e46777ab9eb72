"""Tests for the generic operators, checked against plain Python on small random tables and hand-computed cases."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate, combinations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit

from martwright.operators import hierarchy, scd
from martwright.operators.additivity import (
    Additivity,
    AdditivityError,
    Measure,
    sum_additive_measures,
)
from martwright.operators.affinity import find_frequent_pairs
from martwright.operators.allocation import allocate
from martwright.operators.bridges import unbalanced_groups
from martwright.operators.keys import assign_surrogate_keys, resolve_surrogate_key
from martwright.operators.merge import (
    WhenMatched,
    get_superseding_changes,
    merge_changes,
    source,
    target,
)
from martwright.operators.ordering import compute_exact_quantiles, with_running_totals
from martwright.operators.quality import (
    compute_content_digest,
    find_missing_or_duplicate_ids,
)
from martwright.operators.temporal import join_as_of, merge_periods
from martwright.plans.inventory.snapshots import pairs_with_uneven_weeks
from tests.support import make_df, collect_sorted


@pytest.fixture
def dice():
    return random.Random(5)


@pytest.mark.parametrize("dense", [True, False])
def test_surrogate_keys_are_independent_of_partitioning(spark, as_if_large, dense):
    def assign_keys(num_partitions):
        df = (
            spark.range(9000)
            .selectExpr("format_string('C%05d', id) AS code")
            .repartition(num_partitions)
        )
        return [
            key
            for _, key in sorted(
                assign_surrogate_keys(
                    df, ["code"], "key", after=10, dense=dense
                ).collect()
            )
        ]

    keys = assign_keys(3)
    assert keys == assign_keys(7)
    assert len(set(keys)) == 9000 and min(keys) > 10
    assert (keys == list(range(11, 9011))) == dense


def test_unmatched_natural_key_resolves_to_unknown_or_null_or_raises(spark):
    fact_df = make_df(spark, "code string", [("a",), ("A",), (None,)])
    dim_df = make_df(spark, "code string, key bigint", [("a", 1)])

    assert collect_sorted(resolve_surrogate_key(fact_df, dim_df, ["code"], "key")) == [
        ("A", -1),
        ("a", 1),
        (None, -1),
    ]
    assert collect_sorted(
        resolve_surrogate_key(fact_df, dim_df, ["code"], "key", "null")
    ) == [("A", None), ("a", 1), (None, None)]
    with pytest.raises(SparkRuntimeException, match="no key for"):
        resolve_surrogate_key(fact_df, dim_df, ["code"], "key", "fail").collect()


def test_merge_applies_first_matching_clause(spark):
    target_df = make_df(
        spark, "id int, amount int", [(1, 10), (2, 20), (3, 30), (4, 40), (5, 50)]
    )
    source_df = make_df(
        spark, "id int, amount int", [(1, 500), (2, 5), (3, None), (4, 0), (6, 60)]
    )
    clauses = [
        WhenMatched({"amount": lit(None)}, source("amount") > 100),
        WhenMatched(
            {"amount": target("amount") + source("amount")}, source("amount") >= 0
        ),
    ]

    assert collect_sorted(merge_changes(target_df, source_df, ["id"], clauses)) == [
        (1, None),
        (2, 25),
    ]
    assert collect_sorted(
        merge_changes(target_df, source_df, ["id"], clauses, insert=True)
    ) == [(1, None), (2, 25), (6, 60)]


def test_running_totals_and_quantiles_are_exact_across_partitions(
    spark, as_if_large, dice
):
    values = [dice.choice([0, 0, dice.randint(-50, 50)]) for _ in range(500)]
    df = make_df(spark, "id int, value int", enumerate(values)).repartition(5)

    totals_df = with_running_totals(df, ["id"], {"so_far": "value"})
    assert [row.so_far for row in sorted(totals_df.collect())] == list(
        accumulate(values)
    )
    positions = [i * 499 // 7 for i in range(1, 7)]
    expected = {
        "id": positions,
        "value": [sorted(values)[position] for position in positions],
    }
    assert compute_exact_quantiles(df, ["value", "id"], 7) == expected


def test_join_as_of_matches_version_valid_at_fact_time(spark, dice):
    versions = [
        (key, start, start + 2)
        for key in (1, 2)
        for start in dice.sample(range(0, 99, 3), 16 + key % 2)
    ]
    facts = [(key, day) for key in (1, 2, 3, None) for day in (*range(-1, 101), None)]
    joined_df = join_as_of(
        make_df(spark, "key int, day int", facts),
        make_df(spark, "key int, valid_from int, valid_to int", versions),
        "key",
        "day",
        until="valid_to",
    )
    valid_from = {
        (key, day): start for key, start, end in versions for day in range(start, end)
    }

    assert Counter(row[:3] for row in joined_df.collect()) == Counter(
        (*fact, valid_from.get(fact)) for fact in facts
    )


def test_merged_periods_cover_each_day_exactly_once(spark, dice):
    starts = [(dice.randrange(3), dice.randrange(150)) for _ in range(80)]
    periods = [
        (key, first, first + dice.choice([0, 1, 2, 15])) for key, first in starts
    ]
    merged_df = merge_periods(
        make_df(spark, "key int, first int, last int", periods),
        ["key"],
        "first",
        "last",
    )

    def expand_to_days(ranges):
        return [
            (key, day) for key, first, last in ranges for day in range(first, last + 1)
        ]

    assert sorted(expand_to_days(merged_df.collect())) == sorted(
        set(expand_to_days(periods))
    )


def test_allocations_sum_to_total_and_are_within_a_cent_of_pro_rata(spark, dice):
    amounts = {header: Decimal(dice.randint(-9999, 9999)) / 100 for header in range(60)}
    weights = {
        header: dice.choices([0, 0, -4, None, 1, 3, 7], k=dice.randint(1, 6))
        for header in amounts
    }
    rows = [
        (header, n, amounts[header], weight)
        for header in amounts
        for n, weight in enumerate(weights[header])
    ]
    lines_df = make_df(
        spark, "header int, n int, amount decimal(10,2), weight int", rows
    )
    allocated = sorted(
        allocate(lines_df, ["header"], "n", "amount", col("weight"), "part").collect()
    )

    for header, amount in amounts.items():
        parts = [row.part for row in allocated if row.header == header]
        effective_weights = [max(weight or 0, 0) for weight in weights[header]]
        effective_weights = (
            effective_weights
            if any(effective_weights)
            else [1] * len(effective_weights)
        )
        assert sum(parts) == amount
        for part, effective_weight in zip(parts, effective_weights, strict=True):
            assert abs(
                Fraction(part)
                - Fraction(amount) * effective_weight / sum(effective_weights)
            ) < Fraction(1, 100)


@pytest.mark.parametrize(("min_baskets", "block_size"), [(1, 4), (3, 4), (3, 1000)])
def test_frequent_pairs_are_exact_with_large_baskets(
    spark, dice, min_baskets, block_size
):
    baskets = [
        dice.sample(range(30), size)
        for size in [30, 25, 25, 12, 9, 5] + [1, 2, 3, 4] * 8
    ]
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(baskets)
        for item in items * 2
    ]
    pairs_df = find_frequent_pairs(
        make_df(spark, "basket int, item int", rows), min_baskets, block_size
    )
    counts = Counter(
        pair for items in baskets for pair in combinations(sorted(items), 2)
    )

    expected = sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    )
    assert (
        sorted(pairs_df.select("item_a", "item_b", "baskets_both").collect())
        == expected
    )


def test_deep_hierarchy_is_aggregated_without_transitive_closure(spark):
    depth = 1500
    edges_df = spark.range(depth).selectExpr(
        "id AS node", "nullif(id - 1, -1) AS parent", "2L AS cost"
    )
    totals_df = hierarchy.aggregate_subtrees(edges_df, ["cost"]).select(
        "node", "levels_below", "leaf_count", "cost"
    )

    assert sorted(totals_df.collect()) == [
        (node, depth - 1 - node, 1, 2 * (depth - node)) for node in range(depth)
    ]


def test_summing_non_additive_measure_raises(spark):
    with pytest.raises(AdditivityError, match="average"):
        sum_additive_measures(
            spark.range(1), ["id"], [Measure("id", Additivity.NON_ADDITIVE)]
        )
    with pytest.raises(ValueError, match="period"):
        Measure("balance", Additivity.SEMI_ADDITIVE)


def test_detects_overlapping_scd_versions(spark):
    versions = [
        (1, 0, 5, False),
        (1, 5, 9, True),
        (2, 0, 6, False),
        (2, 5, 9, True),
        (3, 0, 5, True),
        (3, 5, 9, True),
    ]
    history_df = make_df(
        spark, "key int, valid_from int, valid_to int, is_current boolean", versions
    )

    assert collect_sorted(
        scd.overlapping_versions(history_df, "key").select("key")
    ) == [(2,), (3,)]


def test_detects_bridge_groups_whose_weights_do_not_sum_to_one(spark):
    bridge_df = make_df(
        spark,
        "key int, share int, total_share int",
        [(1, 1, 3), (1, 2, 3), (2, 1, 3), (2, 1, 2)],
    )

    assert collect_sorted(unbalanced_groups(bridge_df, "key").select("key")) == [(2,)]


def test_detects_gaps_duplicates_and_missing_final_weeks_in_snapshot(spark):
    weeks = {1: [0, 1, 2], 2: [0, 2], 3: [0, 1], 4: [2], 5: [0, 0, 2], 6: [1, 2, 2]}
    rows = [
        (key, 1, dt.date(2025, 12, 22) + dt.timedelta(weeks=week))
        for key in weeks
        for week in weeks[key]
    ]
    snapshot_df = make_df(
        spark, "product_key int, store_key int, week_start date", rows
    )

    assert collect_sorted(
        pairs_with_uneven_weeks(snapshot_df).select("product_key")
    ) == [(2,), (3,), (5,), (6,)]


def test_merge_rejects_multiple_source_rows_for_one_target_row(spark):
    target_df = make_df(spark, "id int, n int", [(1, 0)])
    clauses = [WhenMatched({"n": source("n")})]

    def merge_rows(*rows):
        return collect_sorted(
            merge_changes(
                target_df, make_df(spark, "id int, n int", rows), ["id"], clauses
            )
        )

    assert merge_rows((1, 5), (2, 6), (2, 7)) == [(1, 5)]
    with pytest.raises(SparkRuntimeException, match='several source rows for {"id":1}'):
        merge_rows((1, 5), (1, 5))


def test_rejects_conflicting_changes_with_same_sequence_number(spark):
    schema = "id int, seq int, n int"

    def get_changes(*rows):
        return collect_sorted(
            get_superseding_changes(
                make_df(spark, schema, [(1, 1, 0)]),
                make_df(spark, schema, rows),
                ["id"],
                "seq",
            )
        )

    assert get_changes((1, 1, 0), (1, 2, 5), (1, 2, 5)) == [(1, 2, 5)]
    for rows in ([(1, 2, 5), (1, 2, None)], [(1, 1, 9)]):
        with pytest.raises(
            SparkRuntimeException, match="different changes with the same seq"
        ):
            get_changes(*rows)


def test_detects_missing_and_duplicate_ids(spark):
    def make_ids_df(*values):
        return make_df(spark, "id bigint", zip(values))

    violations_df = find_missing_or_duplicate_ids(
        make_ids_df(-1, 3, 3, 70, 71, 130), make_ids_df(-1, 3, 70, 130, 130, 200), "id"
    )
    assert sorted(violations_df.collect()) == [(64,), (128,), (192,)]


def test_digest_ignores_row_order_but_not_duplicates_or_null_positions(spark):
    def compute_digest(*rows):
        return compute_content_digest(make_df(spark, "a int, b int", rows))

    assert (
        compute_digest((1, None), (2, 2))
        == compute_digest((2, 2), (1, None))
        != compute_digest((None, 1), (2, 2))
    )
    assert compute_digest((1, 1), (1, 1), (2, 2)) != compute_digest(
        (1, 1), (2, 2), (2, 2)
    )
