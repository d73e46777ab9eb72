"""Tests that approximate jobs match exact results within their stated error bounds."""

import math
from decimal import Decimal

import pytest

from martwright.plans.sales.estimates import (
    PERCENTILES,
    approx_distinct_customers,
    approx_receipt_percentiles,
    approx_source_profile,
)
from tests.support import query, collect_sorted, make_till_line, write_feeds


@pytest.fixture(params=["large_source", "awkward_source", "empty_source"])
def source(request):
    return request.getfixturevalue(request.param)


def test_distinct_customer_counts_are_within_tolerance_at_every_cube_level(
    spark, source
):
    counts_sql = """SELECT store_code, month_key, count(DISTINCT customer_key)
        FROM (SELECT *, strftime(sold_at, '%Y%m')::INT AS month_key FROM till_lines WHERE customer_key IS NOT NULL)
        GROUP BY CUBE (store_code, month_key) HAVING count(*) > 0"""
    exact = {
        (store, month): count
        for store, month, count in query(source, counts_sql).fetchall()
    }
    approx = {
        (store, month): count
        for store, month, count in approx_distinct_customers(spark, source).collect()
    }

    assert approx.keys() == exact.keys()
    assert all(
        abs(approx[group] - count) <= max(0.05 * count, 2)
        for group, count in exact.items()
    )


def test_percentiles_are_receipt_amounts_within_rank_tolerance(spark, source):
    receipts_sql = """SELECT store_code, list(amount ORDER BY amount) FROM (
        SELECT store_code, coalesce(sum(quantity_sold::DECIMAL(20, 0) * unit_price), 0) AS amount
        FROM (SELECT DISTINCT * FROM till_lines) GROUP BY store_code, receipt_no) GROUP BY store_code"""
    exact = dict(query(source, receipts_sql).fetchall())
    stores = approx_receipt_percentiles(spark, source).collect()

    assert {row.store_code: row.receipt_count for row in stores} == {
        store: len(exact[store]) for store in exact
    }
    for row in stores:
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in PERCENTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * row.receipt_count), 1)
            assert (
                row[name]
                in exact[row.store_code][
                    min_rank - 1 : math.ceil((quantile + 0.005) * row.receipt_count)
                ]
            )


def test_percentiles_preserve_decimal_precision_for_large_amounts(spark, tmp_path):
    quantity = 2**31 - 1
    price = Decimal("99999999.99")
    source = write_feeds(
        tmp_path,
        till_lines=[make_till_line(1, quantity_sold=quantity, unit_price=price)],
    )

    assert collect_sorted(approx_receipt_percentiles(spark, source)) == [
        ("S01", 1, *[quantity * price] * 3)
    ]


def test_profile_has_exact_null_counts_and_approximate_distinct_counts(spark, source):
    profiles = approx_source_profile(spark, source).collect()

    assert [row.column_name for row in profiles] == query(
        source, "FROM till_lines"
    ).columns
    for name, row_count, null_count, approx_distinct in profiles:
        exact_sql = f"SELECT count(*), count(*) - count({name}), count(DISTINCT {name}) FROM till_lines"
        [(exact_rows, exact_nulls, exact_distinct)] = query(
            source, exact_sql
        ).fetchall()
        assert (row_count, null_count) == (exact_rows, exact_nulls)
        assert abs(approx_distinct - exact_distinct) <= 0.05 * exact_distinct
