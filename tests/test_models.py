"""Tests for the ML jobs: holdout accuracy, no leakage of future data, and reproducibility."""

import datetime as dt
import math
from decimal import Decimal

import numpy as np
import pytest

from martwright.plans.customers.behaviour import (
    BEHAVIOUR_COLUMNS,
    customer_behaviour_clusters,
    customer_behaviour_tags,
    assign_clusters,
)
from martwright.plans.orders.delivery_model import delivery_days_model
from martwright.plans.sales.forecast import weekly_demand_forecast
from martwright.warehouse.model_errors import MODEL_ERRORS
from tests.support import (
    assert_same_rows,
    query,
    collect_sorted,
    make_till_line,
    write_feeds,
)

ORDERS_SQL = """
    SELECT order_id, arg_max(event_date, event_id) FILTER (status = 'ordered') AS ordered,
        arg_max(event_date, event_id) FILTER (status = 'delivered') AS delivered, delivered - ordered AS days
    FROM order_events WHERE event_date IS NOT NULL GROUP BY order_id"""
WEEKLY_UNITS_SQL = """
    WITH lines AS (SELECT DISTINCT *, date_trunc('week', sold_at)::DATE AS monday FROM till_lines),
    slots AS (SELECT product_code, unnest(range(1, 6))::INT AS age FROM product_master),
    weeks AS (SELECT *, (SELECT max(monday) FROM lines) - 7 * age AS monday FROM slots)
    SELECT product_code, yearweek(monday) AS week_key, age, coalesce(sum(quantity_sold), 0) AS units
    FROM weeks LEFT JOIN lines USING (product_code, monday) WHERE monday IS NOT NULL GROUP BY ALL"""

with_generated_sources = pytest.mark.parametrize(
    "source", ["usual_source", "large_source"], indirect=True
)
odd = pytest.mark.parametrize(
    "source", ["awkward_source", "empty_source"], indirect=True
)


@pytest.fixture
def source(request):
    return request.getfixturevalue(request.param)


def is_valid_estimate(estimate):
    return math.isfinite(estimate) and estimate >= 0


@with_generated_sources
def test_clusters_explain_most_of_the_variance(spark, source):
    customers = customer_behaviour_clusters(spark, source).collect()
    features = np.log1p(
        np.array(
            [
                [max(float(row[name]), 0) for name in BEHAVIOUR_COLUMNS]
                for row in customers
            ]
        )
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.cluster for row in customers])

    assert set(labels) == set(range(5))
    inertia = sum(
        features[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in range(5)
    )
    assert inertia <= 0.35 * (features**2).sum()


@odd
def test_clusters_are_reproducible_by_retraining_or_from_saved_model(
    spark, source, warehouse, configure
):
    first_run_df = customer_behaviour_clusters(spark, source, warehouse.root)
    configure("spark.sql.shuffle.partitions", "3")
    behaviour_df = customer_behaviour_tags(spark, source).select(
        "customer_key", *BEHAVIOUR_COLUMNS
    )

    assert collect_sorted(first_run_df) == collect_sorted(
        customer_behaviour_clusters(spark, source)
    )
    assert collect_sorted(first_run_df) == collect_sorted(
        assign_clusters(warehouse, behaviour_df)
    )


@pytest.mark.parametrize("kinds", [1, 3, 5, 6])
def test_distinct_customer_profiles_get_separate_clusters_up_to_limit(
    spark, tmp_path, kinds
):
    prices = [Decimal(1)] * 300 + [Decimal(kind + 1) for kind in range(kinds)]
    lines = [
        make_till_line(i, customer_key=i, unit_price=price)
        for i, price in enumerate(prices)
    ]
    customers = customer_behaviour_clusters(
        spark, write_feeds(tmp_path, till_lines=lines)
    ).collect()

    assert len({(row.monetary, row.cluster) for row in customers}) == kinds
    assert {row.cluster for row in customers} == set(range(min(kinds, 5)))


@with_generated_sources
def test_delivery_model_beats_mean_baseline_on_holdout_orders(spark, source, warehouse):
    training_mean_sql = f"SELECT avg(days) FROM ({ORDERS_SQL}) WHERE year(ordered) < 2026 AND year(delivered) < 2026"
    [(mean_days,)] = query(source, training_mean_sql).fetchall()
    delivered = (
        delivery_days_model(spark, source, warehouse.root)
        .filter("actual_days >= 0")
        .collect()
    )
    model_mae = np.mean(
        [abs(row.actual_days - row.predicted_days) for row in delivered]
    )
    baseline_mae = np.mean([abs(row.actual_days - mean_days) for row in delivered])

    assert model_mae <= 0.7 * baseline_mae
    reported_metrics = warehouse.table(MODEL_ERRORS).read().drop("model").collect()
    assert_same_rows(
        reported_metrics, [(len(delivered), float(model_mae), float(baseline_mae))]
    )


@odd
def test_every_holdout_order_gets_a_prediction(spark, source):
    predictions = delivery_days_model(spark, source).collect()
    expected = query(
        source, f"SELECT order_id, days FROM ({ORDERS_SQL}) WHERE year(ordered) >= 2026"
    ).fetchall()

    assert_same_rows([row[:2] for row in predictions], expected)
    assert all(is_valid_estimate(row.predicted_days) for row in predictions)


def test_delivery_model_does_not_train_on_data_after_cutoff(spark, tmp_path):
    dates_by_order = {
        "old": ("2025-03-01", "2025-03-04"),
        "slow": ("2025-12-01", "2026-02-01"),
        "new": ("2026-01-01", "2026-03-01"),
    }
    events = [
        {
            "order_id": order_id,
            "status": status,
            "event_date": dt.date.fromisoformat(day),
        }
        for order_id, days in dates_by_order.items()
        for status, day in zip(("ordered", "delivered"), days)
    ]
    source = write_feeds(
        tmp_path, order_events=[{**row, "event_id": n} for n, row in enumerate(events)]
    )

    assert collect_sorted(delivery_days_model(spark, source)) == [("new", 59, 3.0)]


@with_generated_sources
def test_forecast_beats_naive_last_week_baseline(spark, source, warehouse):
    last_week = dict(
        query(
            source,
            f"SELECT product_code, units FROM ({WEEKLY_UNITS_SQL}) WHERE age = 5",
        ).fetchall()
    )
    forecasts = weekly_demand_forecast(spark, source, warehouse.root).collect()
    model_mae = np.mean(
        [abs(row.actual_units - row.forecast_units) for row in forecasts]
    )
    baseline_mae = np.mean(
        [abs(row.actual_units - last_week[row.product_code]) for row in forecasts]
    )

    assert model_mae <= baseline_mae
    assert sum(row.forecast_units for row in forecasts) == pytest.approx(
        sum(row.actual_units for row in forecasts), rel=0.3
    )
    reported_metrics = warehouse.table(MODEL_ERRORS).read().drop("model").collect()
    assert_same_rows(
        reported_metrics, [(len(forecasts), float(model_mae), float(baseline_mae))]
    )


@odd
def test_forecast_covers_every_product_and_is_deterministic(spark, source, configure):
    forecasts = collect_sorted(weekly_demand_forecast(spark, source))
    expected = query(
        source,
        f"SELECT product_code, week_key, units FROM ({WEEKLY_UNITS_SQL}) WHERE age < 5",
    ).fetchall()

    assert_same_rows([row[:3] for row in forecasts], expected)
    assert all(is_valid_estimate(row[3]) for row in forecasts)
    configure("spark.sql.shuffle.partitions", "3")
    assert forecasts == collect_sorted(weekly_demand_forecast(spark, source))


def test_forecast_extrapolates_constant_demand_and_ignores_holdout_sales(
    spark, tmp_path
):
    weekly_units = [10] * 20 + [9000] * 5
    lines = [
        make_till_line(
            week,
            sold_at=dt.datetime(2026, 1, 5) + dt.timedelta(weeks=week),
            quantity_sold=units,
        )
        for week, units in enumerate(weekly_units)
    ]
    products = [{"product_code": "P001"}, {"product_code": "never sold"}]
    forecast_df = weekly_demand_forecast(
        spark, write_feeds(tmp_path, till_lines=lines, product_master=products)
    )

    assert [
        row.forecast_units for row in sorted(forecast_df.collect())
    ] == pytest.approx([10] * 4 + [0] * 4)
