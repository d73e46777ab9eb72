"""Tests that every job with a reference SQL query returns exactly the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from martwright.catalog import get_jobs, get_reference_sql
from tests.support import ARBITRARY_SURROGATE_KEYS, assert_matches_sql

JOBS = get_jobs()


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected test cases. Jobs on small tables mostly wait, so they run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["source"]): pool.submit(
            JOBS[case["name"]], spark, request.getfixturevalue(case["source"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("source", ["usual_source", "awkward_source", "empty_source"])
@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if get_reference_sql(job)]
)
def test_job_matches_reference_sql(results, request, name, source):
    source_dir = request.getfixturevalue(source)
    result_df = results[name, source].result()
    surrogate_keys = ARBITRARY_SURROGATE_KEYS.get(name, {})

    assert_matches_sql(result_df.drop(*surrogate_keys), JOBS[name], source_dir)
    for key_column, natural_key_columns in surrogate_keys.items():
        pairs = {
            (row[0], row[1:])
            for row in result_df.select(key_column, *natural_key_columns).collect()
        }
        assert (
            len(pairs)
            == len({key for key, _ in pairs})
            == len({natural_key for _, natural_key in pairs})
        )
        assert all(key > 0 for key, _ in pairs)
        assert dict(result_df.dtypes)[key_column] == "bigint"


@pytest.mark.parametrize("name", ["star_schema_build", "category_sales_totals"])
def test_revenue_reports_are_sorted_descending_with_nulls_last(
    spark, awkward_source, name
):
    revenues = [
        row.total_revenue for row in JOBS[name](spark, awkward_source).collect()
    ]
    non_null_revenues = sorted(
        (revenue for revenue in revenues if revenue is not None), reverse=True
    )
    assert revenues == non_null_revenues + [None] * (
        len(revenues) - len(non_null_revenues)
    )


def test_status_report_is_sorted_by_order_id(spark, awkward_source):
    order_ids = [
        row.order_id
        for row in JOBS["order_status_report"](spark, awkward_source).collect()
    ]
    assert order_ids == sorted(order_ids)
