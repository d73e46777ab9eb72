"""Test helpers for building source directories and comparing results."""

import datetime as dt
import io
import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import redirect_stdout
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.catalog import Job, get_reference_sql
from martwright.sources import feeds

FEEDS = {
    feed.name: feed for feed in vars(feeds).values() if isinstance(feed, feeds.Feed)
}
_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}

_VERSION_KEYS = {"version_key": ["customer_key", "version"]}
_PRODUCT_KEYS = {"product_key": ["product_code"]}
# Surrogate keys whose values are arbitrary, by job. Each must map one-to-one to the listed natural key columns.
ARBITRARY_SURROGATE_KEYS = {
    "customer_scd2_incremental": _VERSION_KEYS,
    "customer_scd2_rebuild": _VERSION_KEYS,
    "customer_scd4_mini_dimension": {"profile_key": ["income_band", "credit_band"]},
    "customer_scd5_current_profile": {
        "current_profile_key": ["income_band", "credit_band"]
    },
    "inferred_product_members": _PRODUCT_KEYS,
    "interest_group_bridge": {"group_key": ["first_change_seq"]},
    "junk_dimension_build": {"junk_key": ["payment_type", "channel", "gift_wrap"]},
    "product_dimension_load": _PRODUCT_KEYS,
    "promotion_eligibility_load": _PRODUCT_KEYS,
    "sales_audit_dimension": {
        "audit_key": ["load_date", "is_late", "has_unknown_code", "has_missing_measure"]
    },
    "sales_transaction_load": {**_PRODUCT_KEYS, "store_key": ["store_code"]},
}


def make_df(
    spark: SparkSession, schema_ddl: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame from a DDL schema string and rows."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.fieldNames(), row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def make_till_line(line_id: int, **overrides) -> dict:
    """Build a valid, on-time till line record, then apply ``overrides``."""
    sold_at = overrides.get("sold_at", dt.datetime(2026, 6, 17, 10))
    defaults = {
        "receipt_no": f"R{line_id}",
        "store_code": "S01",
        "product_code": "P001",
    }
    measures = {"quantity_sold": 1, "unit_price": Decimal("2.00")}
    return {
        "line_id": line_id,
        "sold_at": sold_at,
        "uploaded_at": sold_at,
        **defaults,
        **measures,
        **overrides,
    }


def write_rows(path: Path, feed: feeds.Feed, rows: Sequence[Mapping]) -> None:
    """Write rows to a Parquet file using the feed's schema. Missing columns are written as null."""
    schema = to_arrow_schema(StructType.fromDDL(feed.columns))
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_feeds(folder: Path, **rows_by_feed: Sequence[Mapping]) -> str:
    """Write all feeds to a source directory and return its path. Unspecified feeds are written empty."""
    assert set(rows_by_feed) <= set(FEEDS)
    for name, feed in FEEDS.items():
        write_rows(Path(feed.path(folder)), feed, rows_by_feed.get(name, []))
    return str(folder)


def query(source_dir: str, sql: str) -> duckdb.DuckDBPyRelation:
    """Run SQL in DuckDB, with each feed in the source directory registered as a view."""
    connection = duckdb.connect()
    for name, feed in FEEDS.items():
        connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{feed.path(source_dir)}'")
    return connection.sql(sql)


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples in a deterministic order."""
    return _sort_rows(df.collect())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order. Floats use a 1e-9 tolerance; other values must match exactly."""
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result: DataFrame, job: Job, source_dir: str) -> None:
    """Assert that ``result`` has the same schema and rows as the job's reference SQL.

    The caller must drop any arbitrary surrogate keys first.
    """
    expected = query(source_dir, get_reference_sql(job))
    types = [str(dtype).lower() for dtype in expected.types]
    assert result.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype))
        for name, dtype in zip(expected.columns, types)
    ]
    assert_same_rows(result.collect(), expected.fetchall())


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    def order_floats_last(row: tuple) -> list:
        return [
            (value is None, value)
            for value in sorted(row, key=lambda value: isinstance(value, float))
        ]

    return sorted(map(tuple, rows), key=lambda row: repr(order_floats_last(row)))


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
