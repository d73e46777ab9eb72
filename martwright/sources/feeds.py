"""The raw feeds and their declared schemas.

A source directory contains one Parquet file or directory per feed, named ``<feed>.parquet``.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from martwright import files
from martwright.functions.columns import ColumnOrName
from martwright.sizing import repartition_by_balanced_key


@dataclass(frozen=True)
class Feed:
    """A raw source table. Rows with the same ``copy_key`` are exact duplicates resent by the source."""

    name: str
    columns: str
    copy_key: str | None = None

    def path(self, source_dir: str) -> str:
        """Return the feed's path under ``source_dir``."""
        return f"{str(source_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, source_dir: str) -> DataFrame:
        """Read the raw rows, including duplicates. The explicit schema avoids opening files for inference."""
        return spark.read.schema(self.columns).parquet(self.path(source_dir))

    def once(
        self, rows: DataFrame, *columns: ColumnOrName, grouped_by: Sequence[str] = ()
    ) -> DataFrame:
        """Select ``copy_key`` and the given columns from ``rows``, and deduplicate the result.

        Projecting first reduces shuffle size. A large feed is split into partitions of bounded size,
        by ``grouped_by`` if possible, so that grouping by those columns needs no second shuffle. If a
        heavily duplicated row skews the key, ``distinct`` aggregates on the map side instead, and that
        row reaches its reducer once per input split.
        """
        if self.copy_key is None:
            raise ValueError(f"{self.name} has no column that identifies copies")
        return repartition_by_balanced_key(
            rows.select(self.copy_key, *columns), grouped_by, [self.copy_key]
        ).distinct()

    def read_once(
        self,
        spark: SparkSession,
        source_dir: str,
        *columns: ColumnOrName,
        grouped_by: Sequence[str] = (),
    ) -> DataFrame:
        """Read the feed and deduplicate it with :meth:`once`."""
        return self.once(self.read(spark, source_dir), *columns, grouped_by=grouped_by)


def source_version(spark: SparkSession, source_dir: str, *feeds: Feed) -> str:
    """Return a short fingerprint of the feeds' current files, which loads use to detect replays."""
    paths = [feed.path(source_dir) for feed in feeds]
    fingerprints = ";".join(
        f"{path}={files.fingerprint_path(spark, path)}" for path in paths
    )
    return "source-" + hashlib.sha256(fingerprints.encode()).hexdigest()[:16]


PRODUCT_MASTER = Feed(
    "product_master",
    """product_code string, product_name string, category string, brand string,
    suppliers array<struct<supplier_code string, share int>>""",
)
STORE_MASTER = Feed(
    "store_master",
    "store_code string, store_name string, region string, state string, time_zone string",
)
PRODUCT_EXTRACTS = Feed(
    "product_extracts",
    """record_id bigint, source_system string, extract_date date,
    product_code string, product_name string, category string, brand string""",
)
TILL_LINES = Feed(
    "till_lines",
    """line_id bigint, receipt_no string, sold_at timestamp_ntz, uploaded_at timestamp_ntz,
    store_code string, product_code string, customer_key bigint, quantity_sold int, unit_price decimal(10,2),
    payment_type string, channel string, gift_wrap boolean""",
    copy_key="line_id",
)
STOCK_MOVES = Feed(
    "stock_moves",
    """move_id bigint, move_date date, posted_date date, product_code string, store_code string,
    move_type string, quantity int, sale_value double, po_number string""",
    copy_key="move_id",
)
ORDER_EVENTS = Feed(
    "order_events",
    """event_id bigint, order_id string, status string, event_date date, received_at timestamp_ntz,
    customer_key bigint, product_code string, service_level string, currency string, freight decimal(10,2),
    order_lines array<struct<product_code string, quantity int, unit_price decimal(10,2)>>, details string""",
)
CUSTOMER_FEED = Feed(
    "customer_feed",
    """change_seq bigint, customer_key bigint, op string, effective_date date, received_at timestamp_ntz,
    customer_name string, segment string, city string, income int, credit_score int, interests array<string>""",
    copy_key="change_seq",
)
PROMO_CALENDAR = Feed(
    "promo_calendar",
    "promotion_key bigint, product_code string, start_date date, end_date date",
)
ATTENDANCE_SCANS = Feed(
    "attendance_scans",
    "date_key int, student_key bigint, class_key bigint, teacher_key bigint",
)
CLASS_ENROLMENTS = Feed(
    "class_enrolments",
    "student_key bigint, class_key bigint, enrolled_from date, enrolled_to date",
)
ORG_UNITS = Feed(
    "org_units",
    "unit_id bigint, parent_id bigint, unit_name string, own_cost decimal(12,2)",
)
FX_RATES = Feed(
    "fx_rates",
    "rate_id bigint, currency string, rate_date date, usd_rate decimal(12,6)",
)
CLICK_EVENTS = Feed(
    "events",
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
)
# Only the columns needed for wholesale order reconciliation are declared.
WHOLESALE_HEADERS = Feed("orders", "o_orderkey bigint, o_totalprice double")
WHOLESALE_LINES = Feed("lineitem", "l_orderkey bigint, l_extendedprice double")
