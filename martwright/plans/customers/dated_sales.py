"""Point-in-time joins of sales to the customer version valid on the sale date."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, least, lit

from martwright.catalog import job
from martwright.functions.dates import date_from_key, date_key, day_of, month_key
from martwright.functions.money import sum_money
from martwright.functions.text import coalesce_unknown
from martwright.operators import scd
from martwright.operators.joins import lookup
from martwright.operators.keys import UNKNOWN_KEY
from martwright.operators.merge import snapshot_diff
from martwright.operators.quality import find_missing_or_duplicate_ids, require_none
from martwright.operators.temporal import join_as_of
from martwright.plans.customers.changes import read_timeline
from martwright.plans.customers.history import TRACKED_ATTRIBUTES, CustomerHistory
from martwright.plans.sales.lines import (
    MEASURES,
    line_fact_spec,
    line_totals,
    with_customer_state,
)
from martwright.runtime import materialize, run_concurrently
from martwright.sources.feeds import CUSTOMER_FEED, TILL_LINES
from martwright.warehouse import TableSpec, Warehouse
from martwright.warehouse.tables import apply_join_hint

BOOKS_CLOSED_DATE = datetime.date(2026, 1, 1)

SALES_CUSTOMER_VERSIONS = TableSpec(
    name="sales_line_customer_versions",
    grain="one till line",
    columns="""line_id bigint NOT NULL, customer_key bigint, version int NOT NULL, valid_from date,
        segment string, city string""",
    key=("line_id",),
)
_DUAL_KEY_DDL = "customer_key bigint, version_key bigint NOT NULL"
FACT_DUAL_KEY_LINES = line_fact_spec("fact_sales_line_dual_key", _DUAL_KEY_DDL)
FACT_REKEYED_LINES = line_fact_spec("fact_sales_line_rekeyed", _DUAL_KEY_DDL)
REKEY_LOG = TableSpec(
    name="sales_line_rekeys",
    grain="one till line whose customer version changed after it was stored",
    columns="""line_id bigint NOT NULL, customer_key bigint NOT NULL, old_valid_from date, old_segment string,
        new_valid_from date, new_segment string""",
    key=("line_id",),
)


@job
def sales_version_lookup(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write and return each sales line's customer version as of the sale date.

    The upload date is ignored, so late-arriving lines also get the correct version. Unmatched lines
    get version -1. The table is published only if it contains every line exactly once.
    """
    lines = TILL_LINES.read(spark, source_dir).select(
        "line_id", "customer_key", day_of("sold_at").alias("sale_day")
    )
    versions = scd.with_open_ended_validity(
        scd.build_versions(
            read_timeline(spark, source_dir, *TRACKED_ATTRIBUTES),
            "customer_key",
            TRACKED_ATTRIBUTES,
        )
    )
    versioned_lines = join_as_of(
        lines, versions, "customer_key", "sale_day", until="valid_to"
    ).fillna({"version": UNKNOWN_KEY})

    def validate_line_ids(written: DataFrame) -> None:
        require_none(
            find_missing_or_duplicate_ids(lines, written, "line_id"),
            "lines were lost or matched two versions",
        )

    table = Warehouse(spark, warehouse_dir).table(SALES_CUSTOMER_VERSIONS)
    table.replace(
        TILL_LINES.once(versioned_lines, *table.spec.attributes),
        audit=validate_line_ids,
    )
    return table.read()


@job
def customer_scd7_dual_views(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """SCD Type 7: aggregate one fact table by both the segment at the time of sale and the current segment.

    Each line has the version key for the as-was view and the durable key for the as-is view.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    history = CustomerHistory(warehouse, "dim_customer_dual_key", tracked=["segment"])
    history.rebuild(CUSTOMER_FEED.read(spark, source_dir))
    versions = history.dimension.read()
    fact = warehouse.table(FACT_DUAL_KEY_LINES)
    lines = TILL_LINES.read(spark, source_dir)
    fact.replace(
        build_line_facts_as_of(
            lines,
            scd.with_open_ended_validity(versions),
            "version_key",
            until="valid_to",
        )
    )

    keys = ["customer_key", "version_key"]
    version_count = history.dimension.stored_rows()
    totals_with_segments = (
        fact.read()
        .groupBy(*keys)
        .agg(*line_totals())
        .join(
            apply_join_hint(
                scd.build_as_was_view(versions, *keys, ["segment"]), version_count
            ),
            keys,
            "left",
        )
        .join(
            apply_join_hint(
                scd.build_as_is_view(versions, "customer_key", ["segment"]),
                version_count,
            ),
            "customer_key",
            "left",
        )
    )
    return totals_with_segments.groupBy(
        *[
            coalesce_unknown(name).alias(name)
            for name in ("segment_as_was", "segment_as_is")
        ]
    ).agg(
        F.sum("line_count").alias("line_count"), sum_money("revenue").alias("revenue")
    )


@job
def late_customer_rekey(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    cutoff: datetime.date = BOOKS_CLOSED_DATE,
) -> DataFrame:
    """Correct the version keys of stored sales after late-arriving customer changes, and return the rekeyed lines.

    Sales before ``cutoff`` are loaded against the history known at that date. Changes received
    since then are applied, and only lines whose version has a different start date or segment
    are rewritten. Their measures are unchanged.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    changes = CUSTOMER_FEED.read(spark, source_dir)
    lines = TILL_LINES.read(spark, source_dir)
    history = CustomerHistory(warehouse, "dim_customer_rekeyed", tracked=["segment"])
    old_versions = history.dimension.read(
        history.rebuild(changes.filter(day_of("received_at") < cutoff))
    )

    fact = warehouse.table(FACT_REKEYED_LINES)
    pre_cutoff_sales = lines.filter(
        (day_of("sold_at") < cutoff) & isnotnull("customer_key")
    )
    fact_load, dimension_load = run_concurrently(
        spark,
        lambda: fact.replace(
            build_line_facts_as_of(
                pre_cutoff_sales, old_versions, "version_key", until="valid_to"
            )
        ),
        lambda: history.rebuild(changes),
    )
    rekeyed_lines = materialize(
        _find_rekeyed_lines(
            fact.read(fact_load),
            old_versions,
            history.dimension.read(dimension_load),
            cutoff,
        )
    )
    rekey_log = warehouse.table(REKEY_LOG)
    run_concurrently(
        spark,
        lambda: fact.upsert(rekeyed_lines),
        lambda: rekey_log.replace(rekeyed_lines),
    )
    return rekey_log.read()


def build_line_facts_as_of(
    lines: DataFrame, states: DataFrame, key: str, until: str | None = None
) -> DataFrame:
    """Build facts from raw sales lines, with ``customer_key`` and the customer state's ``key`` as of the sale date."""
    state_keys = states.select(
        "customer_key", "valid_from", key, *([until] if until else [])
    )
    keyed_lines = with_customer_state(lines, state_keys, until).fillna(
        {key: UNKNOWN_KEY}
    )
    calendar_keys = [
        date_key("sale_day").alias("date_key"),
        month_key("sale_day").alias("month_key"),
    ]
    return keyed_lines.select(
        TILL_LINES.copy_key, *calendar_keys, "customer_key", key, *MEASURES
    )


def _find_rekeyed_lines(
    fact: DataFrame,
    old_versions: DataFrame,
    new_versions: DataFrame,
    cutoff: datetime.date,
) -> DataFrame:
    """Return fact lines whose customer version changed, with the new key and the old and new version attributes."""

    def clip_to_cutoff(versions: DataFrame) -> DataFrame:
        return versions.filter(col("valid_from") < cutoff).withColumn(
            "valid_to", least("valid_to", lit(cutoff))
        )

    # Only the few customers whose history changed before the cutoff can have lines to rekey.
    key_columns = ["customer_key", "valid_from"]
    changed_versions = snapshot_diff(
        clip_to_cutoff(old_versions),
        clip_to_cutoff(new_versions),
        key_columns,
        ["segment", "valid_to"],
    )
    candidate_lines = lookup(
        fact,
        materialize(changed_versions.select("customer_key").distinct()),
        ["customer_key"],
        "semi",
    )
    old_attributes = old_versions.select(
        "version_key",
        col("valid_from").alias("old_valid_from"),
        col("segment").alias("old_segment"),
    )
    with_old_version = lookup(candidate_lines, old_attributes, ["version_key"]).drop(
        "version_key"
    )
    with_sale_day = with_old_version.withColumn("sale_day", date_from_key("date_key"))
    with_new_version = join_as_of(
        with_sale_day,
        new_versions.drop("version", "is_current"),
        "customer_key",
        "sale_day",
        until="valid_to",
    )
    is_unchanged = col("valid_from").eqNullSafe(col("old_valid_from")) & col(
        "segment"
    ).eqNullSafe(col("old_segment"))
    column_renames = {"valid_from": "new_valid_from", "segment": "new_segment"}
    return (
        with_new_version.filter(~is_unchanged)
        .fillna({"version_key": UNKNOWN_KEY})
        .withColumnsRenamed(column_renames)
    )
