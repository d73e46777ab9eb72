"""Data quality checks on till lines, and the error event fact table that records violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from martwright.catalog import job
from martwright.operators.joins import lookup
from martwright.operators.quality import (
    QualityRule,
    get_accepted_rows,
    broken_rules,
    build_error_events,
    get_rejected_rows,
)
from martwright.operators.star import drill_across, union_all
from martwright.runtime import run_concurrently
from martwright.sources.feeds import PRODUCT_MASTER, STORE_MASTER, TILL_LINES
from martwright.sources.literals import create_literal_df
from martwright.warehouse import TableSpec, Warehouse, quarantine_spec

SALES_RULES = (
    QualityRule("missing_product", "product_code IS NULL"),
    QualityRule("unknown_product", "product_code IS NOT NULL AND NOT product_listed"),
    QualityRule("unknown_store", "NOT store_listed"),
    QualityRule("missing_measure", "quantity_sold IS NULL OR unit_price IS NULL"),
    QualityRule("negative_price", "unit_price < 0"),
    QualityRule("zero_quantity", "quantity_sold = 0", "warn"),
    QualityRule("clock_ahead", "sold_at > uploaded_at", "warn"),
)

PASSED_LINES = TableSpec(
    name="screened_sales_lines",
    grain="one till line that passed the screens, with the warnings it raised",
    columns=f"{TILL_LINES.columns}, broken_rules array<string> NOT NULL",
    key=("line_id",),
)
QUARANTINED_LINES = quarantine_spec(
    "screened_sales_lines_quarantine", TILL_LINES, ["line_id"]
)
FACT_ERROR_EVENT = TableSpec(
    name="fact_error_event",
    grain="one rule broken by one till line",
    columns="line_id bigint NOT NULL, rule string NOT NULL, action string NOT NULL, quarantined boolean NOT NULL",
    key=("line_id", "rule"),
)
RULE_COUNTS = TableSpec(
    name="sales_rule_counts",
    grain="one rule",
    columns="rule string NOT NULL, action string NOT NULL, line_count bigint NOT NULL",
    key=("rule",),
)


@job
def sales_error_events(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Validate till lines, split them into passed and quarantined tables, and return all rule violations.

    Every rule is evaluated on every line, so a line that violates two rules produces two events.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    lines = with_master_match_flags(
        TILL_LINES.read(spark, source_dir), source_dir
    ).distinct()
    passed_table = warehouse.table(PASSED_LINES)
    quarantine_table = warehouse.table(QUARANTINED_LINES)
    run_concurrently(
        spark,
        lambda: passed_table.replace(
            get_accepted_rows(lines, SALES_RULES).withColumn(
                "broken_rules", broken_rules(SALES_RULES)
            )
        ),
        lambda: quarantine_table.replace(get_rejected_rows(lines, SALES_RULES)),
    )

    validation_results = union_all(
        table.read().select(
            "line_id",
            "broken_rules",
            lit(table is quarantine_table).alias("quarantined"),
        )
        for table in (passed_table, quarantine_table)
    )
    error_event_table = warehouse.table(FACT_ERROR_EVENT)
    error_event_table.replace(build_error_events(validation_results, SALES_RULES))

    zero_counts = [
        {"rule": rule.name, "action": rule.action, "line_count": 0}
        for rule in SALES_RULES
    ]
    violations = error_event_table.read().select(
        "rule", "action", lit(1).alias("line_count")
    )
    rule_counts = drill_across(
        ["rule", "action"],
        create_literal_df(spark, zero_counts, RULE_COUNTS.schema),
        violations,
    )
    warehouse.table(RULE_COUNTS).replace(rule_counts)
    return error_event_table.read()


def with_master_match_flags(lines: DataFrame, source_dir: str) -> DataFrame:
    """Add ``store_listed`` and ``product_listed``: whether each code has an exact match in its master data."""
    for master_feed, entity in ((STORE_MASTER, "store"), (PRODUCT_MASTER, "product")):
        join_key = f"{entity}_code"
        flag_column = f"{entity}_listed"
        master_codes = master_feed.read(lines.sparkSession, source_dir).select(
            join_key, lit(True).alias(flag_column)
        )
        lines = lookup(lines, master_codes, [join_key]).withColumn(
            flag_column, isnotnull(flag_column)
        )
    return lines
