"""Merge late-arriving sales into a published daily aggregate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from martwright.catalog import job
from martwright.functions.money import money_or_zero
from martwright.operators.merge import WhenMatched, merge_changes, source, target
from martwright.plans.sales.lines import MEASURES, is_late, line_totals, sale_date_key
from martwright.sources.feeds import TILL_LINES, source_version
from martwright.warehouse import StoredTable, TableSpec, Warehouse

AGG_DAILY_STORE_SALES = TableSpec(
    name="agg_daily_store_sales",
    grain="one store on one day",
    columns="""date_key int NOT NULL, store_code string NOT NULL, first_revenue decimal(20,2),
        final_revenue decimal(20,2) NOT NULL, line_count bigint NOT NULL, late_lines bigint NOT NULL,
        restated boolean NOT NULL""",
    key=("date_key", "store_code"),
)


@job
def late_sales_restatement(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish daily store revenue from on-time lines, then restate the days affected by late-arriving lines.

    ``first_revenue`` preserves the originally published value, so consumers can see what changed.
    """
    agg_table = Warehouse(spark, warehouse_dir).table(AGG_DAILY_STORE_SALES)
    lines = TILL_LINES.read(spark, source_dir)
    version = source_version(spark, source_dir, TILL_LINES)
    on_time_totals = _daily_totals(lines.filter(~is_late())).withColumns(
        {
            "first_revenue": col("final_revenue"),
            "late_lines": lit(0),
            "restated": lit(False),
        }
    )
    agg_table.replace(on_time_totals, f"{version}:punctual")
    merge_late_lines(agg_table, lines.filter(is_late()), f"{version}:late")
    return agg_table.read()


def merge_late_lines(
    agg_table: StoredTable, late_lines: DataFrame, load_id: str | None = None
) -> None:
    """Restate each store and day in ``late_lines``, which must include all late lines received for them so far.

    A row's late contribution is overwritten, not incremented, so replays are idempotent even with a new load id.
    """
    late_totals = _daily_totals(late_lines).withColumns(
        {"late_lines": col("line_count"), "restated": lit(True)}
    )
    update = WhenMatched(
        {
            "final_revenue": money_or_zero(target("first_revenue"))
            + source("final_revenue"),
            "line_count": target("line_count")
            - target("late_lines")
            + source("late_lines"),
            "late_lines": source("late_lines"),
            "restated": source("restated"),
        }
    )
    agg_table.upsert(
        merge_changes(
            agg_table.read(), late_totals, agg_table.spec.key, [update], insert=True
        ),
        load_id,
    )


def _daily_totals(lines: DataFrame) -> DataFrame:
    deduped = TILL_LINES.once(lines, sale_date_key(), "store_code", *MEASURES)
    return (
        deduped.groupBy("date_key", "store_code")
        .agg(*line_totals())
        .withColumnRenamed("revenue", "final_revenue")
    )
