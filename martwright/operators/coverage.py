"""Detection of missing activity by comparing a factless coverage table with recorded events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, lit

from martwright.functions.columns import total


def with_occurrence_flag(
    coverage_df: DataFrame, events_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add ``occurred``, true if any event matches the coverage row's key. Duplicate events do not cause fan-out."""
    event_keys_df = events_df.select(*key).distinct().withColumn("occurred", lit(True))
    return coverage_df.join(event_keys_df, list(key), "left").withColumn(
        "occurred", isnotnull("occurred")
    )


def filter_zero_net_amount(
    coverage_df: DataFrame, events_df: DataFrame, key: Sequence[str], amount: str
) -> DataFrame:
    """Return the coverage rows whose events have a net ``amount`` of exactly 0.

    ``had_events`` is true if the events net to zero, and false if there were no events.
    """
    totals_df = events_df.groupBy(*key).agg(total(amount).alias(amount))
    joined_df = coverage_df.join(totals_df, list(key), "left")
    flagged_df = joined_df.withColumns(
        {"had_events": isnotnull(amount), amount: coalesce(amount, lit(0))}
    )
    return flagged_df.filter(col(amount) == 0)
