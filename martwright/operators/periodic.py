"""Periodic snapshots: aggregating transactions into a balance per subject and period.

Periods are consecutive numbers, as produced by :class:`martwright.functions.dates.Period`.
Transactions are pre-aggregated by subject and period before any window is applied, so even a
heavily skewed subject has only one row per period.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    last,
    lead,
    lit,
    sequence,
    when,
)

from martwright.functions.columns import ColumnOrName, total


def build_balance_spans(
    transactions_df: DataFrame,
    subject: Sequence[str],
    period: Column,
    last_period: Column,
    balances: Mapping[str, ColumnOrName] | None = None,
    flows: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Build a run-length encoded snapshot with one row per subject and ``period`` that has transactions.

    ``balances`` and ``flows`` map output columns to per-transaction deltas; nulls count as 0. A flow is
    the sum within the period. A balance is the running total, valid through ``held_through``: the
    period before the subject's next transaction, or ``last_period`` if there is none.
    """
    balances, flows = balances or {}, flows or {}
    agg_exprs = [
        total(delta).alias(name) for name, delta in {**balances, **flows}.items()
    ]
    window = Window.partitionBy(*subject).orderBy("period")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_balances = {name: F.sum(name).over(running_window) for name in balances}
    return (
        transactions_df.groupBy(*subject, period.alias("period"))
        .agg(*agg_exprs)
        .withColumns(
            {**running_balances, "held_through": lead("period").over(window) - 1}
        )
        .withColumn("held_through", coalesce("held_through", last_period))
    )


def span_length() -> Column:
    """Return the number of periods covered by a row from :func:`build_balance_spans`."""
    return col("held_through") - col("period") + 1


def build_periodic_snapshot(
    transactions_df: DataFrame,
    subject: Sequence[str],
    period: Column,
    last_period: Column,
    balances: Mapping[str, ColumnOrName] | None = None,
    flows: Mapping[str, ColumnOrName] | None = None,
) -> DataFrame:
    """Build a dense snapshot: one row per subject and ``period``, from its first transaction through ``last_period``.

    Periods without transactions carry the closing balances forward and have flows of 0. Gaps are filled
    by exploding each span, which avoids building and joining a spine of subjects and periods.
    """
    spans_df = build_balance_spans(
        transactions_df, subject, period, last_period, balances, flows
    )
    exploded_df = spans_df.withColumn(
        "_filled", explode(sequence("period", "held_through", lit(1)))
    )
    has_transactions = col("_filled") == col("period")
    return exploded_df.select(
        *subject,
        col("_filled").alias("period"),
        *(balances or {}),
        *[
            when(has_transactions, col(name)).otherwise(0).alias(name)
            for name in flows or {}
        ],
    )


def with_year_to_date(
    monthly_df: DataFrame, subject: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Add ``<measure>_ytd`` to a table with one row per subject and ``month_key``."""
    ytd_window = Window.partitionBy(*subject, floor(col("month_key") / 100)).orderBy(
        "month_key"
    )
    return monthly_df.withColumns(
        {f"{name}_ytd": F.sum(name).over(ytd_window) for name in measures}
    )


def with_prior_year(
    monthly_df: DataFrame, subject: Sequence[str], measure: str
) -> DataFrame:
    """Add ``prior_<measure>`` and ``prior_<measure>_ytd`` to the output of :func:`with_year_to_date`.

    Uses range frames on ``month_key`` instead of row offsets, so missing months do not misalign the comparison.
    """
    year_offset = 100
    window = Window.partitionBy(*subject).orderBy("month_key")
    lookback_window = window.rangeBetween(Window.unboundedPreceding, -year_offset)
    year_diff = floor(col("month_key") / 100) - floor(
        last("month_key").over(lookback_window) / 100
    )
    return monthly_df.withColumns(
        {
            f"prior_{measure}": last(measure).over(
                window.rangeBetween(-year_offset, -year_offset)
            ),
            f"prior_{measure}_ytd": when(
                year_diff == 1, last(f"{measure}_ytd").over(lookback_window)
            ),
        }
    )
