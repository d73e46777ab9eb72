"""Additivity-aware aggregation: balances cannot be summed over time, and lags cannot be summed at all."""

from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by

from martwright.functions.money import safe_divide


class Additivity(Enum):
    """Whether a measure can be summed across all, some or none of its dimensions."""

    ADDITIVE = "additive"
    SEMI_ADDITIVE = "semi-additive"
    NON_ADDITIVE = "non-additive"


class AdditivityError(ValueError):
    """Raised when a requested sum violates a measure's additivity."""


@dataclass(frozen=True)
class Measure:
    """A numeric fact column. For a semi-additive measure, ``period`` is the column it must not be summed across."""

    name: str
    additivity: Additivity
    period: str | None = None

    def __post_init__(self) -> None:
        if self.additivity is Additivity.SEMI_ADDITIVE and self.period is None:
            raise ValueError(
                f"the semi-additive measure {self.name} needs its period column"
            )

    def refusal(self, group_cols: Sequence[str]) -> str | None:
        """Return the reason the measure cannot be summed by ``group_cols``, or None if it can."""
        if self.additivity is Additivity.NON_ADDITIVE:
            return f"{self.name} is non-additive: average it instead"
        if (
            self.additivity is Additivity.SEMI_ADDITIVE
            and self.period not in group_cols
        ):
            return f"{self.name} is a balance: group by {self.period}, pick one period, or average the periods"
        return None


def sum_additive_measures(
    fact_df: DataFrame, group_cols: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Sum measures by group, raising :class:`AdditivityError` up front if any of them cannot be summed."""
    if errors := [
        error for measure in measures if (error := measure.refusal(group_cols))
    ]:
        raise AdditivityError("; ".join(errors))
    return fact_df.groupBy(*group_cols).agg(
        *[F.sum(measure.name).alias(measure.name) for measure in measures]
    )


def sum_balances_at_period(
    df: DataFrame, group_cols: Sequence[str], balances: Sequence[Measure], period: int
) -> DataFrame:
    """Sum balances for a single snapshot period, within which they are additive across all other dimensions."""
    period_col = balances[0].period
    return sum_additive_measures(
        df.filter(col(period_col) == period), [*group_cols, period_col], balances
    ).drop(period_col)


def summarize_balance(
    df: DataFrame, group_cols: Sequence[str], balance: Measure
) -> DataFrame:
    """Summarize a snapshot balance over time as ``periods``, ``mean``, ``lowest``, ``highest`` and ``closing``.

    Rows are summed within each period first. Averaging the rows directly would give the mean per
    store or account rather than the mean of the group total.
    """
    period_totals_df = sum_additive_measures(
        df, [*group_cols, balance.period], [balance]
    )
    return period_totals_df.groupBy(*group_cols).agg(
        count("*").alias("periods"),
        safe_divide(F.sum(balance.name), count("*")).alias("mean"),
        F.min(balance.name).alias("lowest"),
        F.max(balance.name).alias("highest"),
        max_by(balance.name, balance.period).alias("closing"),
    )


def average_measures(
    fact_df: DataFrame, group_cols: Sequence[str], measures: Sequence[Measure]
) -> DataFrame:
    """Return ``row_count`` per group, plus ``count_<measure>`` and ``avg_<measure>`` over non-null values."""
    counts = [
        count(measure.name).alias(f"count_{measure.name}") for measure in measures
    ]
    means = [avg(measure.name).alias(f"avg_{measure.name}") for measure in measures]
    return fact_df.groupBy(*group_cols).agg(
        count("*").alias("row_count"), *counts, *means
    )
