"""Accumulating snapshots: one row per process instance, with a date for each milestone it has reached."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    datediff,
    greatest,
    inline,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from martwright.functions.dates import OPEN_END_DATE


@dataclass(frozen=True)
class Milestones:
    """Defines a process's milestones and the columns of its status events.

    A *progress row* has ``<milestone>_on`` and ``<milestone>_seq`` columns for every milestone: the
    date and sequence number of the source event. Events and stored rows share this schema, so the
    same aggregation both builds a snapshot and merges late-arriving events into it. The result is
    independent of event order and batching.

    Attributes:
        key: The column that identifies a process instance.
        names: The milestones in process order, as they appear in the ``status`` column.
        status, day, sequence: The event column names. For each milestone, the event with the highest
            sequence number takes precedence.
    """

    key: str
    names: Sequence[str]
    status: str
    day: str
    sequence: str

    def as_progress(
        self, events: DataFrame, detail_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Convert each dated milestone event to a progress row, taking ``detail_cols`` from the first milestone."""
        status = col(self.status)
        columns = [
            when(status == self.names[0], col(col_name)).alias(col_name)
            for col_name in detail_cols
        ]
        for name in self.names:
            columns.append(when(status == name, col(self.day)).alias(f"{name}_on"))
            columns.append(
                when(status == name, col(self.sequence)).alias(f"{name}_seq")
            )
        return events.filter(
            col(self.day).isNotNull() & status.isin(*self.names)
        ).select(self.key, *columns)

    def combine(
        self,
        progress: DataFrame,
        detail_cols: Sequence[str] = (),
        also: Sequence[Column] = (),
    ) -> DataFrame:
        """Aggregate progress rows into one row per instance. ``also`` lists additional aggregate expressions."""
        agg_exprs = [
            max_by(col_name, f"{self.names[0]}_seq").alias(col_name)
            for col_name in detail_cols
        ]
        for name in self.names:
            agg_exprs.append(max_by(f"{name}_on", f"{name}_seq").alias(f"{name}_on"))
            agg_exprs.append(F.max(f"{name}_seq").alias(f"{name}_seq"))
        return progress.groupBy(self.key).agg(*agg_exprs, *also)

    def snapshot(self, events: DataFrame, detail_cols: Sequence[str] = ()) -> DataFrame:
        """Build the accumulating snapshot for all instances that have reached the first milestone."""
        return self.combine(self.as_progress(events, detail_cols), detail_cols).filter(
            self.is_opened()
        )

    def timespans(self, snapshot: DataFrame) -> DataFrame:
        """Return a validity interval for each ``milestone`` that was an instance's furthest at the end of a day.

        ``valid_to`` is exclusive. An instance's intervals are contiguous from the date of its first
        milestone, and earlier dates are clamped to that date. A milestone has no interval if it is
        superseded on or before its start date, or if it is dated ``OPEN_END_DATE``, which is never reached.
        """
        opened_on = col(f"{self.names[0]}_on")
        start_dates = [
            when(isnotnull(f"{name}_on"), greatest(f"{name}_on", opened_on))
            for name in self.names
        ]
        intervals = [
            struct(
                lit(name).alias("milestone"),
                start_dates[index].alias("valid_from"),
                array_min(array(*start_dates[index + 1 :], lit(OPEN_END_DATE))).alias(
                    "valid_to"
                ),
            )
            for index, name in enumerate(self.names)
        ]
        return snapshot.select(self.key, inline(array(*intervals))).filter(
            "valid_from < valid_to"
        )

    def is_opened(self) -> Column:
        """Return whether a progress row has reached the first milestone."""
        return col(f"{self.names[0]}_on").isNotNull()

    def furthest(self) -> Column:
        """Return the name of the furthest milestone reached."""
        return coalesce(
            *[when(isnotnull(f"{name}_on"), name) for name in reversed(self.names)]
        )

    def furthest_day(self) -> Column:
        """Return the date of the furthest milestone reached."""
        return coalesce(*[f"{name}_on" for name in reversed(self.names)])

    def lag(self, milestone: str, since: str | None = None) -> Column:
        """Return the days from ``since`` (default: the first milestone) to ``milestone``. Negative lags are kept."""
        return datediff(f"{milestone}_on", f"{since or self.names[0]}_on")
