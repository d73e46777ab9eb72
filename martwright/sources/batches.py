"""Cutting a feed into the batches in which it arrived."""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, make_date, xxhash64

from martwright.functions.columns import ColumnOrName, as_column
from martwright.functions.dates import Period, day_of


@dataclass(frozen=True)
class Batch:
    """The rows that arrived in one period.

    ``load_id`` covers the period and its content. A replay therefore has the same id and is
    skipped, while a period whose rows have changed since it was loaded is applied again.
    """

    period: Any
    load_id: str
    rows: DataFrame


def split_by_arrival_period(
    rows: DataFrame, period: ColumnOrName, row_id: str
) -> list[Batch]:
    """One batch per calendar period that holds rows, in time order. Only the list of periods is collected."""
    period = as_column(period)
    checksum = F.sum(xxhash64(*rows.columns).cast("decimal(20,0)"))
    periods = rows.groupBy(period).agg(count("*"), F.max(row_id), checksum)
    # Periods go back as text, because dates before the Gregorian calendar do not survive as literals.
    kind = periods.schema[0].dataType
    return [
        Batch(
            value,
            f"{value}:{size}-rows-to-{last_id}:{digest}",
            rows.filter(period == lit(str(value)).cast(kind)),
        )
        for value, size, last_id, digest in sorted(periods.collect())
    ]


def chain_batches(batches: Iterable[Batch], start: str = "") -> Iterator[Batch]:
    """The batches under ids that also cover all before them, for loads that count only in that order.

    When one batch changes, it and all later ones are then applied again.
    """
    for batch in batches:
        start = chained_load_id(start, batch.period, batch.load_id)
        yield replace(batch, load_id=start)


def chained_load_id(previous_id: str, period: Any, *contents: object) -> str:
    """A short load id for a period that stands for its ``contents`` and for the load before it."""
    return f"{period}:{hashlib.sha256(repr((previous_id, contents)).encode()).hexdigest()[:16]}"


def calendar_batches(
    rows: DataFrame, arrived: str, row_id: str, unit: Period
) -> list[Batch]:
    """The :func:`arrival_batches` by period number. Each selects a range of days, so Parquet can skip the rest."""

    def within(number: int) -> DataFrame:
        return rows.filter(
            day_of(arrived).between(
                unit.first_day(lit(number)), unit.last_day(lit(number))
            )
        )

    return [
        replace(batch, rows=within(batch.period))
        for batch in split_by_arrival_period(rows, unit.number(arrived), row_id)
    ]


def yearly_batches(rows: DataFrame, arrived: str, row_id: str) -> list[Batch]:
    """The :func:`arrival_batches` by year. Each selects a range of days, by which Parquet can skip the other years."""

    def of_year(year: int) -> DataFrame:
        first, last = (
            make_date(lit(year), lit(month), lit(day))
            for month, day in ((1, 1), (12, 31))
        )
        return rows.filter(day_of(arrived).between(first, last))

    return [
        replace(batch, rows=of_year(batch.period))
        for batch in split_by_arrival_period(rows, F.year(arrived), row_id)
    ]
