"""General-purpose column helpers."""

from collections.abc import Collection, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each column with its key."""
    return [as_column(value).alias(name) for name, value in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true. Nulls are treated as false, so the result is never null."""
    return coalesce(reduce(or_, conditions, lit(False)), lit(False))


def isin_null_safe(value: ColumnOrName, candidates: Collection) -> Column:
    """Like ``isin``, except that ``None`` among the candidates matches null."""
    value = as_column(value)
    is_match = value.isin(
        [candidate for candidate in candidates if candidate is not None]
    )
    return is_match | value.isNull() if None in candidates else is_match


def total(value: ColumnOrName) -> Column:
    """Sum a column, returning 0 when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))
