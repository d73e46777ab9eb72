"""Exact monetary arithmetic. Amounts are cast to decimal up front; only ratios use floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, try_divide, when

from martwright.functions.columns import ColumnOrName, as_column, total

PRICE_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"


def to_money(value: ColumnOrName, money_type: str = PRICE_TYPE) -> Column:
    """Cast a floating-point amount to decimal, returning null if it is not finite or overflows.

    The cast uses the value's string representation and rounds half away from zero, so 1.005 becomes 1.01.
    """
    return as_column(value).try_cast(money_type)


def cast_state(value: ColumnOrName, money_type: str = PRICE_TYPE) -> Column:
    """Return the status of the :func:`to_money` cast: ``missing``, ``not_finite``, ``overflow`` or ``ok``."""
    value = as_column(value)
    return (
        when(value.isNull(), "missing")
        .when(isnan(value) | (F.abs(value) == float("inf")), "not_finite")
        .when(to_money(value, money_type).isNull(), "overflow")
        .otherwise("ok")
    )


def line_amount(
    quantity: ColumnOrName = "quantity_sold", unit_price: ColumnOrName = "unit_price"
) -> Column:
    """Return the exact product of quantity and unit price, or null if either is null."""
    return as_column(quantity) * as_column(unit_price)


def sum_money(amount: ColumnOrName) -> Column:
    """Sum an amount as ``TOTAL_TYPE``, returning 0 when there are no non-null values."""
    return total(amount).cast(TOTAL_TYPE)


def money_or_zero(amount: ColumnOrName) -> Column:
    """Cast an amount to ``TOTAL_TYPE``, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(TOTAL_TYPE)


def revenue() -> Column:
    """Sum the line amounts of a group of sales lines."""
    return sum_money(line_amount())


def safe_divide(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide as doubles, returning null unless the denominator is positive."""
    denominator = as_column(denominator)
    return when(
        denominator > 0,
        try_divide(as_column(numerator).cast("double"), denominator.cast("double")),
    )
