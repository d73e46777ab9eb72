"""Allocation of a header amount across its line items, exact to the cent."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    greatest,
    lit,
    row_number,
    when,
)

CENT = Decimal("0.01")


def allocate(
    lines_df: DataFrame,
    header_key: Sequence[str],
    position_col: str,
    amount_col: str,
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col`` with each line's share of ``amount_col``, the header amount repeated on every line.

    Uses the largest remainder method: shares are proportional to the decimal ``weight`` and truncated
    to cents. Remaining cents go one each to the lines with the largest remainders, with ties broken by
    lowest ``position_col``, so the shares sum exactly to the amount. Null and negative weights count
    as 0, and a header whose weights are all 0 is split equally. Negative amounts are allocated by
    absolute value and keep their sign.

    All lines of a header are sorted in a single task, which suits documents such as orders and invoices.
    """
    header_window = Window.partitionBy(*header_key)
    total_cents = (F.abs(amount_col) * 100).cast("decimal(16,0)")
    line_weight = greatest(weight, lit(0))
    total_weight = F.sum(line_weight).over(header_window)
    is_zero_weight = total_weight == 0
    weighted_df = lines_df.withColumns(
        {
            "_claim": total_cents * when(is_zero_weight, 1).otherwise(line_weight),
            "_all_weight": when(
                is_zero_weight, count("*").over(header_window)
            ).otherwise(total_weight),
        }
    )
    split_df = weighted_df.withColumns(
        {
            "_cents": expr("_claim div _all_weight"),
            "_rest": expr("_claim % _all_weight"),
        }
    )
    remaining_cents = total_cents - F.sum("_cents").over(header_window)
    gets_extra_cent = (
        row_number().over(header_window.orderBy(desc("_rest"), position_col))
        <= remaining_cents
    )
    abs_share = (col("_cents") + gets_extra_cent.cast("long")) * lit(CENT)
    share = (
        when(col(amount_col) < 0, -abs_share)
        .otherwise(abs_share)
        .cast(lines_df.schema[amount_col].dataType)
    )
    return split_df.select(*lines_df.columns, share.alias(output_col))
