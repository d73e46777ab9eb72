"""Column expressions for balance changes by stock move type. Other move types and null quantities have no effect."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from martwright.functions.dates import Period
from martwright.functions.money import to_money

PRODUCT_STORE_CODES = ("product_code", "store_code")
MOVE_COLUMNS = ("move_date", "move_type", "quantity")


def quantity_for_move_types(*move_types: str) -> Column:
    """Return a move's quantity if its type is in ``move_types``, otherwise 0."""
    quantity = when(col("move_type").isin(*move_types), col("quantity").cast("long"))
    return coalesce(quantity, lit(0))


def on_hand_delta() -> Column:
    """Return a move's signed change to stock on hand."""
    return quantity_for_move_types("receipt", "adjust") - quantity_for_move_types(
        "sale"
    )


def balance_deltas() -> dict[str, Column]:
    """Return a move's signed change to each snapshot balance, keyed by column name."""
    return {
        "quantity_on_hand": on_hand_delta(),
        "quantity_on_order": quantity_for_move_types("order")
        - quantity_for_move_types("receipt"),
    }


def weekly_flows() -> dict[str, Column]:
    """Return a move's contribution to each weekly sales measure, keyed by column name."""
    sale_amount = when(col("move_type") == "sale", to_money("sale_value"))
    return {
        "quantity_sold_wtd": quantity_for_move_types("sale"),
        "revenue_wtd": sale_amount,
    }


def last_period(moves: DataFrame, unit: Period) -> Column:
    """Return the period number of the latest move as a scalar subquery."""
    return moves.agg(unit.number(F.max("move_date"))).scalar()
