"""Surrogate key generation for dimensions, and surrogate key lookup for facts."""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    pmod,
    raise_error,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from martwright.operators.joins import lookup
from martwright.operators.ordering import with_running_totals

UNKNOWN_KEY = -1
KEY_STRIPES = 4096


def assign_surrogate_keys(
    members_df: DataFrame,
    natural_key: Sequence[str],
    surrogate_key: str,
    after: int = 0,
    dense: bool = False,
) -> DataFrame:
    """Assign each member a unique surrogate key greater than ``after``. Natural keys must be unique.

    In both modes, the keys depend only on the set of natural keys, not on partitioning or retries.

    * ``dense`` assigns consecutive keys in natural key order. This requires a distributed sort
      and two passes.
    * Otherwise members are hashed into independently numbered stripes, each owning one of every
      ``KEY_STRIPES`` consecutive keys. This requires one shuffle and leaves some gaps.
    """
    if dense:
        numbered_df = with_running_totals(
            members_df, natural_key, {surrogate_key: lit(1)}
        )
        return numbered_df.withColumn(surrogate_key, col(surrogate_key) + after)
    stripe = pmod(xxhash64(*natural_key), lit(KEY_STRIPES))
    index_in_stripe = (
        row_number().over(Window.partitionBy(stripe).orderBy(*natural_key)).cast("long")
        - 1
    )
    return members_df.withColumn(
        surrogate_key, index_in_stripe * KEY_STRIPES + stripe + after + 1
    )


def resolve_surrogate_key(
    fact_df: DataFrame,
    dim_df: DataFrame,
    natural_key: Sequence[str],
    surrogate_key: str,
    on_missing: Literal["unknown", "null", "fail"] = "unknown",
    null_safe: bool = False,
) -> DataFrame:
    """Add the dimension's surrogate key to every fact row, without dropping or duplicating rows.

    ``on_missing`` controls how unmatched natural keys are handled: use the unknown member's key,
    use null so that a rule can quarantine the row, or fail the job.
    """
    error_message = concat(
        lit(f"no {surrogate_key} for "), to_json(struct(*natural_key))
    )
    fallback = {
        "unknown": lit(UNKNOWN_KEY),
        "null": lit(None),
        "fail": raise_error(error_message),
    }[on_missing]
    joined_df = lookup(
        fact_df,
        dim_df.select(*natural_key, surrogate_key),
        natural_key,
        null_safe=null_safe,
    )
    return joined_df.withColumn(surrogate_key, coalesce(surrogate_key, fallback))


def find_missing_members(
    fact_df: DataFrame, dim_df: DataFrame, natural_key: Sequence[str]
) -> DataFrame:
    """Return the distinct non-null natural keys that appear in the facts but not yet in the dimension."""
    return (
        fact_df.select(*natural_key)
        .dropna()
        .distinct()
        .join(dim_df, list(natural_key), "anti")
    )
