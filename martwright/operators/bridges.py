"""Bridge tables for many-to-many relationships, and aggregation over them without double counting.

Weights are stored as the fraction ``share / total_share``, so that each group's weights can be
verified to sum to exactly 1.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    coalesce,
    col,
    count,
    explode_outer,
    greatest,
    lit,
    size,
    sort_array,
    when,
)

from martwright.functions.columns import ColumnOrName
from martwright.functions.money import sum_money


def to_member_set(members: ColumnOrName) -> Column:
    """Normalize an array for comparison: drop nulls, deduplicate and sort. An empty result becomes null."""
    distinct_members = sort_array(array_except(members, array(lit(None))))
    return when(size(distinct_members) > 0, distinct_members)


def build_equal_weight_bridge(
    groups_df: DataFrame, member_set_col: str, member_col: str
) -> DataFrame:
    """Explode a :func:`to_member_set` array into equally weighted rows. A null set yields a null member of weight 1."""
    member_count = greatest(size(member_set_col), lit(1)).cast("long")
    weighted_df = groups_df.withColumns(
        {"share": lit(1).cast("long"), "total_share": member_count}
    )
    return weighted_df.withColumn(member_col, explode_outer(member_set_col)).drop(
        member_set_col
    )


def build_weighted_bridge(
    groups_df: DataFrame, key: str, entries_col: str, member: str, share: str
) -> DataFrame:
    """Build one row per key and member from an array of structs with the fields ``member`` and ``share``.

    Entries without a member or a positive share are ignored, and shares of duplicate members are
    summed. A key with no valid entries gets a null member of weight 1, so that no amount is lost.
    """
    valid_entries = F.filter(
        entries_col, lambda entry: entry[member].isNotNull() & (entry[share] > 0)
    )
    total_share = aggregate(
        "_usable", lit(0).cast("long"), lambda acc, entry: acc + entry[share]
    )
    exploded_df = (
        groups_df.select(key, valid_entries.alias("_usable"))
        .withColumn("total_share", greatest(total_share, lit(1)))
        .select(key, "total_share", explode_outer("_usable").alias("_entry"))
    )
    return exploded_df.groupBy(
        key, col("_entry")[member].alias(member), "total_share"
    ).agg(F.sum(coalesce(col("_entry")[share], lit(1))).alias("share"))


def weight() -> Column:
    """Return the weighting factor of a bridge row."""
    return col("share") / col("total_share")


def unbalanced_groups(bridge: DataFrame, key: str) -> DataFrame:
    """Return the groups whose weights do not sum to exactly 1."""
    totals_df = bridge.groupBy(key).agg(
        F.sum("share").alias("shares"),
        F.min("total_share").alias("least"),
        F.max("total_share").alias("most"),
    )
    return totals_df.filter(
        (col("shares") != col("least")) | (col("shares") != col("most"))
    )


def aggregate_bridged_revenue(
    df: DataFrame, group_cols: Sequence[str], amount_col: str, count_as: str
) -> DataFrame:
    """Aggregate rows joined to a bridge into a row count and weighted and unweighted totals of ``amount_col``.

    ``weighted_revenue`` attributes each member its share and sums to the true total.
    ``impact_revenue`` attributes the full amount to each member, so it double counts shared amounts.
    """
    return df.groupBy(*group_cols).agg(
        count("*").alias(count_as),
        F.sum(col(amount_col).cast("double") * weight()).alias("weighted_revenue"),
        sum_money(amount_col).alias("impact_revenue"),
    )
