"""Merging records of the same entities from multiple source systems into a conformed dimension."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, isnotnull, lit, min_by, struct, when

from martwright.functions.columns import ColumnOrName, as_column


def surviving_value(attribute: str, precedence: Sequence[ColumnOrName]) -> Column:
    """Return an aggregate that selects a group's first non-null ``attribute`` in ascending ``precedence`` order."""
    sort_key = struct(
        *[
            as_column(column).alias(f"by_{index}")
            for index, column in enumerate(precedence)
        ]
    )
    return min_by(attribute, when(isnotnull(attribute), sort_key))


def has_conflicting_values(attribute: str) -> Column:
    """Return an aggregate that checks a group for differing non-null values, without a distinct count."""
    return ~F.min(attribute).eqNullSafe(F.max(attribute))


def join_dimension_variants(
    fact_df: DataFrame, variants_df: DataFrame, key: str, names: Sequence[str]
) -> DataFrame:
    """Left join a fact table with one row per key to each named ``variant`` of its dimension.

    ``is_listed`` is false where the key is missing from a variant. Unmatched rows are retained, so
    totals are the same for every variant.
    """
    per_variant_df = fact_df.withColumn("variant", explode(lit(list(names))))
    joined_df = per_variant_df.join(
        variants_df.withColumn("is_listed", lit(True)), ["variant", key], "left"
    )
    return joined_df.withColumn("is_listed", isnotnull("is_listed"))
