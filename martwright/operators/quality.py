"""Row-level rules, grain checks and foreign key checks for constraints that Parquet does not enforce."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_count,
    bit_or,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    map_from_arrays,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from martwright.functions.columns import any_of, total
from martwright.sizing import repartition_by_balanced_key


class DataQualityError(Exception):
    """Raised when data fails a mandatory quality check. None of the data is published."""


@dataclass(frozen=True)
class QualityRule:
    """A row-level check. ``broken_when`` is a SQL predicate that matches violations; a null result passes.

    ``warn`` only records the violation, ``drop`` rejects the row, and ``fail`` aborts the load.
    """

    name: str
    broken_when: str
    action: Literal["warn", "drop", "fail"] = "drop"

    @property
    def broken(self) -> Column:
        """Whether a row violates the rule."""
        return expr(self.broken_when)


def broken_rules(rules: Sequence[QualityRule]) -> Column:
    """Return an array with the names of all rules that a row violates."""
    return array_remove(
        array(*[when(rule.broken, rule.name).otherwise("") for rule in rules]), ""
    )


def is_rejected(rules: Sequence[QualityRule]) -> Column:
    """Return whether a row violates any ``drop`` rule."""
    return any_of(rule.broken for rule in rules if rule.action == "drop")


def get_accepted_rows(rows: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Return the rows that pass every ``drop`` rule."""
    return rows.filter(~is_rejected(rules))


def get_rejected_rows(rows: DataFrame, rules: Sequence[QualityRule]) -> DataFrame:
    """Return the rows excluded by :func:`get_accepted_rows`, with their violations in ``broken_rules``."""
    return rows.filter(is_rejected(rules)).withColumn(
        "broken_rules", broken_rules(rules)
    )


def build_error_events(
    checked_df: DataFrame, rules: Sequence[QualityRule]
) -> DataFrame:
    """Explode ``broken_rules`` into one row per violation, with the ``rule`` and its ``action``."""
    action_by_rule = map_from_arrays(
        lit([rule.name for rule in rules]), lit([rule.action for rule in rules])
    )
    violations_df = checked_df.withColumn("rule", explode("broken_rules")).drop(
        "broken_rules"
    )
    return violations_df.withColumn("action", action_by_rule[col("rule")])


def repeated_keys(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return duplicate keys that violate the grain, with their ``row_count``. Nulls compare as equal."""
    keys_df = repartition_by_balanced_key(rows.select(*key), key)
    return (
        keys_df.groupBy(*key)
        .agg(count("*").alias("row_count"))
        .filter(col("row_count") > 1)
    )


def profile_key_coverage(
    child_df: DataFrame, parent_df: DataFrame, key_col: str
) -> DataFrame:
    """Return one row of referential integrity metrics for a foreign key.

    ``row_count``, ``null_rows`` and ``orphan_rows`` count child rows. ``orphan_values``,
    ``used_members`` and ``unused_members`` count distinct values. Both sides are counted by value
    in one aggregation, so neither hot keys nor duplicate parent keys cause fan-out.
    """
    child_keys_df = child_df.select(
        col(key_col).alias("value"), lit(1).alias("uses"), lit(False).alias("listed")
    )
    parent_keys_df = parent_df.select(
        col(key_col).alias("value"), lit(0).alias("uses"), lit(True).alias("listed")
    )
    key_stats_df = (
        child_keys_df.unionByName(parent_keys_df.dropna())
        .groupBy("value")
        .agg(F.sum("uses").alias("uses"), bool_or("listed").alias("listed"))
    )
    is_null = col("value").isNull()
    is_referenced = col("uses") > 0
    is_in_parent = col("listed")
    is_orphan = ~is_null & ~is_in_parent
    return key_stats_df.agg(
        total("uses").alias("row_count"),
        total(when(is_null, col("uses"))).alias("null_rows"),
        total(when(is_orphan, col("uses"))).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_values"),
        count_if(is_in_parent & is_referenced).alias("used_members"),
        count_if(is_in_parent & ~is_referenced).alias("unused_members"),
    )


def compute_content_digest(rows: DataFrame) -> tuple[int, int]:
    """Return the row count and an order-independent, duplicate-sensitive checksum in one scan, without shuffling rows."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*rows.columns, *[isnull(name) for name in rows.columns])
    row_count, checksum = rows.agg(
        count("*"), total(row_hash.cast("decimal(20,0)"))
    ).first()
    return row_count, int(checksum)


def count_distinct_ids(rows: DataFrame, id_col: str) -> int:
    """Return the exact distinct count of an integer column."""
    word_index, bit_mask = _bitmap_word_and_bit(id_col)
    return (
        rows.groupBy(word_index)
        .agg(bit_count(bit_or(bit_mask)).alias("ids"))
        .agg(total("ids"))
        .first()[0]
    )


def find_missing_or_duplicate_ids(
    source_df: DataFrame, result_df: DataFrame, id_col: str
) -> DataFrame:
    """Return the ``first_id`` of each 64-ID block where ``result_df`` has missing, extra or duplicate IDs."""
    word_index, bit_mask = _bitmap_word_and_bit(id_col)
    expected_df = source_df.groupBy(word_index).agg(bit_or(bit_mask).alias("wanted"))
    actual_df = result_df.groupBy(word_index).agg(
        bit_or(bit_mask).alias("found"), count("*").alias("row_count")
    )
    is_valid = col("wanted").eqNullSafe(col("found")) & (
        bit_count("found") == col("row_count")
    )
    return (
        expected_df.join(actual_df, "word", "full")
        .filter(~is_valid)
        .select(shiftleft("word", 6).alias("first_id"))
    )


def require_none(offenders: DataFrame, complaint: str) -> None:
    """Raise :class:`DataQualityError` with the first few example rows if ``offenders`` is not empty."""
    if examples := offenders.orderBy(offenders.columns[0]).take(3):
        raise DataQualityError(
            f"{complaint}, for example {[row.asDict() for row in examples]}"
        )


def _bitmap_word_and_bit(id_col: str) -> tuple[Column, Column]:
    """Map an ID to a 64-bit word's index and a bit mask. Sequential IDs compress 64-fold before the shuffle."""
    return shiftright(id_col, 6).alias("word"), expr(
        f"shiftleft(1L, CAST(`{id_col}` & 63 AS INT))"
    )
