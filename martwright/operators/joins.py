"""Fact-to-dimension joins that handle dimensions of any size and skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import IntegralType, StringType

from martwright.runtime import materialize_with_metrics, get_shuffle_partitions
from martwright.sizing import (
    repartition_by_balanced_key,
    balanced_partition_count,
    scaled_partition_count,
)

HOT_KEY_SAMPLE = 0.01
# A hot key's salt buckets are hash partitioned. Keep them small, because some tasks receive several.
HOT_KEY_SPLIT_ROWS = 10_000
_HOT_HASH = "_hot_hash"
_SPREAD = "_spread"
_SALT = "_salt"


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate for ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Perform an inner or left-sided join on shared column names. With ``null_safe``, null keys match each other."""
    if not null_safe:
        return left.join(right, list(on), how)
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = [
        col(name).eqNullSafe(col(alias)) for name, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
    copy_key: str | None = None,
) -> DataFrame:
    """Join facts to a dimension that has few rows per join key (``left``, ``inner``, ``semi``, ``anti``).

    A dimension within the broadcast threshold is broadcast to avoid shuffling the facts. Otherwise both
    sides are shuffled, and each hot key (including null) is salted in proportion to its share of the
    facts. Only the dimension rows for hot keys are replicated. The partition count is increased if the
    facts are too large for the session's shuffle partitions, unless the join is ``null_safe``.

    If ``copy_key`` is given, identical fact rows are deduplicated. It names a column whose values are
    shared only by duplicates. When the join shuffles the facts, deduplication reuses that shuffle.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a lookup cannot be a {how} join")
    if fits_broadcast(dimension):
        probe_df = (
            repartition_by_balanced_key(facts, [copy_key]).distinct()
            if copy_key
            else facts
        )
        return join_on(probe_df, broadcast(dimension), on, how, null_safe)
    # Spark rejects try_cast to a struct or array type with non-nullable fields or elements.
    nullable_schema = facts.schema.toNullable()
    key_hash = xxhash64(
        *[col(name).try_cast(nullable_schema[name].dataType) for name in on]
    )
    counts_df, sample_size = _sample_key_counts(facts, key_hash)
    if copy_key:
        num_partitions = balanced_partition_count(facts, [copy_key])
    else:
        # Spark rewrites the keys of a null-safe join, so repartitioning would shuffle the facts twice.
        num_partitions = (
            None
            if null_safe
            else scaled_partition_count(
                facts.sparkSession, sample_size / HOT_KEY_SAMPLE
            )
        )
    hot_keys_df = broadcast(
        _find_hot_keys(
            counts_df,
            sample_size,
            max(num_partitions or 0, get_shuffle_partitions(facts.sparkSession)),
        )
    )
    num_salts = coalesce(_SPREAD, lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys_df, key_hash == col(_HOT_HASH), "left").select(
            *df.columns, salt.alias(_SALT)
        )

    if copy_key and num_partitions:
        salted_df = with_salt(facts, pmod(F.hash(copy_key).cast("long"), num_salts))
        salted_df = salted_df.repartition(num_partitions, *on, _SALT).distinct()
    else:
        salted_df = with_salt(
            facts.distinct() if copy_key else facts,
            pmod(_deterministic_salt(facts, on), num_salts),
        )
        salted_df = (
            salted_df.repartition(num_partitions, *on, _SALT)
            if num_partitions
            else salted_df
        )
    replicated_dim_df = with_salt(dimension, explode(sequence(lit(0), num_salts - 1)))
    return join_on(salted_df, replicated_dim_df, [*on, _SALT], how, null_safe).drop(
        _SALT
    )


def _deterministic_salt(facts: DataFrame, on: Sequence[str]) -> Column:
    """Return a salt that varies across the rows of a key but, unlike a random salt, is stable across retries.

    The first non-key integer or string column separates rows within an input partition, and the
    partition ID separates exact duplicates. Hashing all columns would prevent column pruning.
    """
    id_cols = [
        field.name
        for field in facts.schema
        if isinstance(field.dataType, (IntegralType, StringType))
    ]
    row_hash = next((F.hash(name) for name in id_cols if name not in on), lit(0))
    return row_hash.cast("long") + spark_partition_id()


def _sample_key_counts(facts: DataFrame, key_hash: Column) -> tuple[DataFrame, int]:
    """Return the row count per key hash in a sample of the facts, and the sample size.

    The counts affect only partitioning, never the result. They are materialized so that both sides
    of the join see the same values.
    """
    sample_df = facts.select(key_hash.alias(_HOT_HASH)).sample(HOT_KEY_SAMPLE, seed=0)
    counts_df, metrics = materialize_with_metrics(
        sample_df.groupBy(_HOT_HASH).count(), size=F.sum("count")
    )
    return counts_df, metrics["size"] or 0


def _find_hot_keys(
    counts_df: DataFrame, sample_size: int, num_partitions: int
) -> DataFrame:
    """Return the keys that would fill over half an average partition, with the number of salt buckets for each.

    There are at most ``2 * num_partitions`` such keys, so they are safe to broadcast.
    """
    skew_ratio = col("count") * 2 * num_partitions / (sample_size or 1)
    num_salts = ceil(
        greatest(skew_ratio, col("count") / HOT_KEY_SAMPLE / HOT_KEY_SPLIT_ROWS)
    )
    return counts_df.filter(skew_ratio > 1).select(_HOT_HASH, num_salts.alias(_SPREAD))
