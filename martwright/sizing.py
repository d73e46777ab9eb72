"""Shuffle partition sizing based on row counts.

Spark sizes tasks by compressed bytes, which means millions of rows per task for narrow fact tables.
An aggregation that barely reduces the row count, such as deduplication, then holds them all in memory.
"""

import math
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from martwright import files
from martwright.runtime import get_shuffle_partitions

ROWS_PER_TASK = 400_000
# Smaller inputs do not justify the extra scan needed for sampling.
LARGE_INPUT_BYTES = 16 << 20
SAMPLES_PER_TASK = 200
# A join buffers each row once and an aggregation twice, so join tasks can be larger by this factor.
JOIN_OVERFILL = 2
OPEN_FILES_PER_TASK = 16
OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


def balanced_partition_count(rows: DataFrame, key: Sequence[str]) -> int | None:
    """Estimate the partition count that splits ``rows`` by ``key`` into about :data:`ROWS_PER_TASK` rows each.

    Return None if the input is small or a single hot key would exceed that size. The estimate
    uses a sample, which affects only partitioning, never results.
    """
    if not _reads_large_input(rows):
        return None
    fraction = min(SAMPLES_PER_TASK / ROWS_PER_TASK, 1.0)
    key_counts = (
        rows.select(*key).sample(fraction, seed=0).groupBy(xxhash64(*key)).count()
    )
    sample_size, max_key_count = key_counts.agg(F.sum("count"), F.max("count")).first()
    if not sample_size or max_key_count / fraction > ROWS_PER_TASK:
        return None
    return max(
        math.ceil(sample_size / fraction / ROWS_PER_TASK),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def repartition_by_balanced_key(
    rows: DataFrame, *candidate_keys: Sequence[str]
) -> DataFrame:
    """Repartition ``rows`` by the first candidate key for which :func:`balanced_partition_count` returns a count.

    Aggregations whose grouping columns include that key then need no further shuffle. If no key
    qualifies, return ``rows`` unchanged so partial aggregation can reduce hot keys before the shuffle.
    """
    for key in filter(None, candidate_keys):
        if num_partitions := balanced_partition_count(rows, key):
            return rows.repartition(num_partitions, *key)
    return rows


def scaled_partition_count(spark: SparkSession, row_count: float) -> int | None:
    """Return the partition count needed for ``row_count`` rows, or None if the session's setting is sufficient."""
    num_partitions = math.ceil(row_count / ROWS_PER_TASK)
    return (
        num_partitions
        if num_partitions > JOIN_OVERFILL * get_shuffle_partitions(spark)
        else None
    )


def repartition_if_large(
    sums: DataFrame, key: Sequence[str], summed: DataFrame | int
) -> DataFrame:
    """Repartition ``sums`` by ``key`` if :func:`scaled_partition_count` calls for more partitions.

    ``key`` must not be skewed. Counting ``sums`` would compute it twice, so its size is estimated from
    ``summed``, which is either the aggregation's input DataFrame or its row count.
    """
    if isinstance(summed, DataFrame):
        summed = summed.count() if _reads_large_input(summed) else 0
    num_partitions = scaled_partition_count(sums.sparkSession, summed)
    return sums.repartition(num_partitions, *key) if num_partitions else sums


def repartition_for_write(rows: DataFrame, partition_by: str) -> DataFrame:
    """Rebalance ``rows`` for evenly sized files and enable concurrent writers for a partitioned write.

    By default a task first sorts its rows by partition column, using many times their compressed size.
    After rebalancing it writes to few partitions, so it keeps a file open for each and sorts only the rows
    remaining once it reaches :data:`OPEN_FILES_PER_TASK`. An existing session value takes precedence.
    The setting is not restored afterwards, as that would break a write another thread has just planned.
    """
    conf = rows.sparkSession.conf
    if conf.get(OPEN_FILES_SETTING, None) is None:
        conf.set(OPEN_FILES_SETTING, OPEN_FILES_PER_TASK)
    return rows.hint("rebalance", partition_by)


def _reads_large_input(rows: DataFrame) -> bool:
    total_bytes = 0
    for path in rows.inputFiles():
        total_bytes += files.get_size_bytes(rows.sparkSession, unquote(path))
        if total_bytes > LARGE_INPUT_BYTES:
            return True
    return False
