"""Global running totals, row numbers and quantiles without a single-partition sort."""

from collections.abc import Mapping, Sequence
from itertools import accumulate
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    get,
    lit,
    spark_partition_id,
    split,
)

from martwright.functions.columns import ColumnOrName, as_column, total
from martwright.runtime import materialize, run_concurrently

_RANGE_COLUMN = "_range"


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], totals: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Add global running totals of integer values, ordered by ``order_by`` and including the current row.

    Rows are range-partitioned, and each partition's running sum is offset by the total of the preceding
    partitions. This collects one row per partition to the driver. Range boundaries are sampled, so the
    partitioned data is materialized before it is reused.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn(_RANGE_COLUMN, spark_partition_id())
    )
    partition_totals_df = partitioned_df.groupBy(_RANGE_COLUMN).agg(
        *[total(value).alias(name) for name, value in totals.items()]
    )
    partition_totals = {
        row[_RANGE_COLUMN]: row for row in partition_totals_df.collect()
    }
    running_window = (
        Window.partitionBy(_RANGE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def get_partition_offset(name: str) -> Column:
        preceding_totals = (
            partition_totals[index][name] if index in partition_totals else 0
            for index in range(max(partition_totals, default=0))
        )
        # Pass a single string, because a list would be sent to the JVM one element at a time.
        offsets = split(
            lit(",".join(map(str, accumulate(preceding_totals, initial=0)))), ","
        )
        return get(offsets.cast("array<bigint>"), _RANGE_COLUMN)

    running_totals = {
        name: get_partition_offset(name)
        + coalesce(F.sum(value).over(running_window), lit(0))
        for name, value in totals.items()
    }
    return partitioned_df.withColumns(running_totals).drop(_RANGE_COLUMN)


def compute_exact_quantiles(
    df: DataFrame, measures: Sequence[str], num_bands: int
) -> dict[str, list[Any]]:
    """Return the cut points that split each non-null measure into ``num_bands`` equal-frequency bands.

    For ``n`` sorted values, cut point ``k`` is the value at zero-based position ``k * (n - 1) // num_bands``.
    Values are aggregated into counts before sorting, so even a very frequent value takes only one row.
    """
    histogram_df = (
        df.unpivot([], list(measures), "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    ranked_df, row_count = run_concurrently(
        df.sparkSession,
        lambda: with_running_totals(
            histogram_df, ["measure", "value"], {"through": "count"}
        ),
        df.count,
    )
    # All measures share one global ranking, so offset each by the rows of the preceding measures.
    positions_by_measure = {
        measure: [
            index * row_count + cut * (row_count - 1) // num_bands
            for cut in range(1, num_bands)
        ]
        for index, measure in enumerate(sorted(measures))
    }
    target_positions = lit(
        [
            position
            for positions in positions_by_measure.values()
            for position in positions
        ]
    )
    matched_positions = F.filter(
        target_positions,
        lambda position: position.between(
            col("through") - col("count"), col("through") - 1
        ),
    )
    value_by_position = dict(
        ranked_df.select(explode(matched_positions), "value").collect()
    )
    return {
        measure: [value_by_position[position] for position in positions if row_count]
        for measure, positions in positions_by_measure.items()
    }


def with_sorted_position(
    df: DataFrame, output_col: str, array_col: str, value_col: str, max_length: int
) -> DataFrame:
    """Add the number of elements <= ``value_col`` in the ascending array ``array_col``, or 0 if either is null.

    Uses a binary search, unrolled into one projection per step so that it runs as generated
    code. Arrays must not have more than ``max_length`` elements.
    """
    df = df.withColumn(output_col, lit(0))
    for step in (2**bit for bit in reversed(range(max_length.bit_length()))):
        should_advance = f"get({array_col}, {output_col} + {step - 1}) <= {value_col}"
        df = df.withColumn(
            output_col, expr(f"{output_col} + IF({should_advance}, {step}, 0)")
        )
    # The generator blocks predicate pushdown. A pushed-down filter expression would double in size at each step.
    return df.withColumn(output_col, explode(array(output_col)))


def band_number(value: ColumnOrName, cut_points: Sequence[Any]) -> Column:
    """Return the 1-based band number of a value. A value equal to a cut point falls in the lower band."""
    return sum(
        ((as_column(value) > lit(cut_point)).cast("int") for cut_point in cut_points),
        lit(1),
    )
