"""Multi-column Z-order clustering and data skipping metrics."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    getbit,
    input_file_name,
    lit,
    mode,
    shiftleft,
    sort_array,
    spark_partition_id,
    unix_seconds,
)

from martwright import sizing
from martwright.functions.columns import ColumnOrName, as_column
from martwright.functions.dates import epoch_second
from martwright.functions.money import safe_divide
from martwright.operators.ordering import with_running_totals, with_sorted_position
from martwright.operators.star import union_all
from martwright.runtime import materialize, run_concurrently

SAMPLE_ROWS_PER_RANK = 64
MAX_RANK_BITS = 10
# Up to this many ranges per partition, a single sort is cheaper than a second shuffle.
MAX_RANGES_SORTED_TOGETHER = 2


def cluster(
    df: DataFrame,
    zorder_cols: Sequence[str],
    num_partitions: int,
    row_count: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Cluster ``df`` into evenly sized partitions, first by ``within`` and then by Z-order over ``zorder_cols``.

    The Z-value interleaves the bits of each column's quantile rank. Using ranks instead of values
    keeps the curve balanced under skew: a hot value spans a wide range, which the other columns
    then subdivide. ``row_count`` is only used to size the sample and the tasks.

    A partition that is too large to sort in one task is assembled from separately sorted Z-value
    ranges. The order of those ranges within the partition is not guaranteed.
    """
    if num_partitions < 1 or not zorder_cols:
        raise ValueError("at least one partition and one column are needed")
    rank_bits = min(
        math.ceil(math.log2(num_partitions) / len(zorder_cols)) + 3,
        MAX_RANK_BITS,
        63 // len(zorder_cols),
    )
    columns = [_timestamp_to_numeric(df, name) for name in zorder_cols]
    sample_df = df.sample(
        min(SAMPLE_ROWS_PER_RANK * 2**rank_bits / max(row_count, 1), 1.0), seed=0
    )
    ranked_df, z_value = df, lit(0).cast("long")
    for index, (column, quantiles) in enumerate(
        zip(columns, _quantiles(sample_df, columns, 2**rank_bits))
    ):
        if not quantiles:
            continue
        with_quantiles_df = ranked_df.withColumns(
            {"_quantiles": lit(quantiles), "_value": column}
        )
        ranked_df = with_sorted_position(
            with_quantiles_df, f"_rank_{index}", "_quantiles", "_value", len(quantiles)
        )
        for bit in range(rank_bits):
            z_value += shiftleft(
                getbit(f"_rank_{index}", lit(bit)).cast("long"),
                bit * len(zorder_cols) + index,
            )
    # Break ties by input partition ID, so that large numbers of identical rows can still be split up.
    keyed_df = ranked_df.select(
        *df.columns, z_value.alias("_curve"), spark_partition_id().alias("_origin")
    )
    num_splits = math.ceil(row_count / num_partitions / sizing.ROWS_PER_TASK)
    if num_splits <= MAX_RANGES_SORTED_TOGETHER:
        ranges_df = keyed_df.repartitionByRange(
            num_partitions, *within, "_curve", "_origin"
        )
        return ranges_df.sortWithinPartitions(*within, "_curve").select(df.columns)
    ranges_df = keyed_df.repartitionByRange(
        num_partitions * num_splits, *within, "_curve", "_origin", F.hash(*df.columns)
    )
    sorted_df = ranges_df.sortWithinPartitions(*within, "_curve")
    assigned_df = sorted_df.select(
        *df.columns, (spark_partition_id() / num_splits).cast("int").alias("_partition")
    )
    return assigned_df.repartitionById(num_partitions, "_partition").select(df.columns)


def profile_data_skipping(
    layouts: Mapping[str, DataFrame], filter_col: ColumnOrName
) -> DataFrame:
    """Compute the files and rows an equality filter reads per ``layout`` of the same data, averaged over all values.

    A reader can skip a file whose min/max range excludes the filter value. Distinct values are ranked,
    so the difference between a file's min and max ranks gives the number of values it covers. This
    avoids a cross join of values and files.
    """
    filter_col = as_column(filter_col).alias("value")
    base_df = next(iter(layouts.values()))
    per_file_df = union_all(
        _compute_file_stats(df, filter_col, name) for name, df in layouts.items()
    )
    ranks_df, file_stats_df = run_concurrently(
        base_df.sparkSession,
        lambda: with_running_totals(
            base_df.select(filter_col).dropna().distinct(), ["value"], {"rank": lit(1)}
        ),
        lambda: materialize(per_file_df),
    )
    for bound in ("lowest", "highest"):
        file_stats_df = file_stats_df.join(
            ranks_df.toDF(bound, f"{bound}_rank"), bound, "left"
        )
    values_in_range = (F.col("highest_rank") - F.col("lowest_rank") + 1).cast("double")
    distinct_count = coalesce(F.max("highest_rank"), lit(0))
    return file_stats_df.groupBy("layout").agg(
        distinct_count.alias("filter_values"),
        count("*").alias("files_total"),
        F.sum("rows").alias("rows_total"),
        safe_divide(F.sum(values_in_range), distinct_count).alias("avg_files_read"),
        safe_divide(F.sum(values_in_range * F.col("rows")), distinct_count).alias(
            "avg_rows_read"
        ),
        safe_divide(F.sum("filled"), distinct_count).alias("avg_rows_matching"),
    )


def _quantiles(
    sample_df: DataFrame, columns: Sequence[Column], num_bins: int
) -> Sequence[list]:
    """Return each column's quantile boundaries in a small sample. Spark's built-in quantiles do not support strings."""
    sorted_df = sample_df.agg(
        *[sort_array(collect_list(col)).alias(f"_{i}") for i, col in enumerate(columns)]
    )
    boundary_exprs = [
        f"array_compact(transform(sequence(1, {num_bins - 1}), cut -> get({name}, size({name}) * cut div {num_bins})))"
        for name in sorted_df.columns
    ]
    return sorted_df.selectExpr(*boundary_exprs).first()


def _compute_file_stats(df: DataFrame, filter_col: Column, layout: str) -> DataFrame:
    file_values_df = df.select(input_file_name().alias("file"), filter_col)
    return file_values_df.groupBy("file").agg(
        count("*").alias("rows"),
        count("value").alias("filled"),
        F.min("value").alias("lowest"),
        F.max("value").alias("highest"),
        # String min/max alone makes Spark sort all rows. Adding ``mode`` keeps one aggregation buffer per file instead.
        mode(lit(layout)).alias("layout"),
    )


def _timestamp_to_numeric(df: DataFrame, col_name: str) -> Column:
    """Convert timestamp columns to epoch seconds, as a round trip through Python would shift their time zone."""
    converters = {"timestamp_ntz": epoch_second, "timestamp": unix_seconds}
    return converters.get(dict(df.dtypes)[col_name], F.col)(col_name)
