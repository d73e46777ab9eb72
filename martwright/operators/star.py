"""Star schema queries: dimension joins, role-playing dimensions, drill-across and cubes."""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    explode,
    getbit,
    isnotnull,
    lit,
    sequence,
    when,
)

from martwright.functions.columns import ColumnOrName, alias_columns
from martwright.operators.joins import fits_broadcast, lookup
from martwright.runtime import materialize
from martwright.sizing import repartition_by_balanced_key, balanced_partition_count


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def star_join(
    fact_df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    attributes: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Add ``attributes`` to a fact table from ``dimensions``, a mapping of join key to dimension table.

    Each dimension is pruned to the requested attributes before checking whether it is small enough to broadcast.
    """
    for join_key, dim_df in dimensions.items():
        attribute_cols = [
            name
            for name in attributes
            if name in dim_df.columns and name not in fact_df.columns
        ]
        fact_df = lookup(
            fact_df, dim_df.select(join_key, *attribute_cols), [join_key], how
        )
    return fact_df


def star_query(
    fact_df: DataFrame,
    dimensions: Mapping[str, DataFrame],
    by: Sequence[str],
    sums: Mapping[str, ColumnOrName],
    how: str = "inner",
    stored: bool = False,
) -> DataFrame:
    """Sum a fact table's additive measures, grouped by dimension attributes.

    Broadcastable dimensions are joined directly to the fact; larger ones are joined after pre-aggregation.
    Pre-aggregation may barely reduce the row count, so a ``stored`` fact, which is cheap to sample, is
    repartitioned first to bound the task size.
    """
    pruned_dims = {
        join_key: dim_df.drop(*{*dim_df.columns} - {join_key, *by})
        for join_key, dim_df in dimensions.items()
    }
    broadcast_dims = {
        join_key: dim_df
        for join_key, dim_df in pruned_dims.items()
        if fits_broadcast(dim_df)
    }
    large_dims = {
        join_key: dim_df
        for join_key, dim_df in pruned_dims.items()
        if join_key not in broadcast_dims
    }
    joined_df, agg_exprs = star_join(fact_df, broadcast_dims, by, how), alias_columns(
        {name: F.sum(value) for name, value in sums.items()}
    )
    if not large_dims:
        return joined_df.groupBy(*by).agg(*agg_exprs)
    available_group_cols = [
        name for name in by if name in joined_df.columns and name not in large_dims
    ]
    if stored:
        joined_df = repartition_by_balanced_key(
            joined_df, [*large_dims, *available_group_cols]
        )
    partial_sums_df = materialize(
        joined_df.groupBy(*available_group_cols, *large_dims).agg(*agg_exprs)
    )
    agg_exprs = [
        F.sum(name).cast(partial_sums_df.schema[name].dataType).alias(name)
        for name in sums
    ]
    return star_join(partial_sums_df, large_dims, by, how).groupBy(*by).agg(*agg_exprs)


def role_playing_dimension(dim_df: DataFrame, role: str) -> DataFrame:
    """Prefix a dimension's columns with ``<role>_`` so that it can be joined to a fact table more than once."""
    return dim_df.withColumnsRenamed(
        {name: f"{role}_{name}" for name in dim_df.columns}
    )


def drill_across(grain: Sequence[str], *fact_dfs: DataFrame) -> DataFrame:
    """Combine the measures of several fact tables at a shared grain.

    Each fact has the grain columns and its own additive measures. The facts are unioned and
    summed instead of joined, which avoids fan-out and groups null keys together. A measure
    is null where its fact has no rows.
    """
    combined_df = union_all(fact_dfs)
    return combined_df.groupBy(*grain).agg(
        *[F.sum(name).alias(name) for name in combined_df.columns if name not in grain]
    )


def rollup_hierarchy(
    leaves_df: DataFrame, levels: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum measures at every node of a fixed hierarchy. ``level`` is 0 for the grand total and increases with depth."""
    level = (lit(len(levels)) - bit_count(F.grouping_id())).alias("level")
    return leaves_df.rollup(*levels).agg(
        level, *[F.sum(name).alias(name) for name in measures]
    )


def cube_sums(
    fact_df: DataFrame, dimensions: Sequence[str], sums: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Sum measures for every subset of ``dimensions``; ``rolled_up`` is a bitmask of the rolled-up dimensions.

    Pre-aggregates to the finest grain so that raw fact rows are not replicated for each grouping set.
    """
    base_cells_df = fact_df.groupBy(*dimensions).agg(
        *[F.sum(measure).alias(name) for name, measure in sums.items()]
    )
    grouping_id = F.grouping_id().cast("int").alias("rolled_up")
    return base_cells_df.cube(*dimensions).agg(
        grouping_id, *[F.sum(name).alias(name) for name in sums]
    )


def cube_distinct_count(
    fact_df: DataFrame, dimensions: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Compute the exact distinct count of ``value_col`` for every cell of :func:`cube_sums`.

    Rows are partitioned by ``value_col``, so they can be expanded into grouping sets and deduplicated
    locally, without shuffling the expanded rows. If the column is skewed, an extra shuffle first
    reduces each value to one row per finest-grain cell.
    """
    grouping_id = explode(sequence(lit(0), lit(2 ** len(dimensions) - 1)))
    grouping_cols = [
        when(getbit("rolled_up", lit(bit)) == 0, col(dimension)).alias(dimension)
        for bit, dimension in enumerate(reversed(dimensions))
    ]
    values_df = fact_df.filter(isnotnull(value_col)).select(value_col, *dimensions)
    num_partitions = balanced_partition_count(values_df, [value_col])
    # Use more partitions, because each task also holds its expanded rows.
    expansion_factor = max(2 ** len(dimensions) // 2, 1)
    partitioned_df = (
        values_df.repartition(num_partitions * expansion_factor, value_col)
        if num_partitions
        else values_df.distinct().repartition(value_col)
    )
    cell_values_df = (
        partitioned_df.withColumn("rolled_up", grouping_id)
        .select(value_col, "rolled_up", *grouping_cols)
        .distinct()
    )
    return cell_values_df.groupBy("rolled_up", *dimensions).agg(
        count("*").alias(output_col)
    )
