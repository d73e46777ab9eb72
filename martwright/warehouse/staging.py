"""Stage a feed's batches separately so that each load avoids a full scan of the feed."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame

from martwright.functions.columns import ColumnOrName
from martwright.runtime import materialize_partitions
from martwright.sizing import OPEN_FILES_PER_TASK, OPEN_FILES_SETTING
from martwright.sources.batches import Batch


def stage_batches(
    feed_df: DataFrame,
    batches: Sequence[Batch],
    period: Column,
    due_periods: Collection[int],
    columns: Sequence[ColumnOrName],
) -> dict[int, DataFrame]:
    """Stage the given ``columns`` of each batch in ``due_periods`` and return the DataFrames keyed by period.

    Spark does not push ``timestamp_ntz`` filters down to Parquet, so reading an unstaged batch scans
    the whole feed. Staging writes one directory per batch without a shuffle or sort. Each scan covers
    as many batches as the per-task open file limit allows, using the same session setting as
    :func:`martwright.sizing.repartition_for_write`. A single-batch feed is not copied.
    """
    if len(batches) == 1:
        return {
            batch.period: batch.rows.select(*columns)
            for batch in batches
            if batch.period in due_periods
        }
    conf = feed_df.sparkSession.conf
    conf.set(
        OPEN_FILES_SETTING, conf.get(OPEN_FILES_SETTING, None) or OPEN_FILES_PER_TASK
    )
    with_period_df = feed_df.select(*columns, period.alias("period"))
    staged_dfs = {}
    periods = [batch.period for batch in batches if batch.period in due_periods]
    for start in range(0, len(periods), OPEN_FILES_PER_TASK):
        staged_dfs |= materialize_partitions(
            with_period_df, "period", periods[start : start + OPEN_FILES_PER_TASK]
        )
    return staged_dfs
