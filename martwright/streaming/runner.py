"""Write streams to warehouse tables with exactly-once semantics.

Spark retries an interrupted micro-batch with the same rows and batch ID. Each table's load ID is
derived from that batch ID, so a retry writes to the tables that missed the batch and skips the others.

Long-lived state is stored in those tables rather than in Spark's state store. No watermark
is therefore needed to bound the state, and late data is never dropped.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martwright import files
from martwright.runtime import passing_stages
from martwright.sources.feeds import Feed, source_version
from martwright.sources.landing import (
    REPLAY_BATCHES,
    write_landing_files,
    read_replay_stream,
)
from martwright.warehouse import StoredTable
from martwright.warehouse.history import stream_load_id


def start_stream(
    stream: DataFrame,
    table: StoredTable,
    apply_batch: Callable[[DataFrame, str], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``apply_batch(batch_df, load_id)`` for each micro-batch, with a checkpoint named after the main ``table``.

    With a ``trigger_interval`` such as ``"1 minute"``, the query keeps running. Without one, it processes
    all available new files and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query ID is tied to the checkpoint, so resetting the checkpoint does not reuse old load IDs.
        query_id = table.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with passing_stages(table.spark):
            apply_batch(batch_df, stream_load_id(query_id, batch_id))

    writer = stream.writeStream.foreachBatch(process_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return writer.option(
        "checkpointLocation", table.warehouse.path("stream_progress", table.spec.name)
    ).start()


def create_backfill_stream(
    table: StoredTable, feed: Feed, source_dir: str
) -> DataFrame:
    """Return a stream that replays an entire feed in several micro-batches to backfill ``table``.

    A directory feed is read in place. For a single-file feed, rows that have not landed yet are
    first copied to the table's landing directory, because a file stream never rereads a file.
    """
    spark, path = table.spark, feed.path(source_dir)
    if not files.is_directory(spark, path):
        path = landing_folder(table)
        df = feed.read(spark, source_dir)
        rows_per_file = math.ceil(df.count() / REPLAY_BATCHES)
        if files.exists(spark, path):
            df = df.exceptAll(
                spark.read.schema(feed.columns).parquet(path, recursiveFileLookup=True)
            )
        write_landing_files(
            df, f"{path}/{source_version(spark, source_dir, feed)}", rows_per_file
        )
    return read_replay_stream(spark, feed, path)


def landing_folder(table: StoredTable) -> str:
    """Return the landing directory for the job that maintains ``table``."""
    return table.warehouse.path("landing", table.spec.name)


def record_new_rows(dedup_table: StoredTable, df: DataFrame, load_id: str) -> DataFrame:
    """Append the distinct rows not seen in earlier batches to ``dedup_table`` and return them.

    Duplicates share the same ``search_by`` date, so a batch is compared only with stored rows for its own dates.
    """
    return dedup_table.read_load(
        dedup_table.append_new(df.select(dedup_table.spec.names).distinct(), load_id)
    )
