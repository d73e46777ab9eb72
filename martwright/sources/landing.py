"""Write feeds to landing directories and read them as file streams."""

from pyspark.sql import DataFrame, SparkSession

from martwright import files
from martwright.sources.feeds import Feed

BATCH_BYTES = 64 << 30
# Split even small feeds into this many micro-batches, so an interruption does not lose all progress.
REPLAY_BATCHES = 3
# By default Spark ignores files a week older than the newest, and moved or copied files keep their modification time.
_MAX_FILE_AGE = "3650000d"


def read_feed_stream(
    spark: SparkSession, feed: Feed, path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream a feed's Parquet files recursively from ``path``, regardless of file age.

    Each micro-batch contains whole files totalling at most ``batch_bytes``, or a single larger file.
    """
    reader = spark.readStream.schema(feed.columns)
    return reader.options(
        recursiveFileLookup=True,
        maxFileAge=_MAX_FILE_AGE,
        maxBytesPerTrigger=batch_bytes,
    ).parquet(path)


def write_landing_files(df: DataFrame, path: str, rows_per_file: int) -> None:
    """Write ``df`` to files of at most ``rows_per_file`` rows, unless ``path`` already has a ``_SUCCESS`` marker."""
    if not files.exists(df.sparkSession, f"{path}/_SUCCESS"):
        df.write.option("maxRecordsPerFile", rows_per_file).parquet(path, mode="append")


def read_replay_stream(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Stream the existing files under ``path`` in several micro-batches of bounded size."""
    return read_feed_stream(
        spark,
        feed,
        path,
        min(BATCH_BYTES, files.get_size_bytes(spark, path) // REPLAY_BATCHES + 1),
    )
