"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    first,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    struct,
    transform,
    xxhash64,
)

from martwright.operators.joins import lookup
from martwright.runtime import (
    materialize,
    materialize_with_metrics,
    materialize_with_cleanup,
)

# Maximum number of rows to broadcast: about 10 MB for rows with a few short fields.
BROADCAST_ROWS = 100_000
BATCH_BYTES = 4 << 20
DOCUMENT_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit("")).alias("text")


def valid_utf8_text() -> Column:
    """Like :func:`text_or_empty`, but replace invalid UTF-8 bytes with the Unicode replacement character."""
    return make_valid_utf8(text_or_empty()).alias("text")


def document_id() -> Column:
    """Return the ``doc_id`` column cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def document_key() -> Column:
    """Return a composite key of id and text hash, which distinguishes documents with null or duplicate ids."""
    return struct(document_id(), xxhash64(text_or_empty()).alias("text_hash")).alias(
        "document"
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Lower the session's maximum Arrow batch size and return ``df`` unchanged.

    Several copies of each batch are held off-heap, so the 64 MB default would cost several hundred MB
    per task. The setting is not restored, because results are evaluated lazily after the operator returns.
    """
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)
    return df


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once instead of per element in a higher-order function."""
    return transform(array(value), body)[0]


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to the shared directory, clean up their shuffle files, and return a scan."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize(rows)


def store_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`store`, but also return aggregate metrics over the rows."""
    with _shuffle_cleanup_enabled(rows.sparkSession):
        return materialize_with_metrics(rows, **metrics)


def store_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its intermediate results."""
    with _shuffle_cleanup_enabled(spark):
        return materialize_with_cleanup(spark, compute)


@dataclass(frozen=True)
class Counted:
    """A narrow, materialized DataFrame with an upper bound on its row count, used to choose a join strategy."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, rows: DataFrame) -> "Counted":
        """Materialize and count ``rows``."""
        materialized, metrics = store_with_metrics(rows, count=F.count("*"))
        return cls(materialized, metrics["count"])

    @property
    def are_few(self) -> bool:
        """Whether the DataFrame is small enough to broadcast."""
        return self.count <= BROADCAST_ROWS

    def attach_to(self, left: DataFrame, on: list[str], how: str = "left") -> DataFrame:
        """Join ``left`` to these rows, using a broadcast if they fit or else a shuffle join that salts hot keys."""
        return (
            left.join(broadcast(self.rows), on, how)
            if self.are_few
            else lookup(left, self.rows, on, how)
        )


def with_row_id(rows: DataFrame, name: str = "row") -> DataFrame:
    """Prepend a unique, monotonically increasing id column. Ids are stable only after materialization."""
    return rows.select(monotonically_increasing_id().alias(name), "*")


def filter_documents(
    docs: DataFrame, flag_rows: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return the rows of ``docs`` that ``flag_rows`` keeps, with all columns, and clean up its temporary files.

    ``flag_rows`` returns ``document`` (see :func:`document_key`) and ``kept`` for every row. Rows sharing
    a key are all retained if all are flagged as kept, and deduplicated to one row if only some are.
    """

    def find_keys_with_dropped_rows() -> DataFrame:
        flags = (
            flag_rows(docs)
            .groupBy("document")
            .agg(bool_and("kept").alias("all"), bool_or("kept").alias("one"))
        )
        return flags.filter(~col("all")).drop("all")

    affected_keys = store_with_cleanup(docs.sparkSession, find_keys_with_dropped_rows)
    key_count, partially_kept_count = affected_keys.agg(
        F.count("*"), count_if("one")
    ).first()
    rows = docs.select(document_key(), struct("*").alias("fields"))
    flagged = Counted(affected_keys, key_count).attach_to(rows, ["document"])
    retained = flagged.filter(col("one").isNull()).select("fields")
    if partially_kept_count:
        retained = retained.union(
            flagged.filter("one")
            .groupBy("document")
            .agg(first("fields"))
            .drop("document")
        )
    return retained.select("fields.*")


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
