"""Incremental exact deduplication for a corpus ingested in batches.

Each batch is indexed as an immutable snapshot, with binary fuse filters over its digests. Later
batches probe those filters first, and only the candidate digests are joined to the snapshot's exact
buckets. Duplicate digests within a batch are grouped separately. Only documents with a shared digest
are read again, and duplicates are confirmed by comparing their bytes rather than their digests.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    conv,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sha2,
    struct,
    substring,
)

from martwright.llm.frames import (
    Counted,
    document_key,
    filter_documents,
    with_row_id,
    store,
    store_with_metrics,
    text_or_empty,
)
from martwright.llm.fuse_filter import FuseFilter
from martwright.operators.joins import lookup
from martwright.operators.star import union_all
from martwright.runtime import get_shuffle_partitions

DIGESTS_PER_FILTER = 1_000_000
# Number of leading hex digits of the text's SHA-256 used as its digest.
DIGEST_DIGITS = 15
_FILTER_COLUMNS = "shard int, seed int, segment_length int, table binary"


@dataclass(frozen=True)
class Snapshot:
    """An immutable batch of documents, with a digest per row, a row count per digest and a fuse filter per shard."""

    documents: DataFrame
    members: DataFrame
    buckets: DataFrame
    filters: DataFrame
    shards: int


def build_snapshot(docs: DataFrame, folder: str | None = None) -> Snapshot:
    """Index a batch. If ``folder`` is given, it must be new, and the index is saved there for :func:`open_snapshot`."""
    spark = docs.sparkSession

    def save(rows: DataFrame, name: str) -> DataFrame:
        if folder is None:
            return store(rows)
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    members = save(_with_digest(docs).drop("text"), "members")
    buckets = save(members.groupBy("digest").agg(count("*").alias("size")), "buckets")
    num_shards = max(
        get_shuffle_partitions(spark), math.ceil(buckets.count() / DIGESTS_PER_FILTER)
    )
    filters = (
        _with_shard(buckets, num_shards)
        .groupBy("shard")
        .applyInArrow(_build_filter, _FILTER_COLUMNS)
    )
    return Snapshot(
        docs,
        members,
        buckets,
        save(filters.withColumn("shards", lit(num_shards)), "filters"),
        num_shards,
    )


def open_snapshot(docs: DataFrame, folder: str) -> Snapshot:
    """Load the snapshot that :func:`build_snapshot` wrote to ``folder`` for the same ``docs``."""
    members, buckets, filters = (
        docs.sparkSession.read.parquet(f"{folder}/{name}")
        for name in ("members", "buckets", "filters")
    )
    return Snapshot(
        docs, members, buckets, filters, filters.agg(F.max("shards")).first()[0] or 1
    )


def find_candidate_digests(batch: Snapshot, previous: Snapshot) -> DataFrame:
    """Return the digests in ``batch`` that may be in ``previous``, with no false negatives and 0.4% false positives.

    If the batch is larger than the previous snapshot, each filter is replicated so that no task
    receives more digests than one filter's capacity.
    """
    num_replicas = math.ceil(batch.shards / previous.shards)
    digests = _with_shard(batch.buckets, previous.shards).withColumn(
        "copy", pmod(F.hash("digest"), lit(num_replicas))
    )
    filters = previous.filters.withColumn(
        "copy", explode(sequence(lit(0), lit(num_replicas - 1)))
    )
    cogrouped = digests.groupBy("shard", "copy").cogroup(
        filters.groupBy("shard", "copy")
    )
    return cogrouped.applyInArrow(_probe_filter, "digest long")


def find_duplicates(
    batches: Sequence[Snapshot], archive: Sequence[Snapshot] = ()
) -> DataFrame:
    """Find exact duplicates among new ``batches`` and against an ``archive`` of previous snapshots.

    Returns a row for each new document, and for each archived document that shares a digest with a new
    one: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``document``. Among
    byte-identical texts, the row with the largest id is kept.

    Null text is treated as an empty string, and texts are compared in full regardless of length. Null
    ids sort first. Among rows with the same id and text, exactly one is kept. Empty input returns no rows.
    """
    duplicate_digests = [
        batch.buckets.filter("size > 1").select("digest") for batch in batches
    ]
    for batch_index, batch in enumerate(batches):
        for previous in (*archive, *batches[:batch_index]):
            duplicate_digests.append(
                find_candidate_digests(batch, previous).join(
                    previous.buckets, "digest", "semi"
                )
            )
    shared_digests = Counted.of(
        union_all(duplicate_digests).distinct().withColumn("shared", lit(True))
    )

    new_members = [
        shared_digests.attach_to(
            union_all(batch.members for batch in batches), ["digest"]
        )
    ]
    archived_members = [
        shared_digests.attach_to(previous.members, ["digest"], "inner")
        for previous in archive
    ]
    members, metrics = store_with_metrics(
        union_all([*new_members, *archived_members]), suspects=count("shared")
    )
    suspects = Counted(members.filter("shared").select("document"), metrics["suspects"])
    texts = union_all(
        _with_digest(snapshot.documents) for snapshot in (*archive, *batches)
    )

    singletons = _build_dedup_decisions(
        members.filter("shared IS NULL"), col("document.doc_id"), lit(1), lit(True)
    )
    return singletons.union(
        _verify_duplicates(suspects.attach_to(texts, ["document"], "semi"))
    )


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Run :func:`find_duplicates` on a single table, split into two batches at the midpoint of its id range."""
    min_id, max_id = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    is_older = col("doc_id") <= ((min_id or 0) + (max_id or 0)) // 2
    return find_duplicates(
        [
            build_snapshot(docs.filter(is_older)),
            build_snapshot(docs.filter(~is_older | col("doc_id").isNull())),
        ]
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate documents using :func:`exact_duplicates`, preserving all input columns."""
    return filter_documents(docs, exact_duplicates)


def _with_digest(docs: DataFrame) -> DataFrame:
    hashed = docs.select(
        document_key(), text_or_empty(), sha2(text_or_empty(), 256).alias("text_sha256")
    )
    return hashed.withColumn(
        "digest", conv(substring("text_sha256", 1, DIGEST_DIGITS), 16, 10).cast("long")
    )


def _with_shard(buckets: DataFrame, num_shards: int) -> DataFrame:
    return buckets.select(
        (col("digest") % num_shards).cast("int").alias("shard"), "digest"
    )


def _build_filter(digests: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.build(digests["digest"].to_numpy())
    return pa.table(
        {
            "shard": digests["shard"][:1],
            "seed": pa.array([fuse_filter.seed], pa.int32()),
            "segment_length": pa.array([fuse_filter.segment_length], pa.int32()),
            "table": [fuse_filter.table.tobytes()],
        }
    )


def _probe_filter(digests: pa.Table, filters: pa.Table) -> pa.Table:
    is_candidate = np.zeros(digests.num_rows, bool)
    for row in filters.to_pylist():
        fuse_filter = FuseFilter(
            row["seed"], row["segment_length"], np.frombuffer(row["table"], np.uint8)
        )
        is_candidate |= fuse_filter.accepts(digests["digest"].to_numpy())
    return digests.select(["digest"]).filter(is_candidate)


def _verify_duplicates(suspects: DataFrame) -> DataFrame:
    rows = store(with_row_id(suspects))
    survivor = F.max(struct("document.doc_id", "row"))
    groups = rows.groupBy("digest", "text").agg(
        survivor.alias("keeper"), count("*").alias("size")
    )
    joined = lookup(rows, groups, ["digest", "text"], "inner")
    return _build_dedup_decisions(
        joined, col("keeper.doc_id"), col("size"), col("row") == col("keeper.row")
    )


def _build_dedup_decisions(
    rows: DataFrame, keep_id: Column, group_size: Column, is_kept: Column
) -> DataFrame:
    decision_columns = [
        keep_id.alias("keep_id"),
        group_size.cast("long").alias("group_size"),
        is_kept.alias("kept"),
    ]
    return rows.select("document.doc_id", *decision_columns, "text_sha256", "document")
