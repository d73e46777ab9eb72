"""Compact the small files produced by frequent loads."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from martwright.operators.layout import cluster
from martwright.operators.quality import DataQualityError, compute_content_digest
from martwright.runtime import run_concurrently
from martwright.sources.literals import create_literal_df
from martwright.warehouse.history import Load
from martwright.warehouse.spec import TableSpec
from martwright.warehouse.tables import StoredTable

COMPACTIONS = TableSpec(
    name="compactions",
    grain="one rewrite of a table",
    columns="""table_name string NOT NULL, version int NOT NULL, row_count bigint NOT NULL,
        files_before int NOT NULL, files_after int NOT NULL""",
    key=("table_name", "version"),
)


def compact(table: StoredTable, by: Sequence[str], file_count: int) -> Load:
    """Rewrite a table into ``file_count`` files, clustered on all the columns in ``by``.

    Partitioning is preserved, with one extra file per partition boundary. The rewrite is
    committed only if its row count and checksum match the original data. The file counts
    before and after are logged to :data:`COMPACTIONS`.
    """
    spark = table.spark
    spec = table.spec
    original_df = table.read()

    def require_same_rows(compacted_df: DataFrame) -> None:
        old_digest, new_digest = run_concurrently(
            spark,
            lambda: compute_content_digest(original_df),
            lambda: compute_content_digest(compacted_df),
        )
        if old_digest != new_digest:
            raise DataQualityError(f"compacting {spec.name} changed its rows")

    clustered_df = cluster(
        original_df,
        by,
        file_count,
        original_df.count(),
        within=[spec.partition_by] if spec.partition_by else [],
    )
    load = table.warehouse.table(replace(spec, rebalance=False)).rewrite(
        clustered_df, audit=require_same_rows
    )
    metrics = {
        "table_name": load.table_name,
        "version": load.version,
        "row_count": load.rows_written,
        "files_before": len(original_df.inputFiles()),
        "files_after": len(table.read().inputFiles()),
    }
    table.warehouse.table(COMPACTIONS).append(
        create_literal_df(spark, [metrics], COMPACTIONS.schema)
    )
    return load
