"""Tests for compaction, clustering and file-skipping metrics."""

from statistics import mean
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from martwright.operators.layout import cluster
from martwright.operators.quality import DataQualityError
from martwright.plans.sales.compaction import (
    SALES_LINES,
    file_skipping_report,
    sales_fact_compaction,
)
from martwright.warehouse import TableSpec, compaction
from tests.support import assert_same_rows, make_df, collect_sorted

READINGS = TableSpec(
    "readings",
    "one reading",
    "id bigint, level bigint, month int",
    ("id",),
    partition_by="month",
)


def values_by_file(df, filter_column):
    files = [pq.ParquetFile(urlparse(path).path).read() for path in df.inputFiles()]
    if filter_column == "sale_date":
        return [
            [timestamp.date() for timestamp in file["sold_at"].to_pylist()]
            for file in files
        ]
    return [file[filter_column].to_pylist() for file in files]


def brute_force_profile(files):
    """Compute file-skipping metrics by checking every distinct value against each file's min/max range."""
    non_null = [[value for value in file if value is not None] for file in files]
    filter_values = {value for file in non_null for value in file}
    sizes_read = [
        [
            len(file)
            for file, values in zip(files, non_null)
            if values and min(values) <= filter_value <= max(values)
        ]
        for filter_value in filter_values
    ]
    avg_files_read = float(mean(map(len, sizes_read)))
    avg_rows_read = float(mean(map(sum, sizes_read)))
    return (
        len(filter_values),
        sum(map(bool, files)),
        sum(map(len, files)),
        avg_files_read,
        avg_rows_read,
    )


def test_skipping_report_matches_brute_force_profile(spark, awkward_source, warehouse):
    report_df = file_skipping_report(spark, awkward_source, warehouse.root).drop(
        "avg_rows_matching", "share_skipped"
    )
    table = warehouse.table(SALES_LINES)
    expected = [
        (
            column,
            layout,
            *brute_force_profile(values_by_file(table.read(as_of=load), column)),
        )
        for layout, load in zip(("arrival", "clustered"), table.loads())
        for column in ("product_code", "sale_date")
    ]

    assert_same_rows(report_df.collect(), expected)


def test_clustering_lets_both_filters_skip_most_rows(spark, usual_source):
    report = file_skipping_report(spark, usual_source).collect()
    skip_ratios = {(row.layout, row.filter_column): row.share_skipped for row in report}

    assert skip_ratios["arrival", "product_code"] < 0.2
    assert (
        min(
            skip_ratios["clustered", "product_code"],
            skip_ratios["clustered", "sale_date"],
        )
        > 0.6
    )


def test_skipping_report_is_empty_for_empty_source(spark, empty_source):
    assert file_skipping_report(spark, empty_source).collect() == []


def test_compaction_writes_and_reports_requested_file_count(
    spark, usual_source, warehouse
):
    compacted_df = sales_fact_compaction(
        spark, usual_source, warehouse.root, file_count=5
    )
    [report] = warehouse.table(compaction.COMPACTIONS).read().collect()

    assert len(compacted_df.inputFiles()) == report.files_after == 5
    assert report.files_before >= 64


def test_compaction_preserves_partitions_upserts_and_load_ids(spark, warehouse):
    table = warehouse.table(READINGS)
    table.append(
        spark.range(90).selectExpr(
            "id", "id % 7 AS level", "nullif(id % 3, 2) AS month"
        ),
        "first",
    )
    table.upsert(make_df(spark, READINGS.columns, [(4, None, 1)]))
    rows_before = collect_sorted(table.read())

    compaction.compact(warehouse.open("readings"), ["level"], file_count=1)
    table.append(make_df(spark, READINGS.columns, [(-1, 0, 0)]), "first")

    assert collect_sorted(table.read()) == rows_before
    assert len(table.read().inputFiles()) == 3


def test_compaction_that_loses_a_row_is_not_published(spark, warehouse, monkeypatch):
    table = warehouse.table(READINGS)
    table.append(make_df(spark, READINGS.columns, [(1, 1, 1), (1, 1, 1), (2, 1, 1)]))
    monkeypatch.setattr(compaction, "cluster", lambda df, *_, **__: df.distinct())

    with pytest.raises(DataQualityError, match="changed its rows"):
        compaction.compact(table, ["id"], file_count=1)
    assert table.read().count() == 3


def test_clustering_spreads_identical_rows_across_partitions(spark):
    df = spark.range(0, 8000, numPartitions=8).selectExpr(
        "'hot' AS code", "DATE'2026-06-17' AS day"
    )
    sizes_df = (
        cluster(df, ["code", "day"], 4, 8000)
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )

    assert max(size for _, size in sizes_df.collect()) <= 3000
