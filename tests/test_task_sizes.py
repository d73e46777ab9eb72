"""Jobs and operators planned for large inputs keep partitions small without changing their results."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id

from martwright import sizing
from martwright.catalog import get_jobs
from martwright.operators.joins import lookup
from martwright.operators.layout import _compute_file_stats, cluster
from martwright.operators.quality import repeated_keys
from martwright.plans.sales.daily_facts import aggregate_daily_sales, star_schema_build
from martwright.plans.sales.estimates import approx_receipt_percentiles
from martwright.sources.feeds import TILL_LINES
from martwright.warehouse import TableSpec, tables
from martwright.warehouse.merging import find_ambiguous_keys
from tests.awkward import generate_edge_case_feeds
from tests.support import (
    ARBITRARY_SURROGATE_KEYS,
    assert_matches_sql,
    make_df,
    get_physical_plan,
    collect_sorted,
    make_till_line,
    write_feeds,
)

TASK_ROWS = 100
MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"
READINGS = TableSpec(
    "readings", "one reading", "id bigint NOT NULL, level bigint", ("id",)
)
# Leading column of the key that each job uses to repartition the till lines.
REPARTITION_KEYS = {
    "consolidated_sales_run": "customer_key",
    "sales_cube": "product_code",
    "customer_scd4_mini_dimension": "customer_key",
    "dated_bridge_revenue": "customer_key",
    "sales_load_reconciliation": "date_key",
    "sales_transaction_load": "date_key",
    "star_schema_build": "date_key",
    "medallion_sales_layers": "line_id",
    "all_facts_refresh": "date_key",
    "stored_fact_reports": "date_key",
    "sales_quarantine_release": "month_key",
    "customer_scd7_dual_views": "customer_key",
}


@pytest.fixture
def deals(spark, monkeypatch):
    """Treat all inputs as large, force small tasks, and record the leading column of each repartition(n, *cols) call."""
    monkeypatch.setattr(sizing, "LARGE_INPUT_BYTES", 0)
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", TASK_ROWS)
    dataframe_cls = type(spark.range(0))
    leading_cols = []
    original_repartition = dataframe_cls.repartition

    def spy_repartition(df, num_partitions, *cols):
        if isinstance(num_partitions, int) and cols:
            leading_cols.append(cols[0])
        return original_repartition(df, num_partitions, *cols)

    monkeypatch.setattr(dataframe_cls, "repartition", spy_repartition)
    return leading_cols


@pytest.fixture
def write_sorts(spark, monkeypatch):
    """Reset the concurrent writer limit and record, at each partitioned write, whether Spark would plan a sort."""
    spark.conf.unset(MAX_FILE_WRITERS_CONF)
    spark.sql(
        "CREATE TABLE IF NOT EXISTS by_month (id bigint, month bigint) USING parquet PARTITIONED BY (month)"
    )
    sort_flags = []
    original_parquet = DataFrameWriter.parquet

    def spy_parquet(writer, path, **options):
        if options.get("partitionBy"):
            sort_flags.append(
                "Sort"
                in spark.sql(
                    "EXPLAIN INSERT INTO by_month SELECT id, id % 3 FROM range(9)"
                ).first()[0]
            )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    yield sort_flags
    spark.conf.unset(MAX_FILE_WRITERS_CONF)


def round_trip_parquet(df, output_dir):
    df.write.parquet(str(output_dir / "rows"))
    return df.sparkSession.read.parquet(str(output_dir / "rows"))


def get_partition_sizes(df):
    return [
        size
        for _, size in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]


@pytest.mark.parametrize("name", REPARTITION_KEYS)
def test_jobs_repartition_large_feeds_without_changing_results(
    spark, awkward_source, configure, deals, name
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    job = get_jobs()[name]

    assert_matches_sql(
        job(spark, awkward_source).drop(*ARBITRARY_SURROGATE_KEYS.get(name, {})),
        job,
        awkward_source,
    )
    assert REPARTITION_KEYS[name] in deals


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
@pytest.mark.parametrize("flood", [0, 5000])
def test_lookup_deduplicates_and_skips_repartition_for_skewed_duplicates(
    spark, tmp_path, configure, deals, broadcast_limit, flood
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    ids_df = spark.range(4000 + flood).selectExpr("IF(id < 4000, id % 2000, 5) AS id")
    fact_df = round_trip_parquet(
        ids_df.selectExpr("id", "IF(id % 3 = 0, NULL, id % 500) AS key"),
        tmp_path / "a 100% odd name",
    )
    dim_df = spark.range(400).selectExpr("id AS key", "-id AS value")
    expected_df = fact_df.distinct().join(dim_df, "key", "left")

    result_df = lookup(fact_df, dim_df, ["key"], copy_key="id")

    assert collect_sorted(result_df.select(expected_df.columns)) == collect_sorted(
        expected_df
    )
    assert bool(deals) != bool(flood)
    assert flood or max(get_partition_sizes(result_df)) < 3 * TASK_ROWS


def test_upserted_table_supports_filtered_reads_of_rows_and_changes(spark, warehouse):
    table = warehouse.table(READINGS)
    table.append(make_df(spark, READINGS.columns, [(1, 10), (2, 20), (3, 30)]))
    load = table.upsert(make_df(spark, READINGS.columns, [(1, 11), (2, 21), (9, 90)]))

    assert collect_sorted(table.read_part(lambda df: df.filter("id > 1"))) == [
        (2, 21),
        (3, 30),
        (9, 90),
    ]
    assert table.values_before("level", load.load_id) == {10, 20, 30}
    changes_df = table.read_changes(load, among=col("id") > 1, alone=col("id") > 2)
    assert collect_sorted(changes_df) == [(2, "U", 20, 21), (9, "I", None, 90)]


def test_clustering_builds_large_partitions_from_small_sort_tasks(spark, deals):
    df = spark.range(6400).selectExpr("id % 80 AS across", "id DIV 80 AS down")

    clustered_df = cluster(df, ["across", "down"], 4, 6400)
    partitions = clustered_df.rdd.glom().collect()

    assert re.search(
        rf"rangepartitioning\(.*, {6400 // TASK_ROWS}\), REPARTITION",
        get_physical_plan(clustered_df),
    )
    assert sorted(row for partition in partitions for row in partition) == sorted(
        df.collect()
    )
    assert len(partitions) == 4
    for quadrant, partition in enumerate(partitions):
        assert (
            sum(
                row.across // 40 + 2 * (row.down // 40) == quadrant for row in partition
            )
            > 1200
        )


@pytest.mark.parametrize(
    ("receipt", "leading"), [("id % 1000", "receipt_no"), ("0", "line_id")]
)
def test_deduplication_keeps_partitions_small_despite_skewed_group(
    spark, tmp_path, deals, receipt, leading
):
    lines_df = round_trip_parquet(
        spark.range(4000).selectExpr(
            "id % 2000 AS line_id", f"{receipt} AS receipt_no"
        ),
        tmp_path,
    )

    partition_sizes = get_partition_sizes(
        TILL_LINES.once(lines_df, "receipt_no", grouped_by=["receipt_no"])
    )

    assert deals == [leading]
    assert sum(partition_sizes) == 2000 and max(partition_sizes) <= TASK_ROWS


def test_receipt_percentiles_keep_each_receipt_in_one_partition(spark, tmp_path, deals):
    lines = [
        make_till_line(n, receipt_no=f"R{n // 2}", quantity_sold=n // 2 + 1)
        for n in range(200)
    ]

    result_df = approx_receipt_percentiles(
        spark, write_feeds(tmp_path, till_lines=lines * 2)
    )

    assert collect_sorted(result_df) == [("S01", 100, 200, 360, 396)]
    assert deals == ["store_code"]


def test_stored_keys_above_limit_are_not_broadcast(spark, warehouse, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_KEYS", 100)
    table = warehouse.table(READINGS)
    batch_df = spark.range(500).selectExpr("id", "1L AS level")
    table.append(spark.range(1000).selectExpr("id", "0L AS level"))
    table.upsert(batch_df.filter("id < 50"))
    assert "Broadcast" in get_physical_plan(table.read())

    table.upsert(batch_df)
    ambiguous_keys_df = find_ambiguous_keys(
        table, batch_df.union(batch_df.filter("id = 7"))
    )

    assert "Broadcast" not in get_physical_plan(table.read()) + get_physical_plan(
        ambiguous_keys_df
    )
    assert collect_sorted(ambiguous_keys_df) == [(7, 2)]


def test_file_stats_compute_string_min_max_without_sort(spark, tmp_path):
    stored_df = round_trip_parquet(
        make_df(spark, "value string", [("b",), (None,), ("a",), ("c",)]).coalesce(1),
        tmp_path,
    )

    stats_df = _compute_file_stats(stored_df, col("value"), "arrival")

    assert "Sort" not in get_physical_plan(stats_df)
    assert collect_sorted(stats_df.drop("file")) == [(4, 3, "a", "c", "arrival")]


@pytest.mark.parametrize(("repeats", "leading"), [(1, ["id"]), (5000, [])])
def test_grain_check_repartitions_unless_key_is_skewed(
    spark, tmp_path, deals, repeats, leading
):
    df = round_trip_parquet(
        spark.range(2000 + repeats).selectExpr(
            "IF(id < 1999, id, NULL) AS id", "id AS level"
        ),
        tmp_path,
    )

    assert collect_sorted(repeated_keys(df, ["id"])) == [(None, repeats + 1)]
    assert deals == leading


def test_sales_fact_is_written_without_sort(spark, awkward_source, write_sorts):
    get_jobs()["sales_transaction_load"](spark, awkward_source)

    assert write_sorts == [False]


@pytest.mark.parametrize("own_setting", [False, True])
def test_writes_one_file_per_partition_when_partitions_exceed_writer_limit(
    spark, warehouse, write_sorts, own_setting
):
    if own_setting:
        spark.conf.set(MAX_FILE_WRITERS_CONF, 0)
    table = warehouse.table(
        TableSpec("levels", READINGS.grain, READINGS.columns, partition_by="level")
    )
    df = spark.range(400).selectExpr("id", "nullif(id % 40, 0) AS level")

    table.append(df)

    assert write_sorts == [own_setting]
    assert collect_sorted(table.read()) == collect_sorted(df)
    assert len(table.read().inputFiles()) == 40


def test_star_report_repartitions_large_fact_for_aggregation(
    spark, awkward_source, configure, deals
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")

    assert_matches_sql(
        star_schema_build(spark, awkward_source), star_schema_build, awkward_source
    )
    # One repartition each for the daily aggregation, the grain check and the report.
    assert deals == ["date_key"] * 3


def test_refresh_repartitions_stock_moves_and_scans_by_grouping_keys(
    spark, tmp_path, deals
):
    feeds = {
        **generate_edge_case_feeds(seed=1),
        "till_lines": [],
        "order_events": [],
        "promo_calendar": [],
    }
    job = get_jobs()["all_facts_refresh"]
    source_dir = write_feeds(tmp_path, **feeds)

    assert_matches_sql(job(spark, source_dir), job, source_dir)
    # One repartition each for the visits, their grain check, the invalid sale value check and the weekly aggregation.
    assert sorted(deals) == ["date_key", "date_key", "move_id", "product_code"]


def test_report_facts_are_written_without_sort(spark, awkward_source, write_sorts):
    job = get_jobs()["stored_fact_reports"]

    assert_matches_sql(job(spark, awkward_source), job, awkward_source)
    assert write_sorts == [False] * 4


def test_scd7_fact_is_written_without_sort(spark, awkward_source, write_sorts):
    job = get_jobs()["customer_scd7_dual_views"]

    assert_matches_sql(job(spark, awkward_source), job, awkward_source)
    assert write_sorts == [False]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_shuffled_lookup_scales_beyond_session_shuffle_partitions(
    spark, configure, deals, how
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    fact_df = spark.range(6000).selectExpr(
        "id % 5000 AS id", "IF(id % 10 = 0, NULL, id % 1000) AS key"
    )
    dim_df = spark.range(800).selectExpr("id AS key", "-id AS value")
    expected_df = fact_df.join(dim_df, "key", how)

    result_df = lookup(fact_df, dim_df, ["key"], how)

    assert collect_sorted(result_df.select(expected_df.columns)) == collect_sorted(
        expected_df
    )
    assert max(get_partition_sizes(result_df)) < 4 * TASK_ROWS


def test_daily_sales_are_repartitioned_to_join_large_product_dimension(
    spark, tmp_path, configure, deals
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    source_dir = write_feeds(
        tmp_path,
        till_lines=[
            make_till_line(n, product_code=f"P{n}") for n in range(30 * TASK_ROWS)
        ],
    )
    products_df = spark.range(2500).selectExpr(
        "concat('P', id) AS product_code", "id AS product_key"
    )
    stores_df = make_df(spark, "store_code string, store_key bigint", [("S01", 1)])

    sales_df = aggregate_daily_sales(
        TILL_LINES.read(spark, source_dir), products_df, stores_df
    )

    assert re.search(
        r"hashpartitioning\(product_code#\d+, 30\), REPARTITION",
        get_physical_plan(sales_df),
    )
    assert collect_sorted(sales_df.select("product_key", "quantity_sold")) == sorted(
        ((n, 1) for n in range(2500)), key=repr
    )


def test_report_fact_loads_repartition_when_session_has_one_shuffle_partition(
    spark, awkward_source, configure, deals
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "1")
    job = get_jobs()["stored_fact_reports"]

    assert_matches_sql(job(spark, awkward_source), job, awkward_source)
    # Repartition keys for the running stock balances and the store lookups.
    assert {"product_key", "store_code"} <= set(deals)


def test_scd7_dual_views_do_not_broadcast_large_customer_history(
    spark, awkward_source, monkeypatch
):
    monkeypatch.setattr(tables, "BROADCAST_KEYS", 10)
    job = get_jobs()["customer_scd7_dual_views"]

    report_df = job(spark, awkward_source)

    assert_matches_sql(report_df, job, awkward_source)
    assert "Broadcast" not in get_physical_plan(report_df)


def test_salted_hot_key_is_balanced_across_partitions(spark, configure, as_if_large):
    configure("spark.sql.shuffle.partitions", "16")
    fact_df = spark.range(4_000_000, numPartitions=4).selectExpr(
        "id", "IF(id % 4 = 0, id % 100000, NULL) AS key"
    )
    dim_df = spark.range(100_000).selectExpr("id AS key", "-id AS value")

    partition_sizes = get_partition_sizes(
        lookup(fact_df, dim_df, ["key"], copy_key="id")
    )

    assert sum(partition_sizes) == 4_000_000
    assert max(partition_sizes) < 1.5 * sum(partition_sizes) / 16
