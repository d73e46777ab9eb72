"""Stored table loads: validation before commit, idempotent replay and versioned reads."""

from dataclasses import replace

import pytest

from martwright import files
from martwright.operators.quality import DataQualityError, QualityRule
from martwright.plans.dimensions.shared import DIM_STORE
from martwright.warehouse import DELETED, TableSpec
from martwright.warehouse.dimensions import (
    insert_new_combinations,
    upsert_dimension,
    overwrite_preserving_keys,
)
from martwright.warehouse.flow import RULE_OUTCOMES, DerivedTable, refresh_tables
from martwright.warehouse.history import stream_load_id
from tests.support import make_df, get_physical_plan, collect_sorted

COLUMNS = "id int, label string"
SAMPLE_SPEC = TableSpec(
    "things", "one thing", "id int NOT NULL, label string", key=("id",), verify_key=True
)


@pytest.fixture
def things(warehouse):
    return warehouse.table(SAMPLE_SPEC)


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(spark, COLUMNS, values)


@pytest.fixture
def stores(spark):
    schema = "store_code string, store_name string, region string, state string"
    return lambda *members: make_df(
        spark, schema, [(code, name, None, None) for code, name in members]
    )


def test_table_is_empty_before_first_load(warehouse, things):
    assert things.read().dtypes == [("id", "int"), ("label", "string")]
    assert things.read().collect() == warehouse.history().collect() == []
    with pytest.raises(LookupError):
        warehouse.open("things")


def test_replayed_load_is_idempotent(warehouse, things, rows):
    first_load = things.append(rows((1, "a")), "monday")

    assert warehouse.table(SAMPLE_SPEC).append(rows((2, "b")), "monday") == first_load
    assert collect_sorted(things.read()) == [(1, "a")]


@pytest.mark.parametrize(
    ("bad", "complaint"), [([(None, "b")], "nulls"), ([(2, "b"), (2, "c")], "grain")]
)
def test_load_violating_constraints_is_not_committed(things, rows, bad, complaint):
    things.append(rows((1, "a")))

    with pytest.raises(DataQualityError, match=complaint):
        things.replace(rows(*bad), "tuesday")
    assert collect_sorted(things.read()) == [(1, "a")]
    assert things.find_load("tuesday") is None


def test_time_travel_and_change_feed_cover_every_version(spark, things, rows):
    things.append(rows((1, "a"), (2, "b"), (3, "c")))
    things.upsert(
        make_df(
            spark,
            f"{COLUMNS}, {DELETED} boolean",
            [(1, None, False), (2, None, True), (4, "d", None)],
        )
    )
    things.upsert(rows((2, "back"), (3, "c")))
    things.replace(rows((4, "d"), (5, "e")))

    assert [collect_sorted(things.read(as_of=load)) for load in things.loads()] == [
        [(1, "a"), (2, "b"), (3, "c")],
        [(1, None), (3, "c"), (4, "d")],
        [(1, None), (2, "back"), (3, "c"), (4, "d")],
        [(4, "d"), (5, "e")],
    ]
    assert [collect_sorted(things.read_changes(load)) for load in things.loads()] == [
        [(1, "I", None, "a"), (2, "I", None, "b"), (3, "I", None, "c")],
        [(1, "U", "a", None), (2, "D", "b", None), (4, "I", None, "d")],
        [(2, "I", None, "back")],
        [
            (1, "D", None, None),
            (2, "D", "back", None),
            (3, "D", "c", None),
            (5, "I", None, "e"),
        ],
    ]


def test_each_upsert_creates_one_version_and_stream_reads_minimal_history(
    warehouse, rows, monkeypatch
):
    table = warehouse.table(replace(SAMPLE_SPEC, verify_key=False))
    for batch_id in range(18):
        table.upsert(rows((1, str(batch_id))), stream_load_id("query", batch_id))
    assert table.version() == 18
    table.rewrite(table.read())
    opened_paths = []
    original_read_text = files.read_text
    monkeypatch.setattr(
        files,
        "read_text",
        lambda spark, path: opened_paths.append(path)
        or original_read_text(spark, path),
    )

    reopened_table = warehouse.table(SAMPLE_SPEC)

    assert reopened_table.find_load(
        stream_load_id("query", 17)
    ) and not reopened_table.find_load(stream_load_id("query", 18))
    assert collect_sorted(reopened_table.read()) == [(1, "17")]
    assert len(opened_paths) == 2


def test_batch_key_range_is_pushed_down_to_table_scan(spark, warehouse, rows):
    table = warehouse.table(replace(SAMPLE_SPEC, sort_by_key=True))
    table.append(spark.range(1000).selectExpr("id * 7 % 1000 AS id", "'old' AS label"))
    table.upsert(rows((501, "new"), (900, "new")))
    batch_df = rows((500, None), (502, None))

    assert collect_sorted(table.read_near(batch_df)) == [
        (500, "old"),
        (501, "new"),
        (502, "old"),
    ]
    for stored_df in (
        table.read_near(batch_df),
        table.read_matching(batch_df.select("id")),
    ):
        pushed_filters = [
            line
            for line in get_physical_plan(stored_df).splitlines()
            if line.startswith("PushedFilters")
        ]
        assert pushed_filters and all(
            "GreaterThanOrEqual(id,500),LessThanOrEqual(id,502)" in line
            for line in pushed_filters
        )


@pytest.mark.parametrize("broadcast_limit", ["10m", "1k", "-1"])
def test_append_new_skips_existing_keys_at_any_broadcast_threshold(
    spark, warehouse, configure, broadcast_limit
):
    schema = "id bigint, day int, month int"
    table = warehouse.table(
        TableSpec(
            "log", "one entry", schema, ("id",), partition_by="month", search_by="day"
        )
    )
    stored_df = spark.range(5000).selectExpr(
        "nullif(id, 0) AS id", "nullif(id % 20, 0) AS day", "day % 2 AS month"
    )
    table.append(stored_df)
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    batch_df = make_df(
        spark, schema, [(None, None, None), (20, None, None), (21, 1, 1), (9001, 1, 1)]
    )

    assert table.read_near(batch_df).count() == 500
    assert collect_sorted(table.read_load(table.append_new(batch_df))) == [(9001, 1, 1)]


def test_read_near_skips_files_outside_batch_date_range(warehouse, rows):
    table = warehouse.table(replace(SAMPLE_SPEC, search_by="id"))
    loads = [
        table.append(rows((date_key, "a"), (date_key + 1, "b")))
        for date_key in (20260601, 20260611, 20260621)
    ]

    assert set(table.read_near(rows((20260612, "c"))).inputFiles()) == set(
        table.read_load(loads[1]).inputFiles()
    )


def test_unused_folders_include_superseded_and_failed_but_not_running_loads(
    things, rows
):
    things.append(rows((1, "superseded")))
    with pytest.raises(DataQualityError):
        things.append(rows((None, "failed")))
    unused_during_load = []
    current_load = things.replace(
        rows((2, "b")),
        audit=lambda _: unused_during_load.extend(things.unused_folders()),
    )

    assert unused_during_load == []
    assert len(things.unused_folders()) == 2
    assert not any(
        folder.endswith(current_load.folder) for folder in things.unused_folders()
    )


def test_second_writer_fails_on_version_conflict(warehouse, things, rows):
    def commit_concurrent_write(_written_df):
        warehouse.table(SAMPLE_SPEC).append(rows((1, "faster")))

    with pytest.raises(FileExistsError):
        things.replace(rows((2, "slower")), audit=commit_concurrent_write)
    assert collect_sorted(things.read()) == [(1, "faster")]


def test_dimension_upsert_preserves_surrogate_keys_and_absent_members(
    warehouse, stores
):
    dimension = warehouse.table(DIM_STORE)
    upsert_dimension(dimension, stores(("b", "Bay"), ("c", "Cove")), dense=True)
    members_df = upsert_dimension(
        dimension, stores(("a", "Arch"), ("b", None)), dense=True
    )

    assert collect_sorted(
        members_df.select("store_key", "store_code", "store_name")
    ) == [
        (-1, None, "Unknown"),
        (1, "b", None),
        (2, "c", "Cove"),
        (3, "a", "Arch"),
    ]


def test_surrogate_key_of_deleted_member_is_not_reused(warehouse, stores):
    dimension = warehouse.table(DIM_STORE)
    loads = [
        overwrite_preserving_keys(dimension, stores(*zip(codes, codes)))
        for codes in ("ab", "a", "ac")
    ]
    first_keys, second_keys, third_keys = (
        dict(dimension.read(load).select("store_code", "store_key").collect())
        for load in loads
    )

    assert first_keys["a"] == second_keys["a"] == third_keys["a"]
    assert "b" not in second_keys and third_keys["c"] not in first_keys.values()
    assert collect_sorted(
        dimension.read_changes(dimension.loads()[1]).select("store_code", "change_type")
    ) == [("b", "D")]


@pytest.mark.parametrize("codes", [["a", "a"], ["a", None]])
def test_dimension_upsert_rejects_null_or_duplicate_natural_keys(
    warehouse, stores, codes
):
    with pytest.raises(DataQualityError, match="natural keys"):
        upsert_dimension(warehouse.table(DIM_STORE), stores(*zip(codes, "xy")))
    assert warehouse.table_names() == []


def test_combinations_with_nulls_get_one_surrogate_key_each(warehouse, rows):
    flags_table = warehouse.table(
        TableSpec(
            "flags",
            "one pair",
            f"{COLUMNS}, k bigint",
            ("id", "label"),
            surrogate_key="k",
        )
    )
    first_rows = set(
        collect_sorted(
            insert_new_combinations(
                flags_table, rows((None, None), (None, ""), (None, None))
            )
        )
    )
    second_rows = set(
        collect_sorted(
            insert_new_combinations(flags_table, rows((None, None), (1, None)))
        )
    )

    assert (
        first_rows < second_rows
        and len({key for *_, key in second_rows}) == len(second_rows) == 3
    )


def test_fail_rule_violation_leaves_target_and_downstream_tables_unchanged(
    warehouse, rows
):
    rules = [
        QualityRule("positive", "id < 0", "fail"),
        QualityRule("labelled", "label IS NULL"),
    ]
    derived_tables = [
        DerivedTable(
            replace(SAMPLE_SPEC, name="copies"), ["things"], lambda things: things
        ),
        DerivedTable(SAMPLE_SPEC, ["raw"], lambda raw: raw, rules),
    ]
    refresh_tables(warehouse, {"raw": rows((1, "a"), (2, None))}, derived_tables)

    with pytest.raises(DataQualityError, match="positive"):
        refresh_tables(
            warehouse, {"raw": rows((-1, "x"), (3, "c"), (4, "d"))}, derived_tables
        )
    assert (
        collect_sorted(warehouse.open("things").read())
        == collect_sorted(warehouse.open("copies").read())
        == [(1, "a")]
    )
    outcomes_df = (
        warehouse.table(RULE_OUTCOMES)
        .read()
        .select("rule", "rows_checked", "rows_failed", "rows_written")
    )
    assert collect_sorted(outcomes_df.filter("rows_failed > 0")) == [
        ("labelled", 2, 1, 1),
        ("positive", 3, 1, 0),
    ]


def test_undeclared_input_is_rejected_before_any_write(warehouse):
    with pytest.raises(ValueError, match="missing"):
        refresh_tables(
            warehouse, {}, [DerivedTable(SAMPLE_SPEC, ["missing"], lambda df: df)]
        )
    assert warehouse.table_names() == []
