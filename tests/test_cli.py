"""Tests for the CLI, from ingestion through table maintenance."""

import re
from pathlib import Path

import pytest

from martwright.catalog import get_jobs, get_streams
from martwright.cli import main
from martwright.sources.feeds import TILL_LINES
from tests.support import collect_sorted, make_till_line, write_feeds, write_rows


@pytest.fixture
def command(spark, tmp_path_factory):
    """Return a function that runs a CLI command and reads its output as a DataFrame."""

    def run_command(*args):
        output_path = str(tmp_path_factory.mktemp("output") / "result")
        main([*map(str, args), "--output", output_path])
        return spark.read.parquet(output_path)

    return run_command


def test_list_prints_all_jobs_and_streams(capsys):
    main(["list"])

    assert [line.split()[1] for line in capsys.readouterr().out.splitlines()] == [
        *get_jobs(),
        *get_streams(),
    ]


def test_job_index_documents_all_jobs_and_streams():
    index = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text(encoding="utf-8")

    assert set(re.findall(r"^\| \[`(\w+)`\]", index, re.MULTILINE)) == {
        *get_jobs(),
        *get_streams(),
    }


def test_missing_table_exits_with_error_message(warehouse, command):
    with pytest.raises(SystemExit, match="there is no table nothing"):
        command("show", "nothing", "--warehouse-dir", warehouse.root)


def test_options_are_parsed_as_typed_parameters(spark, tmp_path, command):
    scan = {"date_key": 20250102, "student_key": 1, "class_key": 8, "teacher_key": 3}
    source_dir = write_feeds(tmp_path, attendance_scans=[scan])

    assert collect_sorted(
        command(
            "run",
            "class_attendance_count",
            "--source-dir",
            source_dir,
            "--day",
            "2025-01-02",
        )
    ) == [(8, 1)]


def test_streaming_table_supports_queries_compaction_and_time_travel(
    spark, tmp_path, warehouse, command
):
    table = "ingested_sales_lines"
    warehouse_args = ["--warehouse-dir", warehouse.root]
    for line_id in (1, 2):
        write_rows(
            tmp_path / "landing" / f"{line_id}.parquet",
            TILL_LINES,
            [make_till_line(line_id)],
        )
        command(
            "follow",
            "ingest_till_files",
            "--landing-dir",
            tmp_path / "landing",
            *warehouse_args,
        )

    compaction_stats = command(
        "compact",
        table,
        "--by",
        "product_code",
        "date_key",
        "--files",
        1,
        *warehouse_args,
    )
    assert collect_sorted(compaction_stats.select("files_before", "files_after")) == [
        (2, 1)
    ]
    history = command("history", table, *warehouse_args).select("version", "operation")
    assert collect_sorted(history) == [(1, "INSERT"), (2, "INSERT"), (3, "REWRITE")]
    assert collect_sorted(
        command("sql", f"SELECT line_id FROM {table}", *warehouse_args)
    ) == [(1,), (2,)]
    assert collect_sorted(
        command("show", table, "--version", 1, *warehouse_args).select("line_id")
    ) == [(1,)]
    assert collect_sorted(
        command("changes", table, "--version", 2, *warehouse_args).select(
            "line_id", "change_type"
        )
    ) == [(2, "I")]
    assert command("unused", table, *warehouse_args).count() == 2
