"""Multiple jobs and repeated runs sharing one warehouse as the source data changes."""

import datetime as dt
from itertools import count
from pathlib import Path

import pytest

from martwright.catalog import get_jobs
from martwright.plans.inventory import weekly
from martwright.sources.feeds import STOCK_MOVES
from tests.support import collect_sorted, make_till_line, write_feeds, write_rows

JOBS = get_jobs()
# Jobs that rebuild their output, so a rerun must match a fresh run.
REBUILD_JOBS = (
    "star_schema_build",
    "inventory_snapshot_load",
    "inventory_week_append",
    "fact_key_resolution",
)


def receipt(move_id, quantity, day, posted=None, product_code="P001"):
    dates = {
        "move_date": dt.date(2026, 6, day),
        "posted_date": dt.date(2026, 6, posted or day),
    }
    codes = {"product_code": product_code, "store_code": "S01"}
    return dict(dates | codes, move_id=move_id, move_type="receipt", quantity=quantity)


def write_moves(source_dir, moves):
    write_rows(Path(STOCK_MOVES.path(source_dir)), STOCK_MOVES, moves)


@pytest.fixture
def source(tmp_path):
    """Return a function that writes a new source directory with one store and the given products."""
    source_ids = count()

    def write_source(products=("P001",), **feeds):
        product_rows = [{"product_code": code} for code in products]
        master_feeds = {
            "product_master": product_rows,
            "store_master": [{"store_code": "S01"}],
        }
        return write_feeds(
            tmp_path / f"source-{next(source_ids)}", **master_feeds, **feeds
        )

    return write_source


def test_later_scan_with_lower_teacher_key_updates_visit(spark, source, warehouse):
    for teacher_key in (9, 2, 5):
        scan = {
            "date_key": 20260617,
            "student_key": 1,
            "class_key": 8,
            "teacher_key": teacher_key,
        }
        visits_df = JOBS["attendance_fact_load"](
            spark, source(attendance_scans=[scan]), warehouse.root
        )

    assert collect_sorted(visits_df) == [(20260617, 1, 8, 2)]


def test_weekly_append_adds_only_moves_missing_from_previous_week(
    spark, source, warehouse, monkeypatch
):
    move_counts = []
    original_weekly_sums = weekly.weekly_sums

    def spy_weekly_sums(moves_df, *args):
        move_counts.append(moves_df.count())
        return original_weekly_sums(moves_df, *args)

    monkeypatch.setattr(weekly, "weekly_sums", spy_weekly_sums)
    source_dir, moves = source(), []
    # The initial load is followed by a late posting, then a move with a backdated posting date.
    moves_by_week = {
        202624: [receipt(1, 1, 2), receipt(2, 2, 10)],
        202625: [receipt(3, 4, 3, posted=16)],
        202626: [receipt(4, 8, 1)],
    }
    on_hand = []
    for week, new_moves in moves_by_week.items():
        write_moves(source_dir, moves := [*moves, *new_moves])
        on_hand += collect_sorted(
            weekly.inventory_week_append(
                spark, source_dir, warehouse.root, week
            ).select("quantity_on_hand")
        )

    assert on_hand == [(3,), (7,), (15,)]
    assert move_counts == [2, 1, 4]


def test_late_move_for_published_week_is_booked_in_next_week(spark, source, warehouse):
    source_dir = source(stock_moves=[receipt(1, 5, 10)])
    weekly.inventory_roll_forward(spark, source_dir, warehouse.root)
    write_moves(
        source_dir,
        [
            receipt(1, 5, 10),
            receipt(2, 2, 11),
            receipt(3, 10, 9, posted=16),
            receipt(4, 1, 17),
        ],
    )

    weekly_df = weekly.inventory_roll_forward(spark, source_dir, warehouse.root).drop(
        "product_code", "store_code"
    )

    assert collect_sorted(weekly_df) == [
        (202624, 0, 5, 0, 5, -5),
        (202625, 5, 1, 12, 18, -18),
    ]


def test_reports_use_only_stored_facts_and_include_late_sales(spark, source, warehouse):
    for lines in ([make_till_line(1)], [make_till_line(1), make_till_line(2)]):
        JOBS["all_facts_refresh"](
            spark,
            source(till_lines=lines, stock_moves=[receipt(1, 5, 10)]),
            warehouse.root,
        )
    load_count = warehouse.history().count()

    reports_df = JOBS["stored_fact_reports"](spark, "nowhere", warehouse.root)

    assert collect_sorted(reports_df) == [("sales", None, 4), ("stock", None, 5)]
    assert warehouse.history().count() == load_count
