"""Tests for column expressions, checked against Python's datetime and hand-picked values."""

import datetime as dt
from decimal import Decimal

import pytest

from martwright.functions import dates
from martwright.functions.money import cast_state, to_money
from martwright.functions.text import Bands, normalize_code
from martwright.functions.zones import resolve_iana_zone, utc_to_local
from martwright.plans.dimensions.shared import build_date_dimension
from martwright.plans.sales.fiscal import with_fiscal_calendar
from martwright.sources.json_records import parse_json_records
from tests.support import make_df


def evaluate(spark, data_type, values, *expressions):
    """Evaluate the expressions on a column ``x`` holding ``values`` and return one tuple per value."""
    return [
        tuple(row)
        for row in make_df(spark, f"x {data_type}", zip(values))
        .select(*expressions)
        .collect()
    ]


def test_date_keys_and_period_starts_match_python_datetime(spark):
    days = [
        dt.date(year, 12, 20) + dt.timedelta(offset)
        for year in (1969, 2020, 2023, 2026)
        for offset in range(120)
    ]
    expressions = [
        dates.date_key("x"),
        dates.week_key("x"),
        dates.WEEK.start("x"),
        dates.QUARTER.start("x"),
    ]

    assert evaluate(
        spark, "date", days, *expressions, dates.date_from_key(dates.date_key("x"))
    ) == [
        (
            int(day.strftime("%Y%m%d")),
            int(day.strftime("%G%V")),
            day - dt.timedelta(day.weekday()),
            day.replace(month=(day.month - 1) // 3 * 3 + 1, day=1),
            day,
        )
        for day in days
    ]


def test_invalid_date_key_parses_to_null(spark):
    keys = [0, -20260617, 260617, 20260229, 20261301, 120260617, None]

    assert evaluate(spark, "int", keys, dates.parse_date_key("x")) == [(None,)] * len(
        keys
    )


def test_timestamp_arithmetic_ignores_session_time_zone(spark):
    # In the test session's time zone, DST makes the first timestamp nonexistent and the second ambiguous.
    timestamps = [
        dt.datetime(2025, 3, 9, 2, 30),
        dt.datetime(2025, 11, 2, 1, 30),
        dt.datetime(1969, 12, 31, 23, 59, 59),
    ]
    round_trip = dates.from_epoch_second(dates.epoch_second("x"))

    expected = [
        (timestamp, timestamp.replace(minute=0, second=0)) for timestamp in timestamps
    ]
    assert (
        evaluate(
            spark, "timestamp_ntz", timestamps, round_trip, dates.truncate_to_hour("x")
        )
        == expected
    )


def test_fiscal_periods_follow_4_4_5_with_week_53_in_last_period(spark):
    calendar_df = with_fiscal_calendar(
        build_date_dimension(
            make_df(spark, "day date", [(dt.date(2024, 1, 1),), (dt.date(2027, 1, 1),)])
        )
    )
    periods = calendar_df.filter("fiscal_year IN (2025, 2026)").groupBy(
        "fiscal_year", "fiscal_period", "weeks_in_period"
    )

    expected_weeks = [4, 4, 5] * 7 + [4, 4, 6]
    assert [row[2:] for row in sorted(periods.count().collect())] == [
        (count, 7 * count) for count in expected_weeks
    ]


def test_only_exact_iana_zone_names_apply_utc_offset(spark):
    noon = dt.datetime(2026, 6, 17, 12)
    offset_minutes = {
        "Asia/Kathmandu": 345,
        "America/St_Johns": -150,
        "EST": -300,
        "PST": 0,
        "+02:00": 0,
        None: 0,
    }
    zones_df = make_df(
        spark,
        "moment timestamp_ntz, name string",
        [(noon, name) for name in offset_minutes],
    )

    local_times = zones_df.select(
        utc_to_local("moment", resolve_iana_zone(spark, "name"))
    ).collect()
    assert local_times == [
        (noon + dt.timedelta(minutes=minutes),) for minutes in offset_minutes.values()
    ]


def test_to_money_rounds_doubles_by_their_decimal_representation(spark):
    cases = {
        1.005: (Decimal("1.01"), "ok"),
        -1.005: (Decimal("-1.01"), "ok"),
        99999999.994: (Decimal("99999999.99"), "ok"),
        99999999.995: (None, "overflow"),
        float("nan"): (None, "not_finite"),
        None: (None, "missing"),
    }

    assert evaluate(spark, "double", cases, to_money("x"), cast_state("x")) == list(
        cases.values()
    )


def test_normalize_code_changes_only_spaces_and_ascii_letters(spark):
    assert evaluate(spark, "string", [" pé-ß1\t ", None], normalize_code("x")) == [
        ("Pé-ß1\t",),
        (None,),
    ]


def test_boundary_value_falls_in_upper_band(spark):
    assert evaluate(
        spark, "int", [9, 10, None], Bands(["a", "b"], [10], "?").of("x")
    ) == [("a",), ("b",), ("?",)]
    with pytest.raises(ValueError):
        Bands(["a", "b", "c"], [10, 5])


def test_json_must_be_exactly_one_object(spark):
    # Synthetic, deliberately malformed inputs. Some would be valid JSON if wrapped in an array.
    expected_states = {
        '{"n": 1}': "ok",
        '{"n": "1"}': "rescued",
        '{"n": 1}, {"n": 2}': "malformed",
        '{"n": 1}, {"_end": 0}]}': "malformed",
        "{'n': 1}": "malformed",
        None: "missing",
        "": "malformed",
        '{"n": NaN}': "malformed",
        '{"n": 1, "other": [[1,]]}': "malformed",
        '{"n": {"a": 1, "a": 2}}': "rescued",
        '{"n": ' + "9" * 5000 + "}": "rescued",
        '{"n": 1, "other": ' + "9" * 1001 + "}": "ok",
        '{"n": 1, "other": ' + "[" * 30_000 + '"]"' + "]" * 30_000 + "}": "ok",
        '{"n": 1, "other": ' + "[" * 30_000 + "}": "malformed",
        '{"n": 1, "' + "x" * 50_001 + '": 2}': "ok",
    }
    parsed_df = parse_json_records(
        make_df(spark, "text string", zip(expected_states)), "text", {"n": "bigint"}
    )

    assert dict(parsed_df.select("text", "parse_state").collect()) == expected_states
    assert all(
        row.n == (1 if row.parse_state == "ok" else None) for row in parsed_df.collect()
    )
