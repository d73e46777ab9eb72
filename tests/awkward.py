"""Synthetic feeds in which nearly every row is an edge case.

Values are sampled from small pools, so ties, duplicates, nulls, overflows and near-miss codes often
occur together. Only the invariants of the real feeds are preserved: required columns are non-null,
and rows that share an id are exact duplicates.
"""

import datetime as dt
import random
from decimal import Decimal

INT_MAX = 2**31 - 1
# The last two sort differently in UTF-8 and UTF-16.
MASTER_PRODUCT_CODES = [
    "P1",
    "P2",
    "P3",
    "P4",
    "p1",
    " P2 ",
    "É5",
    "é5",
    "",
    "Unknown",
    "Ａ",
    "\U0001f600",
]
PRODUCT_CODES = [
    *MASTER_PRODUCT_CODES,
    "P1",
    "P1",
    "P2",
    "p3",
    "P4\t",
    "X1",
    "X2",
    "X3",
    "  ",
]
TIME_ZONES = [
    "America/St_Johns",
    "Asia/Kathmandu",
    "Europe/Berlin",
    "europe/berlin",
    "+02:00",
    "PST",
    "EST",
    "",
    None,
]
MASTER_STORE_CODES = [f"S{number}" for number in range(len(TIME_ZONES))]
STORE_CODES = [*MASTER_STORE_CODES, "S0", "S0", "S1", "s1", " S2", "S99"]
LABELS = ["Tea", "tea", " Tea ", "Thé", "Unknown", "", " ", None]
PRICES = [
    *map(Decimal, ["0.00", "0.01", "0.05", "1.00", "1.00", "2.50", "19.99", "-3.00"]),
    None,
]
QUANTITIES = [1, 1, 2, 3, -1, -2, 0, 7, None]
FLOATS = [
    1.005,
    -1.005,
    2.675,
    0.1 + 0.2,
    99999999.994,
    99999999.995,
    6e7,
    1e12,
    -0.0,
    1e-9,
    None,
]
FLOATS += [float("nan"), float("inf"), float("-inf")]
# Calendar and ISO year boundaries, a leap day, DST transitions, and the specific dates used by reports.
DAYS = [
    dt.date.fromisoformat(day)
    for day in """2023-12-31 2024-02-29 2024-12-29 2024-12-30 2025-01-01 2025-03-09 2025-03-30 2025-03-31 2025-04-01
    2025-06-17 2025-10-26 2025-11-02 2025-12-31 2026-01-01 2026-03-08 2026-06-01 2026-06-16 2026-06-17 2026-06-17
    2026-06-18 2026-06-21 2026-06-22 2026-06-28 2026-06-29 2027-01-03""".split()
]
# Deliberately malformed or mistyped JSON.
DETAILS = [
    '{"carrier": " Née \\"Post\\" ", "weight_g": 12, "insured": true}',
    '{"carrier": "", "weight_g": -9223372036854775808, "note": {"carrier": 1}}',
    '{"carrier": 5, "weight_g": 7}',
    '{"weight_g": 1.0, "insured": false}',
    '{"weight_g": 1e3}',
    '{"weight_g": 9223372036854775808}',
    '{"weight_g": "7", "insured": "true"}',
    '{"Carrier": 1, "carrier": null}',
    '{"carrier": "cut',
    '{"carrier": "a"} trailing',
    '[{"carrier": "a"}]',
    " {} ",
    "null",
    "",
    None,
]


def generate_edge_case_feeds(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every feed, deterministically for a given seed."""
    dice = random.Random(seed)
    builders = {
        "product_master": _product_master,
        "store_master": _store_master,
        "product_extracts": _product_extracts,
        "till_lines": _till_lines,
        "stock_moves": _stock_moves,
        "order_events": _order_events,
        "customer_feed": _customer_feed,
        "promo_calendar": _promo_calendar,
        "attendance_scans": _attendance_scans,
        "class_enrolments": _class_enrolments,
        "org_units": _org_units,
        "fx_rates": _fx_rates,
        "events": _click_events,
        "orders": _wholesale_headers,
        "lineitem": _wholesale_lines,
    }
    return {name: build(dice) for name, build in builders.items()}


def _generate_rows(dice: random.Random, count: int, **pools) -> list[dict]:
    """Generate ``count`` rows. Each column is either a list to sample from or a function of the row index."""
    return [
        {
            name: pool(index) if callable(pool) else dice.choice(pool)
            for name, pool in pools.items()
        }
        for index in range(count)
    ]


def _add_duplicates(dice: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + dice.choices(rows, k=len(rows) // 4)
    dice.shuffle(rows)
    return rows


def _random_timestamp(dice: random.Random) -> dt.datetime:
    times = [
        dt.time(0),
        dt.time(0, 59, 59),
        dt.time(2, 30),
        dt.time(5, 30),
        dt.time(18, 15),
        dt.time.max,
    ]
    return dt.datetime.combine(dice.choice(DAYS), dice.choice(times))


def _make_list_generator(dice: random.Random, **pools):
    def generate_list(_index: int) -> list | None:
        entries = [
            dice.choice([entry] * 7 + [None])
            for entry in _generate_rows(dice, dice.choice([0, 1, 2, 3, 7]), **pools)
        ]
        return dice.choice([entries] * 7 + [None])

    return generate_list


def _product_master(dice):
    suppliers = _make_list_generator(
        dice,
        supplier_code=["V1", "v1", "V2", "", None],
        share=[1, 2, 7, INT_MAX, 0, -1, None],
    )
    attributes = {
        "product_name": LABELS,
        "category": LABELS,
        "brand": LABELS,
        "suppliers": suppliers,
    }
    return _generate_rows(
        dice,
        len(MASTER_PRODUCT_CODES),
        product_code=MASTER_PRODUCT_CODES.__getitem__,
        **attributes,
    )


def _store_master(dice):
    attributes = {
        "store_name": LABELS,
        "region": ["North", "Unknown", None],
        "state": ["AA", "BB", None],
    }
    return _generate_rows(
        dice,
        len(TIME_ZONES),
        store_code=MASTER_STORE_CODES.__getitem__,
        time_zone=TIME_ZONES.__getitem__,
        **attributes,
    )


def _product_extracts(dice):
    rows = _generate_rows(
        dice,
        160,
        record_id=lambda index: index - 80,
        source_system=["depot", "depot", "web", "web", "master", "Depot"],
        extract_date=DAYS[-3:],
        product_code=[*PRODUCT_CODES[:-2], "N1", "  ", None],
        product_name=["Tea", "Tea", " Tea", "", None],
        category=["Tea", "Tea", "tea", None],
        brand=["B", "B", "B", None],
    )
    null_product_row = {
        "record_id": 999,
        "source_system": "web",
        "extract_date": DAYS[-2] + dt.timedelta(1),
    }
    return [*rows, null_product_row]


def _till_lines(dice):
    rows = _generate_rows(
        dice,
        600,
        line_id=lambda index: index - 5,
        receipt_no=[*[f"R{number}" for number in range(50)], "r1", ""],
        sold_at=lambda _: _random_timestamp(dice),
        store_code=STORE_CODES,
        product_code=[*PRODUCT_CODES, None],
        customer_key=[*range(-1, 22), None, None, None],
        quantity_sold=QUANTITIES,
        unit_price=PRICES,
        payment_type=["card", "Card", "", None],
        channel=["counter", "", None],
        gift_wrap=[True, False, None],
    )
    shared_fields = {
        "sold_at": dt.datetime(2025, 6, 17, 12),
        "store_code": "S0",
        "product_code": "P1",
    }
    rows[0].update(shared_fields, quantity_sold=INT_MAX, unit_price=Decimal("0.01"))
    rows[1].update(shared_fields, quantity_sold=INT_MAX, unit_price=Decimal("0.00"))
    rows[2].update(
        shared_fields,
        product_code="P2",
        quantity_sold=INT_MAX,
        unit_price=Decimal("99999999.99"),
    )
    rows[3].update(
        shared_fields,
        product_code="P3",
        quantity_sold=-INT_MAX - 1,
        unit_price=Decimal("0.01"),
    )
    delays = [
        dt.timedelta(0),
        dt.timedelta(hours=-1),
        dt.timedelta(1),
        dt.timedelta(1, 0, 1),
        dt.timedelta(90),
    ]
    return _add_duplicates(
        dice,
        [{**row, "uploaded_at": row["sold_at"] + dice.choice(delays)} for row in rows],
    )


def _stock_moves(dice):
    rows = _generate_rows(
        dice,
        400,
        move_id=lambda index: index,
        move_date=DAYS[:-1],
        posted_date=DAYS,
        product_code=["P1", "P1", "P2", "P3", "p1", "", "X1"],
        store_code=["S0", "S0", "S1", "S99"],
        move_type=[
            "order",
            "receipt",
            "receipt",
            "sale",
            "sale",
            "sale",
            "adjust",
            "relabel",
            "SALE",
        ],
        quantity=[*QUANTITIES * 6, INT_MAX, -INT_MAX - 1],
        sale_value=FLOATS,
        po_number=[*[f"PO{number}" for number in range(60)], "", None],
    )
    rows[0].update(move_date=DAYS[-1], product_code="X2", move_type="relabel")
    return _add_duplicates(dice, rows)


def _order_events(dice):
    return _generate_rows(
        dice,
        500,
        event_id=lambda index: index - 100,
        order_id=[*[f"O{number}" for number in range(90)], "o1", ""],
        status=[
            "ordered",
            "ordered",
            "paid",
            "shipped",
            "delivered",
            "cancelled",
            "PAID",
        ],
        event_date=[*DAYS, None, None, None],
        received_at=lambda _: _random_timestamp(dice).replace(
            day=1, year=dice.choice([2024, 2025, 2027])
        ),
        customer_key=[1, 2, 99, None],
        product_code=[*PRODUCT_CODES, None],
        service_level=["express", "economy", "", None],
        currency=["USD", "EUR", "EUR", "JPY", "eur", "XTS", None],
        freight=[*PRICES, Decimal("99999999.99"), Decimal("-0.02")],
        order_lines=_make_list_generator(
            dice,
            product_code=["P1", None],
            quantity=[*QUANTITIES, INT_MAX],
            unit_price=PRICES,
        ),
        details=DETAILS,
    )


def _customer_feed(dice):
    interests = ["a", "b", "A", "a,b", "", None]
    rows = _generate_rows(
        dice,
        220,
        change_seq=lambda index: index - 3,
        customer_key=[0, 0, 0, 0, 0, *range(-1, 18)],
        op=["I", "U", "U", "U", "D", "d"],
        effective_date=DAYS,
        received_at=lambda _: _random_timestamp(dice).replace(
            day=1, year=dice.choice([2024, 2025, 2026])
        ),
        customer_name=LABELS,
        segment=["trade", "trade", "Trade", "Unknown", None],
        city=["Ayr", "Ayr", "", None],
        income=[-1, 29999, 30000, 69999, 70000, None],
        credit_score=[579, 580, 739, 740, INT_MAX, None],
        interests=lambda _: dice.choice(
            [None, *[dice.choices(interests, k=k) for k in range(5)]]
        ),
    )
    rows[0].update(customer_key=18, op="D")
    rows[1].update(customer_key=19, op="U")
    return _add_duplicates(dice, rows)


def _promo_calendar(dice):
    rows = _generate_rows(
        dice,
        90,
        promotion_key=[1, 2, -3],
        product_code=[*PRODUCT_CODES, "N1", None],
        start_date=DAYS,
    )
    for row in rows:
        row["start_date"] -= dt.timedelta(dice.choice([0, 0, 1, -5, 10]))
        duration_days = dice.choice([0, 1, 5, 16, 40, -1, None])
        row["end_date"] = (
            None
            if duration_days is None
            else row["start_date"] + dt.timedelta(duration_days)
        )
    return _add_duplicates(dice, rows)


def _attendance_scans(dice):
    valid_keys = [int(day.strftime("%Y%m%d")) for day in DAYS[-12:]]
    invalid_keys = [
        0,
        -20260617,
        2026617,
        260617,
        20260229,
        20261301,
        20260600,
        120260617,
    ]
    key_pools = {
        "student_key": [1, 2, 3, 4, None],
        "class_key": [1, 1, 2, 3],
        "teacher_key": [7, 8, 9, None],
    }
    return _add_duplicates(
        dice,
        _generate_rows(
            dice, 200, date_key=[*valid_keys * 2, *invalid_keys], **key_pools
        ),
    )


def _class_enrolments(dice):
    periods = {"enrolled_from": DAYS[-14:], "enrolled_to": [*DAYS[-10:], None, None]}
    return _add_duplicates(
        dice,
        _generate_rows(
            dice, 40, student_key=[1, 2, 3, 4, 5], class_key=[1, 2, 3, 4], **periods
        ),
    )


def _org_units(dice):
    random_graph = {
        unit: dice.choice([*range(-3, 60), 777, 778, None, None])
        for unit in range(-3, 60)
    }
    deep_chain = {100: None, **{unit: unit - 1 for unit in range(101, 135)}}
    long_cycle = {200 + step: 200 + (step + 5) % 13 for step in range(13)}
    cycle_tail = {150: 207, **{unit: unit - 1 for unit in range(151, 160)}}
    parents = {
        **random_graph,
        **deep_chain,
        **long_cycle,
        **cycle_tail,
        300: 300,
        -(2**63): 100,
        2**63 - 1: -(2**63),
    }
    return [
        {"unit_id": unit, "parent_id": parent, "own_cost": dice.choice(PRICES)}
        for unit, parent in parents.items()
    ]


def _fx_rates(dice):
    rates = [*map(Decimal, ["0.005000", "1.234567", "0.500000", "0.000000"]), None]
    currencies = ["EUR", "JPY", "USD"]
    return _generate_rows(
        dice,
        40,
        rate_id=lambda index: index,
        currency=currencies,
        rate_date=DAYS[3:],
        usd_rate=rates,
    )


def _click_events(dice):
    starts = [
        dt.datetime(2025, 3, 8, 20, 30),
        dt.datetime(1969, 12, 31, 5, 59, 59, 999999),
    ]
    timestamps = [
        start + dt.timedelta(hours=3 * step, microseconds=offset)
        for start in starts
        for step in range(16)
        for offset in (0, 1)
    ]
    rows = _generate_rows(
        dice,
        150,
        event_id=list(range(30)),
        ts=[*timestamps, None],
        user_id=[1, 2, 3, 4, 5, None],
        event_type=["view", "click", "purchase", "View", None],
        value=[1.5, float("nan"), None],
        props=["{}", None],
    )
    return _add_duplicates(dice, rows)


def _wholesale_headers(dice):
    return _generate_rows(
        dice, 60, o_orderkey=lambda index: index, o_totalprice=[*FLOATS, 2.02, 0.0]
    )


def _wholesale_lines(dice):
    return _add_duplicates(
        dice,
        _generate_rows(
            dice,
            70,
            l_orderkey=list(range(5, 70)),
            l_extendedprice=[*FLOATS, 9999999999.995],
        ),
    )
