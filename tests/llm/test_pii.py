"""Tests for PII seed detection against reference regexes, and for pattern bootstrapping.

All addresses and numbers are synthetic.
"""

import random
import re

from martwright.llm.pii import DISCOVERED_KIND, detect_pii
from tests.llm.corpus import documents, edge_case_rows
from tests.support import assert_same_rows


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_luhn_valid(value):
    return (
        sum(
            sum(divmod(digit * (1 + index % 2), 10))
            for index, digit in enumerate(extract_digits(value)[::-1])
        )
        % 10
        == 0
    )


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19 and is_luhn_valid(value),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}


def find_seed_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]


def test_seed_spans_are_valid_leftmost_regex_matches(spark):
    parts = [
        "a@b.c",
        "_d@e.f",
        "1.2.3.4",
        "256.",
        "00000000000255.",
        "4111 1111 1111 1111",
        "4111111111111112",
    ]
    parts += ["+1 (555) 010-0000", "+12", *"😀é.-@ x7\n"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(600)]
    texts += [
        "7" * 9000,
        "a" * 9000 + " 1",
        "x@y" + ".z" * 9000,
        "😀 me@example.org " * 3000,
    ]
    rows = [*edge_case_rows(), *enumerate(texts)]

    actual = detect_pii(documents(spark, rows)).spans.collect()

    seeds = [
        (doc_id, [tuple(span) for span in spans if span.kind != DISCOVERED_KIND])
        for doc_id, spans in actual
    ]
    assert_same_rows(seeds, [(doc_id, find_seed_spans(text)) for doc_id, text in rows])


def test_bootstrapping_iteratively_discovers_identifiers_and_patterns(spark):
    texts = [f"Please contact me: user{n}@example.org today" for n in range(9)]
    texts += [f"Or contact me: ACC-100{n}." for n in range(5)]
    texts += [f"Her badge ACC-100{n} was lost" for n in range(5)]
    texts += ["His badge ZX-777-Q is new", "Nobody found ZX-777-Q again"]
    # "the" also precedes email addresses, but is a low-precision pattern: it mostly precedes non-PII text.
    texts += [f"see the user{n}@example.org and see the rest" for n in range(9)] + [
        "see the ISO-9001 rules"
    ]

    findings = detect_pii(documents(spark, enumerate(texts)))

    discovered = [
        texts[doc_id][start:end]
        for doc_id, spans in findings.spans.collect()
        for kind, start, end in spans
        if kind == DISCOVERED_KIND
    ]
    assert sorted(discovered) == sorted(
        2 * [*(f"ACC-100{n}" for n in range(5)), "ZX-777-Q"]
    )
    assert {row.pattern for row in findings.patterns.collect()} == {
        "me",
        "contact me",
        "badge",
        "her badge",
    }
