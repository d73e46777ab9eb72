"""Tests for source mixing: target sizes, quotas and curriculum ordering."""

from collections import Counter

import pytest

from martwright.llm.mixing import (
    plan_mix,
    assign_schedules_round_robin,
    build_training_order,
)
from tests.llm.corpus import documents, edge_case_rows, generate_text, split_words
from tests.support import make_df, collect_sorted


def test_assigns_schedules_in_code_point_order_with_nulls_last(spark):
    docs = documents(
        spark,
        [(1, "x", source) for source in ("b", None, "😀", "B", "\uff5e", "b")],
        "source string",
    )

    schedules = dict(assign_schedules_round_robin(docs, [[5], [2], [1]]).collect())

    assert schedules == {"B": [5], "b": [2], "\uff5e": [1], "😀": [5], None: [2]}


def test_plan_redistributes_unfilled_quota_and_is_deterministic(spark):
    sources = ["small"] * 10 + ["middle"] * 100 + ["large"] * 400 + [None] * 290
    docs = documents(
        spark,
        [(n, generate_text(n, 10), source) for n, source in enumerate(sources)],
        "source string",
    )
    weights = [
        ("small", [7.0, 3.0]),
        ("middle", [1.0]),
        ("large", [1.0, 1.0]),
        (None, [1.0, 3.0, 1.0]),
    ]
    schedules = make_df(spark, "source string, weights array<double>", weights)

    plan, repartitioned_plan = (
        collect_sorted(plan_mix(df, schedules, volume=1.5))
        for df in (docs, docs.repartition(5))
    )

    # With a 12,000-word budget, small is capped at 200, then middle at 2,000 (quota 2,950),
    # then the null source at 5,800 (quota 6,533).
    targets = {"small": 200, "middle": 2000, "large": 4000, None: 5800}
    words_by_source = Counter()
    for fields, size, source_size, target, sampled_words, positions in plan:
        assert (size, source_size) == (10, 10 * sources.count(fields.source))
        assert (
            target == pytest.approx(targets[fields.source])
            and sampled_words == 10 * len(positions) <= 20
        )
        words_by_source[fields.source] += sampled_words
    assert all(
        abs(words_by_source[source] - target) <= 5 for source, target in targets.items()
    )
    assert plan == repartitioned_plan


def test_training_order_follows_schedules(spark):
    docs = documents(
        spark,
        [(n, "one", ("rising", "late")[n % 2]) for n in range(800)],
        "source string",
    )
    schedules = make_df(
        spark,
        "source string, weights array<double>",
        [("rising", [0, 2]), ("late", [0, 0, 4])],
    )

    ordered_rows = build_training_order(plan_mix(docs, schedules)).collect()

    assert [row.position for row in ordered_rows] == sorted(
        row.position for row in ordered_rows
    )
    assert list(ordered_rows[0].fields.asDict()) == docs.columns
    quantiles = [(n + 0.5) / 400 for n in range(400)]
    for source, inverse_cdf in (
        ("rising", lambda q: q**0.5),
        ("late", lambda q: 0.5 + q**0.5 / 2),
    ):
        actual = [row.position for row in ordered_rows if row.fields.source == source]
        assert actual == pytest.approx([*map(inverse_cdf, quantiles)])


def test_plan_covers_edge_case_rows_and_samples_only_scheduled_sources(spark):
    rows = [
        *((doc_id, text, "odd") for doc_id, text in edge_case_rows()),
        (1, None, "hollow"),
        (2, "a b", "unlisted"),
    ]
    schedules = make_df(
        spark,
        "source string, weights array<double>",
        [("odd", [None, 1.0]), ("hollow", [1.0])],
    )

    plan = plan_mix(documents(spark, rows, "source string"), schedules, volume=5)

    sizes = [(doc_id, len(split_words(text)), source) for doc_id, text, source in rows]
    expected = Counter(
        (doc_id, size, 2 * size * (source == "odd")) for doc_id, size, source in sizes
    )
    assert (
        Counter(collect_sorted(plan.select("fields.doc_id", "size", "taken")))
        == expected
    )
