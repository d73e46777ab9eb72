"""Tests for suffix automata and duplicate span removal against brute-force implementations."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm import substring_dedup
from martwright.llm.substring_dedup import remove_repeated_spans
from martwright.llm.suffix_automaton import SuffixAutomaton
from tests.llm.corpus import documents, edge_case_rows, generate_text, split_words
from tests.support import assert_same_rows


def brute_force(rows, width):
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, removed = split_words(text), set()
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        results[doc_id, text] = (
            len(words),
            len(removed),
            [word for i, word in enumerate(words) if i not in removed],
        )
    return [(doc_id, *results[doc_id, text]) for doc_id, text in rows]


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("ab", max_size=12), min_size=1, max_size=4),
    st.text("abc", max_size=12),
    st.integers(0, 8),
)
def test_matching_statistics_only_match_earlier_text(passages, query_text, passage_id):
    indexed = {2 * index: passage for index, passage in enumerate(passages)}
    text = indexed.get(passage_id, query_text)

    def get_longest_match_length(end):
        earlier = "|".join(
            [
                *(indexed[i] for i in indexed if i < passage_id),
                text[: end - 1] * (passage_id in indexed),
            ]
        )
        return max(
            length for length in range(end + 1) if text[end - length : end] in earlier
        )

    actual = SuffixAutomaton.of(indexed.items()).matching_statistics(passage_id, text)

    assert list(actual) == [
        get_longest_match_length(end) for end in range(1, len(text) + 1)
    ]


@pytest.mark.parametrize("shard_words", [50_000, 300], ids=["broadcast", "copied"])
def test_span_removal_matches_brute_force(spark, monkeypatch, shard_words):
    monkeypatch.setattr(substring_dedup, "WORDS_PER_SHARD", shard_words)
    monkeypatch.setattr(substring_dedup, "PASSAGES_PER_TASK", 10)
    rng = random.Random(1)
    sources = [generate_text(100 + n, 700).split() for n in range(3)] + [
        ["a"] * 90,
        ["a", "b"] * 60,
    ]

    def sample_excerpt():
        source = rng.choice(sources)
        start = rng.randrange(len(source))
        return " ".join(source[start : start + rng.choice([5, 19, 20, 21, 60, 600])])

    rows = [
        *edge_case_rows(),
        *((n, "\n".join(sample_excerpt() for _ in range(4))) for n in range(80)),
    ]
    rows += [
        (100, generate_text(0, 3000, vocabulary=2)),
        (101, generate_text(-6, 30)),
        (102, generate_text(-9, 30)),
    ]

    result = remove_repeated_spans(documents(spark, rows)).collect()

    actual = [
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in result
    ]
    assert_same_rows(actual, brute_force(rows, 20))


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    docs = documents(
        spark, [(1, "a b c d"), (2, " x\ty a b\nc d  z\n\nb c d"), (3, "A b c")]
    )

    result = remove_repeated_spans(docs, min_words=3).select("doc_id", "spans", "text")

    assert sorted(result.collect()) == [
        (1, [], "a b c d"),
        (2, [(2, 6), (7, 10)], " x\ty z\n\n"),
        (3, [], "A b c"),
    ]
