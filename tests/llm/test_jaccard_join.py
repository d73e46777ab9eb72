"""Tests for the filtered Jaccard join against a brute-force comparison of all pairs."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from martwright.llm import frames, jaccard_join
from martwright.llm.components import connected_components
from martwright.llm.jaccard_join import near_duplicates
from tests.llm.corpus import documents, edge_case_rows, generate_text, split_words
from tests.support import assert_same_rows, make_df


def brute_force(rows, width, threshold, count_links=False):
    tokenized = [
        split_words((text or "").encode().lower().decode()) for _, text in rows
    ]
    shingles = [
        {
            tuple(words[pos : pos + width])
            for pos in range(max(len(words) - width, 0) + 1)
            if words
        }
        for words in tokenized
    ]
    groups = [{index} for index in range(len(rows))]
    link_counts = Counter()
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= threshold * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts.update((a, b))
            for member in (merged := groups[a] | groups[b]):
                groups[member] = merged
    for index, group in enumerate(groups):
        representative = min(
            group,
            key=lambda member: (rows[member][0] is None, rows[member][0] or 0, member),
        )
        result = (
            rows[index][0],
            len(shingles[index]),
            rows[representative][0],
            len(group),
            index == representative,
        )
        yield (*result, link_counts[index]) if count_links else result


def generate_near_duplicates(rng, seed):
    """Generate texts that each differ slightly from an earlier one, so many pairs fall near the threshold."""
    variants = [generate_text(seed, rng.choice([25, 60, 120])).split()]
    for _ in range(30):
        words = list(rng.choice(variants))
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(words))
            words[pos : pos + 1] = rng.choice(
                [[], [f"edit{rng.randrange(9)}"], [words[pos].upper()]]
            )
        variants.append(words)
    return map(" ".join, variants)


@pytest.mark.parametrize(
    ("width", "threshold", "open_pairs"), [(3, "0.9", 1000), (5, "0.8", 6)]
)
def test_components_match_brute_force(spark, monkeypatch, width, threshold, open_pairs):
    monkeypatch.setattr(jaccard_join, "OPEN_PAIRS_PER_MEMBER", open_pairs)
    monkeypatch.setattr(jaccard_join, "TILE_MEMBERS", 4)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 100)
    rng = random.Random(width)
    texts = [
        text for seed in range(100, 108) for text in generate_near_duplicates(rng, seed)
    ]
    # Jaccard similarity is exactly 0.9 for 9 and 10 three-word shingles, and 0.8 for 8 and 10 five-word shingles.
    texts += [
        generate_text(200, 11),
        generate_text(200, 12),
        generate_text(201, 12),
        generate_text(201, 14),
        "a b",
        "A\tb",
        "a",
        "a b c",
        "É",
        "é",
    ]
    rows = [*edge_case_rows(), *enumerate(texts), (1000, generate_text(-6, 30))]

    actual = (
        near_duplicates(documents(spark, rows), width, float(threshold))
        .drop("document")
        .collect()
    )

    assert_same_rows(actual, brute_force(rows, width, Fraction(threshold)))


@pytest.mark.parametrize("broadcast_rows", [1, 100_000])
def test_link_counts_match_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(jaccard_join, "TILE_MEMBERS", 4)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    # Sets of 9, 10 and 11 shingles form a chain whose first link has a Jaccard similarity of exactly 0.9.
    chain = [
        generate_text(200, 11),
        generate_text(200, 12),
        generate_text(200, 12).upper(),
        generate_text(200, 13),
    ]
    clique = [f"{generate_text(201, 60)} end{number}" for number in range(15)]
    texts = [*chain, *clique, *generate_near_duplicates(random.Random(0), 100)]
    rows = [*edge_case_rows(), *enumerate(texts), (1000, generate_text(-6, 31))]

    actual = (
        near_duplicates(documents(spark, rows), 3, 0.9, count_links=True)
        .drop("document")
        .collect()
    )

    assert [
        row.n_links for doc_id in range(5) for row in actual if row.doc_id == doc_id
    ] == [2, 3, 3, 2, 14]
    assert_same_rows(actual, brute_force(rows, 3, Fraction("0.9"), count_links=True))


@pytest.mark.parametrize(
    "texts", [[], [None, "", generate_text(1, 20), generate_text(2, 20)]]
)
def test_link_counts_are_zero_without_near_duplicates(spark, texts):
    actual = near_duplicates(documents(spark, enumerate(texts)), count_links=True)

    assert [row.n_links for row in actual.collect()] == [0] * len(texts)


def test_connected_components_handles_long_chains(spark, as_if_large):
    chain = random.Random(0).sample(range(10, 40), 30)
    edges = make_df(
        spark, "a long, b long", [*zip(chain, chain[1:]), (2, 1), (1, 2), (3, 3)]
    )

    assert dict(connected_components(edges.repartition(7)).rows.collect()) == {
        2: 1
    } | dict.fromkeys(range(11, 40), 10)
