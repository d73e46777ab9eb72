"""Tests for histogram-based top-k selection against a full sort of all scores."""

import math
import random

from pyspark.sql.functions import col

from martwright.llm import top_k
from martwright.llm.top_k import quantize, top_inner_products
from tests.llm.corpus import add_conflicting_columns
from tests.support import assert_same_rows, make_df


def brute_force(rows, k):
    rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if vector is not None and None not in vector
    ]
    for query_index, (query_id, query) in enumerate(rows):
        if query_id is not None and query_id % 5 == 0:
            candidates = rows[:query_index] + rows[query_index + 1 :]
            products = [
                (sum(a * b for a, b in zip(query, vector)), vec_id)
                for vec_id, vector in candidates
            ]
            scores = [
                (max(1 - 2**63, min(score, 2**63 - 1)), vec_id)
                for score, vec_id in products
            ]
            top_scores = sorted(
                scores, key=lambda pair: (-pair[0], pair[1] is None, pair[1] or 0)
            )[:k]
            yield from (
                (query_id, rank, vec_id, score)
                for rank, (score, vec_id) in enumerate(top_scores, 1)
            )


def search(spark, rows, k):
    vectors = add_conflicting_columns(
        make_df(spark, "vec_id long, vector array<long>", rows)
    )
    return top_inner_products(vectors, col("vec_id") % 5 == 0, k).collect()


def test_tiled_search_returns_exact_top_k_and_breaks_ties_by_id(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BLOCK_ROWS", 32)
    rng = random.Random(0)
    rows = [
        (n, [rng.randint(-40, 40) for _ in range(4)] if n % 3 else [30, 30, 0, 0])
        for n in range(200)
    ]
    rows += [
        (205, None),
        (210, [1, None]),
        (215, []),
        (220, [0, 0, 0, 0, 9]),
        (None, [40, 40, 0, 0]),
        rows[5],
    ]

    assert_same_rows(search(spark, rows, 5), brute_force(rows, 5))


def test_search_is_exact_with_large_scores_and_fewer_than_k_candidates(spark):
    rows = [(0, [2**30, 1]), (1, [2**30, 2]), (2, [2**30, 3]), (5, [-(2**62), 0])]

    assert_same_rows(search(spark, rows, 9), brute_force(rows, 9))


def test_quantize_rounds_down_and_returns_null_for_non_finite_values(spark):
    vectors = [[0.5, -0.001], [], None, [None], [math.nan], [1, -math.inf]]
    df = make_df(spark, "embedding array<float>", [(vector,) for vector in vectors])

    assert [row[0] for row in df.select(quantize(col("embedding"), 256)).collect()] == [
        [128, -1],
        [],
        *[None] * 4,
    ]
