"""Tests for exact deduplication: fuse filters, snapshots and byte-level verification."""

import hashlib
from collections import defaultdict

import numpy as np
import pytest

from martwright.llm import exact_dedup, frames
from martwright.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicates,
    find_duplicates,
    open_snapshot,
    find_candidate_digests,
    build_snapshot,
)
from martwright.llm.fuse_filter import FuseFilter
from tests.llm.corpus import documents, edge_case_rows
from tests.support import assert_same_rows, collect_sorted


def brute_force(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id), reverse=True)
        for rank, doc_id in enumerate(ids):
            yield doc_id, ids[0], len(ids), rank == 0, hashlib.sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize("size", [0, 1, 2, 3, 10, 1000, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(2**62, size=size + 100_000)
    fuse_filter = FuseFilter.build(keys[:size])

    assert fuse_filter.accepts(keys[:size]).all()
    assert fuse_filter.accepts(keys[size:]).mean() < 0.005
    assert size < 200_000 or 8 * len(fuse_filter.table) / size < 9.6


def test_byte_comparison_resolves_digest_collisions(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(exact_dedup, "DIGEST_DIGITS", 2)
    rows = [
        *edge_case_rows(),
        *((n, f"text {n % 150}" if n % 3 else "hot") for n in range(400)),
        (400, "Hot"),
        (401, "hot "),
    ]

    assert_same_rows(
        exact_duplicates(documents(spark, rows)).drop("document").collect(),
        brute_force(rows),
    )


def test_deduplicates_batch_against_previous_snapshot(spark, tmp_path):
    existing_docs = documents(spark, [(n, f"old {n}") for n in range(1000)])
    build_snapshot(existing_docs, str(tmp_path / "index"))
    archive = open_snapshot(existing_docs, str(tmp_path / "index"))
    new_rows = [(n, f"new {n}") for n in range(2000, 3000)]
    batch = build_snapshot(
        documents(
            spark, [*new_rows, (1500, "old 7"), (-1, "old 8"), (3000, "new 2000")]
        )
    )

    results = (
        find_duplicates([batch], [archive])
        .select("doc_id", "keep_id", "kept", "group_size")
        .collect()
    )

    assert 2 <= find_candidate_digests(batch, archive).count() < 20
    assert len(results) == 1005
    assert sorted(row[:3] for row in results if row.group_size > 1) == [
        (-1, 8, False),
        (7, 1500, False),
        (8, 8, True),
        (1500, 1500, True),
        (2000, 3000, False),
        (3000, 3000, True),
    ]


def test_drop_duplicates_preserves_columns_and_keeps_one_row_per_text(spark):
    docs = documents(
        spark,
        [
            (1, "a"),
            (2, "a"),
            (3, "b"),
            (3, "b"),
            (3, "c"),
            (None, "d"),
            (4, None),
            (5, ""),
        ],
    )

    deduplicated = drop_exact_duplicates(docs)

    assert deduplicated.columns == docs.columns
    assert collect_sorted(deduplicated.select("doc_id", "text")) == [
        (2, "a"),
        (3, "b"),
        (3, "c"),
        (5, ""),
        (None, "d"),
    ]


def test_drop_duplicates_above_broadcast_limit(spark, monkeypatch, as_if_large):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 1)
    docs = documents(
        spark,
        [
            (1, "a"),
            (2, "a"),
            (3, "b"),
            (3, "b"),
            (None, "a"),
            (None, "d"),
            (4, None),
            (5, ""),
        ],
    )

    deduplicated = drop_exact_duplicates(docs)

    assert collect_sorted(deduplicated.select("doc_id", "text")) == [
        (2, "a"),
        (3, "b"),
        (5, ""),
        (None, "d"),
    ]


def test_groups_are_exact_when_candidates_exceed_broadcast_limit(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 1)
    rows = [
        *edge_case_rows(),
        *((n, f"text {n % 150}" if n % 3 else "hot") for n in range(400)),
    ]

    assert_same_rows(
        exact_duplicates(documents(spark, rows)).drop("document").collect(),
        brute_force(rows),
    )
