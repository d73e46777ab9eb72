"""Word shingle sets and their prefixes under multiple global orderings, for prefix filtering.

Each ordering comes from one row of a corpus-wide count-min sketch: shingles are sorted by slot count,
then by hash. Every ordering therefore puts rare shingles first and boilerplate last, but each has its
own collision noise. Their total size is fixed, regardless of corpus size.
"""

import math
from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame

from martwright.llm.arrays import (
    lengths_to_offsets,
    iter_chunks,
    hash_ngrams,
    to_list_array,
    offsets_to_parent_indices,
    run_start_mask,
    splitmix64,
    hash_words,
)
from martwright.llm.frames import DOCUMENT_KEY_TYPE

SLOT_BITS = 20
PARITY_WORDS = 8
_NUM_STRIPES = 1024


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words has one shingle, and a text with no words has none.
    """
    word_hashes, offsets = hash_words(pc.ascii_lower(texts))
    ngram_hashes = hash_ngrams(word_hashes, width)
    shingle_sets = []
    for start, end in pairwise(offsets.tolist()):
        has_full_shingle = end - start >= width
        sorted_hashes = (
            np.sort(ngram_hashes[start : end - width + 1])
            if has_full_shingle
            else hash_ngrams(word_hashes[start:end], width)[:1]
        )
        shingle_sets.append(sorted_hashes[run_start_mask(sorted_hashes)])
    return shingle_sets


def with_shingles(texts: DataFrame, width: int) -> DataFrame:
    """Convert ``(node, text)`` rows to ``(node, shingles)``."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.record_batch(
                {
                    "node": chunk["node"],
                    "shingles": _rows_to_list_array(
                        compute_shingle_sets(chunk["text"], width)
                    ),
                }
            )

    return texts.select("node", "text").mapInArrow(
        shingle_batches, "node long, shingles array<long>"
    )


def profile_documents(
    texts: DataFrame, width: int, threshold: Fraction, orders: int
) -> DataFrame:
    """Compute the features used for candidate filtering for each ``(document, text)`` row.

    Returns the shingle set's ``digest`` and ``size``, its prefix ``tokens`` under the first ordering,
    its ``prefixes`` under the remaining orderings (32 bits per token), and a 512-bit ``parity`` bitmap
    of the shingle count per bucket. Two sets that meet the similarity threshold share a prefix token
    under every ordering.
    """
    ranks = texts.sparkSession.sparkContext.broadcast(
        _compute_slot_ranks(texts, width, orders)
    )
    schema = (
        f"document {DOCUMENT_KEY_TYPE}, digest binary, size long, tokens array<long>, "
        "prefixes array<array<int>>, parity array<long>"
    )
    return texts.mapInArrow(partial(_compute_profiles, width, threshold, ranks), schema)


def _compute_slot_ranks(texts: DataFrame, width: int, orders: int) -> np.ndarray:
    """Rank the sketch slots by ascending count, for each ordering."""
    schema = "stripe long, counts binary"
    sketches = texts.select("text").mapInArrow(
        partial(_build_count_sketch, width, orders), schema
    )
    counts = np.zeros((_NUM_STRIPES, (orders << SLOT_BITS) // _NUM_STRIPES), np.uint32)
    for stripe, stripe_counts in (
        sketches.repartition("stripe").mapInArrow(_sum_stripes, schema).collect()
    ):
        counts[stripe] = np.frombuffer(stripe_counts, np.uint32)
    return counts.reshape(orders, -1).argsort(kind="stable").argsort().astype(np.uint32)


def _build_count_sketch(
    width: int, orders: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros((orders, 1 << SLOT_BITS), np.uint32)
    for chunk in iter_chunks(batches):
        shingles = np.concatenate(compute_shingle_sets(chunk["text"], width))
        for order, row in enumerate(counts):
            np.add.at(row, _hashes_to_slots(splitmix64(shingles, order)), np.uint32(1))
    if counts.any():
        yield _stripes_to_batch(dict(enumerate(counts.reshape(_NUM_STRIPES, -1))))


def _sum_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for stripe, counts in zip(
            batch["stripe"].to_pylist(), batch["counts"].to_pylist()
        ):
            totals[stripe] = totals.get(stripe, 0) + np.frombuffer(
                counts, np.uint32
            ).astype(np.int64)
    if totals:
        yield _stripes_to_batch(
            {
                stripe: total.clip(max=2**32 - 1).astype(np.uint32)
                for stripe, total in totals.items()
            }
        )


def _stripes_to_batch(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "stripe": list(stripes),
            "counts": [counts.tobytes() for counts in stripes.values()],
        }
    )


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - SLOT_BITS)).view(np.int64)


def _compute_profiles(
    width: int, threshold: Fraction, ranks: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        shingle_sets = compute_shingle_sets(chunk["text"], width)
        sizes = [len(shingle_set) for shingle_set in shingle_sets]
        shingles, offsets = np.concatenate(shingle_sets), lengths_to_offsets(sizes)
        prefix_lengths = [size - math.ceil(threshold * size) + 1 for size in sizes]
        primary_prefixes, *secondary_prefixes = (
            _select_prefixes(
                np.split(
                    _shingles_to_tokens(shingles, order, slot_ranks), offsets[1:-1]
                ),
                prefix_lengths,
            )
            for order, slot_ranks in enumerate(ranks.value)
        )
        int32_prefixes = _rows_to_list_array(
            [
                tokens
                for doc_prefixes in zip(*secondary_prefixes)
                for tokens in doc_prefixes
            ],
            np.int32,
        )
        yield pa.record_batch(
            {
                "document": chunk["document"],
                "digest": [
                    xxhash.xxh3_128_digest(shingle_set) for shingle_set in shingle_sets
                ],
                "size": sizes,
                "tokens": _rows_to_list_array(primary_prefixes),
                "prefixes": to_list_array(
                    np.arange(len(offsets)) * len(secondary_prefixes), int32_prefixes
                ),
                "parity": to_list_array(
                    np.arange(len(offsets)) * PARITY_WORDS,
                    _compute_parity_bitmaps(shingles, offsets),
                ),
            }
        )


def _shingles_to_tokens(
    shingles: np.ndarray, order: int, slot_ranks: np.ndarray
) -> np.ndarray:
    """Map shingles one-to-one to sort keys for an ordering: hashes with the slot rank in the high bits."""
    hashes = splitmix64(shingles, order)
    return (
        slot_ranks.take(_hashes_to_slots(hashes)).astype(np.uint64) << (64 - SLOT_BITS)
        | hashes << SLOT_BITS >> SLOT_BITS
    )


def _select_prefixes(
    token_sets: list[np.ndarray], lengths: list[int]
) -> list[np.ndarray]:
    return [np.sort(tokens)[:length] for tokens, length in zip(token_sets, lengths)]


def _compute_parity_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    num_bits = 64 * PARITY_WORDS
    bucket_counts = np.bincount(
        offsets_to_parent_indices(offsets) * num_bits
        + (shingles % num_bits).view(np.int64),
        minlength=(len(offsets) - 1) * num_bits,
    )
    return np.packbits(bucket_counts & 1).view(np.int64)


def _rows_to_list_array(rows: list[np.ndarray], dtype: type = np.int64) -> pa.ListArray:
    return to_list_array(
        lengths_to_offsets([len(row) for row in rows]),
        np.concatenate(rows).astype(dtype),
    )
