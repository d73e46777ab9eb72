"""Candidate generation for repeated word sequences: find passages that may repeat and their earlier matches.

A window is a sequence of ``width`` words. Comparing every document against the whole corpus would
take quadratic time, so hashes are first used to prune windows that cannot repeat and pair up the rest.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct, xxhash64

from martwright.llm.arrays import (
    iter_chunks,
    hash_ngrams,
    find_ngram_starts,
    offsets_to_parent_indices,
    run_start_mask,
    hash_words,
)
from martwright.llm.frames import DOCUMENT_KEY_TYPE, with_row_id, store
from martwright.operators.joins import lookup

WINDOWS_PER_PASSAGE = 256


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them sorted by start."""
    order = np.argsort(starts, kind="stable")
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    gap_indices = np.flatnonzero(starts[1:] > max_ends[:-1])
    return np.append(starts[:1], starts[gap_indices + 1]), np.append(
        max_ends[gap_indices], max_ends[-1:]
    )


def merge_span_structs(spans: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Apply :func:`merge_spans` to structs with ``start`` and ``end`` fields."""
    return merge_spans(spans.field("start").to_numpy(), spans.field("end").to_numpy())


def find_candidate_passages(texts: DataFrame, width: int) -> DataFrame:
    """Extract passages from ``(document, text)`` rows, covering each occurrence of each repeated window once.

    A window's minimizer (``anchor``) is the smallest hash among its shorter word n-grams. Identical windows
    have the same minimizer and adjacent windows usually share one, so counting minimizers has no false
    negatives and shuffles far less data than counting windows.

    Returns ``passage`` (an id increasing in corpus order), ``document``, ``first`` (word offset) and ``text``.
    """
    keyed = texts.withColumn("key", xxhash64("document"))
    minimizer_schema = "key long, anchor long, start int, end int"
    minimizers = store(
        keyed.select("key", "text").mapInArrow(
            partial(_compute_minimizers, width), minimizer_schema
        )
    )
    repeated = minimizers.groupBy("anchor").count().filter("count > 1").select("anchor")
    candidates = lookup(minimizers, repeated.hint("shuffle_hash"), ["anchor"], "semi")
    windows = store(
        candidates.groupBy("key").agg(
            collect_list(struct("start", "end")).alias("windows")
        )
    )

    passage_schema = f"document {DOCUMENT_KEY_TYPE}, first int, text string"
    passages = (
        keyed.join(windows.hint("shuffle_hash"), "key")
        .mapInArrow(partial(_extract_passages, width), passage_schema)
        .distinct()
    )
    sorted_passages = passages.orderBy(
        col("document.doc_id").asc_nulls_last(), "document.text_hash", "first"
    )
    return store(with_row_id(sorted_passages, "passage"))


def find_first_occurrences(passages: DataFrame, width: int) -> DataFrame:
    """Pair each ``passage`` with every passage (``holder``) where one of its repeated windows first occurs."""
    hashed = passages.select("passage", "text").mapInArrow(
        partial(_hash_windows, width), "passage long, window long"
    )
    windows = store(hashed)
    first_occurrences = windows.groupBy("window").agg(
        F.min("passage").alias("holder"), count("*").alias("count")
    )
    repeated = first_occurrences.filter("count > 1").drop("count").hint("shuffle_hash")
    return store(
        lookup(windows, repeated, ["window"], "inner")
        .select("passage", "holder")
        .distinct()
    )


def _compute_minimizers(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows that share a minimizer."""
    ngram_size = max(1, 2 * width // 5)
    for chunk in iter_chunks(batches):
        word_hashes, offsets = hash_words(chunk["text"])
        starts = find_ngram_starts(offsets, width)
        if not len(starts):
            continue
        ngram_hashes = hash_ngrams(word_hashes, ngram_size)
        minimizer_indices = (
            starts
            + sliding_window_view(ngram_hashes, width - ngram_size + 1).argmin(axis=1)[
                starts
            ]
        )
        run_starts = np.flatnonzero(run_start_mask(minimizer_indices))
        row_indices = offsets_to_parent_indices(offsets)[starts[run_starts]]
        span_starts = (starts[run_starts] - offsets[row_indices]).astype(np.int32)
        yield pa.record_batch(
            {
                "key": chunk["key"].take(row_indices),
                "anchor": ngram_hashes[minimizer_indices[run_starts]].view(np.int64),
                "start": span_starts,
                "end": span_starts
                + np.diff(run_starts, append=len(starts)).astype(np.int32),
            }
        )


def _extract_passages(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        row_indices, word_offsets, passages = [], [], []
        for row, (text, windows) in enumerate(
            zip(chunk["text"].cast(pa.binary()).to_pylist(), chunk["windows"])
        ):
            words = text.split()
            for start, end in zip(*merge_span_structs(windows.values)):
                for offset in range(start, end, WINDOWS_PER_PASSAGE):
                    row_indices.append(row)
                    word_offsets.append(offset)
                    passages.append(
                        b" ".join(
                            words[
                                offset : min(end, offset + WINDOWS_PER_PASSAGE)
                                + width
                                - 1
                            ]
                        )
                    )
        yield pa.record_batch(
            {
                "document": chunk["document"].take(row_indices),
                "first": pa.array(word_offsets, pa.int32()),
                "text": pa.array(passages, pa.binary()).view(pa.string()),
            }
        )


def _hash_windows(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        word_hashes, offsets = hash_words(chunk["text"])
        starts = find_ngram_starts(offsets, width)
        window_hashes = hash_ngrams(word_hashes, width)[starts].view(np.int64)
        yield pa.record_batch(
            {
                "passage": chunk["passage"].take(
                    offsets_to_parent_indices(offsets)[starts]
                ),
                "window": window_hashes,
            }
        )
