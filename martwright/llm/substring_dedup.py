"""Exact substring deduplication: remove long word sequences that occur earlier in the corpus.

The reference set consists of the passages containing the first occurrence of repeated text. It is split
into shards of bounded size, and a suffix automaton is built for each shard. Document passages are
streamed through the relevant automata, and their matching statistics give the maximal spans to remove.
The automata compare actual words, so hash collisions cannot cause false removals.
"""

import math
import pickle
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    size,
    split,
    struct,
    xxhash64,
)

from martwright.llm.arrays import iter_chunks
from martwright.llm.frames import (
    DOCUMENT_KEY_TYPE,
    document_key,
    limit_arrow_batch_size,
    store,
    store_with_metrics,
    text_or_empty,
)
from martwright.llm.passages import (
    find_first_occurrences,
    merge_spans,
    merge_span_structs,
    find_candidate_passages,
)
from martwright.llm.suffix_automaton import SuffixAutomaton
from martwright.operators.joins import lookup

# An automaton uses about 400 bytes per word in task memory, and a tenth of that when serialized.
WORDS_PER_SHARD = 50_000
MAX_BROADCAST_SHARDS = 8
PASSAGES_PER_TASK = 2_000
_NEIGHBOURS_PER_SHARD = 16
_MATCH_COLUMNS = f"document {DOCUMENT_KEY_TYPE}, start long, end long"
_SPAN_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def remove_repeated_spans(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of ``min_words`` words that also starts at an earlier position.

    Words are split on ASCII whitespace and compared without normalization. A position is earlier if it
    is in a document with a smaller id or at a lower offset in the same document, always relative to
    the original input.

    Returns, for each row, ``doc_id``, ``n_words``, ``n_removed``, the removed ``spans`` as half-open
    ranges of word indices, and ``text`` with those spans and their trailing whitespace removed.

    Null text is treated as empty, and long texts are not truncated. Null ids sort last, and different
    texts with the same id are ordered by hash. Rows with the same id and text are treated as one
    document, and each receives that document's result. Empty input produces empty output.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    texts = limit_arrow_batch_size(docs.select(document_key(), text_or_empty()))
    matches = _match_passages(find_candidate_passages(texts, min_words), min_words)
    spans = store(
        matches.groupBy("document").agg(
            collect_list(struct("start", "end")).alias("spans")
        )
    )
    texts_with_spans = texts.join(
        spans.hint("shuffle_hash"), "document", "left"
    ).select("document.doc_id", "text", "spans")
    schema = "doc_id long, n_words long, n_removed long, spans array<struct<start: long, end: long>>, text string"
    return texts_with_spans.mapInArrow(_remove_spans_from_batches, schema)


def _match_passages(passages: DataFrame, min_words: int) -> DataFrame:
    """Find spans of at least ``min_words`` words that have an earlier occurrence in any reference shard."""
    first_occurrences = find_first_occurrences(passages, min_words)
    reference, metrics = store_with_metrics(
        passages.join(
            first_occurrences.select(col("holder").alias("passage")).distinct(),
            "passage",
        ).select("passage", "text"),
        words=F.sum(size(split("text", " "))),
    )
    num_shards = math.ceil((metrics["words"] or 1) / WORDS_PER_SHARD)

    def assign_shard(passage_col: str) -> Column:
        return pmod(
            xxhash64(expr(f"{passage_col} DIV {_NEIGHBOURS_PER_SHARD}")),
            lit(num_shards),
        ).alias("shard")

    reference = reference.select(assign_shard("passage"), "passage", "text")
    passage_shards = first_occurrences.select(
        "passage", assign_shard("holder")
    ).distinct()
    match_fn = (
        _match_with_broadcast
        if num_shards <= MAX_BROADCAST_SHARDS
        else _match_with_replication
    )
    return match_fn(reference, passage_shards, passages, min_words)


def _match_with_broadcast(
    reference: DataFrame, visits: DataFrame, passages: DataFrame, min_words: int
) -> DataFrame:
    """Match passages by building the automata in tasks and broadcasting them. Used when there are few shards."""
    serialized_automata = reference.groupBy("shard").applyInArrow(
        _serialize_automaton, "shard long, automaton binary"
    )
    automata = reference.sparkSession.sparkContext.broadcast(
        dict(serialized_automata.collect())
    )
    return visits.join(passages, "passage").mapInArrow(
        partial(_probe_broadcast_automata, automata, min_words), _MATCH_COLUMNS
    )


def _match_with_replication(
    reference: DataFrame, visits: DataFrame, passages: DataFrame, min_words: int
) -> DataFrame:
    """Match passages by replicating each shard only to the tasks that need it.

    Used when there are too many shards to broadcast. A shard gets one replica per
    ``PASSAGES_PER_TASK`` passages that probe it.
    """
    visits = store(visits)
    replica_counts = store(
        visits.groupBy("shard").agg(
            ceil(count("*") / PASSAGES_PER_TASK).alias("copies")
        )
    )
    salted_probes = lookup(visits, replica_counts, ["shard"]).withColumn(
        "copy", pmod(xxhash64("passage"), "copies")
    )
    replicas = reference.join(replica_counts, "shard").withColumn(
        "copy", explode(sequence(lit(0), col("copies") - 1))
    )

    def probe_shard(probes: pa.Table, shard: pa.Table) -> pa.Table:
        return _find_repeated_spans(_build_automaton(shard), probes, min_words)

    grouped_probes = salted_probes.join(passages, "passage").groupBy("shard", "copy")
    return grouped_probes.cogroup(
        replicas.toDF(*replicas.columns).groupBy("shard", "copy")
    ).applyInArrow(probe_shard, _MATCH_COLUMNS)


def _iter_passage_words(passages: pa.Table) -> Iterator[tuple[int, list[bytes]]]:
    return zip(
        passages["passage"].to_pylist(),
        map(bytes.split, passages["text"].cast(pa.binary()).to_pylist()),
    )


def _build_automaton(shard: pa.Table) -> SuffixAutomaton:
    return SuffixAutomaton.of(_iter_passage_words(shard.sort_by("passage")))


def _serialize_automaton(shard: pa.Table) -> pa.Table:
    return pa.table(
        {
            "shard": shard["shard"][:1],
            "automaton": [pickle.dumps(vars(_build_automaton(shard)))],
        }
    )


def _probe_broadcast_automata(
    packed: Broadcast, min_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    automata = {}
    for batch in batches:
        for shard in pc.unique(batch["shard"]).to_pylist():
            if shard not in automata:
                automata[shard] = SuffixAutomaton(**pickle.loads(packed.value[shard]))
            probes = pa.table(batch.filter(pc.equal(batch["shard"], shard)))
            yield from _find_repeated_spans(
                automata[shard], probes, min_words
            ).to_batches()


def _find_repeated_spans(
    automaton: SuffixAutomaton, probes: pa.Table, min_words: int
) -> pa.Table:
    matches = []
    for row_index, (passage_id, words) in enumerate(_iter_passage_words(probes)):
        match_lengths = np.fromiter(
            automaton.matching_statistics(passage_id, words), np.int64, len(words)
        )
        ends = np.flatnonzero(match_lengths >= min_words) + 1
        matches += [
            (row_index, start, end)
            for start, end in zip(*merge_spans(ends - match_lengths[ends - 1], ends))
        ]
    row_indices, starts, ends = np.array(matches, np.int64).reshape(-1, 3).T
    passage_offsets = probes["first"].to_numpy()[row_indices]
    return pa.table(
        {
            "document": probes["document"].take(row_indices),
            "start": passage_offsets + starts,
            "end": passage_offsets + ends,
        }
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        results = map(
            _remove_spans_from_text,
            chunk["text"].cast(pa.binary()).to_pylist(),
            chunk["spans"],
        )
        n_words, n_removed, spans, texts = zip(*results)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": pa.array(n_words, pa.int64()),
                "n_removed": pa.array(n_removed, pa.int64()),
                "spans": pa.array(spans, _SPAN_TYPE),
                "text": pa.array(texts, pa.binary()).view(pa.string()),
            }
        )


def _remove_spans_from_text(
    text: bytes, found: pa.ListScalar
) -> tuple[int, int, list, bytes]:
    is_space = _IS_SPACE.take(np.frombuffer(b" " + text, np.uint8))
    word_starts = np.flatnonzero(is_space[:-1] & ~is_space[1:])
    if not found.is_valid:
        return len(word_starts), 0, [], text
    starts, ends = merge_span_structs(found.values)
    offsets = np.append(word_starts, len(text))
    retained_segments = (
        text[start:end]
        for start, end in zip([0, *offsets[ends]], [*offsets[starts], len(text)])
    )
    return (
        len(word_starts),
        int((ends - starts).sum()),
        list(zip(starts, ends)),
        b"".join(retained_segments),
    )
