"""Build the corpus vocabulary so that each distinct word is tokenized only once.

Per-word results must then be joined back to the documents. The most frequent words, which account for
nearly all of the text, are broadcast as a lookup table of bounded size. Rare words use a shuffle join.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, log2, octet_length

from martwright.llm.arrays import iter_chunks, hash_texts

COMMON_WORDS = 500_000
MAX_COMMON_WORD_BYTES = 32
# Each distinct word is looked up or counted once per chunk of this size.
LOOKUP_CHUNK_BYTES = 1 << 20
_COUNT_FLUSH_ROWS = 1_500_000

Splitter = Callable[[pa.Array], pa.ListArray]


def count_word_frequencies(texts: DataFrame, split: Splitter) -> DataFrame:
    """Split the ``text`` column with ``split`` and return each distinct ``word`` with its ``frequency``."""
    partial_counts = texts.select("text").mapInArrow(
        partial(_count_partition_words, split), "word string, frequency long"
    )
    return partial_counts.groupBy("word").agg(F.sum("frequency").alias("frequency"))


def broadcast_common_words(words: DataFrame) -> Broadcast:
    """Broadcast up to ``COMMON_WORDS`` short, frequent words and their values for :func:`lookup_common_words`.

    The frequency cutoff is taken from a log-frequency histogram to avoid sorting the vocabulary.
    """
    short_words = words.filter(octet_length("word") <= MAX_COMMON_WORD_BYTES)
    frequency_bin = floor(8 * log2("frequency")).alias("band")
    remaining_capacity, cutoff_bin = COMMON_WORDS, -1
    for bin_index, count in sorted(
        short_words.groupBy(frequency_bin).count().collect(), reverse=True
    ):
        remaining_capacity -= count
        if remaining_capacity < 0:
            cutoff_bin = bin_index
            break
    common_words = (
        short_words.filter(frequency_bin > cutoff_bin).drop("frequency").toArrow()
    )
    lookup_table = common_words.append_column(
        "hash", pa.array(hash_texts(common_words["word"].combine_chunks()))
    )
    return words.sparkSession.sparkContext.broadcast(
        lookup_table.sort_by("hash").combine_chunks()
    )


def lookup_common_words(
    words: pa.Array, common_words: Broadcast, column: str
) -> pa.Array:
    """Look up ``column`` for each word in the :func:`broadcast_common_words` table, returning null if absent."""
    lookup_table = common_words.value
    # Searching in ascending order improves CPU cache locality.
    unique_hashes, inverse_indices = np.unique(hash_texts(words), return_inverse=True)
    row_indices = np.searchsorted(lookup_table["hash"].to_numpy(), unique_hashes)[
        inverse_indices
    ]
    is_match = pc.equal(
        lookup_table["word"].take(
            pa.array(row_indices, mask=row_indices == len(lookup_table))
        ),
        words,
    )
    return (
        lookup_table[column]
        .take(pc.if_else(is_match, row_indices, None))
        .combine_chunks()
    )


def _count_partition_words(
    split: Splitter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    buffered_counts: list[pa.StructArray] = []

    def flush() -> list[pa.RecordBatch]:
        grouped_counts = pa.Table.from_struct_array(
            pa.chunked_array(buffered_counts)
        ).group_by("values", use_threads=False)
        buffered_counts.clear()
        return (
            grouped_counts.aggregate([("counts", "sum")])
            .rename_columns(["word", "frequency"])
            .to_batches(50_000)
        )

    for chunk in iter_chunks(batches, LOOKUP_CHUNK_BYTES):
        buffered_counts.append(pc.value_counts(split(chunk["text"]).values))
        if sum(map(len, buffered_counts)) >= _COUNT_FLUSH_ROWS:
            yield from flush()
    if buffered_counts:
        yield from flush()
