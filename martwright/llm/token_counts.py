"""Count tokens per document without encoding whole documents.

The tokenizer runs once per distinct pre-token in the corpus. A document's token count is the sum, over
its distinct pre-tokens, of each pre-token's frequency times its number of subword pieces.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit

from martwright.llm.arrays import iter_chunks, to_list_array, offsets_to_parent_indices
from martwright.llm.frames import (
    document_id,
    limit_arrow_batch_size,
    with_row_id,
    store,
    valid_utf8_text,
)
from martwright.llm.pretokens import ByteLevelTokenizer
from martwright.llm.vocabulary import (
    LOOKUP_CHUNK_BYTES,
    broadcast_common_words,
    count_word_frequencies,
    lookup_common_words,
)
from martwright.operators.joins import lookup

_SUBTOTAL_COLUMNS = "doc_id long, n_bytes long, common_tokens long, rare array<struct<word: string, uses: long>>"


def count_tokens(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens``, using a byte-level BPE JSON file.

    Counts match the length of the ``tokenizers`` library's encoding without added tokens, truncation
    or padding; a special token string in the text counts as one token. Null text is treated as empty
    and counts as 0, and long texts are not truncated. Each input row produces one output row, even if
    its id is null or duplicated. Empty input produces empty output.
    """
    tokenizer = ByteLevelTokenizer.from_file(tokenizer_path)
    texts = limit_arrow_batch_size(docs.select(document_id(), valid_utf8_text()))
    word_frequencies = count_word_frequencies(texts, tokenizer.split)
    piece_counts = store(
        word_frequencies.mapInArrow(
            partial(_count_pieces, tokenizer),
            "word string, frequency long, pieces long",
        )
    )

    compute_subtotals = partial(
        _compute_token_subtotals, tokenizer, broadcast_common_words(piece_counts)
    )
    subtotals = store(
        with_row_id(texts.mapInArrow(compute_subtotals, _SUBTOTAL_COLUMNS))
    )
    rare_words = lookup(
        subtotals.select("row", inline("rare")),
        piece_counts.select("word", "pieces"),
        ["word"],
    )
    rare_subtotals = rare_words.groupBy("row").agg(
        F.sum(col("uses") * col("pieces")).alias("rare_tokens")
    )
    total_tokens = col("common_tokens") + coalesce("rare_tokens", lit(0))
    return subtotals.join(rare_subtotals, "row", "left").select(
        "doc_id", "n_bytes", total_tokens.alias("n_tokens")
    )


def _count_pieces(
    tokenizer: ByteLevelTokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counter = tokenizer.piece_counter()
    for batch in batches:
        piece_counts = [
            len(counter.encode(word, add_special_tokens=False))
            for word in batch["word"].to_pylist()
        ]
        yield batch.append_column("pieces", pa.array(piece_counts, pa.int64()))


def _compute_token_subtotals(
    tokenizer: ByteLevelTokenizer, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each text's token count from common pre-tokens, plus its rare pre-tokens and their frequencies."""
    for chunk in iter_chunks(batches, LOOKUP_CHUNK_BYTES):
        words = tokenizer.split(chunk["text"])
        encoded_words = words.values.dictionary_encode()
        pair_keys, frequencies = np.unique(
            offsets_to_parent_indices(words.offsets.to_numpy()) << 32
            | encoded_words.indices.to_numpy(),
            return_counts=True,
        )
        text_indices = pair_keys >> 32
        word_indices = pair_keys & 0xFFFFFFFF
        common_piece_counts = lookup_common_words(
            encoded_words.dictionary, common, "pieces"
        )
        piece_counts = common_piece_counts.fill_null(0).to_numpy()[word_indices]
        is_rare = common_piece_counts.is_null().to_numpy(False)[word_indices]
        rare_words = pa.StructArray.from_arrays(
            [
                encoded_words.dictionary.take(word_indices[is_rare]),
                frequencies[is_rare],
            ],
            ["word", "uses"],
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": pc.binary_length(chunk["text"]).cast(pa.int64()),
                "common_tokens": np.bincount(
                    text_indices, frequencies * piece_counts, chunk.num_rows
                ).astype(np.int64),
                "rare": to_list_array(
                    np.searchsorted(
                        text_indices[is_rare], np.arange(chunk.num_rows + 1)
                    ),
                    rare_words,
                ),
            }
        )
