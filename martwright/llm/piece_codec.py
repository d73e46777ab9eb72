"""SentencePiece encoding and decoding of whole documents.

Each distinct word in the corpus is segmented once, using the lattice in ``piece_lattice``. A document's
token ids are the concatenated ids of its words.
"""

import math
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    collect_set,
    length,
    make_valid_utf8,
    struct,
    xxhash64,
)
from sentencepiece import SentencePieceProcessor
from zstandard import ZstdCompressor, ZstdDecompressor

from martwright.llm.arrays import (
    CHUNK_BYTES,
    lengths_to_offsets,
    iter_chunks,
    to_list_array,
    offsets_to_parent_indices,
    run_start_mask,
    slice_by_weight,
)
from martwright.llm.frames import (
    Counted,
    document_id,
    document_key,
    limit_arrow_batch_size,
    store,
    store_with_cleanup,
    valid_utf8_text,
)
from martwright.llm.piece_lattice import segment_words
from martwright.llm.piece_model import (
    PieceModel,
    Surfaces,
    read_piece_model,
    read_surfaces,
)
from martwright.llm.vocabulary import (
    LOOKUP_CHUNK_BYTES,
    broadcast_common_words,
    count_word_frequencies,
    lookup_common_words,
)
from martwright.operators.joins import lookup
from martwright.runtime import get_shuffle_partitions

# A word's lattice must fit in one row. Longer words fall back to the library, which produces the same ids.
MAX_LATTICE_WORD_LENGTH = 256
_WORDS_PER_TASK = 20_000
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def encode_documents(
    docs: DataFrame, model_path: str, verify: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, matching the ``sentencepiece`` library's output.

    With ``verify``, the ids are also decoded in the same pass, as in :func:`decoded`. This adds the
    ``decoded`` text and a ``round_trip`` flag indicating whether it equals the original.

    No BOS or EOS token is added. Null text is treated as empty and has no ids; long texts are not
    truncated. On ties, a unigram model picks the longer piece and BPE merges the leftmost pair.
    Each input row yields one output row, even with a null or duplicate id. Empty input yields no rows.
    """
    spark = docs.sparkSession
    model, pieces = read_piece_model(model_path)
    texts = limit_arrow_batch_size(
        docs.select(
            document_id(), valid_utf8_text(), xxhash64(document_key()).alias("key")
        )
    )

    segmented = store_with_cleanup(
        spark, partial(_segment_distinct_words, texts, model, pieces)
    )
    common_words = broadcast_common_words(segmented)
    rare_words = store_with_cleanup(
        spark,
        partial(_collect_rare_words_by_text, texts, segmented, model, common_words),
    )

    # Nearly every text needs the rare-word join, and zstd makes that shuffle a third smaller than Spark's codec.
    compressed = texts.mapInArrow(
        _compress, "doc_id long, key long, size int, text binary"
    )
    with_rare_words = compressed.join(rare_words.hint("shuffle_hash"), "key", "left")
    output_schema = "doc_id long, ids array<int>" + (
        ", decoded string, round_trip boolean" if verify else ""
    )
    surfaces = read_surfaces(model_path) if verify else None
    return with_rare_words.mapInArrow(
        partial(_assemble_token_ids, model, common_words, surfaces), output_schema
    )


def decoded(ids: Column, model_path: str) -> Column:
    """Decode an array of piece ids to text, preserving nulls. Control pieces and out-of-range ids are skipped.

    This restores the normalised text, except that SentencePiece decodes U+2581 as a space. Invalid
    UTF-8 bytes become replacement characters.
    """
    surfaces = read_surfaces(model_path)

    @arrow_udf("binary")
    def join_pieces(batch: pa.Array) -> pa.Array:
        chunks = slice_by_weight(
            pa.record_batch({"ids": batch}),
            batch.value_lengths().fill_null(0).to_numpy(),
            CHUNK_BYTES,
        )
        return pa.concat_arrays(
            [_decode_pieces(chunk["ids"], *surfaces) for chunk in chunks]
        )

    return make_valid_utf8(join_pieces(ids).cast("string"))


def _segment_distinct_words(
    texts: DataFrame, model: PieceModel, pieces: pa.Table
) -> DataFrame:
    spark = texts.sparkSession
    words = Counted.of(
        count_word_frequencies(texts, model.split).filter(
            length("word") <= MAX_LATTICE_WORD_LENGTH
        )
    )
    partitioned_words = words.rows.repartition(
        max(get_shuffle_partitions(spark), math.ceil(words.count / _WORDS_PER_TASK)),
        "word",
    )
    return segment_words(partitioned_words, store(spark.createDataFrame(pieces)), model)


def _collect_rare_words_by_text(
    texts: DataFrame, segmented: DataFrame, model: PieceModel, common: Broadcast
) -> DataFrame:
    rare_words = store(
        texts.mapInArrow(
            partial(_extract_rare_words, model, common), "key long, word string"
        )
    )
    rare_word_ids = lookup(
        rare_words, segmented.select("word", "ids"), ["word"], "inner"
    )
    return rare_word_ids.groupBy("key").agg(
        collect_set(struct("word", "ids")).alias("rare")
    )


def _compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = ZstdCompressor(level=1).compress
    for batch in batches:
        compressed = pa.array(
            map(compress, batch["text"].cast(pa.binary()).to_pylist()), pa.binary()
        )
        size = pc.binary_length(batch["text"]).cast(pa.int32())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "key": batch["key"],
                "size": size,
                "text": compressed,
            }
        )


def _decompress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    decompress = ZstdDecompressor().decompress
    for batch in batches:
        for chunk in slice_by_weight(
            batch, batch["size"].to_numpy(), LOOKUP_CHUNK_BYTES
        ):
            texts = pa.array(
                map(decompress, chunk["text"].to_pylist()), pa.binary()
            ).view(pa.string())
            yield chunk.drop_columns("text").append_column("text", texts)


def _extract_rare_words(
    model: PieceModel, common: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, LOOKUP_CHUNK_BYTES):
        words = model.split(chunk["text"])
        dict_encoded = words.values.dictionary_encode()
        is_rare = (
            lookup_common_words(dict_encoded.dictionary, common, "hash")
            .is_null()
            .to_numpy(False)[dict_encoded.indices]
        )
        keys = chunk["key"].take(
            offsets_to_parent_indices(words.offsets.to_numpy())[is_rare]
        )
        yield pa.record_batch({"key": keys, "word": words.values.filter(is_rare)})


def _assemble_token_ids(
    model: PieceModel,
    common: Broadcast,
    surfaces: Surfaces | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in _decompress(batches):
        words = model.split(chunk["text"])
        dict_encoded = words.values.dictionary_encode()
        rare_words = pa.concat_tables(
            [
                _build_word_ids_table(*chunk["rare"].flatten().flatten()),
                _encode_long_words(model, dict_encoded.dictionary),
            ]
        )
        rare_ids = (
            rare_words["ids"]
            .take(pc.index_in(dict_encoded.dictionary, rare_words["word"]))
            .combine_chunks()
        )
        segmented = pc.coalesce(
            lookup_common_words(dict_encoded.dictionary, common, "ids").cast(
                _TOKEN_IDS_TYPE
            ),
            rare_ids,
        ).take(dict_encoded.indices)
        ids = segmented.values.to_numpy()
        offsets = segmented.offsets.to_numpy()[words.offsets.to_numpy()]
        if model.first_byte_id is None:
            # Without byte fallback, consecutive unknown characters collapse into one unknown token.
            keep_mask = (
                (ids != model.unknown_id)
                | run_start_mask(ids)
                | run_start_mask(offsets_to_parent_indices(offsets))
            )
            ids = ids[keep_mask]
            offsets = lengths_to_offsets(keep_mask)[offsets]
        columns = {"doc_id": chunk["doc_id"], "ids": to_list_array(offsets, ids)}
        if surfaces:
            decoded_texts = _decode_pieces(columns["ids"], *surfaces).cast(pa.string())
            columns |= {
                "decoded": decoded_texts,
                "round_trip": pc.equal(decoded_texts, chunk["text"]),
            }
        yield pa.record_batch(columns)


def _build_word_ids_table(words: pa.Array, ids: pa.Array) -> pa.Table:
    return pa.table({"word": words.cast(pa.string()), "ids": ids.cast(_TOKEN_IDS_TYPE)})


def _encode_long_words(model: PieceModel, words: pa.Array) -> pa.Table:
    long_words = words.filter(
        pc.greater(pc.utf8_length(words), MAX_LATTICE_WORD_LENGTH)
    )
    ids = (
        SentencePieceProcessor(model_proto=model.bare).encode(
            long_words.to_pylist(), num_threads=1
        )
        if long_words
        else []
    )
    return _build_word_ids_table(long_words, pa.array(ids, _TOKEN_IDS_TYPE))


def _decode_pieces(
    texts: pa.ListArray,
    surfaces: pa.Array,
    first_surfaces: pa.Array,
    remove_extra_whitespaces: bool,
) -> pa.Array:
    ids = texts.flatten().fill_null(-1).to_numpy()
    has_surface = (ids >= 0) & (ids < len(surfaces))
    has_surface[has_surface] = surfaces.is_valid().to_numpy(False)[ids[has_surface]]
    ids = ids[has_surface]
    offsets = lengths_to_offsets(has_surface)[
        lengths_to_offsets(texts.value_lengths().fill_null(0).to_numpy())
    ]
    # If the model removes extra whitespace, the piece after a dropped leading space also uses its start-of-text form.
    is_dropped = remove_extra_whitespaces & (
        pc.binary_length(first_surfaces).fill_null(0).to_numpy() == 0
    )
    starts, ends = offsets[:-1], offsets[1:]
    while (in_bounds := starts < ends).any():
        starts, ends = starts[in_bounds], ends[in_bounds]
        should_advance = is_dropped[ids[starts]]
        ids[starts] += len(surfaces)
        starts = starts[should_advance] + 1
        ends = ends[should_advance]
    joined = pc.binary_join(
        to_list_array(offsets, pa.concat_arrays([surfaces, first_surfaces]).take(ids)),
        b"",
    )
    return pc.if_else(texts.is_valid(), joined, None)
