"""Load a SentencePiece model as a piece table, with the per-text pre- and post-processing for the lattice."""

from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from martwright.llm.arrays import to_list_array, to_string_array, get_text_buffers

# Capped because the piece table is broadcast to every executor.
MAX_PIECES = 1_000_000
NO_MERGE_RANK = 2**31 - 1
# SentencePiece's space marker, and the penalty it subtracts from the lowest score for an unknown character.
_SPACE_MARKER = "▁"
_UNKNOWN_PENALTY = 10.0
_PIECE_SCHEMA = pa.schema(
    {"piece": pa.string(), "score": pa.float64()}
    | dict.fromkeys(("id", "rank", "seam"), pa.int32())
    | dict.fromkeys(("head", "tail"), pa.list_(pa.int32()))
)

Surfaces = tuple[pa.Array, pa.Array, bool]


@dataclass(frozen=True)
class PieceModel:
    """Encoding parameters of a unigram or BPE model. Literal spaces replace the space marker throughout.

    ``joins`` marks the byte pairs that can be adjacent within a character or a piece. ``bare`` is the
    serialised model without its normaliser, for text that is already normalised.
    """

    whole: bytes
    bare: bytes
    is_bpe: bool
    plain_prefix: str | None
    longest_piece: int
    unknown_id: int
    unknown_score: float
    first_byte_id: int | None
    joins: np.ndarray

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Normalise each text and split it into words at character boundaries that no piece can span."""
        data, text_offsets = get_text_buffers(self._normalize(texts.cast(pa.string())))
        is_word_start = np.ones(len(data) + 1, bool)
        is_word_start[1:-1] = ~self.joins.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_word_start[text_offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        return to_list_array(
            np.searchsorted(word_offsets, text_offsets),
            to_string_array(word_offsets, data),
        )

    def _normalize(self, texts: pa.Array) -> pa.Array:
        if self.plain_prefix is None:
            texts = pa.array(
                SentencePieceProcessor(model_proto=self.whole).normalize(
                    texts.to_pylist()
                ),
                pa.string(),
            )
        else:
            texts = pc.if_else(
                pc.equal(texts, ""),
                "",
                pc.binary_join_element_wise(self.plain_prefix, texts, ""),
            )
        has_space_marker = (
            _SPACE_MARKER.encode() in get_text_buffers(texts)[0].tobytes()
        )
        return (
            pc.replace_substring(texts, _SPACE_MARKER, " ")
            if has_space_marker
            else texts
        )


def read_piece_model(path: str) -> tuple[PieceModel, pa.Table]:
    """Load a ``.model`` file and its table of ``piece``, ``id`` and ``score``; for BPE see :func:`_compute_merge_history`."""
    model_bytes = Path(path).read_bytes()
    proto = ModelProto.FromString(model_bytes)
    trainer = proto.trainer_spec
    normalizer = proto.normalizer_spec
    if (
        trainer.model_type not in (trainer.UNIGRAM, trainer.BPE)
        or trainer.treat_whitespace_as_suffix
        or len(proto.pieces) > MAX_PIECES
        or any(
            piece.type in (piece.USER_DEFINED, piece.UNUSED) for piece in proto.pieces
        )
    ):
        raise ValueError(
            f"{path} must be a unigram or BPE model with leading blanks and no user-defined pieces"
        )
    rows = [
        {
            "piece": piece.piece.replace(_SPACE_MARKER, " "),
            "id": piece_id,
            "score": piece.score,
        }
        for piece_id, piece in enumerate(proto.pieces)
        if piece.type == piece.NORMAL
    ]
    is_bpe = trainer.model_type == trainer.BPE
    if is_bpe:
        rank_by_score = {
            score: rank
            for rank, score in enumerate(
                sorted({row["score"] for row in rows}, reverse=True)
            )
        }
        ranks = {row["piece"]: rank_by_score[row["score"]] for row in rows}
        rows = [row | _compute_merge_history(row["piece"], ranks) for row in rows]

    needs_normalizer = (
        normalizer.precompiled_charsmap or normalizer.remove_extra_whitespaces
    )
    plain_prefix = None if needs_normalizer else " " * normalizer.add_dummy_prefix
    normalizer.precompiled_charsmap = b""
    normalizer.add_dummy_prefix = normalizer.remove_extra_whitespaces = False
    processor = SentencePieceProcessor(model_proto=model_bytes)
    model = PieceModel(
        model_bytes,
        proto.SerializeToString(),
        is_bpe,
        plain_prefix,
        max(len(row["piece"]) for row in rows),
        processor.unk_id(),
        min(row["score"] for row in rows) - _UNKNOWN_PENALTY,
        processor.piece_to_id("<0x00>") if trainer.byte_fallback else None,
        _build_byte_adjacency_table([row["piece"] for row in rows]),
    )
    return model, pa.Table.from_pylist(rows, _PIECE_SCHEMA)


def read_surfaces(path: str) -> Surfaces:
    """Return each id's mid-text and start-of-text bytes (null for control pieces), and whether extra whitespace is removed."""
    processor = SentencePieceProcessor(model_file=path)

    def get_surface(piece_id: int, is_first: bool) -> bytes | None:
        piece = processor.id_to_piece(piece_id)
        if processor.is_control(piece_id):
            return None
        if processor.is_byte(piece_id):
            return bytes([int(piece.strip("<>"), 16)])
        if is_first or processor.is_unknown(piece_id):
            return processor.decode([piece_id]).encode()
        return piece.replace(_SPACE_MARKER, " ").encode()

    surfaces, first_surfaces = (
        [get_surface(piece_id, is_first) for piece_id in range(len(processor))]
        for is_first in (False, True)
    )
    normalizer = ModelProto.FromString(
        processor.serialized_model_proto()
    ).normalizer_spec
    return (
        pa.array(surfaces, pa.binary()),
        pa.array(first_surfaces, pa.binary()),
        normalizer.remove_extra_whitespaces,
    )


def _compute_merge_history(piece: str, ranks: dict[str, int]) -> dict:
    """Return a BPE piece's ``rank``, the split offset of its last merge (``seam``), and its prefix and suffix merge ranks.

    ``head[n]`` is the rank of the merge that consumes the symbol formed by the first ``n`` characters,
    or -1 if they never form a single symbol. ``tail[n]`` is the same for the last ``n`` characters.
    """
    symbols = list(piece)
    prev_rank = -1
    split_offset = None
    head, tail = ([-1] * len(piece) + [NO_MERGE_RANK] for _ in range(2))
    while len(symbols) > 1:
        rank, index = min(
            (ranks.get(left + right, NO_MERGE_RANK), index)
            for index, (left, right) in enumerate(pairwise(symbols))
        )
        if not prev_rank <= rank < NO_MERGE_RANK:
            raise ValueError(
                f"the piece {piece!r} is not made of pieces that rank before it"
            )
        if index == 0:
            split_offset = len(symbols[0])
            head[split_offset] = rank
        if index == len(symbols) - 2:
            tail[len(symbols[-1])] = rank
        symbols[index : index + 2], prev_rank = [
            symbols[index] + symbols[index + 1]
        ], rank
    return {"rank": ranks[piece], "seam": split_offset, "head": head, "tail": tail}


def _build_byte_adjacency_table(pieces: list[str]) -> np.ndarray:
    adjacency = np.zeros((256, 256), bool)
    adjacency[:, 0x80:0xC0] = True
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        adjacency[pair] = True
    return adjacency
