"""Vectorised steps on the texts of one Arrow batch, for use inside tasks."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 18
_ROW_BYTES = 64


def iter_chunks(
    batches: Iterable[pa.RecordBatch], size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows with about ``size`` bytes of ``text``, so that working arrays stay small."""
    for batch in batches:
        yield from slice_by_weight(
            batch, pc.binary_length(batch["text"]).to_numpy(), size
        )
    # The worker outlives its task.
    pa.default_memory_pool().release_unused()


def slice_by_weight(
    batch: pa.RecordBatch, weights: np.ndarray, size: int
) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch whose rows' ``weights`` add up to about ``size``."""
    filled = np.cumsum(weights + _ROW_BYTES) // size
    for start, stop in pairwise(
        [*np.flatnonzero(run_start_mask(filled)), batch.num_rows]
    ):
        yield batch.slice(start, stop - start)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs with these lengths starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """For each element, the number of the run that it lies in."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def to_list_array(bounds: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """``values`` cut into one list per run."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_string_array(offsets: np.ndarray, data: np.ndarray) -> pa.StringArray:
    """The UTF-8 bytes ``data`` cut at ``offsets``, without a copy."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts end to end, and the bounds of each text in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A one-to-one hash of 64-bit values, different for each seed. The constants are those of SplitMix64."""
    mixed = values.view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed ^= mixed >> 30
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 27
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> 31
    return mixed


def find_word_spans(
    data: np.ndarray, text_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each word between ASCII white space starts and ends in :func:`text_bytes`, and each text's words."""
    in_word = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
    continues = np.zeros(len(data) + 1, bool)
    continues[1:-1] = in_word[1:] & in_word[:-1]
    continues[text_bounds] = False
    starts = np.flatnonzero(in_word & ~continues[:-1])
    return (
        starts,
        np.flatnonzero(in_word & ~continues[1:]) + 1,
        np.searchsorted(starts, text_bounds),
    )


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, and the bounds of each text's words."""
    data, text_bounds = get_text_buffers(texts)
    starts, ends, bounds = find_word_spans(data, text_bounds)
    return _hash_spans(data, starts, ends), bounds


def hash_texts(texts: pa.Array) -> np.ndarray:
    """A 64-bit hash of each text. None may be empty."""
    data, bounds = get_text_buffers(texts)
    return _hash_spans(data, bounds[:-1], bounds[1:])


def _hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Up to 16 bytes are read as two numbers, so only the few longer spans are hashed one by one."""
    padded = data.tobytes() + bytes(8)
    eight_from = np.ndarray(len(data), "<u8", padded, strides=(1,))
    lengths = (ends - starts).view(np.uint64)
    hashes = (
        splitmix64(eight_from[starts] << (64 - 8 * np.minimum(lengths, 8))) + lengths
    )
    medium = np.flatnonzero(lengths > 8)
    hashes[medium] = splitmix64(
        splitmix64(hashes[medium]) ^ eight_from[ends[medium] - 8]
    )
    long = medium[lengths[medium] > 16]
    hashes[long] = [
        xxhash.xxh3_64_intdigest(padded[a:b])
        for a, b in zip(starts[long].tolist(), ends[long].tolist())
    ]
    return hashes


def hash_ngrams(hashes: np.ndarray, length: int) -> np.ndarray:
    """For each position, a hash of the ``length`` words from there on, or of those that are left."""
    grams = np.zeros(len(hashes), np.uint64)
    for offset, factor in enumerate(
        splitmix64(np.arange(min(length, len(hashes)))) | 1
    ):
        grams[: len(hashes) - offset] += hashes[offset:] * factor
    return splitmix64(grams)


def find_ngram_starts(bounds: np.ndarray, length: int) -> np.ndarray:
    """The positions at which ``length`` words of the same text begin."""
    return np.flatnonzero(
        np.arange(bounds[-1]) + length <= np.repeat(bounds[1:], np.diff(bounds))
    )


@dataclass(frozen=True)
class Characters:
    """The code points of some texts end to end, with the way back to their bytes."""

    codes: np.ndarray
    bounds: np.ndarray
    data: np.ndarray
    byte_offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Characters":
        """Decode texts that are valid UTF-8."""
        data, byte_bounds = get_text_buffers(texts)
        byte_offsets = np.flatnonzero((data & 0xC0) != 0x80)
        codes = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        return cls(
            codes, np.searchsorted(byte_offsets, byte_bounds), data, byte_offsets
        )

    def text_starts(self) -> np.ndarray:
        """Whether each character is the first of its text."""
        starts = np.zeros(len(self.codes) + 1, bool)
        starts[self.bounds] = True
        return starts[:-1]

    def cut(self, starts: np.ndarray) -> pa.ListArray:
        """Each text as the list of its parts, when a new part begins wherever ``starts`` is true."""
        first = np.flatnonzero(starts | self.text_starts())
        parts = to_string_array(
            np.append(self.byte_offsets[first], len(self.data)), self.data
        )
        return to_list_array(np.searchsorted(first, self.bounds), parts)
