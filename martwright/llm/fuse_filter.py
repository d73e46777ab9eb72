"""A static binary fuse filter (Graf and Lemire, 2022) over 64-bit keys."""

import itertools
import math
from dataclasses import dataclass

import numpy as np

from martwright.llm.arrays import splitmix64

_OFFSET_BITS = 18


@dataclass(frozen=True)
class FuseFilter:
    """A membership filter with no false negatives and a 1/256 false positive rate, using about nine bits per key.

    Each key maps to one slot in each of three adjacent segments. Those bytes XOR to the key's fingerprint.
    """

    seed: int
    segment_length: int
    table: np.ndarray

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from ``keys``. Retry with a new seed on failure, adding a segment every four attempts."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # Sizing parameters from the paper, for three slots per key.
        segment_length = 1 << min(_OFFSET_BITS, int(math.log(size, 3.33) + 2.25))
        capacity = size * max(1.125, 0.875 + 0.25 * math.log(1e6, size))
        segment_count = max(3, math.ceil(capacity / segment_length))
        candidates = (
            cls(
                seed,
                segment_length,
                np.zeros((segment_count + seed // 4) * segment_length, np.uint8),
            )
            for seed in itertools.count()
        )
        return next(candidate for candidate in candidates if candidate._fill(keys))

    def accepts(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        slots, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.table[slots]) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = splitmix64(keys, self.seed)
        first_segment = (
            (hashes >> 32) * (len(self.table) // self.segment_length - 2)
        ) >> 32
        step = np.arange(3, dtype=np.uint64)[:, None]
        offsets = (splitmix64(hashes) >> (step * _OFFSET_BITS)) & (
            self.segment_length - 1
        )
        return ((first_segment + step) * self.segment_length + offsets).astype(
            np.int64
        ), hashes.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton slots in rounds, then assign those slots in reverse. Return True on success."""
        slots, fingerprints = self._locate(keys)
        slot_counts = np.bincount(slots.ravel(), minlength=len(self.table))
        # Sum of the key indices in each slot. Once a single key remains, the sum is that key's index.
        key_index_sums = np.zeros(len(self.table), np.int64)
        np.add.at(key_index_sums, slots.ravel(), np.tile(np.arange(len(keys)), 3))
        rounds = []
        singleton_slots = np.flatnonzero(slot_counts == 1)
        while len(singleton_slots):
            peeled, first_indices = np.unique(
                key_index_sums[singleton_slots], return_index=True
            )
            rounds.append((peeled, singleton_slots[first_indices]))
            affected_slots = slots[:, peeled].ravel()
            np.subtract.at(slot_counts, affected_slots, 1)
            np.subtract.at(key_index_sums, affected_slots, np.tile(peeled, 3))
            singleton_slots = affected_slots[slot_counts[affected_slots] == 1]
        if slot_counts.any():
            return False
        for peeled, assigned_slots in reversed(rounds):
            self.table[assigned_slots] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                self.table[slots[:, peeled]]
            )
        return True
