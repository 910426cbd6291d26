"""Binary fuse filter (Graf and Lemire, 2022): static set membership in about nine bits per key.

Each key maps to one slot in each of three consecutive segments of a byte array, and the array is
solved so that the three bytes XOR to the key's fingerprint. There are no false negatives, and the
false positive rate is 1 in 256.
"""

import math
from dataclasses import dataclass
from itertools import count

import numpy as np


@dataclass(frozen=True)
class FuseFilter:
    """An immutable filter over 64-bit keys."""

    seed: int
    segment_length: int
    cells: bytes

    @classmethod
    def build(cls, keys: np.ndarray) -> "FuseFilter":
        """Build a filter from an int64 array, which may be empty or contain duplicates."""
        keys = np.unique(keys)
        size = max(len(keys), 2)
        # Segment length and size factor follow the paper's formulas for three slots per key.
        segment_length = 1 << min(18, math.floor(math.log(size, 3.33) + 2.25))
        size_factor = max(1.125, 0.875 + 0.25 * math.log(1_000_000, size))
        num_slots = (
            max(3, math.ceil(size * size_factor / segment_length)) * segment_length
        )
        for seed in count():
            slots, fingerprints = _hash_keys(keys, seed, segment_length, num_slots)
            layers = _peel(slots, num_slots)
            if sum(len(peeled) for peeled, _ in layers) == len(keys):
                break
        cells = np.zeros(num_slots, np.uint8)
        for peeled, singleton_slots in reversed(layers):
            cells[singleton_slots] = fingerprints[peeled] ^ np.bitwise_xor.reduce(
                cells[slots[:, peeled]]
            )
        return cls(seed, segment_length, cells.tobytes())

    def may_contain(self, keys: np.ndarray) -> np.ndarray:
        """Test each key of an int64 array for membership. False means definitely absent."""
        cells = np.frombuffer(self.cells, np.uint8)
        slots, fingerprints = _hash_keys(
            keys, self.seed, self.segment_length, len(cells)
        )
        return np.bitwise_xor.reduce(cells[slots]) == fingerprints


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 output function."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _hash_keys(
    keys: np.ndarray, seed: int, segment_length: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slot indices, with shape ``(3, len(keys))``, and the fingerprint of each key."""
    key_hash = _splitmix64(keys.view(np.uint64) + np.uint64(seed))
    offset_hash = _splitmix64(key_hash)
    start_segment = (key_hash >> 8) % (num_slots // segment_length - 2)
    slots = [
        (start_segment + i) * segment_length
        + (offset_hash >> (21 * i)) % segment_length
        for i in range(3)
    ]
    return np.array(slots, np.int64), key_hash.astype(np.uint8)


def _peel(slots: np.ndarray, num_slots: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Repeatedly remove keys with a singleton slot; return ``(key indices, slots)`` per layer."""
    key_counts = np.bincount(slots.ravel(), minlength=num_slots)
    key_index_sums = np.zeros(num_slots, np.int64)
    np.add.at(key_index_sums, slots.ravel(), np.tile(np.arange(slots.shape[1]), 3))
    layers = []
    singleton_slots = np.flatnonzero(key_counts == 1)
    while len(singleton_slots):
        peeled, first_indices = np.unique(
            key_index_sums[singleton_slots], return_index=True
        )
        layers.append((peeled, singleton_slots[first_indices]))
        affected_slots = slots[:, peeled].ravel()
        np.subtract.at(key_counts, affected_slots, 1)
        np.subtract.at(key_index_sums, affected_slots, np.tile(peeled, 3))
        singleton_slots = affected_slots[key_counts[affected_slots] == 1]
    return layers
