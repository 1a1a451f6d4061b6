"""Intern the n-grams of a batch of texts in an open-addressing hash table backed by NumPy arrays.

Hashing, probing and comparison are vectorized to avoid creating a Python object per occurrence.
Only distinct n-grams are processed individually, to assign their buckets.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
from xxhash import xxh64_intdigest

# The five primes from the XXH64 specification, and the minimum length it processes in stripes.
_PRIME_1 = np.uint64(0x9E3779B185EBCA87)
_PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME_3 = np.uint64(0x165667B19E3779F9)
_PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
_PRIME_5 = np.uint64(0x27D4EB2F165667C5)
_STRIPE = 32

_LANE = 8
_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(_LANE + 1)], np.uint64)
_EMPTY_SLOT = -1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))


class ByteSpans:
    """Possibly overlapping spans of a shared byte buffer."""

    def __init__(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        self.starts, self.lengths = starts, lengths
        self._bytes = data.tobytes() + bytes(_LANE)
        # View the eight bytes starting at each offset as a little-endian uint64.
        self._lanes = np.ndarray(len(data) + 1, "<u8", self._bytes, strides=1)

    def spell(self, indices: np.ndarray) -> list[bytes]:
        spans = zip(self.starts[indices].tolist(), self.lengths[indices].tolist())
        return [self._bytes[start : start + length] for start, length in spans]

    def xxhash64(self) -> np.ndarray:
        """Hash each span with XXH64, seed 0. The few spans of a stripe or more use the C library."""
        hashes = self.lengths.astype(np.uint64) + _PRIME_5
        for offset in range(0, _STRIPE - _LANE, _LANE):
            active = np.flatnonzero(self.lengths >= offset + _LANE)
            lane = (
                _rotate_left(self._lanes[self.starts[active] + offset] * _PRIME_2, 31)
                * _PRIME_1
            )
            hashes[active] = (
                _rotate_left(hashes[active] ^ lane, 27) * _PRIME_1 + _PRIME_4
            )

        tail = self._lanes[self.starts + (self.lengths & -_LANE)]
        active = np.flatnonzero((self.lengths & 4) > 0)
        half_lane = (tail[active] & _LOW_BYTES[4]) * _PRIME_1
        hashes[active] = (
            _rotate_left(hashes[active] ^ half_lane, 23) * _PRIME_2 + _PRIME_3
        )
        tail[active] >>= 32
        for byte_index in range(3):
            active = np.flatnonzero((self.lengths & 3) > byte_index)
            byte = ((tail[active] >> 8 * byte_index) & _LOW_BYTES[1]) * _PRIME_5
            hashes[active] = _rotate_left(hashes[active] ^ byte, 11) * _PRIME_1

        hashes = (hashes ^ (hashes >> 33)) * _PRIME_2
        hashes = (hashes ^ (hashes >> 29)) * _PRIME_3
        hashes ^= hashes >> 32
        long_spans = np.flatnonzero(self.lengths >= _STRIPE)
        hashes[long_spans] = np.fromiter(
            map(xxh64_intdigest, self.spell(long_spans)), np.uint64
        )
        return hashes

    def equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare the spans indexed by ``left`` and ``right`` element-wise for byte equality."""
        lengths = self.lengths[left]
        left_starts = self.starts[left]
        right_starts = self.starts[right]
        is_equal = lengths == self.lengths[right]
        pending = np.flatnonzero(is_equal)
        for offset in range(0, _STRIPE, _LANE):
            remaining = lengths[pending] - offset
            diff_bits = self._lanes[left_starts[pending] + offset]
            diff_bits ^= self._lanes[right_starts[pending] + offset]
            lane_matches = (diff_bits & _LOW_BYTES[np.minimum(remaining, _LANE)]) == 0
            is_equal[pending] = lane_matches
            pending = pending[lane_matches & (remaining > _LANE)]
        pairs = zip(self.spell(left[pending]), self.spell(right[pending]))
        is_equal[pending] = [a == b for a, b in pairs]
        return is_equal


class NgramTable:
    """Hash table with one slot per distinct n-gram, found by linear probing from its 64-bit key.

    ``slots`` maps each occurrence to its slot; ``buckets`` and ``counts`` are indexed by slot. To
    handle hash collisions, an occurrence matches a slot only if both its key and its bytes match.
    The load factor is at most 0.5, and empty slots have a count of 0.
    """

    def __init__(self, ngrams: ByteSpans, keys: np.ndarray, n_buckets: int) -> None:
        size = 1 << (2 * len(keys)).bit_length()
        slot_keys = np.zeros(size, np.uint64)
        slot_owners = np.full(size, _EMPTY_SLOT)
        self.slots = (keys & np.uint64(size - 1)).astype(np.intp)
        pending = np.arange(len(keys))
        while len(pending):
            probe_slots = self.slots[pending]
            is_empty = slot_owners[probe_slots] == _EMPTY_SLOT
            # If several occurrences probe the same empty slot, only one write takes effect.
            new_slots = probe_slots[is_empty]
            slot_owners[new_slots] = pending[is_empty]
            slot_keys[new_slots] = keys[slot_owners[new_slots]]
            found = slot_keys[probe_slots] == keys[pending]
            found[found] = ngrams.equal(pending[found], slot_owners[probe_slots[found]])
            pending = pending[~found]
            self.slots[pending] = (self.slots[pending] + 1) & (size - 1)

        self.counts = np.bincount(self.slots, minlength=size)
        self.buckets = np.zeros(size, np.int32)
        occupied = np.flatnonzero(slot_owners != _EMPTY_SLOT)
        checksums = np.fromiter(
            map(crc32, ngrams.spell(slot_owners[occupied])), np.int64
        )
        self.buckets[occupied] = checksums % n_buckets
