"""Byte-pair encoding (BPE) merge loop with dropout, vectorized over the words in a batch of texts.

Each word has a priority queue of adjacent pairs that could merge. The best-ranked pair is popped,
with ties going to the leftmost. A keyed hash decides whether to skip it; otherwise it is merged,
and the new pairs it forms with its neighbours are enqueued.

A word here is a span whose boundaries no piece can cross, so words are independent.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pandas as pd

from railgauge.llm.arrays import mix64

MERGED_AWAY = -1
# A queue entry packs the merge rank (high bits) and the left symbol's position (low bits).
POSITION_BITS = 32
NO_MERGE = 1 << 62
_POSITION_MASK = (1 << POSITION_BITS) - 1
# The vectorized loop advances all words together, which is only efficient if each needs few steps.
_LONGEST_IN_LOCKSTEP = 64


@dataclass(frozen=True)
class MergeTable:
    """Lookup table from the pair key ``left * width + right`` to the merged piece and its rank.

    Character pairs that only occur inside a longer piece are included with rank ``NO_MERGE``.
    Both arrays end in a ``NO_MERGE`` sentinel entry, which unlisted pairs resolve to.
    """

    width: int
    pairs: pd.Index
    pieces: np.ndarray
    ranks: np.ndarray

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.get_indexer(left * self.width + right)

    def find_one(self, left: int, right: int) -> int:
        pair_key = left * self.width + right
        return self.pairs.get_loc(pair_key) if pair_key in self.pairs else -1


class MergeQueue:
    """A doubly linked list of symbols, each with a candidate merge with its successor.

    ``symbols`` ends in a sentinel that never merges, and links at word boundaries point to it.
    ``salts`` holds a hash key for each position, and ``ends`` each text's exclusive end offset.
    """

    def __init__(
        self,
        table: MergeTable,
        symbols: np.ndarray,
        ends: np.ndarray,
        salts: np.ndarray,
        dropout: float,
    ) -> None:
        self._table = table
        self._symbols = symbols
        self._salts = salts
        self._skip_below = int(dropout * (1 << 32))
        sentinel = len(symbols) - 1
        positions = np.arange(len(symbols))
        pair_indices = table.find(symbols, np.roll(symbols, -1))
        pair_indices[ends - 1] = -1
        self._entries = table.ranks[pair_indices] | positions
        self._products = table.pieces[pair_indices]

        last_positions = np.flatnonzero(pair_indices < 0)
        self._starts = np.append(0, last_positions[:-1] + 1)
        self._lengths = last_positions + 1 - self._starts
        self._next = positions + 1
        self._previous = positions - 1
        self._next[last_positions] = self._previous[self._starts] = sentinel

    def run(self) -> np.ndarray:
        """Process all queued merges and return each position's piece id, or ``MERGED_AWAY``."""
        is_long = self._lengths > _LONGEST_IN_LOCKSTEP
        for start, length in zip(self._starts[is_long], self._lengths[is_long]):
            self._run_with_heap(slice(start, start + length))
        self._run_in_lockstep(self._starts[~is_long & (self._lengths > 1)])
        return self._symbols[:-1]

    def _survives(self, positions: np.ndarray | slice) -> np.ndarray:
        hashes = mix64(
            self._salts[positions] + self._products[positions].astype(np.uint64)
        )
        return hashes >> 32 >= self._skip_below

    def _merge(self, positions: np.ndarray | int) -> None:
        right = self._next[positions]
        self._symbols[positions] = self._products[positions]
        self._symbols[right] = MERGED_AWAY
        self._entries[right] = NO_MERGE
        successors = self._next[positions] = self._next[right]
        self._previous[successors] = positions

    def _propose(
        self, positions: np.ndarray | int, pair_indices: np.ndarray | int
    ) -> None:
        self._entries[positions] = self._table.ranks[pair_indices] | positions
        self._products[positions] = self._table.pieces[pair_indices]

    def _run_in_lockstep(self, starts: np.ndarray) -> None:
        symbols = self._symbols
        while len(starts):
            # These ranges also span finished words, which have no merges to affect the minimum.
            best_entries = np.minimum.reduceat(self._entries, starts)
            active = np.flatnonzero(best_entries < NO_MERGE)
            starts = starts[active]
            positions = best_entries[active] & _POSITION_MASK
            self._entries[positions] = NO_MERGE
            positions = positions[self._survives(positions)]
            self._merge(positions)
            positions = np.concatenate([self._previous[positions], positions])
            self._propose(
                positions,
                self._table.find(symbols[positions], symbols[self._next[positions]]),
            )

    def _run_with_heap(self, word: slice) -> None:
        symbols, entries = self._symbols, self._entries
        heap = sorted(entries[word].tolist())
        while (entry := heapq.heappop(heap)) < NO_MERGE:
            position = entry & _POSITION_MASK
            if entries[position] != entry:
                continue
            entries[position] = NO_MERGE
            if self._survives(slice(position, position + 1))[0]:
                self._merge(position)
                for left in (self._previous[position], position):
                    pair_index = self._table.find_one(
                        symbols[left], symbols[self._next[left]]
                    )
                    self._propose(left, pair_index)
                    heapq.heappush(heap, int(entries[left]))
