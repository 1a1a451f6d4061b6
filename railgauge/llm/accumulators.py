"""Exact top-k term-at-a-time scoring with accumulator pruning.

Posting lists are processed rarest term first, and each document in them gets an accumulator. Once
the remaining lists' combined upper bound is below the k-th partial score, no more accumulators are
created. Those lists, which are the longest, are then probed only for documents that can still reach
the top k (Moffat and Zobel, "Self-indexing inverted files for fast text retrieval", 1996,
with the safe bounds of Turtle and Flood, "Query evaluation: strategies and optimizations", 1995).
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class ScoredPostingList(NamedTuple):
    """A term's ascending document indices, their score contributions, and the upper bound on those."""

    docs: np.ndarray
    gains: np.ndarray
    bound: int


class Accumulators:
    """Scores queries against one shard, whose documents are indexed by position in ``doc_ids``.

    The ``created`` and ``postings_read`` counters are cumulative across queries.
    """

    def __init__(self, doc_ids: np.ndarray, k: int) -> None:
        self._doc_ids, self._k = doc_ids, k
        self._accumulator_of = np.full(len(doc_ids), -1)
        self.created = self.postings_read = 0

    def top(
        self, posting_lists: Sequence[ScoredPostingList]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of the top ``k`` documents with a positive score.

        Pass ``posting_lists`` with the rarest term first. Ties are broken by lowest id.
        """
        docs = np.empty(0, np.int32)
        scores = np.empty(0, np.int64)
        remaining_bound = sum(postings.bound for postings in posting_lists)
        threshold = 0
        for postings in posting_lists:
            # A document that can only tie must still be scored, since it may have a lower id.
            if remaining_bound >= threshold:
                docs, scores = self._admit(docs, scores, postings)
            else:
                docs, scores = self._update(
                    docs, scores, postings, threshold - remaining_bound
                )
            remaining_bound -= postings.bound
            if len(scores) >= self._k:
                threshold = np.partition(scores, -self._k)[-self._k]
        self._accumulator_of[docs] = -1

        candidate_mask = scores >= max(threshold, 1)
        ids = self._doc_ids[docs[candidate_mask]]
        scores = scores[candidate_mask]
        top_indices = np.lexsort((ids, -scores))[: self._k]
        return ids[top_indices], scores[top_indices]

    def _admit(
        self, docs: np.ndarray, scores: np.ndarray, postings: ScoredPostingList
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score a full posting list, creating an accumulator for each new document."""
        new_docs = postings.docs[self._accumulator_of[postings.docs] < 0]
        self._accumulator_of[new_docs] = np.arange(len(docs), len(docs) + len(new_docs))
        scores = np.append(scores, np.zeros(len(new_docs), np.int64))
        scores[self._accumulator_of[postings.docs]] += postings.gains
        self.created += len(new_docs)
        self.postings_read += len(postings.docs)
        return np.append(docs, new_docs), scores

    def _update(
        self,
        docs: np.ndarray,
        scores: np.ndarray,
        postings: ScoredPostingList,
        min_score: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune accumulators below ``min_score``, and update the rest by probing the posting list."""
        keep_mask = scores >= min_score
        self._accumulator_of[docs[~keep_mask]] = -1
        docs, scores = docs[keep_mask], scores[keep_mask]
        positions = np.searchsorted(postings.docs[:-1], docs)
        self.postings_read += len(docs)
        return docs, scores + np.where(
            postings.docs[positions] == docs, postings.gains[positions], 0
        )
