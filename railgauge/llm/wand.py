"""Build an inverted index shard and search it with block-max WAND.

Each posting list stores a maximum for every block of documents in which it has a posting. A
document is fully scored only if it passes two checks against the threshold, the current k-th best
score (Ding and Suel, "Faster top-k document retrieval using block-max indexes", 2011).

The first check uses list maxima: the longest lists cannot produce a pivot on their own, so they
become trailing (non-essential) lists. Only the other lists are scanned, and their documents are the
pivots. The second check uses block maxima to prune the pivots that cannot reach the threshold,
which is most of them. Trailing lists skip directly to the few that remain. Each step is vectorized
over the whole shard instead of advancing one cursor at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from railgauge.llm.arrays import lengths_to_offsets, concat_ranges, unique_counts

SHARD_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, n_words long, terms array<string>, "
    "frequencies array<int>, postings binary, block_counts binary, blocks binary"
)
SCORE_DECIMALS = 6

_TERM_SEPARATOR = r"[^\pL\pN]+"
_POSTING = np.dtype([("doc", np.int32), ("count", np.int32)])
# Each block of a posting list is summarized by one upper-bound posting: the maximum term count,
# paired with the block's first document, which is also its shortest.
_BLOCK_BITS = 6
# Maximum fraction of the threshold that trailing lists may contribute. A higher value would skip
# few extra postings and let many more pivots through.
_TRAILING_SHARE = 0.4
# Bounds are compared with rounded scores, so allow for the rounding error.
_SCORE_TOLERANCE = 10.0**-SCORE_DECIMALS


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the lowercase alphanumeric tokens and the index of each token's source text."""
    tokens = pc.split_pattern_regex(pc.utf8_lower(texts), _TERM_SEPARATOR)
    non_empty = pc.not_equal(tokens.flatten(), "")
    return (
        tokens.flatten().filter(non_empty),
        tokens.value_parent_indices().filter(non_empty).to_numpy(),
    )


def build_shard(doc_ids: pa.Array, texts: pa.Array) -> pa.RecordBatch:
    """Build one ``SHARD_SCHEMA`` row, sorting documents by length to keep block maxima tight."""
    tokens, doc_indices = split_terms(texts)
    lengths = np.bincount(doc_indices, minlength=len(texts))
    length_order = np.argsort(lengths, kind="stable")
    tokens = tokens.dictionary_encode()
    term_doc_keys, counts = unique_counts(
        tokens.indices.to_numpy().astype(np.int64) << 32
        | np.argsort(length_order)[doc_indices]
    )
    postings = np.empty(len(term_doc_keys), _POSTING)
    postings["doc"], postings["count"] = term_doc_keys & 0xFFFFFFFF, counts
    block_keys, block_sizes = unique_counts(term_doc_keys >> _BLOCK_BITS << _BLOCK_BITS)
    blocks = np.empty(len(block_keys), _POSTING)
    blocks["doc"] = block_keys & 0xFFFFFFFF
    blocks["count"] = np.maximum.reduceat(counts, lengths_to_offsets(block_sizes)[:-1])
    return pa.record_batch(
        {
            "doc_ids": [doc_ids.to_numpy()[length_order]],
            "lengths": [lengths[length_order]],
            "n_words": [len(doc_indices)],
            "terms": pa.ListArray.from_arrays(
                [0, len(tokens.dictionary)], tokens.dictionary
            ),
            "frequencies": [np.bincount(term_doc_keys >> 32).astype(np.int32)],
            "postings": [postings.tobytes()],
            "block_counts": [np.bincount(block_keys >> 32).astype(np.int32).tobytes()],
            "blocks": [blocks.tobytes()],
        }
    )


class Shard:
    """A loaded index shard, with term counts converted to impacts (BM25 score contributions).

    The term ``weights`` and ``mean_length`` are corpus-wide statistics. ``postings_read`` and
    ``scored`` are running counts of postings read and documents fully scored.
    """

    def __init__(
        self,
        row: pa.StructScalar,
        weights: np.ndarray,
        mean_length: float,
        k1: float,
        b: float,
    ) -> None:
        length_norm = k1 * (1 - b + b * row["lengths"].values.to_numpy() / mean_length)

        def compute_impacts(
            postings: np.ndarray, postings_per_term: np.ndarray
        ) -> np.ndarray:
            saturation = postings["count"] / (
                postings["count"] + length_norm[postings["doc"]]
            )
            return saturation * (weights * (k1 + 1)).repeat(postings_per_term)

        self.terms = row["terms"].values
        self._doc_ids = row["doc_ids"].values.to_numpy()
        self._frequencies = row["frequencies"].values.to_numpy()
        self._starts = lengths_to_offsets(self._frequencies)
        postings = np.frombuffer(row["postings"].as_buffer(), _POSTING)
        self._docs = postings["doc"].astype(np.min_scalar_type(len(length_norm)))
        self._impacts = compute_impacts(postings, self._frequencies)
        self._skip_index = (
            np.arange(len(self.terms)).repeat(self._frequencies) << 32 | self._docs
        )

        blocks = np.frombuffer(row["blocks"].as_buffer(), _POSTING)
        self._block_counts = np.frombuffer(row["block_counts"].as_buffer(), np.int32)
        self._block_starts = lengths_to_offsets(self._block_counts)
        self._block_numbers = (blocks["doc"] >> _BLOCK_BITS).astype(np.intp)
        self._block_maxima = compute_impacts(blocks, self._block_counts)
        self._list_maxima = np.maximum.reduceat(
            self._block_maxima, self._block_starts[:-1]
        )
        self.postings_read = self.scored = 0

    def top(
        self, terms: np.ndarray, k: int, threshold: float = 0.0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return IDs and scores of the top ``k`` matching documents that reach the threshold."""
        longest_first = np.argsort(-self._frequencies[terms], kind="stable")
        terms = terms[longest_first].astype(np.int64)
        cumulative_bounds = self._list_maxima[terms].cumsum()
        ids = self._doc_ids[:0]
        scores = cumulative_bounds[:0]
        if not len(terms) or cumulative_bounds[-1] <= threshold - _SCORE_TOLERANCE:
            return ids, scores
        n_trailing = np.searchsorted(
            cumulative_bounds, _TRAILING_SHARE * (threshold - _SCORE_TOLERANCE)
        )
        trailing = terms[:n_trailing]
        partial_scores = self._walk(terms[n_trailing:])
        upper_bounds = partial_scores + self._block_bounds(trailing)

        pivots = np.flatnonzero(
            (upper_bounds > threshold - _SCORE_TOLERANCE) & (partial_scores > 0)
        )
        batch_size = 4 * k
        while len(pivots):
            if len(pivots) > batch_size:
                pivots = pivots[np.argpartition(-upper_bounds[pivots], batch_size)]
            docs = np.sort(pivots[:batch_size])
            pivots = pivots[batch_size:]
            full_scores = (partial_scores[docs] + self._skip_to(docs, trailing)).round(
                SCORE_DECIMALS
            )
            ids = np.concatenate([ids, self._doc_ids[docs[full_scores >= threshold]]])
            scores = np.concatenate([scores, full_scores[full_scores >= threshold]])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            if len(ids) == k:
                threshold = scores[-1]
                pivots = pivots[upper_bounds[pivots] > threshold - _SCORE_TOLERANCE]
        return ids, scores

    def _walk(self, terms: np.ndarray) -> np.ndarray:
        """Scan the terms' full posting lists and sum the impacts per document."""
        indices = concat_ranges(self._starts[terms], self._frequencies[terms])
        self.postings_read += len(indices)
        return np.bincount(
            self._docs.take(indices), self._impacts.take(indices), len(self._doc_ids)
        )

    def _block_bounds(self, terms: np.ndarray) -> np.ndarray:
        """Return an upper bound on the terms' impact per document, without reading postings."""
        counts = self._block_counts[terms]
        n_docs = len(self._doc_ids)
        indices = concat_ranges(self._block_starts[terms], counts)
        block_numbers = self._block_numbers.take(indices)
        maxima = self._block_maxima.take(indices)
        block_bounds = np.bincount(block_numbers, maxima, (n_docs >> _BLOCK_BITS) + 1)
        return block_bounds.repeat(1 << _BLOCK_BITS)[:n_docs]

    def _skip_to(self, docs: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Sum the terms' impacts for ``docs``, reading one posting per term and document."""
        lookup_keys = terms[:, None] << 32 | docs
        indices = np.searchsorted(self._skip_index[:-1], lookup_keys)
        self.postings_read += indices.size
        self.scored += len(docs)
        return (
            (self._skip_index[indices] == lookup_keys) * self._impacts[indices]
        ).sum(axis=0)
