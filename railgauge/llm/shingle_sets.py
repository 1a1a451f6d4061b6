"""Convert texts to word shingle sets with adaptive prefixes, ordered by ascending corpus frequency.

Each text is shingled once, in the task that reads it. The sets are partitioned into blocks of
bounded size, one block per task. Each block counts its shingles locally, gets their global counts
from a counting network, and sorts its sets by those counts.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import pmod, xxhash64
from xxhash import xxh3_64_intdigest

from railgauge.llm.arrays import (
    lengths_to_offsets,
    pack,
    slice_by_bytes,
    unique_counts,
    unpack,
)
from railgauge.llm.shingle_counts import RUNS_SCHEMA, CountingNetwork, shared_totals

_WORD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard index of their ``words``-word shingle sets reaches ``threshold``.

    The other settings only affect performance. A prefix is extended to require at most
    ``max_matches`` shared shingles. Each task holds the sets for about ``block_bytes`` of text and
    sends their counts to at most ``max_fan_out`` other tasks.
    """

    words: int = 5
    threshold: Fraction = Fraction(3, 4)
    max_matches: int = 8
    block_bytes: int = 8 << 20
    max_fan_out: int = 1024

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must be above 0 and at most 1.")
        if self.max_fan_out < 2:
            raise ValueError("The fan-out must be at least 2.")


def shingle_hashes(text: bytes, shingle_size: int) -> np.ndarray:
    """Return a text's distinct 64-bit shingle hashes. A text with too few words is one shingle.

    On bytes, ``lower`` and ``split`` only handle the letters A to Z and ASCII whitespace.
    """
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    span = min(shingle_size, len(word_hashes))
    shingles = word_hashes[: len(word_hashes) - span + 1]
    for offset in range(1, span):
        shingles = (
            shingles * _WORD_MULTIPLIER + word_hashes[offset : offset + len(shingles)]
        )
    return unique_counts(shingles)[0]


def choose_matches(
    other_doc_counts: np.ndarray, size: int, config: SimilarityConfig
) -> int:
    """Choose how many prefix shingles a candidate must match to minimize the estimated cost.

    ``other_doc_counts`` is the number of other texts containing each shared shingle, rarest first.
    Each extra required match adds a shingle to the prefix that all candidates are compared on. In
    exchange, fewer candidates need full-set verification, since each must account for that many
    prefix hits. A very frequent shingle produces so many hits that it prunes nothing.
    """
    min_overlap = math.ceil(config.threshold * size)
    matches = np.arange(1, min(config.max_matches, min_overlap) + 1)
    hits = np.cumsum(other_doc_counts)[
        len(other_doc_counts) - min_overlap + matches - 1
    ]
    n_candidates = hits[0]
    n_verified = np.minimum(hits / matches, n_candidates)
    return int(matches[np.argmin(n_candidates * matches + n_verified * size)])


def _shingle_batch(
    batch: pa.RecordBatch, config: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for rows in slice_by_bytes(batch["text"], config.block_bytes):
        texts = batch["text"][rows].cast(pa.binary()).to_pylist()
        sets = [shingle_hashes(text, config.words) for text in texts]
        packed = pack(
            np.concatenate(sets), lengths_to_offsets([len(hashes) for hashes in sets])
        )
        yield pa.record_batch({"digest": batch["digest"][rows], "shingles": packed})


def _order_block(
    block: pa.Table, global_counts: pa.Table, config: SimilarityConfig
) -> pa.Table:
    shingles, offsets = unpack(block["shingles"], np.uint64)
    vocab_indices, totals = shared_totals(global_counts)
    shared_shingles = pd.Index(unique_counts(shingles)[0][vocab_indices])
    other_doc_counts = np.append(totals, 1)[shared_shingles.get_indexer(shingles)] - 1

    sizes = np.diff(offsets)
    matches: list[int | None] = [None] * len(sizes)
    ordered: list[np.ndarray | None] = [None] * len(sizes)
    for row, size in enumerate(sizes.tolist()):
        shared_idx = (
            offsets[row]
            + other_doc_counts[offsets[row] : offsets[row + 1]].nonzero()[0]
        )
        if size and len(shared_idx) >= config.threshold * size:
            shared_idx = shared_idx[
                np.argsort(other_doc_counts[shared_idx], kind="stable")
            ]
            matches[row] = choose_matches(other_doc_counts[shared_idx], size, config)
            ordered[row] = shingles[shared_idx].view(np.int64)
    return pa.table(
        {
            "digest": block["digest"],
            "node": (block["cell"][0].as_py() << 32) + np.arange(len(sizes)),
            "size": sizes,
            "matches": pa.array(matches, pa.int32()),
            "shared": pa.array(ordered, pa.list_(pa.int64())),
        }
    )


def ordered_sets(
    texts: DataFrame, n_blocks: int, config: SimilarityConfig
) -> DataFrame:
    """Map ``digest, text`` to one ``digest, node, size, matches, shared`` row per distinct text.

    ``node`` is the text's numeric ID and ``size`` is its shingle count. ``shared`` lists the
    shingles that also occur in other texts, sorted by frequency and then hash; the rest would sort
    first and never match. ``shared`` and ``matches`` are null if too few shingles are shared to
    reach the threshold. Raw text is never shuffled. The sets are shuffled once, into at least
    ``n_blocks`` tasks, and both counting and ordering reuse that shuffle.
    """
    network = CountingNetwork.spanning(n_blocks, config.max_fan_out)

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _shingle_batch(batch, config)

    def count_shingles(block: pa.Table) -> pa.Table:
        vocabulary, counts = unique_counts(unpack(block["shingles"], np.uint64)[0])
        return network.runs(block["cell"][0].as_py(), vocabulary, counts)

    def order_shingles(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        return _order_block(block, global_counts, config)

    sets = texts.select("digest", "text").mapInArrow(
        shingle_batches, "digest binary, shingles binary"
    )
    keyed_sets = sets.withColumn(
        "cell", pmod(xxhash64("digest"), network.cells).cast("int")
    )
    by_block = (
        network.deal(keyed_sets).dropDuplicates(["cell", "digest"]).groupBy("cell")
    )
    global_counts = network.answers(by_block.applyInArrow(count_shingles, RUNS_SCHEMA))
    return by_block.cogroup(global_counts.groupBy("cell")).applyInArrow(
        order_shingles,
        "digest binary, node long, size long, matches int, shared array<long>",
    )
