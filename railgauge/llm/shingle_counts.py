"""Compute corpus-wide frequencies for each block's shingles, with bounded work per task.

Each shingle is assigned by hash to an owner partition (``cell``), with one cell per block. Counts
are routed there through a butterfly network: at each hop, a cell splits its vocabulary into
``fan_out`` sorted runs, and each receiver aggregates its runs before forwarding them. A hop
therefore shuffles ``cells * fan_out`` rows, and no task sees a shingle more than ``fan_out`` times,
regardless of skew. Totals are returned along the same route, but only for shingles that occur in
multiple texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from railgauge.llm.arrays import (
    lengths_to_offsets,
    pack,
    concat_ranges,
    unique_counts,
    unpack,
)

RUNS_SCHEMA = "cell int, sender int, first long, hashes binary, counts binary"
_RESPONSES_SCHEMA = "cell int, places binary, totals binary"
_MAX_COUNT = np.iinfo(np.uint32).max


@dataclass(frozen=True)
class CountingNetwork:
    fan_out: int
    hops: int

    @classmethod
    def spanning(cls, n_blocks: int, max_fan_out: int) -> CountingNetwork:
        """Build a network with a cell for each block, minimizing hops first and then cells."""
        hops = next(hops for hops in count(1) if max_fan_out**hops >= n_blocks)
        return cls(
            next(fan_out for fan_out in count(1) if fan_out**hops >= n_blocks), hops
        )

    @property
    def cells(self) -> int:
        return self.fan_out**self.hops

    def deal(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per ``cell``. Hash partitioning would assign cells unevenly."""
        return df.repartitionById(self.cells, col("cell"))

    def runs(
        self, cell: int, vocabulary: np.ndarray, counts: np.ndarray, hop: int = 1
    ) -> pa.Table:
        """Split a cell's sorted vocabulary into one ``RUNS_SCHEMA`` row per target cell.

        The high 32 bits of a hash determine its owner, so the last hop sends only the low 32 bits.
        Occasional collisions cause two shingles to be counted as one. This inflates both
        frequencies equally for every block, so the global ordering stays consistent, which is all
        that an exact result requires.
        """
        stride = self.fan_out ** (self.hops - hop)
        owners = (vocabulary >> 32) * np.uint64(self.cells) >> 32
        targets, lengths = unique_counts(
            (owners // stride * stride + cell % stride).astype(np.int32)
        )
        offsets = lengths_to_offsets(lengths)
        hashes = vocabulary.astype(np.uint32) if hop == self.hops else vocabulary
        return pa.table(
            {
                "cell": targets,
                "sender": np.full(len(targets), cell, np.int32),
                "first": offsets[:-1],
                "hashes": pack(hashes, offsets),
                "counts": pack(
                    np.minimum(counts, _MAX_COUNT).astype(np.uint32), offsets
                ),
            }
        )

    def answers(self, runs: DataFrame, hop: int = 1) -> DataFrame:
        """Return the responses to a hop's runs, keyed by the ``cell`` that sent them."""
        grouped_runs = self.deal(runs).groupBy("cell")
        if hop == self.hops:
            return self.deal(
                grouped_runs.applyInArrow(_respond_from_owner, _RESPONSES_SCHEMA)
            )

        def merge_and_forward(cell_runs: pa.Table) -> pa.Table:
            vocabulary, shingle_ids = _merge_runs(cell_runs)
            return self.runs(
                cell_runs["cell"][0].as_py(),
                vocabulary,
                _sum_counts(cell_runs, shingle_ids),
                hop + 1,
            )

        responses = self.answers(
            grouped_runs.applyInArrow(merge_and_forward, RUNS_SCHEMA), hop + 1
        )
        cogrouped = grouped_runs.cogroup(responses.groupBy("cell"))
        return self.deal(cogrouped.applyInArrow(_propagate_totals, _RESPONSES_SCHEMA))


def shared_totals(answers: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the shared shingles in a cell's vocabulary, and their total counts."""
    return (
        unpack(answers["places"], np.uint32)[0],
        unpack(answers["totals"], np.int64)[0],
    )


def _merge_runs(runs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Merge runs into a sorted vocabulary and return it with each entry's vocabulary index."""
    return np.unique(unpack(runs["hashes"], np.uint64)[0], return_inverse=True)


def _sum_counts(runs: pa.Table, shingle_ids: np.ndarray) -> np.ndarray:
    return np.bincount(shingle_ids, unpack(runs["counts"], np.uint32)[0]).astype(
        np.int64
    )


def _build_responses(runs: pa.Table, totals: np.ndarray) -> pa.Table:
    """Build one response per run, given the total count for each entry in the runs."""
    offsets = unpack(runs["counts"], np.uint32)[1]
    shared_indices = np.flatnonzero(totals > 1)
    vocab_indices = concat_ranges(runs["first"].to_numpy(), np.diff(offsets))[
        shared_indices
    ]
    response_offsets = np.searchsorted(shared_indices, offsets)
    return pa.table(
        {
            "cell": runs["sender"],
            "places": pack(vocab_indices.astype(np.uint32), response_offsets),
            "totals": pack(totals[shared_indices], response_offsets),
        }
    )


def _respond_from_owner(runs: pa.Table) -> pa.Table:
    shingle_ids = pd.factorize(unpack(runs["hashes"], np.uint32)[0])[0]
    return _build_responses(runs, _sum_counts(runs, shingle_ids)[shingle_ids])


def _propagate_totals(runs: pa.Table, answers: pa.Table) -> pa.Table:
    vocabulary, shingle_ids = _merge_runs(runs)
    vocab_indices, shared_counts = shared_totals(answers)
    totals = np.ones(len(vocabulary), np.int64)
    totals[vocab_indices] = shared_counts
    return _build_responses(runs, totals[shingle_ids])
