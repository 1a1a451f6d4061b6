"""Deterministically shuffle rows into shards so that each row's position can be computed.

Rows are numbered 0 to n - 1 in key order, and a keyed Feistel network permutes those numbers.
The permuted numbers are assigned to shards round-robin, so shard sizes differ by at most one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)
from xxhash import xxh64_intdigest

from railgauge.llm.arrays import mix64
from railgauge.llm.frames import materialize, unique_column_name

# Number of low bits that monotonically_increasing_id uses for the row index within a partition.
_COUNT_BITS = 33


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded bijection on 0 to ``size`` - 1 that needs no lookup table.

    The network permutes a domain rounded up to the next power of four. Out-of-range values are
    permuted again until they are in range, which takes under four passes on average (cycle walking:
    Black and Rogaway, "Ciphers with arbitrary finite domains", 2002).
    """

    size: int
    seed: int = 0
    layers: int = 8

    def apply(self, row_numbers: np.ndarray) -> np.ndarray:
        return self._walk(row_numbers, self._keys())

    def invert(self, positions: np.ndarray) -> np.ndarray:
        """Return the row numbers at ``positions``, where a position is ``slot * n_shards + shard``."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> list[np.uint64]:
        round_seeds = (
            f"{self.seed}/{round_index}" for round_index in range(self.layers)
        )
        return [
            np.uint64(xxh64_intdigest(round_seed.encode()))
            for round_seed in round_seeds
        ]

    def _walk(self, values: np.ndarray, round_keys: list[np.uint64]) -> np.ndarray:
        values = np.asarray(values, np.int64).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"The permutation covers only the numbers below {self.size}."
            )
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        half_mask = np.uint64((1 << half_bits) - 1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & half_mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & half_mask)
            # Undoing the last swap makes the same network, with reversed keys, its own inverse.
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_column: str
) -> tuple[DataFrame, int]:
    """Number rows from 0 in the given order, nulls first, and return them with the row count.

    Each range partition is numbered by its own task. Range boundaries are sampled, so the result is
    materialized before anything is derived from it. Rows with the same key may span partitions.
    """
    source_partition, local_id, partition_id, offset = (
        unique_column_name(df, s) for s in ("origin", "id", "part", "first")
    )
    partitioned = (
        df.withColumn(source_partition, spark_partition_id())
        .repartitionByRange(*order_by, source_partition)
        .sortWithinPartitions(*order_by)
        .withColumn(local_id, monotonically_increasing_id())
        .drop(source_partition)
    )
    partitioned = materialize(partitioned, "numbered").withColumn(
        partition_id, shiftright(local_id, _COUNT_BITS)
    )
    preceding_rows = F.sum("count").over(Window.orderBy(partition_id)) - col("count")
    partition_offsets = (
        partitioned.groupBy(partition_id)
        .count()
        .select(partition_id, preceding_rows.alias(offset))
    )
    numbered = partitioned.join(broadcast(partition_offsets), partition_id).withColumn(
        output_column, col(offset) + col(local_id) % (1 << _COUNT_BITS)
    )
    return numbered.drop(local_id, partition_id, offset), partitioned.count()


def assign_shards(
    df: DataFrame, n_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``; each shard's slots are contiguous from 0.

    The result depends on the keys and the seed, not on input partitioning or order. Null keys sort
    first. Rows with equal keys get distinct positions, but their relative order is
    nondeterministic. Empty input gives empty output. Existing columns with these names are replaced.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    numbered, n_rows = number_rows(df, order_by, "row_number")
    permutation = FeistelPermutation(n_rows, seed)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.apply(row_numbers.to_numpy()))

    position = permute("row_number")
    slot = call_function("div", position, lit(n_shards))
    return numbered.withColumns(
        {"shard": (position % n_shards).cast("int"), "slot": slot}
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard, with files in slot order when sorted by name."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
