from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from railgauge.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.inspection import configured
from tests.llm.corpus import splitmix, table, tuples


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 4097])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, seed=3)
    indices = np.arange(size)
    positions = permutation.apply(indices)
    assert sorted(positions) == list(indices)
    assert list(permutation.invert(positions)) == list(indices)


def test_large_permutation_supports_random_access():
    permutation = FeistelPermutation(10**15)
    assert list(permutation.invert(permutation.apply([0, 10**15 - 1]))) == [
        0,
        10**15 - 1,
    ]
    with pytest.raises(ValueError):
        permutation.apply([10**15])


def test_positions_are_uncorrelated_with_input_order_and_across_seeds():
    indices = np.arange(20_000)
    positions_a, positions_b = (
        FeistelPermutation(len(indices), seed).apply(indices) for seed in (0, 1)
    )
    for left, right in (
        (indices, positions_a),
        (positions_a, positions_b),
        (positions_a[1:], positions_a[:-1]),
    ):
        assert abs(np.corrcoef(left, right)[0, 1]) < 0.03


@pytest.mark.parametrize("partitions", [1, 5])
def test_shard_assignment_depends_on_key_order_not_partitioning(spark, partitions):
    ids = [None, *range(-7, 300, 3), 2**62]
    docs_df = table(spark, [(i, None) for i in reversed(ids)]).repartition(partitions)
    with configured(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        sharded_df = assign_shards(docs_df, 7, seed=5).select(
            "row_number", "doc_id", "slot", "shard"
        )
    positions = FeistelPermutation(len(ids), 5).apply(np.arange(len(ids)))
    assert tuples(sharded_df) == [
        (n, i, *divmod(positions[n], 7)) for n, i in enumerate(ids)
    ]


def test_duplicate_rows_get_unique_positions_and_internal_columns_do_not_conflict(
    spark,
):
    schema = "doc_id long, shard string, _id string, count string"
    docs_df = table(spark, [(1, "x", "y", "z")] * 10, schema)
    sharded_rows = assign_shards(docs_df, 4).collect()
    assert sorted(row.slot * 4 + row.shard for row in sharded_rows) == list(range(10))
    assert Counter((row["_id"], row["count"]) for row in sharded_rows) == {
        ("y", "z"): 10
    }
    assert assign_shards(docs_df.limit(0), 4).collect() == []


def test_written_shards_are_in_slot_order(spark, tmp_path):
    docs_df = table(spark, [(i, "a") for i in range(50)])
    write_shards(assign_shards(docs_df, 3), str(tmp_path / "out"))
    for shard, n_rows in enumerate((17, 17, 16)):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ]
        assert slots == list(range(n_rows))


def test_positions_match_reference_feistel_network(spark):
    def permute(index):
        left, right = divmod(index, 32)
        for round_index in range(8):
            round_key = xxh64_intdigest(f"9/{round_index}".encode())
            left, right = right, left ^ splitmix(right + round_key) % 32
        index = right * 32 + left
        return index if index < 300 else permute(index)

    sharded_df = assign_shards(
        table(spark, [(n * 5, "") for n in range(300)][::-1]), 7, seed=9
    )
    expected = [(n * 5, *divmod(permute(n), 7)) for n in range(300)]
    assert tuples(sharded_df.select("doc_id", "slot", "shard")) == expected
