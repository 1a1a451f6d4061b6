"""Connected components of a graph whose nodes are strings.

Implements a variant of randomised contraction (Boegeholz, Brand and Todor, "In-database connected
component analysis", 2020). Each iteration assigns every node a representative from its component
and merges nodes that share one. A task selects representatives from all nodes reachable through
its chunk of edges, not only from direct neighbours. The graph shrinks by at least a constant
factor per iteration, regardless of its diameter or how its edges are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from railgauge.scratch import stage

EDGES_PER_CHUNK = 1_000_000


def _select_representatives(
    arcs: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    """Map each node to the minimum-hash node reachable within a single chunk of edges."""

    # Nested functions are pickled by value, so executors do not need this package installed.
    def find_roots(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
        parent = np.arange(num_nodes)
        while (unmerged := parent[endpoints[0]] != parent[endpoints[1]]).any():
            root_pairs = parent[endpoints[:, unmerged]]
            np.minimum.at(parent, root_pairs.max(axis=0), root_pairs.min(axis=0))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
        return parent

    def label_chunk(chunk: pa.Table) -> pa.RecordBatch:
        node_ids = pa.concat_arrays(chunk["node"].chunks + chunk["neighbour"].chunks)
        encoded = node_ids.dictionary_encode()
        codes = encoded.indices.to_numpy()
        hashes = np.empty(len(encoded.dictionary), np.int64)
        hashes[codes] = np.concatenate([chunk["node_hash"], chunk["neighbour_hash"]])
        hash_order = np.argsort(hashes)
        rank = np.argsort(hash_order)
        sources = np.unique(codes[: len(chunk)])
        roots = hash_order[
            find_roots(rank[codes].reshape(2, -1), len(rank))[rank[sources]]
        ]
        columns = [
            encoded.dictionary.take(sources),
            encoded.dictionary.take(roots),
            hashes[roots],
        ]
        return pa.record_batch(columns, names=["node", "leader", "leader_hash"])

    def label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending: list[pa.RecordBatch] = []
        for batch in batches:
            pending.append(batch)
            if sum(map(len, pending)) >= edges_per_chunk:
                yield label_chunk(pa.Table.from_batches(pending))
                pending = []
        if pending:
            yield label_chunk(pa.Table.from_batches(pending))

    hash_columns = {
        f"{name}_hash": xxhash64(name, lit(seed)) for name in ("node", "neighbour")
    }
    return (
        arcs.sortWithinPartitions("node")
        .withColumns(hash_columns)
        .mapInArrow(label_partition, "node string, leader string, leader_hash long")
        .groupBy("node")
        .agg(min_by("leader", "leader_hash").alias("leader"))
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its representative. Unmapped nodes are unchanged."""
    return (
        df.join(labels.toDF(column, "_leader"), column, "left")
        .withColumn(column, coalesce("_leader", column))
        .select(df.columns)
    )


def _remove_self_loops(edges: DataFrame) -> DataFrame:
    endpoints = least("node", "neighbour"), greatest("node", "neighbour")
    non_loop_edges = edges.filter(col("node") != col("neighbour"))
    return stage(
        non_loop_edges.select(*endpoints).toDF("node", "neighbour").distinct(), "edges"
    )


def with_components(
    df: DataFrame, edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Add a ``component`` label for each ``node``, given undirected ``node, neighbour`` edges.

    Connected nodes share a label, which is the ID of an arbitrary node in their component.
    """
    mappings: list[DataFrame] = []
    edges = _remove_self_loops(edges)
    while edge_count := edges.count():
        arcs = edges.union(edges.select("neighbour", "node"))
        # Once the graph fits in a single chunk, it converges in one more iteration.
        is_last_iteration = 2 * edge_count <= edges_per_chunk
        arcs = arcs.coalesce(1) if is_last_iteration else arcs.hint("rebalance", "node")
        labels = stage(
            _select_representatives(arcs, len(mappings), edges_per_chunk), "leaders"
        )
        mappings.append(labels)
        if is_last_iteration:
            break
        edges = _remove_self_loops(
            _relabel(_relabel(edges, "node", labels), "neighbour", labels)
        )

    df = df.withColumn("component", col("node"))
    if not mappings:
        return df
    final_labels = mappings.pop()
    while mappings:
        final_labels = _relabel(mappings.pop(), "leader", final_labels)
    return _relabel(df, "component", final_labels)
