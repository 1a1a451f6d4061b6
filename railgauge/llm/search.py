"""Exact top-k BM25 search over a sharded inverted index.

Each stretch of the input becomes a shard where it lies, so no text is shuffled. Shards are searched
one by one with the whole corpus's statistics, which makes their scores comparable and the merged
result exact. They are searched in waves of growing size, and each query enters a wave with the
k-th best score of the waves before, so most shards prune nearly everything and return nothing.

Queries are packed into blocks of a bounded size and written to the shared folder like the shards.
A task reads its shards and its blocks from there, so neither is broadcast or seen by the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    inline,
    isnotnull,
    lit,
    log1p,
    octet_length,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)

from railgauge.functions.arithmetic import floor_div
from railgauge.llm.arrays import lengths_to_offsets, slice_by_bytes
from railgauge.llm.frames import (
    BATCH_BYTES_SETTING,
    ROWS_PER_FILE_SETTING,
    SMALL_BATCHES,
    materialize,
)
from railgauge.llm.wand import SHARD_SCHEMA, Shard, build_shard, split_terms
from railgauge.operators.scans import with_running_aggregates, sum_before

_BLOCK_SCHEMA = (
    "block long, query_ids array<long>, query_sizes array<int>, query_terms binary, "
    "vocabulary array<string>, weights binary"
)
_HITS_SCHEMA = "block long, query_id long, doc_id long, score double"
_ONE_ROW_PER_FILE = {ROWS_PER_FILE_SETTING: 1}
_WAVE_GROWTH = 4
_QUERY_BUCKETS = 4096


@dataclass(frozen=True)
class SearchIndex:
    """The written ``shards``, one a row, and the totals over all of them."""

    shards: DataFrame
    n_shards: int
    n_docs: int
    n_words: int

    def term_weights(self) -> DataFrame:
        """``term, weight``: the inverse document frequency, in the form that stays positive."""
        holders = F.sum("frequencies")
        return (
            self.shards.select(inline(arrays_zip("terms", "frequencies")))
            .groupBy(col("terms").alias("term"))
            .agg(log1p((self.n_docs - holders + 0.5) / (holders + 0.5)).alias("weight"))
        )

    def waves(self) -> Iterator[DataFrame]:
        """All shards, starting with about one for each core."""
        cores = self.shards.sparkSession.sparkContext.defaultParallelism
        start, stop = 0.0, cores / max(self.n_shards, 1)
        while start < 1:
            yield self.shards.filter((col("draw") >= start) & (col("draw") < stop))
            start, stop = stop, stop * _WAVE_GROWTH


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """A task's rows, cut into shards. Short ones are joined, up to a quarter over ``shard_bytes``.

    However small a shard is, every query has to look up its terms there.
    """
    portioned = (
        batch[cut]
        for batch in batches
        for cut in slice_by_bytes(batch["text"], shard_bytes)
    )
    held = next(portioned, None)
    for rows in portioned:
        if held.nbytes + rows.nbytes <= shard_bytes + shard_bytes // 4:
            held = pa.concat_batches([held, rows])
        else:
            yield held
            held = rows
    if held is not None:
        yield held


def build_index(docs: DataFrame, shard_bytes: int = 16 << 20) -> SearchIndex:
    """Index every whole ``text`` under its ``doc_id``, in shards of about ``shard_bytes`` of text.

    A term is a lower-cased run of letters and digits. A null or empty text counts as a document
    that matches nothing. A row without an id could not be reported and is left out. A repeated row
    is a document of its own, and other columns are ignored.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in _split_into_shards(batches, shard_bytes):
            yield build_shard(*rows.columns)
            pa.default_memory_pool().release_unused()

    draw = pmod(xxhash64("doc_ids"), 1 << 32) / (1 << 32)
    shards = materialize(
        docs.filter(isnotnull("doc_id"))
        .select(col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"))
        .mapInArrow(build, SHARD_SCHEMA)
        .withColumn("draw", draw),
        "index",
        # A batch, which may overrun its limit by a row, makes one shard. That is too wide a row
        # for Parquet to buffer many of.
        {BATCH_BYTES_SETTING: shard_bytes - shard_bytes // 16, **_ONE_ROW_PER_FILE},
    )
    totals = shards.agg(count("*"), F.sum(size("doc_ids")), F.sum("n_words")).first()
    return SearchIndex(shards, *(total or 0 for total in totals))


def _weighted_queries(queries: DataFrame, index: SearchIndex) -> DataFrame:
    """Each ``query_id`` with the ``pairs`` of term and weight that it asks for, and their size."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, owners = split_terms(batch["text"])
            yield pa.record_batch(
                {"query_id": batch["query_id"].take(owners), "term": terms}
            )

    terms = (
        queries.select(col("query_id").cast("long"), "text")
        .dropna()
        .mapInArrow(split, "query_id long, term string")
        .distinct()
    )
    return materialize(
        terms.join(materialize(index.term_weights(), "terms"), "term")
        .groupBy("query_id")
        .agg(
            sort_array(collect_list(struct("term", "weight"))).alias("pairs"),
            F.sum(octet_length("term") + 12).alias("bytes"),
        ),
        "queries",
        SMALL_BATCHES,
    )


def _pack_block(queries: pa.Table) -> pa.Table:
    """One row of ``_BLOCK``. A term is spelled and weighted once, however many ask for it."""
    asked = pc.list_flatten(queries["terms"]).combine_chunks().dictionary_encode()
    numbers = asked.indices.to_numpy()
    weights = np.empty(len(asked.dictionary))
    weights[numbers] = pc.list_flatten(queries["weights"]).to_numpy()
    return pa.table(
        {
            "block": queries["block"][:1],
            "query_ids": [queries["query_id"].to_numpy()],
            "query_sizes": [pc.list_value_length(queries["terms"]).to_numpy()],
            "query_terms": [numbers.tobytes()],
            "vocabulary": pa.ListArray.from_arrays([0, len(weights)], asked.dictionary),
            "weights": [weights.tobytes()],
        }
    )


def query_blocks(queries: DataFrame, index: SearchIndex, block_bytes: int) -> DataFrame:
    """The weighted queries in written blocks, each over ``block_bytes`` by one query at most."""
    bucket = pmod(xxhash64("query_id"), _QUERY_BUCKETS)
    weighted = _weighted_queries(queries, index)
    blocks = (
        with_running_aggregates(
            weighted, [], "query_id", bucket, offset=sum_before(col("bytes"))
        )
        .withColumn("block", floor_div(col("offset"), block_bytes))
        .selectExpr(
            "block", "query_id", "pairs.term AS terms", "pairs.weight AS weights"
        )
        .groupBy("block")
        .applyInArrow(_pack_block, _BLOCK_SCHEMA)
    )
    return materialize(blocks, "query-blocks", {**SMALL_BATCHES, **_ONE_ROW_PER_FILE})


@dataclass(frozen=True)
class Bm25Config:
    """How many hits a query gets, and the two constants of the ranking function."""

    k: int = 10
    k1: float = 1.2
    b: float = 0.75


def _search_tile(
    tile: pa.StructScalar, ranking: Bm25Config, mean_length: float
) -> pa.RecordBatch:
    """The hits of a block's queries in one shard, each no worse than its ``last_places`` entry."""
    query_ids = tile["query_ids"].values
    last_places = tile["last_places"].values
    places = pc.index_in(query_ids, last_places.field("query_id"))
    thresholds = last_places.field("score").take(places).fill_null(0.0).to_numpy()

    slots = (
        pc.index_in(tile["vocabulary"].values, tile["terms"].values)
        .fill_null(-1)
        .to_numpy()
    )
    weights = np.zeros(len(tile["terms"]))
    weights[slots[slots >= 0]] = np.frombuffer(tile["weights"].as_buffer())[slots >= 0]
    shard = Shard(tile, weights, mean_length, ranking.k1, ranking.b)

    asked = slots[np.frombuffer(tile["query_terms"].as_buffer(), np.int32)]
    present = np.flatnonzero(asked >= 0)
    edges = np.searchsorted(
        present, lengths_to_offsets(tile["query_sizes"].values.to_numpy())
    )
    found = [
        shard.top(asked[present[start:stop]], ranking.k, threshold)
        for start, stop, threshold in zip(edges, edges[1:], thresholds)
    ]
    ids, scores = zip(*found)
    askers = query_ids.to_numpy().repeat([len(hits) for hits in ids])
    return pa.record_batch(
        {
            "block": pa.repeat(tile["block"], len(askers)),
            "query_id": askers,
            "doc_id": np.concatenate(ids),
            "score": np.concatenate(scores),
        }
    )


def _with_score_thresholds(blocks: DataFrame, best: DataFrame, k: int) -> DataFrame:
    """Give each block the k-th best score so far of those of its queries that have one."""
    last_places = (
        best.filter(col("rank") == k)
        .groupBy("block")
        .agg(collect_list(struct("query_id", "score")).alias("last_places"))
    )
    entered = blocks.join(last_places.hint("shuffle_hash"), "block", "left").withColumn(
        "last_places", coalesce("last_places", array())
    )
    # A file is read in several splits, and the shards would be read again for each empty one.
    return materialize(entered, "query-blocks", _ONE_ROW_PER_FILE).coalesce(
        max(blocks.count(), 1)
    )


def _search_wave(
    wave: DataFrame,
    blocks: DataFrame,
    best: DataFrame,
    ranking: Bm25Config,
    mean_length: float,
) -> DataFrame:
    """The ``best`` hits of all queries, brought up to date with some more shards."""

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tile in batch.to_struct_array():
                # Arrow keeps what earlier tasks of this worker freed, where NumPy cannot use it.
                pa.default_memory_pool().release_unused()
                yield _search_tile(tile, ranking, mean_length)

    # A tile is one shard beside one block. The hint has each task read both from their files.
    entered = _with_score_thresholds(blocks, best, ranking.k)
    tiles = wave.crossJoin(entered.hint("shuffle_replicate_nl"))
    by_score = Window.partitionBy("query_id").orderBy(desc("score"), "doc_id")
    return materialize(
        tiles.mapInArrow(search_tiles, _HITS_SCHEMA)
        .unionByName(best.drop("rank"))
        .withColumn("rank", row_number().over(by_score))
        .filter(col("rank") <= ranking.k),
        "hits",
        SMALL_BATCHES,
    )


def search(
    index: SearchIndex,
    queries: DataFrame,
    ranking: Bm25Config = Bm25Config(),
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """``query_id, rank, doc_id, score``: the best documents for each ``query_id`` and ``text``.

    A query is the set of all terms in its text; rows that share an id are one query. Scores have
    six decimals, and ties go to the smaller id. A document with none of the terms is never a hit,
    so a query may get fewer than ``k``, and gets none if its id or text is null or it has no known
    term. An empty index or query table gives no rows. Queries meet a shard ``block_bytes`` at a
    time; all blocks are searched side by side, so more queries never mean more jobs.
    """
    blocks = query_blocks(queries, index, block_bytes)
    mean_length = index.n_words / max(index.n_docs, 1)
    best = queries.sparkSession.createDataFrame([], f"{_HITS_SCHEMA}, rank int").limit(
        0
    )
    for wave in index.waves():
        best = _search_wave(wave, blocks, best, ranking, mean_length)
    return best.select("query_id", "rank", "doc_id", "score")
