"""Rank a corpus against a table of queries using BM25 with integer arithmetic.

Each input chunk is indexed locally into a shard of posting lists, so text is never shuffled.
Queries are joined to the posting lists on their terms and are never collected to the driver. A task
scores one query block against one shard at a time using corpus-wide statistics, so scores are
comparable across shards and the merged rankings are exact.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    floor,
    ln,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from railgauge.llm.accumulators import Accumulators, ScoredPostingList
from railgauge.llm.arrays import (
    lengths_to_offsets,
    pack,
    slice_by_bytes,
    unique_counts,
    unpack,
)
from railgauge.llm.frames import BATCH_BYTES_SETTING, SMALL_BATCHES, materialize
from railgauge.llm.words import Words
from railgauge.operators.joins import broadcast_if_small

# Sentinel term that never occurs in text. It keys a shard's document list and is in every query.
_ALL_DOCUMENTS = ""
_DOCUMENT = np.dtype([("doc_id", np.int64), ("length", np.int64)])
_POSTING = np.dtype([("doc", np.int32), ("count", np.int32)])
_POSTING_LISTS_SCHEMA = (
    "shard long, term string, holders long, occurrences long, postings binary"
)
_HITS_SCHEMA = "shard long, query_id long, doc_id long, score long"
_SHARDS_PER_TASK = 8


@dataclass(frozen=True)
class RankingConfig:
    """The number of hits per query and the BM25 parameters ``k1`` (tenths) and ``b`` (hundredths)."""

    k: int = 50
    k1_tenths: int = 20
    b_percent: int = 50


@dataclass(frozen=True)
class LexicalIndex:
    """Materialized posting ``lists`` (one row per shard and term) and corpus statistics."""

    lists: DataFrame
    n_shards: int
    n_docs: int
    n_words: int


def _build_posting_lists(shard_id: int, doc_ids: np.ndarray, words: Words) -> pa.Table:
    has_words = words.counts > 0
    documents = np.empty(has_words.sum(), _DOCUMENT)
    documents["doc_id"], documents["length"] = (
        doc_ids[has_words],
        words.counts[has_words],
    )
    terms, term_ids = words.numbered()
    doc_indices = np.arange(len(documents)).repeat(documents["length"])
    term_doc_pairs, term_freqs = unique_counts(
        term_ids.astype(np.int64) << 32 | doc_indices
    )
    postings = np.empty(len(term_doc_pairs), _POSTING)
    postings["doc"], postings["count"] = term_doc_pairs & 0xFFFFFFFF, term_freqs
    doc_freqs = np.bincount(term_doc_pairs >> 32)
    return pa.table(
        {
            "shard": np.full(len(terms) + 1, shard_id),
            "term": pa.chunked_array([[_ALL_DOCUMENTS], terms]),
            "holders": np.append(len(documents), doc_freqs),
            "occurrences": np.append(len(term_ids), np.bincount(term_ids)),
            "postings": pa.chunked_array(
                [
                    [documents.tobytes()],
                    pack(postings.view(np.int64), lengths_to_offsets(doc_freqs)),
                ]
            ),
        }
    )


def index_terms(docs_df: DataFrame, shard_bytes: int = 16 << 20) -> LexicalIndex:
    """Build an inverted index of the full ``text`` by ``doc_id``, with ``shard_bytes`` per shard.

    Rows with a null id, null text or no words are skipped. Duplicate rows are indexed as separate
    documents. Empty input produces an empty index, and other columns are ignored. A shard's id is
    the position of its first row.
    """

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], shard_bytes):
                positions, doc_ids, texts = batch[chunk].columns
                posting_lists = _build_posting_lists(
                    positions[0].as_py(), doc_ids.to_numpy(), Words.of(texts)
                )
                yield from posting_lists.to_batches()

    position = monotonically_increasing_id().alias("position")
    valid_df = (
        docs_df.select(col("doc_id").cast("long"), "text")
        .dropna()
        .select(position, "*")
    )
    # A batch includes the row that exceeds the byte limit, so set the limit slightly lower.
    batch_conf = {BATCH_BYTES_SETTING: max(shard_bytes - shard_bytes // 16, 1)}
    postings_df = materialize(
        valid_df.mapInArrow(build_shards, _POSTING_LISTS_SCHEMA), "lists", batch_conf
    )
    totals_df = postings_df.filter(col("term") == _ALL_DOCUMENTS).agg(
        count("*"), F.sum("holders"), F.sum("occurrences")
    )
    return LexicalIndex(postings_df, *(total or 0 for total in totals_df.first()))


def _query_terms(queries_df: DataFrame) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            query_ids = batch["query_id"].to_numpy()
            words = Words.of(batch["text"])
            terms, term_ids = words.numbered()
            yield pa.record_batch(
                [query_ids.repeat(words.counts), terms.take(term_ids)], column_names
            )
            yield pa.record_batch(
                [query_ids, pa.repeat(_ALL_DOCUMENTS, len(query_ids))], column_names
            )

    column_names = ["query_id", "term"]
    texts_df = queries_df.select(col("query_id").cast("long"), "text").dropna()
    terms_df = texts_df.mapInArrow(tokenize, "query_id long, term string").distinct()
    return materialize(terms_df, "query-terms", SMALL_BATCHES)


def _weighted_terms(
    index: LexicalIndex, query_terms_df: DataFrame, n_blocks: int
) -> DataFrame:
    """Return ``term, weight, block, query_ids`` for query terms in the corpus, weighted by IDF."""
    idf = ln((2.0 * index.n_docs + 2) / (2 * F.sum("holders") + 1))
    weights_df = (
        index.lists.join(
            broadcast_if_small(query_terms_df.select("term").distinct()),
            "term",
            "left_semi",
        )
        .groupBy("term")
        .agg(floor(1000 * idf).alias("weight"))
    )
    block = pmod(xxhash64("query_id"), n_blocks).alias("block")
    queries_by_term_df = query_terms_df.groupBy("term", block).agg(
        collect_list("query_id").alias("query_ids")
    )
    return weights_df.join(queries_by_term_df, "term")


@dataclass(frozen=True)
class _Scorer:
    ranking: RankingConfig
    n_docs: int
    n_words: int

    def gain_lists(
        self, terms: pa.Table, doc_lengths: np.ndarray
    ) -> Iterator[ScoredPostingList]:
        """Yield posting lists scored as term weight times saturated term frequency in millionths."""
        b = self.ranking.b_percent
        # Use Python integers because document length times corpus size can overflow 64 bits.
        length_norm_percent = [
            100 - b + b * n * self.n_docs // self.n_words for n in doc_lengths.tolist()
        ]
        damping = self.ranking.k1_tenths * np.array(length_norm_percent, np.int64)
        postings, offsets = unpack(terms["postings"], _POSTING)
        doc_indices = postings["doc"].copy()
        term_freqs = postings["count"].astype(np.int64)
        scores = 10**9 * term_freqs // (1000 * term_freqs + damping[doc_indices])
        scores *= terms["weight"].to_numpy().repeat(np.diff(offsets))
        max_scores = np.maximum.reduceat(scores, offsets[:-1]).tolist()
        for start, stop, max_score in zip(
            offsets.tolist(), offsets[1:].tolist(), max_scores
        ):
            yield ScoredPostingList(
                doc_indices[start:stop], scores[start:stop], max_score
            )

    def hits(self, group: pa.Table) -> pa.Table:
        """Return one shard's top-k hits for each query in a block, given the matching postings."""
        is_term = pc.not_equal(group["term"], _ALL_DOCUMENTS)
        documents, _ = unpack(group["postings"].filter(pc.invert(is_term)), _DOCUMENT)
        terms = group.filter(is_term).sort_by([("weight", "descending")])
        postings_by_query: dict[int, list[ScoredPostingList]] = defaultdict(list)
        posting_lists = self.gain_lists(terms, documents["length"])
        for query_ids, posting_list in zip(
            terms["query_ids"].to_pylist(), posting_lists
        ):
            for query_id in query_ids:
                postings_by_query[query_id].append(posting_list)

        accumulators = Accumulators(documents["doc_id"], self.ranking.k)
        results = [
            np.stack(accumulators.top(postings))
            for postings in postings_by_query.values()
        ]
        doc_ids, scores = np.hstack([np.empty((2, 0), np.int64), *results])
        return pa.table(
            {
                "shard": pa.repeat(group["shard"][0], len(scores)),
                "query_id": np.fromiter(postings_by_query, np.int64).repeat(
                    [len(result.T) for result in results]
                ),
                "doc_id": doc_ids,
                "score": scores,
            }
        )


def _merge_top_k(hits_df: DataFrame, k: int, n_shards: int, fan_in: int) -> DataFrame:
    """Tree-merge the per-shard rankings to limit each task to ``fan_in`` rankings per query."""
    score_window = Window.partitionBy("query_id", "shard").orderBy(
        desc("score"), "doc_id"
    )
    while True:
        n_shards = max(ceil(n_shards / fan_in), 1)
        hits_df = (
            hits_df.withColumn("shard", pmod(xxhash64("shard"), n_shards))
            .withColumn("rank", row_number().over(score_window))
            .filter(col("rank") <= k)
        )
        if n_shards == 1:
            return hits_df.select("query_id", "rank", "doc_id", "score")


def rank_documents(
    index: LexicalIndex,
    queries_df: DataFrame,
    config: RankingConfig = RankingConfig(),
    terms_per_block: int = 200_000,
    fan_in: int = 4096,
) -> DataFrame:
    """Return the top-k documents for each query as ``query_id, rank, doc_id, score``.

    A query is the set of words in its full ``text``, and rows sharing a ``query_id`` form one query.
    Only documents with a positive score are returned, with ties broken by ascending id. A query has
    no hits if its id or text is null or none of its words are in the corpus, so empty inputs return
    no rows. Other columns are ignored. ``terms_per_block`` and ``fan_in`` only control task size
    and never affect the result.
    """
    query_terms_df = _query_terms(queries_df)
    n_blocks = max(ceil(query_terms_df.count() / terms_per_block), 1)
    parallelism = queries_df.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(index.n_shards * n_blocks // _SHARDS_PER_TASK, 4 * parallelism)
    scorer = _Scorer(config, index.n_docs, index.n_words)
    hits_df = (
        index.lists.select("shard", "term", "postings")
        .join(
            broadcast_if_small(_weighted_terms(index, query_terms_df, n_blocks)), "term"
        )
        .repartition(n_partitions, "shard", "block")
        .groupBy("shard", "block")
        .applyInArrow(lambda group: scorer.hits(group), _HITS_SCHEMA)
    )
    return _merge_top_k(hits_df, config.k, index.n_shards, fan_in)
