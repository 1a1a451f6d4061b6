"""Select the corpus documents most similar to a target dataset using importance resampling.

The corpus and target are each modelled as a bag of hashed word n-grams. A document's log importance
weight is the sum of its n-grams' log ratios. Adding Gumbel noise and taking the top k samples
without replacement (Xie, Santurkar, Ma and Liang, "Data selection for language models via
importance resampling", 2023). Logarithms are integer thousandths, so sums are order-independent.

The corpus is scanned twice, to count features and to compute weights. Text is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, conv, floor, lit, ln, sha2, when

from railgauge.llm.arrays import lengths_to_offsets, slice_by_bytes
from railgauge.llm.frames import SMALL_BATCHES, materialize
from railgauge.llm.ngram_table import NgramTable, ByteSpans
from railgauge.llm.sharding import number_rows
from railgauge.llm.words import Words

_LOG_SCALE = 1000
# Bytes of text per n-gram table, kept small so that its arrays roughly fit in the CPU cache.
_TABLE_BYTES = 1 << 18


@dataclass(frozen=True)
class HashedNgramFeatures:
    """Word n-grams of length 1 to ``longest``, hashed into buckets with CRC-32."""

    longest: int = 2
    buckets: int = 10_000

    def tables(self, words: Words) -> Iterator[tuple[NgramTable, np.ndarray]]:
        """Yield the interned n-grams and the n-gram count per document for each length."""
        for n in range(1, self.longest + 1):
            starts, lengths, ngrams_per_doc = words.ngrams(n)
            ngrams = ByteSpans(words.data, starts, lengths)
            yield NgramTable(ngrams, ngrams.xxhash64(), self.buckets), ngrams_per_doc


@dataclass(frozen=True)
class SamplingConfig:
    """Settings for sampling a percentage of the documents with at least ``min_words`` words."""

    percent: int = 10
    min_words: int = 20
    seed: int = 0

    def noise(self, doc_id: Column) -> Column:
        """Return deterministic Gumbel noise derived only from the seed and document id."""
        digest = sha2(concat_ws("", lit(f"{self.seed}:"), doc_id), 256)
        uniform = (conv(digest.substr(1, 8), 16, 10).cast("long") + 0.5) / (1 << 32)
        return floor(-_LOG_SCALE * ln(-ln(uniform)))


def bucket_counts(docs_df: DataFrame, features: HashedNgramFeatures) -> list[int]:
    """Count the ``text`` features in each hash bucket. Tasks pre-aggregate to one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.buckets, np.int64)
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _TABLE_BYTES):
                for table, _ in features.tables(Words.of(batch["text"][chunk])):
                    is_occupied = table.counts > 0
                    np.add.at(
                        totals, table.buckets[is_occupied], table.counts[is_occupied]
                    )
        nonempty_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "count": totals[nonempty_buckets]}
        )

    partial_counts_df = docs_df.select("text").mapInArrow(
        count_partition, "bucket long, count long"
    )
    counts_df = partial_counts_df.groupBy("bucket").agg(F.sum("count").alias("count"))
    counts = dict(materialize(counts_df, "buckets", SMALL_BATCHES).collect())
    return [counts.get(bucket, 0) for bucket in range(features.buckets)]


def bucket_log_ratios(
    docs_df: DataFrame, target_df: DataFrame, features: HashedNgramFeatures
) -> np.ndarray:
    """Return each bucket's target-to-corpus log probability ratio in thousandths, rounded down.

    Add-one smoothing is applied to both distributions to avoid zero probabilities.
    """
    corpus_counts = bucket_counts(docs_df, features)
    target_counts = bucket_counts(target_df, features)
    corpus_size, target_size = (
        sum(counts) + features.buckets for counts in (corpus_counts, target_counts)
    )
    ratios = (
        (target_count + 1.0) * corpus_size / ((corpus_count + 1.0) * target_size)
        for target_count, corpus_count in zip(target_counts, corpus_counts, strict=True)
    )
    return np.array(
        [math.floor(_LOG_SCALE * math.log(ratio)) for ratio in ratios], np.int64
    )


def importance_weights(
    docs_df: DataFrame, log_ratios: np.ndarray, features: HashedNgramFeatures
) -> DataFrame:
    """Sum each document's feature log ratios and return ``doc_id, n_words, n_features, weight``."""

    def compute_weights(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_features, weights = np.zeros((3, len(batch)), np.int64)
            for chunk in slice_by_bytes(batch["text"], _TABLE_BYTES):
                words = Words.of(batch["text"][chunk])
                n_words[chunk] = words.counts
                for table, ngrams_per_doc in features.tables(words):
                    prefix_sums = lengths_to_offsets(
                        log_ratios[table.buckets[table.slots]]
                    )
                    weights[chunk] += np.diff(
                        prefix_sums[lengths_to_offsets(ngrams_per_doc)]
                    )
                    n_features[chunk] += ngrams_per_doc
            metrics = {"n_words": n_words, "n_features": n_features, "weight": weights}
            yield pa.record_batch({"doc_id": batch["doc_id"], **metrics})

    texts_df = docs_df.select(col("doc_id").cast("long"), "text")
    return texts_df.mapInArrow(
        compute_weights, "doc_id long, n_words long, n_features long, weight long"
    )


def resample(
    docs_df: DataFrame,
    target_df: DataFrame,
    features: HashedNgramFeatures = HashedNgramFeatures(),
    draw: SamplingConfig = SamplingConfig(),
) -> DataFrame:
    """Score every row against the target: ``doc_id, n_words, n_features, weight, score, rank``.

    The score is the weight plus noise. Sampled rows are ranked from 1 by descending score, then
    ascending id; other rows have a null rank. Null or empty texts have no features and weight 0.
    Long texts are not truncated. Duplicate rows are each counted and can each be sampled. A null
    id gets the same noise as an empty id and sorts first in ties. An empty corpus returns no rows,
    and an empty target is treated as a uniform distribution over buckets. Other columns are ignored.
    """
    weights_df = importance_weights(
        docs_df, bucket_log_ratios(docs_df, target_df, features), features
    )
    score = col("weight") + draw.noise(col("doc_id"))
    scored_df = materialize(
        weights_df.withColumn("score", score), "weights", SMALL_BATCHES
    )

    is_eligible = col("n_words") >= draw.min_words
    candidates_df = scored_df.filter(is_eligible).withColumn("behind", -col("score"))
    numbered_df, n_candidates = number_rows(
        candidates_df, ["behind", "doc_id"], "place"
    )
    rank = when(col("place") < n_candidates * draw.percent // 100, col("place") + 1)
    ranked_df = numbered_df.select(*scored_df.columns, rank.alias("rank"))
    return ranked_df.unionByName(
        scored_df.filter(~is_eligible), allowMissingColumns=True
    )
