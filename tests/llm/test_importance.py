from __future__ import annotations

import hashlib
import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from railgauge.llm.importance import SamplingConfig, HashedNgramFeatures, resample
from railgauge.llm.ngram_table import NgramTable, ByteSpans
from railgauge.llm.queries import benchmark_importance_sample
from railgauge.llm.words import Words
from tests.llm.corpus import (
    make_edge_case_documents,
    sort_rows,
    reference_tokenize,
    read_sample_rows,
    table,
    tuples,
    words,
)


def noise(doc_id, seed):
    digest = hashlib.sha256(
        f"{seed}:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    return math.floor(-1000 * math.log(-math.log((int(digest[:8], 16) + 0.5) / 2**32)))


def brute_force(docs, target, features, config):
    def hash_ngrams(text):
        tokens = reference_tokenize(text)
        lengths = range(1, features.longest + 1)
        ngrams = [
            tokens[i : i + n] for n in lengths for i in range(len(tokens) - n + 1)
        ]
        return [
            zlib.crc32(" ".join(ngram).encode()) % features.buckets for ngram in ngrams
        ]

    src, tgt = (
        Counter(b for _, text in rows for b in hash_ngrams(text))
        for rows in (docs, target)
    )
    src_total = src.total() + features.buckets
    tgt_total = tgt.total() + features.buckets
    log_ratios = {
        b: math.floor(
            1000 * math.log((tgt[b] + 1) * src_total / ((src[b] + 1) * tgt_total))
        )
        for b in src
    }
    rows = []
    for doc_id, text in docs:
        log_weights = [log_ratios[b] for b in hash_ngrams(text)]
        score = sum(log_weights) + noise(doc_id, config.seed)
        rows.append(
            [
                doc_id,
                len(reference_tokenize(text)),
                len(log_weights),
                sum(log_weights),
                score,
                None,
            ]
        )
    eligible = [row for row in rows if row[1] >= config.min_words]
    eligible.sort(key=lambda row: (-row[4], row[0] is not None, row[0]))
    for rank, row in enumerate(eligible[: len(eligible) * config.percent // 100], 1):
        row[5] = rank
    return sort_rows(map(tuple, rows))


def make_spans(items):
    lengths = np.array([len(item) for item in items], np.int64)
    return ByteSpans(
        np.frombuffer(b"".join(items), np.uint8), lengths.cumsum() - lengths, lengths
    )


@given(st.lists(st.none() | st.text("aZ9_ \x00\x7f-Éß語\U0001f686", max_size=12)))
def test_byte_tokenizer_matches_regex_reference(texts):
    tokenized = Words.of(pa.array(texts, pa.string()))
    vocab, token_ids = tokenized.numbered()
    assert tokenized.counts.tolist() == [
        len(reference_tokenize(text)) for text in texts
    ]
    assert vocab.take(token_ids).to_pylist() == [
        w for text in texts for w in reference_tokenize(text)
    ]


def test_xxhash64_matches_reference_across_input_lengths():
    items = [random.Random(length).randbytes(length) for length in range(100)]
    assert make_spans(items).xxhash64().tolist() == [
        xxh64_intdigest(item) for item in items
    ]


def test_ngram_table_resolves_hash_collisions_by_comparing_bytes():
    prefixes = [b"x" * length for length in (0, 6, 7, 8, 15, 30, 31, 32, 70)]
    items = [
        prefix + suffix for prefix in prefixes for suffix in (b"a", b"b", b"ab")
    ] * 3 + [b"a"]
    interned = NgramTable(
        make_spans(items), np.full(len(items), 2**64 - 1, np.uint64), 1000
    )
    assert (
        len(set(interned.slots))
        == len(set(zip(interned.slots, items)))
        == len(set(items))
    )
    assert interned.counts[interned.slots].tolist() == [
        items.count(item) for item in items
    ]
    assert interned.buckets[interned.slots].tolist() == [
        zlib.crc32(i) % 1000 for i in items
    ]


def test_importance_sample_matches_brute_force(spark, sample_feeds):
    docs = read_sample_rows(sample_feeds)
    target = read_sample_rows(sample_feeds, "benchmark", "item_id")
    expected = brute_force(
        docs, target, HashedNgramFeatures(longest=1), SamplingConfig(seed=2024)
    )
    actual = tuples(benchmark_importance_sample(spark, sample_feeds))
    assert actual == [(doc_id, *rest) for doc_id, _, *rest in expected]


def test_samples_documents_that_share_target_vocabulary(spark):
    rng = random.Random(3)

    def generate_text(prefix):
        return " ".join(prefix + word for word in words(rng, rng.randint(20, 80), 50))

    docs = [(n, generate_text("rail" if n % 10 == 0 else "road")) for n in range(500)]
    target = [(n, generate_text("rail")) for n in range(100)]
    features = HashedNgramFeatures(longest=3, buckets=5000)
    sampled = resample(
        table(spark, docs).repartition(5), table(spark, target), features
    )
    assert tuples(sampled) == brute_force(docs, target, features, SamplingConfig())
    assert tuples(sampled.dropna().select("doc_id")) == [
        (n,) for n in range(0, 500, 10)
    ]


def test_breaks_score_ties_by_doc_id(spark):
    docs = [(n, "same words") for n in range(2000)]
    assert len({noise(n, 0) for n, _ in docs}) < 1800
    config = SamplingConfig(percent=60, min_words=2)
    sampled = resample(table(spark, docs[::-1]), table(spark, docs[:1]), draw=config)
    assert tuples(sampled) == brute_force(docs, docs[:1], HashedNgramFeatures(), config)


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    docs = make_edge_case_documents(spark)
    config = SamplingConfig(percent=90)
    rows = tuples(docs.select("doc_id", "text"))
    for target in ([(1, rows[0][1]), (2, None), (None, "")], []):
        sampled = resample(docs, table(spark, target), draw=config)
        assert tuples(sampled) == brute_force(
            rows, target, HashedNgramFeatures(), config
        )


def test_empty_corpus_returns_no_rows(spark):
    assert resample(table(spark, []), table(spark, [(1, "words")])).isEmpty()
