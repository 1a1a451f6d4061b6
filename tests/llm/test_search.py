from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from railgauge.llm import frames
from railgauge.llm.queries import SIMILAR_DOCUMENTS_SQL, similar_documents
from railgauge.llm.search import Bm25Config, build_index, query_blocks, search
from railgauge.llm.wand import Shard, build_shard
from railgauge.scratch import stage
from tests.comparison import assert_matches_sql
from tests.llm.corpus import table, tuples, words

QUERIES_SCHEMA = "query_id long, text string"


def brute_force(docs, queries, config):
    def count_terms(text):
        return Counter(re.findall(r"[^\W_]+", (text or "").lower()))

    doc_terms = [(doc_id, count_terms(text)) for doc_id, text in docs]
    doc_freqs = Counter(term for _, counts in doc_terms for term in counts)
    mean_length = sum(counts.total() for _, counts in doc_terms) / len(docs)
    hits = []
    for query_id, text in queries:
        query_terms, scored = count_terms(text).keys(), []
        for doc_id, counts in doc_terms:
            length_norm = config.k1 * (
                1 - config.b + config.b * counts.total() / mean_length
            )
            score = sum(
                math.log(
                    1 + (len(docs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
                )
                * (counts[term] * (config.k1 + 1) / (counts[term] + length_norm))
                for term in query_terms & counts.keys()
            )
            if score:
                scored.append((-round(score, 6), doc_id))
        top_k = enumerate(sorted(scored)[: config.k], 1)
        hits += [(query_id, rank, doc_id, -score) for rank, (score, doc_id) in top_k]
    return hits


def build_single_shard(docs, config):
    row = build_shard(*map(pa.array, zip(*docs))).to_struct_array()[0]
    doc_freqs = row["frequencies"].values.to_numpy()
    idf = np.log1p((len(docs) - doc_freqs + 0.5) / (doc_freqs + 0.5))
    return Shard(row, idf, row["n_words"].as_py() / len(docs), config.k1, config.b)


@pytest.mark.parametrize(
    ("n_docs", "n_shards"), [(95, 1), (110, 1), (150, 2), (200, 2)]
)
def test_small_remainder_is_merged_into_previous_shard(spark, n_docs, n_shards):
    docs_df = table(spark, [(n, "word " * 200) for n in range(n_docs)]).coalesce(1)
    index = build_index(docs_df, shard_bytes=100_000)
    assert (index.n_docs, index.n_shards) == (n_docs, n_shards)


def test_matches_brute_force_across_shards_waves_and_query_blocks(spark):
    rng = random.Random(7)
    texts = [" ".join(words(rng, rng.randint(1, 120))) for _ in range(1000)]
    texts += [texts[3]] * 500
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    queries = [*docs[::60], (5000, "w1"), (5001, "w2 W3 unheard")]
    index = build_index(table(spark, docs), shard_bytes=20_000)
    config = Bm25Config(5, k1=0.9, b=0.4)
    assert len(list(index.waves())) > 1
    hits_df = search(
        index, table(spark, queries, QUERIES_SCHEMA), config, block_bytes=12_000
    )
    assert tuples(hits_df) == brute_force(docs, queries, config)


def test_query_blocks_respect_size_limit_and_contain_each_query_once(spark):
    docs = [(n, f"common w{n:03}") for n in range(300)]
    blocks_df = query_blocks(
        table(spark, docs, QUERIES_SCHEMA), build_index(table(spark, docs)), 340
    )
    ids_per_block = [row.query_ids for row in blocks_df.collect()]
    # Each query takes 34 bytes: two terms totalling 10 bytes, plus 12 bytes of overhead per term.
    assert {len(ids) for ids in ids_per_block} == {10}
    assert sorted(sum(ids_per_block, [])) == list(range(300))


def test_queries_stay_on_executors_and_more_blocks_add_no_staging_writes(
    spark, monkeypatch
):
    docs = [(n, f"common w{n % 7} w{n}") for n in range(60)]
    index = build_index(table(spark, docs))
    queries_df = table(spark, docs, QUERIES_SCHEMA)

    def capture_staging_writes(block_bytes):
        writes = []

        def stage_spy(df, label):
            writes.append(label)
            return stage(df, label)

        with monkeypatch.context() as patched:
            patched.setattr(frames, "stage", stage_spy)
            patched.setattr(type(spark.sparkContext), "broadcast", None)
            for collect_method in ("collect", "toArrow", "toPandas", "toLocalIterator"):
                patched.setattr(type(queries_df), collect_method, None)
            hits_df = search(index, queries_df, block_bytes=block_bytes)
        assert tuples(hits_df) == brute_force(docs, docs, Bm25Config())
        return writes

    assert capture_staging_writes(block_bytes=500) == capture_staging_writes(
        block_bytes=1 << 20
    )


def test_pruning_skips_most_documents_and_preserves_top_k():
    rng = random.Random(8)
    docs = [(n, " ".join(words(rng, rng.randint(5, 150)))) for n in range(3000)]
    shard = build_single_shard(docs, Bm25Config())
    expected = [hit[2:] for hit in brute_force(docs, docs[:10], Bm25Config())]

    def count_postings_read(thresholds, expected_hits):
        hits, shard.postings_read, shard.scored = [], 0, 0
        for (_, text), threshold in zip(docs, thresholds):
            term_ids = pc.index_in(pa.array(set(text.split())), shard.terms).to_numpy()
            hits += zip(*shard.top(term_ids, 10, threshold))
        assert hits == expected_hits and shard.scored < 0.15 * 10 * len(docs)
        return shard.postings_read

    kth_scores = [score for _, score in expected[9::10]]
    assert count_postings_read(kth_scores, expected) < 0.5 * count_postings_read(
        [0.0] * 10, expected
    )
    assert count_postings_read([1e6] * 10, []) == 0


@pytest.mark.parametrize(
    "ranking",
    [Bm25Config(), Bm25Config(3, k1=0.0, b=0.0), Bm25Config(1, k1=30.0, b=1.0)],
)
@pytest.mark.parametrize("n_docs", [1, 63, 700])
def test_score_bounds_do_not_prune_documents_at_threshold(ranking, n_docs):
    rng = random.Random(n_docs)
    docs = [
        (n, " ".join(words(rng, rng.choice([1, 4, 40, 900])))) for n in range(n_docs)
    ]
    shard = build_single_shard(docs, ranking)
    for query in docs[:25]:
        expected = [hit[2:] for hit in brute_force(docs, [query], ranking)]
        term_ids = pc.index_in(pa.array(set(query[1].split())), shard.terms).to_numpy()
        for threshold in (0.0, expected[-1][1], expected[0][1]):
            hits = zip(*shard.top(term_ids, ranking.k, threshold))
            assert list(hits) == [hit for hit in expected if hit[1] >= threshold]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    docs = [
        (1, "Été, été!"),
        (1, "Été, été!"),
        (2, None),
        (3, ""),
        (4, "x " * 300_000 + "end"),
    ]
    docs_df = table(spark, [*docs, (None, "été")]).selectExpr(
        "*", "0 AS terms", "0 AS draw"
    )
    queries = [
        (1, "ÉTÉ"),
        (1, "end"),
        (2, None),
        (3, "?"),
        (4, "unheard"),
        (None, "end"),
    ]
    hits_df = search(build_index(docs_df), table(spark, queries, QUERIES_SCHEMA))
    assert tuples(hits_df) == brute_force(docs, [(1, "été end")], Bm25Config())
    assert hits_df.count() == 3


def test_empty_index_returns_no_hits(spark):
    assert (
        search(
            build_index(table(spark, [])), table(spark, [(1, "a")], QUERIES_SCHEMA)
        ).collect()
        == []
    )


def test_empty_query_table_returns_no_hits(spark):
    assert (
        search(
            build_index(table(spark, [(1, "a")])), table(spark, [], QUERIES_SCHEMA)
        ).collect()
        == []
    )


def test_sample_corpus_matches_sql(spark, sample_feeds):
    assert_matches_sql(
        similar_documents(spark, sample_feeds), SIMILAR_DOCUMENTS_SQL, sample_feeds
    )
