from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from railgauge.llm.accumulators import Accumulators, ScoredPostingList
from railgauge.llm.lexical_search import RankingConfig, index_terms, rank_documents
from railgauge.llm.queries import BENCHMARK_MATCHES_SQL, benchmark_matches
from tests.comparison import assert_matches_sql
from tests.inspection import configured, get_physical_plan
from tests.llm.corpus import (
    make_edge_case_documents,
    reference_tokenize,
    table,
    tuples,
    with_conflicting_columns,
    words,
)

QUERIES_SCHEMA = "query_id long, text string"


def brute_force(docs, queries, config):
    doc_terms = [
        (doc_id, Counter(reference_tokenize(text)))
        for doc_id, text in docs
        if doc_id is not None
    ]
    doc_terms = [(doc_id, counts) for doc_id, counts in doc_terms if counts]
    doc_freqs = Counter(term for _, counts in doc_terms for term in counts)
    n_docs = len(doc_terms)
    n_words = sum(counts.total() for _, counts in doc_terms)
    hits = []
    for query_id, text in queries:
        query_terms, scored = set(reference_tokenize(text)), []
        for doc_id, counts in doc_terms:
            length_norm = (
                100
                - config.b_percent
                + config.b_percent * counts.total() * n_docs // n_words
            )
            score = sum(
                math.floor(
                    1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1))
                )
                * (
                    10**9
                    * counts[term]
                    // (1000 * counts[term] + config.k1_tenths * length_norm)
                )
                for term in query_terms & counts.keys()
            )
            if score:
                scored.append((-score, doc_id))
        top_k = enumerate(sorted(scored)[: config.k], 1)
        hits += [(query_id, rank, doc_id, -score) for rank, (score, doc_id) in top_k]
    return hits


def make_gain_list(scores_by_doc):
    docs, scores = np.array(sorted(scores_by_doc.items())).T
    return ScoredPostingList(docs, scores, scores.max())


@given(
    st.lists(
        st.dictionaries(st.integers(0, 11), st.integers(0, 6), min_size=1), max_size=6
    ),
    st.integers(1, 4),
)
def test_accumulator_pruning_preserves_top_k_and_ties(posting_lists, k):
    totals = sum(map(Counter, posting_lists), Counter())
    expected = sorted((-score, 100 - doc) for doc, score in totals.items())[:k]
    accumulators = Accumulators(100 - np.arange(12), k)
    for _ in range(2):
        ids, scores = accumulators.top(
            [make_gain_list(postings) for postings in posting_lists]
        )
        assert list(zip(-scores, ids)) == expected


def test_frequent_terms_create_no_accumulators_and_skip_most_postings():
    rare = make_gain_list({doc: 1000 + doc for doc in range(0, 10_000, 100)})
    frequent = make_gain_list({doc: doc % 7 + 1 for doc in range(10_000)})
    accumulators = Accumulators(np.arange(10_000), 3)
    ids, scores = accumulators.top([rare, frequent, frequent])
    assert (ids.tolist(), scores.tolist()) == (
        [9900, 9800, 9700],
        [10906, 10802, 10712],
    )
    assert (accumulators.created, accumulators.postings_read) == (100, 106)


def test_sample_corpus_matches_sql(spark, sample_feeds):
    assert_matches_sql(
        benchmark_matches(spark, sample_feeds), BENCHMARK_MATCHES_SQL, sample_feeds
    )


def test_matches_brute_force_across_shards_blocks_and_merge_levels_without_broadcast(
    spark,
):
    rng = random.Random(7)
    texts = [" ".join(words(rng, rng.randint(1, 120))) for _ in range(1000)]
    texts += [texts[3]] * 500
    rng.shuffle(texts)
    docs = list(enumerate(texts))
    queries = [*docs[::60], (5000, "w1"), (5001, "w2 W3 unheard")]
    config = RankingConfig(7, k1_tenths=12, b_percent=75)
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        index = index_terms(table(spark, docs[::-1]), shard_bytes=20_000)
        queries_df = table(spark, queries, QUERIES_SCHEMA)
        hits_df = rank_documents(
            index, queries_df, config, terms_per_block=300, fan_in=3
        )
        assert index.n_shards > 9 and "Broadcast" not in get_physical_plan(hits_df)
        assert tuples(hits_df) == brute_force(docs, queries, config)


def test_handles_nulls_duplicates_long_texts_and_conflicting_columns(spark):
    docs_df = make_edge_case_documents(spark)
    rows = tuples(docs_df.select("doc_id", "text"))
    queries = [
        (1, rows[0][1]),
        (2, dict(rows)[50]),
        (3, None),
        (4, " !"),
        (5, "unheard"),
    ]
    queries_df = table(
        spark, [*queries, queries[0], (None, rows[0][1])], QUERIES_SCHEMA
    )
    hits_df = rank_documents(
        index_terms(docs_df.repartition(12)), with_conflicting_columns(queries_df)
    )
    assert tuples(hits_df) == brute_force(rows, queries, RankingConfig())


def test_empty_inputs_return_no_hits(spark):
    single_row = [(1, "word")]
    for docs, queries in (([], single_row), (single_row, []), ([(1, "?")], single_row)):
        index = index_terms(table(spark, docs))
        assert (
            rank_documents(index, table(spark, queries, QUERIES_SCHEMA)).collect() == []
        )
