from __future__ import annotations

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from railgauge.llm import prefix_join
from railgauge.llm.jaccard import (
    drop_near_duplicates,
    jaccard_components,
    jaccard_links,
)
from railgauge.llm.queries import NEAR_DUPLICATE_GROUPS_SQL, near_duplicate_groups
from railgauge.llm.shingle_counts import CountingNetwork
from railgauge.llm.shingle_sets import (
    SimilarityConfig,
    choose_matches,
    ordered_sets,
    shingle_hashes,
)
from tests.comparison import assert_matches_sql
from tests.inspection import configured
from tests.llm.corpus import table, tuples, words


def shingles(text, width):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    tokens = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force(texts, similarity):
    sets = [shingles(text, similarity.words) for text in texts]
    edges = [
        (i, j, len(left & right) / len(left | right))
        for (i, left), (j, right) in combinations(enumerate(sets), 2)
        if left and len(left & right) >= similarity.threshold * len(left | right)
    ]
    component_ids = list(range(len(texts)))
    for i, j, _ in edges:
        low, high = sorted((component_ids[i], component_ids[j]))
        component_ids = [low if label == high else label for label in component_ids]
    return edges, [
        (i, len(shingle_set), component_ids[i]) for i, shingle_set in enumerate(sets)
    ]


def generate_near_duplicates(seed, count):
    """Generate texts by lightly editing earlier ones, so many pairs fall near the threshold."""
    rng = random.Random(seed)
    shared_passage = words(rng, 30)
    texts = [
        words(rng, rng.randint(1, 90)) + shared_passage * (n % 2) for n in range(12)
    ]
    while len(texts) < count:
        variant = list(rng.choice(texts))
        for _ in range(rng.randint(1, 2)):
            position = rng.randrange(len(variant) + 1)
            variant[position : position + rng.randrange(3)] = words(
                rng, rng.randrange(3)
            )
        texts.append(variant)
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(block_bytes=4000),
        SimilarityConfig(words=2, threshold=Fraction(3, 5), max_matches=3),
    ],
)
def test_finds_all_similar_pairs(spark, similarity):
    texts = list(dict.fromkeys(generate_near_duplicates(1, 300)))
    edges = jaccard_links(table(spark, enumerate(texts)), similarity)
    assert tuples(edges) == brute_force(texts, similarity)[0]


@pytest.mark.parametrize("max_fan_out", [2, 3, 8])
def test_orders_shingles_by_exact_frequency_for_any_hop_count(spark, max_fan_out):
    texts = list(dict.fromkeys(generate_near_duplicates(3, 120)))
    hashes = [shingle_hashes(text.encode(), 5).tolist() for text in texts]
    counts = Counter(shingle for doc_hashes in hashes for shingle in doc_hashes)
    expected = {}
    for doc_id, doc_hashes in enumerate(hashes):
        shared = sorted(
            (counts[shingle], shingle) for shingle in doc_hashes if counts[shingle] > 1
        )
        is_candidate = doc_hashes and 4 * len(shared) >= 3 * len(doc_hashes)
        expected[doc_id] = [shingle for _, shingle in shared] if is_candidate else []

    docs = table(spark, enumerate(texts)).selectExpr(
        "binary(string(doc_id)) AS digest", "text"
    )
    sets = ordered_sets(docs, 8, SimilarityConfig(max_fan_out=max_fan_out))
    actual = {
        int(row.digest): [h % 2**64 for h in row.shared or []] for row in sets.collect()
    }
    assert actual == expected
    plan = (
        sets._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("MapInArrow") == 1
    assert "hashpartitioning" not in plan


def test_fan_out_per_cell_is_bounded_regardless_of_block_count():
    network = CountingNetwork.spanning(12_500_000, 1024)
    assert (network.hops, network.fan_out) == (3, 233)
    vocabulary = np.sort(
        np.random.default_rng(4).integers(0, 2**64, 100_000, np.uint64)
    )
    assert len(network.runs(12_345_678, vocabulary, np.ones(100_000, np.int64))) == 233


def test_components_match_brute_force_without_broadcasts(spark, monkeypatch):
    monkeypatch.setattr(prefix_join, "_POSTINGS_PER_TILE", 7)
    monkeypatch.setattr(prefix_join, "_CHEAP_COMPARISONS", 0)
    monkeypatch.setattr(prefix_join, "_WORTHWHILE_SHARE", 0)
    texts = generate_near_duplicates(2, 400)
    texts += [texts[50]] * 200
    with configured(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        actual = tuples(jaccard_components(table(spark, enumerate(texts))))
    assert actual == brute_force(texts, SimilarityConfig())[1]


def test_verification_count_is_linear_for_large_near_duplicate_group(
    spark, monkeypatch
):
    candidate_counts = []
    original_verify = prefix_join.PrefixJoin._verified

    def count_and_verify(join, candidates):
        candidate_counts.append(candidates.count())
        return original_verify(join, candidates)

    monkeypatch.setattr(prefix_join.PrefixJoin, "_verified", count_and_verify)
    base = [f"w{n}" for n in range(120)]
    texts = [
        " ".join([*base[: n % 120], f"own{n}", *base[n % 120 + 1 :]])
        for n in range(2000)
    ]
    groups = jaccard_components(table(spark, enumerate(texts))).select("component_id")
    assert tuples(groups) == [(0,)] * 2000
    assert sum(candidate_counts) < 2 * 2000


def test_handles_threshold_boundary_and_edge_case_rows(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "A\tb c\x0bd  e f g h"),
        (3, "a b c d e f"),
        (4, "É x"),
        (5, "é x"),
        (6, "é\N{NO-BREAK SPACE}x"),
        (7, " é X "),
        (8, None),
        (9, None),
        (10, " \n"),
        (11, " \n"),
        (12, "same"),
        (12, "same"),
        (13, " ".join(map(str, range(100_000)))),
        (14, " ".join(map(str, range(20_000, 100_000)))),
        (None, "same"),
    ]
    docs = table(spark, rows).selectExpr("*", "0 AS digest", "0 AS size", "0 AS _row")
    assert tuples(jaccard_components(docs)) == [
        (1, 3, 1),
        (2, 4, 1),
        (3, 2, 3),
        (4, 1, 4),
        (5, 1, 5),
        (6, 1, 6),
        (7, 1, 5),
        *[(doc_id, 0, doc_id) for doc_id in (8, 9, 10, 11)],
        (12, 1, 12),
        (12, 1, 12),
        (13, 99_996, 13),
        (14, 79_996, 13),
        (None, 1, 12),
    ]
    expected = [
        (n, dict(rows)[n], 0, 0, 0) for n in (1, 3, 4, 5, 6, 8, 9, 10, 11, 12, 13)
    ]
    assert tuples(drop_near_duplicates(docs)) == expected


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(table(spark, [])).collect() == []


def test_extends_prefix_only_while_cost_is_low():
    def get_required_matches(*candidate_counts):
        return choose_matches(np.array(candidate_counts), 100, SimilarityConfig())

    assert get_required_matches(*[5] * 100) == 8
    assert get_required_matches(*[5] * 28, *[10**6] * 72) == 3
    assert get_required_matches(*[5] * 26, *[10**6] * 74) == 1
    assert choose_matches(np.array([9]), 1, SimilarityConfig()) == 1


def test_sample_corpus_groups_match_sql(spark, sample_feeds):
    groups = near_duplicate_groups(spark, sample_feeds)
    assert_matches_sql(groups, NEAR_DUPLICATE_GROUPS_SQL, sample_feeds)
