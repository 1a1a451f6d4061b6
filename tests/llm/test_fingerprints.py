from __future__ import annotations

import random

import pytest
from xxhash import xxh32_intdigest

from railgauge.llm.fingerprints import (
    SIGNATURE_SIZE,
    fingerprint_to_string,
    fingerprint_similarity,
    lz78_phrases,
    with_fingerprints,
)
from tests.inspection import get_physical_plan
from tests.llm.corpus import table, tuples, words


def compute_pair_similarities(spark, pairs):
    df = table(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "id int, a string, b string",
    )
    fingerprinted = with_fingerprints(df, {"left": "a", "right": "b"})
    return [
        value
        for _, value in tuples(
            fingerprinted.select("id", fingerprint_similarity("left", "right"))
        )
    ]


def jaccard(left, right):
    return len(lz78_phrases(left) & lz78_phrases(right)) / len(
        lz78_phrases(left) | lz78_phrases(right)
    )


def test_lz78_phrases_extend_earlier_phrases_by_one_character():
    assert lz78_phrases("ababcbababaa") == {"a", "b", "ab", "c", "ba", "bab", "aa"}
    assert lz78_phrases("ééé😀é") == {"é", "éé", "😀"}


def test_similarity_is_exact_for_small_dictionaries_and_empty_texts_match(spark):
    pairs = [("abab", "abba"), ("abc", "abc"), ("abc", "xyz"), (None, ""), (None, "a")]
    assert compute_pair_similarities(spark, pairs) == [2 / 4, 1.0, 0.0, 1.0, 0.0]


def test_signatures_estimate_jaccard_index_of_long_texts(spark):
    rng = random.Random(1)
    base = words(rng, 3000)
    pairs = [
        (
            " ".join(base),
            " ".join(base[:prefix_length] + words(rng, 3000 - prefix_length)),
        )
        for prefix_length in (0, 1000, 2000, 2900)
    ]
    estimates = compute_pair_similarities(spark, pairs)
    assert estimates == pytest.approx([jaccard(*pair) for pair in pairs], abs=0.12)
    assert estimates == sorted(estimates)


def test_suffix_of_very_long_text_affects_similarity(spark):
    prefix = "ab" * 500_000
    assert (
        compute_pair_similarities(
            spark, [(prefix, prefix + " ".join(words(random.Random(2), 5000)))]
        )[0]
        < 0.8
    )


def test_preserves_rows_and_other_columns_without_shuffle(spark):
    text = " ".join(words(random.Random(3), 500))
    rows = [(1, text, "old"), (1, text, "old"), (None, None, None)]
    docs = table(spark, rows, "doc_id long, text string, fingerprint string")
    fingerprinted = with_fingerprints(docs, {"fingerprint": "text"})
    first, second, empty = tuples(
        fingerprinted.withColumn("text", fingerprint_to_string("fingerprint"))
    )
    assert first == second and empty == (None, "", [])
    assert first[2] == sorted(set(first[2])) and len(first[2]) == SIGNATURE_SIZE
    assert first[1] == " ".join(map(str, first[2]))
    assert "Exchange" not in get_physical_plan(fingerprinted)
    assert with_fingerprints(docs.limit(0), {"fingerprint": "text"}).collect() == []


def reference_fingerprint(text):
    dictionary, start = [], 0
    for stop in range(1, len(text) + 1):
        if text[start:stop] not in dictionary:
            dictionary.append(text[start:stop])
            start = stop
    return sorted({xxh32_intdigest(phrase.encode()) // 2 for phrase in dictionary})[
        :SIGNATURE_SIZE
    ]


def reference_similarity(left_text, right_text):
    left = set(reference_fingerprint(left_text))
    right = set(reference_fingerprint(right_text))
    bottom_k = sorted(left | right)[:SIGNATURE_SIZE]
    return len(left & right & set(bottom_k)) / len(bottom_k) if bottom_k else 1.0


def test_fingerprints_and_similarity_match_reference(spark):
    rng = random.Random(4)
    texts = [" ".join(words(rng, count)) for count in (0, 1, 30, 30, 900, 900)] + [
        "é😀" * 99
    ]
    pairs = list(zip(texts, texts[1:] + texts[:1]))
    fingerprinted = with_fingerprints(
        table(spark, pairs, "a string, b string"), {"x": "a", "y": "b"}
    )
    assert tuples(
        fingerprinted.select("a", "x", fingerprint_similarity("x", "y"))
    ) == sorted(
        (a, reference_fingerprint(a), reference_similarity(a, b)) for a, b in pairs
    )
