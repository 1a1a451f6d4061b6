from __future__ import annotations

from collections import Counter
from functools import reduce
from statistics import mean

import pytest

from railgauge.llm.language import (
    filter_by_language_score,
    learn_profiles,
    with_language,
)
from railgauge.llm.queries import predicted_languages, read_table
from tests.llm.corpus import table, tuples

LABELLED_SCHEMA = "lang string, text string"
TRAINING_SAMPLES = [
    (
        "en",
        "the weather in the north is rather wet and the trains there are often late",
    ),
    (
        "de",
        "die Züge im Norden sind oft verspätet und das Wetter ist ziemlich schlecht",
    ),
    ("ru", "погода на севере довольно сырая и поезда там часто опаздывают"),
    (None, "qqqq xxxx"),
    ("xx", None),
]


@pytest.fixture(scope="module")
def profiles(spark):
    return learn_profiles(table(spark, TRAINING_SAMPLES, LABELLED_SCHEMA))


def predict(spark, profiles, texts):
    predictions = with_language(table(spark, enumerate(texts)), profiles)
    return [row[1:] for row in tuples(predictions.drop("text"))]


def test_score_uses_ngram_out_of_place_distance(spark):
    samples = table(
        spark, [("x", "aaa bb c"), ("y", "ccc dd"), ("y", "b")], LABELLED_SCHEMA
    )
    unigram_profiles = learn_profiles(samples, size=3, longest_gram=1)
    # With profiles x = a, b, c and y = c, d, b: "b, a" has distance 1 + 1 from x, "c, z" has
    # distance 0 + 3 from y, and "z" is equidistant from both.
    assert predict(spark, unigram_profiles, ["Bb-a", "ccz", "z"]) == [
        ("x", pytest.approx(1 - 2 / 6)),
        ("y", pytest.approx(1 - 3 / 6)),
        ("x", 0.0),
    ]


def test_detects_language_of_unseen_sentences(spark, profiles):
    texts = ["THE TRAIN IS THERE", "der Zug ist schlecht", "поезд на север"]
    assert profiles.languages == ("de", "en", "ru")
    assert [language for language, _ in predict(spark, profiles, texts)] == [
        "en",
        "de",
        "ru",
    ]


def test_texts_without_letters_are_undetermined(spark, profiles):
    assert (
        predict(spark, profiles, [None, "", " \n", "12 + ½ = _😀"])
        == [("und", 0.0)] * 4
    )


def test_classifies_very_long_text_without_truncation(spark, profiles):
    text = f"{TRAINING_SAMPLES[0][1]} " * 2000 + f"{TRAINING_SAMPLES[2][1]} " * 20_000
    assert predict(spark, profiles, [text])[0][0] == "ru"


def test_filter_preserves_input_columns_with_conflicting_names(spark, profiles):
    rows = [(1, "the north", "de", -1.0)] * 2 + [
        (2, "1 2", "en", 1.0),
        (3, "北の天気", "en", 1.0),
    ]
    docs = table(
        spark, rows, "doc_id long, text string, lang_pred string, score double"
    )
    assert tuples(filter_by_language_score(docs, profiles)) == rows[:2]
    assert with_language(docs, profiles).columns == docs.columns
    assert filter_by_language_score(docs.limit(0), profiles).collect() == []


def test_language_is_undetermined_without_training_data(spark):
    empty_profiles = learn_profiles(table(spark, [], LABELLED_SCHEMA))
    assert predict(spark, empty_profiles, ["the north"]) == [("und", 0.0)]


def test_distinguishes_hundreds_of_languages(spark):
    samples = [(f"l{n:03}", f"{chr(0x4E00 + n)}a{chr(0x5E00 + n)}") for n in range(300)]
    language_profiles = learn_profiles(table(spark, samples, LABELLED_SCHEMA))
    actual = predict(spark, language_profiles, [text for _, text in samples])
    assert actual == [(language, 1.0) for language, _ in samples]


def test_scores_match_reference(spark):
    def rank_ngrams(text, top_k):
        padded = f" {' '.join(text.lower().split())} "
        counts = Counter(
            padded[i : i + n] for n in (1, 2, 3, 4) for i in range(len(padded) - n + 1)
        )
        del counts[" "]
        tiebreak = {
            g: reduce(lambda h, c: (h * 0x9E3779B1 + ord(c)) % 2**32, g, 0)
            for g in counts
        }
        return sorted(counts, key=lambda ngram: (-counts[ngram], tiebreak[ngram]))[
            :top_k
        ]

    def compute_distance(text, profile):
        ranked = enumerate(rank_ngrams(text, 100))
        return mean(
            abs(n - profile.index(ngram)) if ngram in profile else 100
            for n, ngram in ranked
        )

    texts = [
        "the train is there",
        "der Zug ist oft late",
        "поезд на север",
        "wet Wetter",
    ]
    nearest = [
        min(
            (compute_distance(text, rank_ngrams(sample, 100)), language)
            for language, sample in TRAINING_SAMPLES[:3]
        )
        for text in texts
    ]
    actual = predict(
        spark,
        learn_profiles(table(spark, TRAINING_SAMPLES, LABELLED_SCHEMA), size=100),
        texts,
    )
    assert actual == [
        (language, pytest.approx(1 - distance / 100)) for distance, language in nearest
    ]


def test_accuracy_on_held_out_documents(spark, sample_feeds):
    labels = read_table(spark, sample_feeds, "documents").select("doc_id", "lang")
    held_out = (
        predicted_languages(spark, sample_feeds)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    match_counts = Counter(row.lang == row.lang_pred for row in held_out.collect())
    assert 200 < match_counts.total() < 300
    assert match_counts[True] / match_counts.total() > 0.97
