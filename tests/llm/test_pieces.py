from __future__ import annotations

import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from railgauge.llm import merge_agenda
from railgauge.llm.pieces import (
    DEFAULT_MODEL_FILE,
    decode_documents,
    encode_documents,
    load_model,
)
from railgauge.llm.queries import dropout_pieces, read_table
from tests.llm.corpus import splitmix, table, tuples

SENTENCE = "Unfortunately the international timetable was rescheduled   again"
EDGE_CASE_TEXT = st.text(
    st.sampled_from("theinr  \n\t.é語😀\x00<>s/") | st.characters(codec="utf-8")
)


@pytest.fixture(scope="module")
def model():
    return load_model()


@pytest.fixture(scope="module")
def library():
    path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    return SentencePieceProcessor(model_file=path)


def encode(model, texts, dropout):
    return model.encode(
        pa.array(texts, pa.string()), np.arange(len(texts)) << 40, dropout
    )


@settings(deadline=None)
@given(st.lists(EDGE_CASE_TEXT.filter(lambda text: "▁" not in text), max_size=4))
@example(["interesting" * 40, " " * 200, "", "a" * 999, "<s> <0x41>"])
def test_ids_match_sentencepiece_without_dropout(model, library, texts):
    assert encode(model, texts, 0.0).to_pylist() == [
        library.encode(text) for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(st.none() | EDGE_CASE_TEXT, max_size=4),
    st.sampled_from([0.0, 0.1, 0.6, 1.0]),
)
@example(["▁ a▁▁", " leading", "interesting" * 40, None, ""], 0.1)
def test_encode_decode_round_trips_any_text(model, texts, dropout):
    assert model.decode(encode(model, texts, dropout)).to_pylist() == texts


def test_merge_dropout_rate_matches_sentencepiece(model, library):
    actual = encode(model, [SENTENCE] * 2000, 0.2).to_pylist()
    reference = [
        library.encode(SENTENCE, enable_sampling=True, alpha=0.2) for _ in actual
    ]
    assert sum(map(len, actual)) == pytest.approx(sum(map(len, reference)), rel=0.03)
    assert len(set(map(tuple, actual))) > 1500
    assert len(encode(model, [SENTENCE], 1.0)[0]) == len(SENTENCE) + 1


def test_batched_and_per_word_merging_produce_same_ids(model, monkeypatch):
    texts = [SENTENCE, "interesting" * 30, " " * 150] * 10
    results = []
    for max_length in (0, 1000):
        monkeypatch.setattr(merge_agenda, "_LONGEST_IN_LOCKSTEP", max_length)
        results.append(encode(model, texts, 0.3))
    assert results[0] == results[1]


def test_ids_depend_on_seed_and_key_but_not_on_partitioning(spark, model):
    docs_df = table(spark, [(i, SENTENCE * 5) for i in range(20)])
    baseline = tuples(encode_documents(docs_df.coalesce(1), model))
    assert baseline == tuples(encode_documents(docs_df.repartition(3), model))
    assert baseline != tuples(encode_documents(docs_df, model, seed=1))
    assert len({tuple(row[1]) for row in baseline}) == 20


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = [
        (1, None),
        (2, ""),
        (3, f"{SENTENCE} " * 20_000),
        (None, "same"),
        (None, "same"),
    ]
    docs_df = table(spark, rows).selectExpr("*", "0 AS piece_ids", "0 AS _key")
    encoded_df = encode_documents(docs_df, model)
    null_row, empty_row, long_row, duplicate_a, duplicate_b = tuples(encoded_df)
    assert (null_row, empty_row) == ((1, None, 0, True), (2, [], 0, True))
    assert long_row[2:] == (len(long_row[1]), True) and duplicate_a == duplicate_b
    assert tuples(decode_documents(encoded_df, model).select("doc_id", "text")) == rows
    assert encode_documents(docs_df.limit(0), model).collect() == []


def test_decode_skips_control_ids_and_replaces_invalid_ids(spark, model, library):
    word_ids = library.encode("word")
    invalid_byte_id = library.piece_to_id("<0xFF>")
    rows = [(1, [1, *word_ids, 2]), (2, [None, -1, 10**6, 0, invalid_byte_id])]
    decoded_df = decode_documents(
        table(spark, rows, "id int, piece_ids array<int>"), model
    )
    assert tuples(decoded_df.drop("piece_ids")) == [
        (1, "word"),
        (2, "\N{REPLACEMENT CHARACTER}" * 5),
    ]


def test_sample_corpus_round_trips_losslessly(spark, library, sample_feeds):
    texts = dict(
        read_table(spark, sample_feeds, "documents").select("doc_id", "text").collect()
    )
    rows = dropout_pieces(spark, sample_feeds).toArrow().to_pylist()
    assert {row["doc_id"]: library.decode(row["piece_ids"]) for row in rows} == texts
    assert all(row["lossless"] for row in rows)


@pytest.mark.parametrize("dropout", [0.1, 0.5])
def test_ids_match_reference_bpe_with_dropout(model, library, dropout):
    def reference_encode(text, key):
        pieces = list(f" {text}".replace(" ", "▁"))
        while True:
            candidates, offset = [], 0
            for index, pair in enumerate(pairwise(pieces)):
                merged_id = library.piece_to_id("".join(pair))
                draw = splitmix(key + offset * 0x9E3779B97F4A7C15 + merged_id) >> 32
                if merged_id != library.unk_id() and draw >= int(dropout * 2**32):
                    candidates.append((-library.get_score(merged_id), index))
                offset += len(pair[0])
            if not candidates:
                return library.piece_to_id(pieces)
            index = min(candidates)[1]
            pieces[index : index + 2] = ["".join(pieces[index : index + 2])]

    texts = [SENTENCE] * 10 + ["interesting" * 12]
    expected = [reference_encode(text, i << 40) for i, text in enumerate(texts)]
    assert encode(model, texts, dropout).to_pylist() == expected
