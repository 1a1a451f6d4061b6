from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from railgauge.llm.frames import BATCH_BYTES_SETTING, materialize
from railgauge.llm.language import learn_profiles
from railgauge.llm.pieces import decode_documents, load_model
from railgauge.llm.queries import CORPUS_SHARE, read_table
from tests.inspection import configured
from tests.llm.corpus import make_edge_case_documents, table, tuples


def test_each_stage_consumes_previous_stage_output(spark, sample_feeds):
    sample_df = read_table(spark, sample_feeds, "documents")
    original = sample_df.filter("n_chars > 3000").orderBy("doc_id").first()
    # Synthetic data: three texts matching no corpus language, an exact duplicate and a near-duplicate.
    synthetic_texts = [
        None,
        "12 345 !!",
        "погода на севере",
        original.text,
        f"{original.text} the end",
    ]
    docs_df = sample_df.unionByName(
        table(spark, enumerate(synthetic_texts, 5000)), allowMissingColumns=True
    )
    docs_df = docs_df.withColumns(
        dict.fromkeys(["domain", "score", "epoch"], lit("mine"))
    )

    snapshots = [dict(docs_df.select("doc_id", "text").collect())]
    *filters, (_, encode) = corpus_pipeline.STAGES
    for name, apply_filter in filters:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(apply_filter(spark, docs_df, sample_feeds), name)
        snapshots.append(dict(docs_df.select("doc_id", "text").collect()))
        assert docs_df.dtypes == input_dtypes and docs_df.count() == len(snapshots[-1])
        assert snapshots[-1].items() < snapshots[-2].items()

    raw, identified, deduplicated, mixed = snapshots
    assert raw.keys() - identified.keys() == {5000, 5001, 5002}
    assert original.doc_id in deduplicated and not {5003, 5004} & deduplicated.keys()
    assert len(set(deduplicated.values())) == len(deduplicated)
    n_available, n_sampled = (
        sum(len(text.split()) for text in docs.values())
        for docs in (deduplicated, mixed)
    )
    assert CORPUS_SHARE <= n_sampled / n_available < CORPUS_SHARE + 0.1
    decoded_df = decode_documents(encode(spark, docs_df, sample_feeds), load_model())
    assert dict(decoded_df.select("doc_id", "text").collect()) == mixed


def test_empty_corpus_produces_no_tokens(spark, sample_feeds, tmp_path):
    empty_df = read_table(spark, sample_feeds, "documents").limit(0)
    empty_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        ("language_id", [0, 0, 1, 2, 6, 7, 50, None]),
        ("near_duplicates", [0, 3, 4, 5, 6, 7, 50, None, None]),
    ],
)
def test_filter_retains_expected_edge_case_rows_and_only_fills_missing_languages(
    spark, stage, kept_ids
):
    docs_df = make_edge_case_documents(spark)
    output_rows = tuples(dict(corpus_pipeline.STAGES)[stage](spark, docs_df, ""))
    assert [row[0] for row in output_rows] == kept_ids
    if stage == "language_id":
        docs_df = docs_df.fillna("en", ["lang"])
    assert Counter(output_rows) <= Counter(tuples(docs_df))


def test_unlabelled_corpus_is_retained_or_classified_with_provided_profiles(
    spark, caplog
):
    docs_df = make_edge_case_documents(spark)
    unlabelled_df = docs_df.withColumn("lang", lit(None).cast("string"))
    for profiles, language in ((None, None), (learn_profiles(docs_df), "en")):
        with configured(spark, BATCH_BYTES_SETTING, "7m"):
            result_df = corpus_pipeline.identify_languages(
                spark, unlabelled_df, "", profiles
            )
            assert spark.conf.get(BATCH_BYTES_SETTING) == "7m"
        assert tuples(result_df.select("lang")) == [(language,)] * 8
        assert caplog.text.count("No language was learned") == 1


def test_mixing_includes_small_and_null_sources_despite_skew(spark):
    docs_df = make_edge_case_documents(spark)
    output_rows = tuples(corpus_pipeline.mix_sources(spark, docs_df, ""))
    assert Counter(output_rows) <= Counter(tuples(docs_df))
    assert [row[0] for row in output_rows if row[0] not in (0, 1)] == [
        2,
        6,
        7,
        50,
        None,
    ]


def test_edge_case_rows_are_encoded_losslessly(spark):
    docs_df = make_edge_case_documents(spark)
    decoded_df = decode_documents(
        corpus_pipeline.encode_pieces(spark, docs_df, ""), load_model()
    )
    assert tuples(decoded_df.select("doc_id", "text")) == tuples(
        docs_df.select("doc_id", "text")
    )
