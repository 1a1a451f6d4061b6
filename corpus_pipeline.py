"""Training data pipeline: filter documents by language, deduplicate, mix sources and tokenize.

Each stage takes ``(spark, docs, sf_dir)``. All but the last return a subset of the input rows and
preserve all input columns, regardless of name. Every stage processes texts without truncation and
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from railgauge.llm.frames import SMALL_BATCHES, materialize, unique_column_name
from railgauge.llm.jaccard import drop_near_duplicates
from railgauge.llm.language import (
    LanguageProfiles,
    filter_by_language_score,
    learn_profiles,
)
from railgauge.llm.mixing import selected_documents
from railgauge.llm.pieces import encode_documents, load_model
from railgauge.llm.queries import domain, read_table, training_mixture


def identify_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    profiles: LanguageProfiles | None = None,
) -> DataFrame:
    """Drop documents that match no language, and fill null ``lang`` values in the rest.

    Languages come from ``profiles`` or are learned from the corpus labels; ties are broken
    alphabetically. Null texts and texts without letters are dropped. Duplicate rows are kept or
    dropped together. If there are no labels, every text with a letter is kept and a warning is logged.
    """
    return filter_by_language_score(docs, profiles or learn_profiles(docs), fill="lang")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates.

    Duplicate rows are reduced to one, and null ids sort last. Null and blank texts are never
    treated as duplicates, so they are all kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture, limited to one epoch to avoid reintroducing duplicates.

    A null language or source forms its own group, and null or blank texts are never sampled.
    Rows with the same id and text tie in the seeded order and are sampled together.
    """
    domain_column = unique_column_name(docs, "domain")
    mixture = training_mixture(max_epochs=1, domain_column=domain_column)
    return selected_documents(docs.withColumn(domain_column, domain()), mixture).drop(
        domain_column
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as piece ids with merge dropout, and verify the decoding round trip.

    Null text yields null ids and empty text yields no ids. Duplicate rows get the same ids, and
    equally ranked merges are applied leftmost first. ``doc_id`` is the only input column kept.
    """
    return materialize(encode_documents(docs, load_model()), "pieces", SMALL_BATCHES)


STAGES = [
    ("language_id", identify_languages),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("piece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
