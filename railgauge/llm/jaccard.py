"""Near-duplicate detection using an exact Jaccard similarity join on word shingles.

Text is split on ASCII whitespace, and only A to Z are lowercased. Each document is represented by
the distinct shingles of its full text, compared as 64-bit hashes. A text shorter than the shingle
size becomes a single shingle. A text that is null or has no words gets an empty set and matches
nothing. Identical texts are deduplicated before the similarity join, regardless of their number.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)

from railgauge.llm.frames import SMALL_BATCHES, materialize, unique_column_name
from railgauge.llm.prefix_join import PrefixJoin
from railgauge.llm.shingle_sets import SimilarityConfig, ordered_sets
from railgauge.operators.joins import broadcast_if_small

# Maximum copies of a shingle set to shuffle to its block. Above this, only one copy is shuffled.
_COPIES_SHUFFLED = 64


def _text() -> Column:
    return coalesce("text", lit(""))


def _digest() -> Column:
    return unhex(sha2(_text(), 256))


def _members_and_sets(
    docs_df: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return ``doc_id, digest`` for each row and the ordered shingle set of each distinct text."""
    texts_df = docs_df.select(
        "doc_id", _digest().alias("digest"), _text().alias("text")
    )
    members_df = materialize(
        texts_df.withColumn("bytes", octet_length("text")).drop("text"), "members"
    )
    total_bytes = members_df.agg(F.sum("bytes")).first()[0] or 0
    n_blocks = max(
        math.ceil(total_bytes / config.block_bytes),
        docs_df.sparkSession.sparkContext.defaultParallelism,
    )
    hot_keys_df = (
        members_df.groupBy("digest")
        .agg(count("*").alias("copies"), F.min("doc_id").alias("sender"))
        .filter(col("copies") > _COPIES_SHUFFLED)
    )
    pruned_df = texts_df.join(broadcast_if_small(hot_keys_df), "digest", "left").filter(
        "copies IS NULL OR doc_id <=> sender"
    )
    sets_df = ordered_sets(pruned_df, n_blocks, config)
    return members_df.drop("bytes"), materialize(sets_df, "sets", SMALL_BATCHES)


def _assign_components(docs_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``doc_id, digest, size``, with its component's canonical row in ``first``."""
    members_df, sets_df = _members_and_sets(docs_df, config)
    components_df = PrefixJoin(sets_df, config.threshold).components()
    text_components_df = sets_df.join(components_df, "node", "left").select(
        "digest", "size", coalesce("component", "node").alias("component")
    )
    doc_components_df = materialize(
        members_df.join(text_components_df, "digest"), "classes"
    )
    canonical_row = F.min(struct(isnull("doc_id").alias("unnamed"), "doc_id", "digest"))
    canonical_df = materialize(
        doc_components_df.groupBy("component").agg(canonical_row.alias("first")),
        "firsts",
    )
    return doc_components_df.join(canonical_df, "component")


def jaccard_components(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each row to a connected component and return ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest id in the component. Duplicate rows are preserved, and rows
    that share an id are each matched on their own text. Rows with a null id are matched normally,
    but ``component_id`` is null only if every id in the component is null. Empty input returns no
    rows. Other columns are ignored.
    """
    component_id = when(col("size") == 0, col("doc_id")).otherwise(col("first.doc_id"))
    return _assign_components(docs_df, config).select(
        "doc_id", col("size").alias("n_shingles"), component_id.alias("component_id")
    )


def jaccard_links(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id, other_id, jaccard`` for every near-duplicate pair of distinct texts.

    Each text is identified by the smallest id among its exact duplicates. Output size is quadratic
    in the size of a near-duplicate cluster, so prefer ``jaccard_components`` if clusters suffice.
    """
    members_df, sets_df = _members_and_sets(docs_df, config)
    canonical_ids_df = members_df.groupBy("digest").agg(F.min("doc_id").alias("one"))
    canonical_ids_df = materialize(
        canonical_ids_df.join(sets_df, "digest").select("node", "one"), "names"
    )
    return (
        PrefixJoin(sets_df, config.threshold)
        .links()
        .join(canonical_ids_df, "node")
        .join(canonical_ids_df.toDF("neighbour", "other"), "neighbour")
        .select(least("one", "other"), greatest("one", "other"), "jaccard")
        .toDF("doc_id", "other_id", "jaccard")
    )


def drop_near_duplicates(
    docs_df: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one unmodified row per component, choosing one with the smallest ``doc_id``.

    Rows with no words match nothing, so they are all kept.
    """
    key_col = unique_column_name(docs_df, "row")
    is_canonical = expr("doc_id <=> first.doc_id AND digest = first.digest").alias(
        "is_first"
    )
    duplicate_keys_df = materialize(
        _assign_components(docs_df, config)
        .filter("size > 0")
        .groupBy(struct("doc_id", "digest").alias(key_col), is_canonical)
        .count()
        .filter("count > 1 OR NOT is_first"),
        "surplus",
    )
    keyed_df = docs_df.withColumn(key_col, struct("doc_id", _digest().alias("digest")))
    deduped_df = keyed_df.join(
        broadcast_if_small(duplicate_keys_df.select(key_col)), key_col, "left_anti"
    )
    canonical_keys_df = duplicate_keys_df.filter("is_first").select(key_col)
    if not canonical_keys_df.isEmpty():
        canonical_df = keyed_df.join(
            broadcast_if_small(canonical_keys_df), key_col, "left_semi"
        ).dropDuplicates([key_col])
        deduped_df = deduped_df.union(canonical_df)
    return deduped_df.drop(key_col)
