"""Language identification using rank-order profiles of character n-grams.

A profile lists n-grams by descending frequency. Each text is assigned the language whose profile
has the smallest out-of-place distance to its top n-grams (Cavnar and Trenkle, "N-gram-based text
categorization", 1994). Matching is case-insensitive, and non-letters are treated as word breaks.
"""

from __future__ import annotations

import logging
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    isnotnull,
    isnull,
    lit,
    row_number,
    sha2,
    struct,
    unhex,
    when,
)

from railgauge.llm.arrays import (
    code_points,
    slice_by_bytes,
    concat_ranges,
    unique_counts,
)
from railgauge.llm.frames import SMALL_BATCHES, materialize, unique_column_name
from railgauge.operators.joins import broadcast_if_small

log = logging.getLogger(__name__)

UNDETERMINED = "und"

_WORD_BREAK = np.uint32(ord(" "))
_GRAM_MULTIPLIER = np.uint32(0x9E3779B1)
_COUNTING_BYTES = 1 << 20


class _GramCounter:
    """Counts character n-grams, representing each as a 32-bit hash."""

    def __init__(self, longest: int) -> None:
        self._longest = longest
        all_chars = np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
        self._is_letter = np.strings.isalpha(all_chars)

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        codes = code_points(f" {text.lower()} ")
        is_letter = self._is_letter.take(codes)
        keep_mask = np.ones(len(codes), bool)
        keep_mask[1:] = is_letter[1:] | is_letter[:-1]
        normalized = np.where(is_letter, codes, _WORD_BREAK)[keep_mask]
        ngrams = [codes[is_letter]]
        rolling_hashes = normalized
        for offset in range(1, self._longest):
            rolling_hashes = (
                rolling_hashes[:-1] * _GRAM_MULTIPLIER + normalized[offset:]
            )
            ngrams.append(rolling_hashes)
        return unique_counts(np.concatenate(ngrams))


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram profiles in which ``grams[i]`` has rank ``ranks[i]`` for ``languages[owners[i]]``.

    ``grams`` is sorted in ascending order, with one entry per profile containing the n-gram. An
    n-gram missing from a profile incurs the maximum penalty, ``size``.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    owners: np.ndarray
    ranks: np.ndarray
    size: int
    longest_gram: int

    def closest(
        self, ngrams: np.ndarray, counts: np.ndarray, top_k: int
    ) -> tuple[str, float]:
        """Return the closest language and its score, using the ``top_k`` most frequent n-grams."""
        if not len(ngrams) or not self.languages:
            return UNDETERMINED, 0.0
        top_ngrams = (
            np.sort((-counts << 32) | ngrams)[: min(top_k, self.size)] & 0xFFFFFFFF
        )
        starts = np.searchsorted(self.grams, top_ngrams)
        match_counts = np.searchsorted(self.grams, top_ngrams, "right") - starts
        match_indices = concat_ranges(starts, match_counts)
        rank_distances = np.abs(
            self.ranks[match_indices] - np.arange(len(top_ngrams)).repeat(match_counts)
        )
        scores = np.bincount(
            self.owners[match_indices], self.size - rank_distances, len(self.languages)
        )
        best_index = scores.argmax()
        return self.languages[best_index], scores[best_index] / (
            self.size * len(top_ngrams)
        )


def learn_profiles(
    labelled_df: DataFrame, size: int = 1000, longest_gram: int = 4
) -> LanguageProfiles:
    """Build a ranked n-gram profile for each ``lang`` from the full ``text`` of its rows.

    Rows with a null in either column are skipped, and duplicate rows are each counted. Frequency
    ties are broken by n-gram hash. Tasks pre-aggregate before the shuffle, so a dominant language
    does not cause skew. Any number of languages is supported, and ``size`` rows per language are
    collected to the driver. Empty input produces no profiles.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _GramCounter(longest_gram)
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                for chunk in slice_by_bytes(texts, _COUNTING_BYTES):
                    ngrams, counts = counter.count(" ".join(texts[chunk].to_pylist()))
                    columns = [
                        pa.repeat(language, len(ngrams)),
                        ngrams.astype(np.int64),
                        counts,
                    ]
                    yield pa.record_batch(columns, names=["lang", "gram", "count"])

    frequency_window = Window.partitionBy("lang").orderBy(desc("count"), "gram")
    ranked_df = (
        labelled_df.select("lang", "text")
        .dropna()
        .mapInArrow(count_partition, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .select("lang", "gram", row_number().over(frequency_window).alias("place"))
        .filter(col("place") <= size)
    )
    entries = (
        materialize(ranked_df, "profiles", SMALL_BATCHES).toArrow().sort_by("gram")
    )
    languages, language_indices = np.unique(
        entries["lang"].to_numpy(), return_inverse=True
    )
    ngrams = entries["gram"].to_numpy()
    ranks = entries["place"].to_numpy() - 1
    return LanguageProfiles(
        tuple(languages), ngrams, language_indices, ranks, size, longest_gram
    )


def _prediction(profiles: LanguageProfiles, top_k: int) -> Column:
    @arrow_udf("language string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = _GramCounter(profiles.longest_gram)
        result_type = pa.struct({"language": pa.string(), "score": pa.float64()})
        for texts in batches:
            doc_ngram_counts = (counter.count(text.as_py() or "") for text in texts)
            yield pa.array(
                [
                    profiles.closest(*ngram_counts, top_k)
                    for ngram_counts in doc_ngram_counts
                ],
                result_type,
            )

    # Mark the UDF nondeterministic so filter pushdown does not duplicate it and evaluate it twice.
    return predict.asNondeterministic()("text")


def with_language(
    docs_df: DataFrame, profiles: LanguageProfiles, top_k: int = 300
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, predicted from the full ``text`` only.

    The score is 1 minus the distance divided by its maximum, so it is near 0 for a text unlike any
    profile. Texts that are null or have no letters get ``und`` and 0, as do all texts if there are
    no profiles. Ties are broken alphabetically by language. All rows are preserved, and empty input
    returns no rows. Existing columns with either name are overwritten.
    """
    prediction_col = unique_column_name(docs_df, "found")
    new_columns = {
        "lang_pred": col(prediction_col)["language"],
        "score": col(prediction_col)["score"],
    }
    return (
        docs_df.withColumn(prediction_col, _prediction(profiles, top_k))
        .withColumns(new_columns)
        .drop(prediction_col)
    )


def filter_by_language_score(
    docs_df: DataFrame,
    profiles: LanguageProfiles,
    min_score: float = 0.3,
    top_k: int = 300,
    fill: str | None = None,
) -> DataFrame:
    """Keep rows for which ``with_language`` identifies a language with at least ``min_score``.

    Rows are unchanged, except that nulls in the ``fill`` column get the predicted language. If
    there are no profiles, a warning is logged and every text containing a letter is kept.

    Each text is scored once, eagerly. Only the filled rows and the ``doc_id`` and text digest of
    rejected rows are materialized. All other rows are read directly from the source.
    """
    if not profiles.languages:
        log.warning("No language was learned; keeping every text that has a letter.")
        return docs_df.filter(col("text").rlike(r"\p{L}"))
    prediction_col = unique_column_name(docs_df, "found")
    key_col = unique_column_name(docs_df, "key")
    join_key = struct("doc_id", unhex(sha2("text", 256)).alias("digest"))
    language = col(prediction_col)["language"]
    score = col(prediction_col)["score"]
    is_identified = (language != UNDETERMINED) & (score >= min_score)
    needs_fill = lit(False)
    filled_row = struct("*").dropFields(prediction_col)
    if fill:
        needs_fill = isnull(fill)
        filled_row = filled_row.withField(fill, language)
    changes_df = materialize(
        docs_df.withColumn(prediction_col, _prediction(profiles, top_k))
        .filter(~is_identified | needs_fill)
        .select(
            join_key.alias(key_col), when(is_identified, filled_row).alias("filled")
        ),
        "exceptions",
        SMALL_BATCHES,
    )
    rejected_keys_df = broadcast_if_small(
        changes_df.filter(isnull("filled")).select(key_col).distinct()
    )
    unchanged_df = (
        docs_df.filter(~needs_fill)
        .withColumn(key_col, join_key)
        .join(rejected_keys_df, key_col, "left_anti")
    )
    return unchanged_df.drop(key_col).union(
        changes_df.filter(isnotnull("filled")).select("filled.*")
    )
