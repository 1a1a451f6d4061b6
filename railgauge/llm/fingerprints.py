"""Lempel-Ziv phrase fingerprints for compression-based text similarity.

A text is parsed into the phrases of its LZ78 dictionary. The fingerprint is a bottom-k sketch
of that set, and two fingerprints estimate the Jaccard similarity of the two dictionaries (Raff
and Nicholas, "An alternative to NCD for large sequences, Lempel-Ziv Jaccard distance", 2017).
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_size,
    array_union,
    arrow_udf,
    coalesce,
    concat,
    lit,
    sort_array,
    when,
)
from xxhash import xxh3_128_digest, xxh32_intdigest

from railgauge.llm.arrays import lengths_to_offsets, unique_counts

SIGNATURE_SIZE = 128


def lz78_phrases(text: str) -> set[str]:
    """Build the LZ78 dictionary: each phrase is the shortest unseen prefix of the remaining text."""
    dictionary: set[str] = set()
    phrase = ""
    for character in text:
        phrase += character
        if phrase not in dictionary:
            dictionary.add(phrase)
            phrase = ""
    return dictionary


def _signature(text: str, size: int) -> np.ndarray:
    hashes = np.fromiter(
        map(xxh32_intdigest, map(str.encode, lz78_phrases(text))), np.uint32
    )
    return unique_counts(hashes >> 1)[0][:size].astype(np.int32)


def with_fingerprints(
    df: DataFrame, text_columns: Mapping[str, str], size: int = SIGNATURE_SIZE
) -> DataFrame:
    """Add a fingerprint for each text column; ``text_columns`` maps output names to input columns.

    A fingerprint is an ascending array of at most ``size`` hashes, computed over the full text. It
    depends only on the text, and is empty for null or empty text. No shuffle is needed. All rows
    and columns are preserved, except that a column matching an output name is overwritten. Empty
    input yields an empty DataFrame.
    """

    @arrow_udf("array<array<int>>")
    def compute_signatures(row_texts: pa.Array) -> pa.Array:
        cache: dict[bytes, np.ndarray] = {}
        signatures = []
        for text in row_texts.flatten():
            digest = xxh3_128_digest(text.as_buffer())
            if digest not in cache:
                cache[digest] = _signature(text.as_py(), size)
            signatures.append(cache[digest])
        row_offsets = lengths_to_offsets(row_texts.value_lengths().to_numpy())
        return pa.ListArray.from_arrays(
            row_offsets, pa.array(signatures, pa.list_(pa.int32()))
        )

    fingerprints = compute_signatures(
        array(*[coalesce(column, lit("")) for column in text_columns.values()])
    )
    return df.withColumns(
        {name: fingerprints[index] for index, name in enumerate(text_columns)}
    )


def fingerprint_similarity(
    left: Column | str, right: Column | str, size: int = SIGNATURE_SIZE
) -> Column:
    """Return the fraction (0 to 1) of the union's ``size`` smallest hashes found in both inputs.

    This is the exact Jaccard similarity when the dictionaries have at most ``size`` distinct phrases
    combined. Two empty texts have similarity 1; a null fingerprint yields null.
    """
    sample = F.slice(sort_array(array_union(left, right)), 1, size)
    shared = array_intersect(array_intersect(left, right), sample)
    return when(array_size(left) + array_size(right) == 0, 1.0).otherwise(
        array_size(shared) / array_size(sample)
    )


def fingerprint_to_string(fingerprint: Column | str) -> Column:
    """Serialize a fingerprint as space-separated hashes, for stores without array support."""
    return array_join(concat(fingerprint).cast("array<string>"), " ")
