"""Vectorized word tokenization over the UTF-8 bytes of a batch of texts.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
Multi-byte characters never contain ASCII bytes, so no decoding is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from railgauge.llm.arrays import lengths_to_offsets, concat_ranges

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else _SPACE for b in range(256)
).lower()


@dataclass(frozen=True)
class Words:
    """Tokenized texts stored in a single buffer, with one space after each word.

    Word i starts at ``data[starts[i]]``. Text j spans words ``offsets[j]`` to ``offsets[j + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize ``texts``, treating nulls as empty."""
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        normalized = np.frombuffer(
            b" ".join([*encoded, b""]).translate(_NORMALIZATION_TABLE), np.uint8
        )
        in_word = normalized != _SPACE
        after_word = np.zeros_like(in_word)
        after_word[1:] = in_word[:-1] & ~in_word[1:]
        text_starts = lengths_to_offsets([len(text) + 1 for text in encoded])
        offsets = np.searchsorted(np.flatnonzero(after_word), text_starts)
        data = normalized[in_word | after_word]
        return cls(data, np.append(0, np.flatnonzero(data == _SPACE) + 1), offsets)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word n-gram's start and length in ``data``, and the n-gram count per text."""
        ngram_counts = np.maximum(self.counts - n + 1, 0)
        first_word_idx = concat_ranges(self.offsets[:-1], ngram_counts)
        starts = self.starts[first_word_idx]
        return starts, self.starts[first_word_idx + n] - starts - 1, ngram_counts

    def numbered(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the vocabulary and each word's index into it."""
        buffers = [None, pa.py_buffer(self.starts), pa.py_buffer(self.data)]
        padded_words = pa.Array.from_buffers(
            pa.large_string(), len(self.starts) - 1, buffers
        )
        encoded = padded_words.dictionary_encode()
        vocabulary = pc.ascii_rtrim(encoded.dictionary, " ").cast(pa.string())
        return vocabulary, encoded.indices.to_numpy()
