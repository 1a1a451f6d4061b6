"""SentencePiece encoding with seeded BPE dropout, and lossless decoding.

Skipping some merges gives a text many segmentations, which makes a model less sensitive to any
one of them (Provilkov, Emelianenko and Voita, "BPE-dropout", 2020). Dropout is decided by a hash
of the seed, the row key, the position and the piece, so retried tasks produce the same ids. The
``sentencepiece`` library is only used to load the model file, which is not needed on executors.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, xxhash64
from pyspark.sql.types import ArrayType, IntegerType, StructType
from sentencepiece import SentencePieceProcessor

from railgauge.llm.arrays import (
    code_points,
    lengths_to_offsets,
    slice_by_bytes,
    concat_ranges,
)
from railgauge.llm.frames import unique_column_name
from railgauge.llm.merge_agenda import (
    MERGED_AWAY,
    NO_MERGE,
    POSITION_BITS,
    MergeQueue,
    MergeTable,
)

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_CHUNK_BYTES = 1 << 17
_POSITION_STRIDE = np.uint64(0x9E3779B97F4A7C15)
_PROBE_TEXT = "  Sadly, the \N{LATIN SMALL LIGATURE FI}rst  interchange\treopened in 2024\n\U00010348"


@dataclass(frozen=True)
class PieceModel:
    """An array-backed BPE model with byte fallback.

    ``character_ids`` is indexed by code point and ends in the ``unknown`` id. ``surfaces`` holds
    the bytes that each id decodes to.
    """

    merges: MergeTable
    character_ids: np.ndarray
    byte_ids: np.ndarray
    unknown: int
    surfaces: pa.Array

    def encode(self, texts: pa.Array, keys: np.ndarray, dropout: float) -> pa.Array:
        prefixed = [f" {text}" if text else "" for text in texts.to_pylist()]
        lengths = np.fromiter(map(len, prefixed), np.int64)
        offsets = lengths_to_offsets(lengths)
        codes = code_points("".join(prefixed))
        symbols = np.append(self.character_ids.take(codes, mode="clip"), self.unknown)
        positions = concat_ranges(np.zeros_like(lengths), lengths).view(np.uint64)
        salts = np.repeat(keys.view(np.uint64), lengths) + positions * _POSITION_STRIDE

        symbols = MergeQueue(self.merges, symbols, offsets[1:], salts, dropout).run()
        piece_positions = np.flatnonzero(symbols != MERGED_AWAY)
        ids, starts = self._spell_out_unknown(
            symbols[piece_positions], codes[piece_positions]
        )
        list_offsets = pa.array(
            starts[np.searchsorted(piece_positions, offsets)], pa.int32()
        )
        return pa.ListArray.from_arrays(list_offsets, ids, mask=texts.is_null())

    def _spell_out_unknown(
        self, symbols: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply UTF-8 byte fallback to unknown characters; return the ids and symbol offsets."""
        unknown = np.flatnonzero(symbols == self.unknown)
        widths = np.ones(len(symbols), np.int64)
        widths[unknown] += np.searchsorted(
            [0x80, 0x800, 0x10000], codes[unknown], "right"
        )
        utf8_bytes = codes[unknown].tobytes().decode("utf-32-le").encode()
        ids = np.repeat(symbols.astype(np.int32), widths)
        ids[ids == self.unknown] = self.byte_ids[np.frombuffer(utf8_bytes, np.uint8)]
        return ids, lengths_to_offsets(widths)

    def decode(self, ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(self.unknown).to_numpy()
        flat_ids = np.where(
            (flat_ids < 0) | (flat_ids >= len(self.surfaces)), self.unknown, flat_ids
        )
        list_offsets = pa.array(
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), pa.int32()
        )
        pieces = pa.ListArray.from_arrays(
            list_offsets, self.surfaces.take(flat_ids), mask=ids.is_null()
        )
        texts = [
            (
                None
                if joined is None
                else joined.removeprefix(b" ").decode(errors="replace")
            )
            for joined in pc.binary_join(pieces, b"").to_pylist()
        ]
        return pa.array(texts, pa.string())


def _merge_table(vocab: dict[str, int], scores: np.ndarray) -> MergeTable:
    ranks = np.unique(-scores, return_inverse=True)[1] << POSITION_BITS
    merges = {pair: (0, NO_MERGE) for piece in vocab for pair in pairwise(piece)}
    for piece, piece_id in vocab.items():
        merges |= {
            (piece[:i], piece[i:]): (piece_id, ranks[piece_id])
            for i in range(1, len(piece))
        }
    merges_by_key = {
        vocab[left] * len(scores) + vocab[right]: merge
        for (left, right), merge in merges.items()
        if left in vocab and right in vocab
    }
    pieces, merge_ranks = map(np.array, zip(*merges_by_key.values(), (0, NO_MERGE)))
    return MergeTable(
        len(scores), pd.Index(np.array(list(merges_by_key))), pieces, merge_ranks
    )


def load_model(path: str | None = None) -> PieceModel:
    """Load a model file, by default ``DEFAULT_MODEL_FILE`` in ``$TOKENIZER_DIR``.

    Lossless encoding requires a BPE model with byte fallback and no input normalization.
    Any other model raises an error.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_FILE)
    processor = SentencePieceProcessor(model_file=path)
    all_ids = range(processor.get_piece_size())
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    # Key pieces by their decoded text, so a literal space marker in the input uses byte fallback.
    vocab = {
        processor.id_to_piece(id_).replace(_SPACE_MARK, " "): id_
        for id_ in all_ids
        if not any(is_special(id_) for is_special in special_checks)
    }

    characters = {ord(piece): id_ for piece, id_ in vocab.items() if len(piece) == 1}
    character_ids = np.full(max(characters) + 2, processor.unk_id())
    character_ids[list(characters)] = list(characters.values())
    surfaces = {id_: piece.encode() for piece, id_ in vocab.items()}
    surfaces |= {id_: bytes([byte]) for byte, id_ in enumerate(byte_ids)}
    surfaces[processor.unk_id()] = "\N{REPLACEMENT CHARACTER}".encode()
    model = PieceModel(
        _merge_table(vocab, np.array([processor.get_score(id_) for id_ in all_ids])),
        character_ids,
        np.array(byte_ids),
        processor.unk_id(),
        pa.array([surfaces.get(id_, b"") for id_ in all_ids], pa.binary()),
    )
    probe_ids = model.encode(pa.array([_PROBE_TEXT]), np.zeros(1, np.int64), 0.0)[
        0
    ].as_py()
    if processor.unk_id() in byte_ids or probe_ids != processor.encode(_PROBE_TEXT):
        raise ValueError(f"{path} is not a lossless byte-pair model.")
    return model


def encode_documents(
    docs: DataFrame,
    model: PieceModel,
    dropout: float = 0.1,
    seed: int = 0,
    keys: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Tokenize each row and return its ``keys``, ``piece_ids``, ``n_pieces`` and ``lossless``.

    The whole ``text`` is encoded, and each merge is skipped with probability ``dropout``. With a
    dropout of 0 the ids match SentencePiece's, except that literal space markers are encoded as
    bytes to preserve them. ``lossless`` is true if decoding the ids reproduces the text.

    Rows with the same keys (including nulls) and text get the same ids; add a column such as the
    epoch to ``keys`` to vary them. Null text gives null ids and empty text gives an empty array,
    both with 0 pieces. Empty input gives empty output, other columns are ignored, and no shuffle
    is required.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("The dropout is a probability.")
    schema = StructType(list(docs.select(*keys).schema)).add(
        "piece_ids", ArrayType(IntegerType())
    )
    names = schema.add("n_pieces", "long").add("lossless", "boolean").names

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch.columns[-1], _CHUNK_BYTES):
                *key_columns, hashes, texts = batch[chunk].columns
                ids = model.encode(texts, hashes.to_numpy(), dropout)
                counts = ids.value_lengths().fill_null(0).cast(pa.int64())
                lossless = pc.equal(model.decode(ids), texts).fill_null(True)
                yield pa.record_batch(
                    [*key_columns, ids, counts, lossless], names=names
                )

    key_hash = xxhash64(lit(seed).cast("long"), *keys).alias(
        unique_column_name(docs, "key")
    )
    text = col("text").alias(unique_column_name(docs, "text"))
    return docs.select(*keys, key_hash, text).mapInArrow(encode_batches, schema)


def decode_documents(encoded_docs: DataFrame, model: PieceModel) -> DataFrame:
    """Decode ``piece_ids`` into ``text``, adding or replacing it. A null array gives null text.

    Control ids produce no output. Null, unknown and out-of-vocabulary ids, as well as invalid
    UTF-8 bytes, decode to the replacement character.
    """

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return model.decode(ids)

    return encoded_docs.withColumn("text", decode("piece_ids"))
