"""Small synthetic inputs for the corpus tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCS_SCHEMA
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order with nulls last."""
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def tuples(df: DataFrame) -> list[tuple]:
    return sort_rows(map(tuple, df.collect()))


def read_sample_rows(
    data_dir: str, table_name: str = "documents", id_col: str = "doc_id"
) -> list[tuple]:
    """Read ``(id, text)`` pairs from a sample table without using Spark."""
    columns = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pydict()
    return list(zip(columns[id_col], columns["text"]))


def reference_tokenize(text: str | None) -> list[str]:
    """Split text into runs of ASCII alphanumeric and non-ASCII characters, lowercasing only A-Z."""
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def words(rng: random.Random, count: int, vocab_size: int = 5000) -> list[str]:
    """Sample words from a Zipf-like distribution: a few are very frequent and most are rare."""
    return [f"w{int(vocab_size ** rng.random())}" for _ in range(count)]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Build synthetic edge-case documents.

    Includes nulls in each column, blank and very long texts, duplicates and column name conflicts.
    """
    rng = random.Random(7)

    def generate_text(word_count: int) -> str:
        return " ".join("".join(rng.choices("etaoins", k=4)) for _ in range(word_count))

    duplicate_text = generate_text(200)
    rows = [
        *[(doc_id, duplicate_text, "en", "src1", 999) for doc_id in (0, 0, 1)],
        (2, f"{duplicate_text} end", "en", "src10", 1003),
        (3, None, "en", "src1", None),
        (4, "", None, None, 0),
        (5, " \t\n", "de", "src16", 3),
        (6, generate_text(200), None, "src1", 999),
        (7, generate_text(200), "en", None, 999),
        (50, generate_text(30_000), "en", "src1", 149_999),
        (None, generate_text(200), "en", "src2", 999),
        (None, None, None, None, None),
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    return with_conflicting_columns(table(spark, rows, schema))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names conflict with those the operators use."""
    names = "count digest domain epoch path size score shard tokens _row _drawn _domain _key"
    return df.withColumns(dict.fromkeys(names.split(), lit("mine")))


def splitmix(value: int) -> int:
    """Apply the SplitMix64 finalizer using pure Python integer arithmetic."""
    value %= 2**64
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1)):
        value = (value ^ value >> shift) * factor % 2**64
    return value
