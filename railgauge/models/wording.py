"""Tokenization of alert headers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, lower, regexp_extract_all


def words(header: Column) -> Column:
    """Tokenize a header into lowercase words, dropping numbers and punctuation."""
    return regexp_extract_all(lower(header), lit(r"\p{L}+(?:['-]\p{L}+)*+"), 0)
