"""Checksums for comparing two sets of rows without joining them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, count, isnull, xxhash64


def rows_digest(columns: Sequence[str]) -> Column:
    """Build an aggregate checksum that is sensitive to duplicates but not to order or partitioning.

    It combines the row count with the sum of the 64-bit row hashes. Spark's hash skips nulls, so
    each column's null indicator is hashed as well.
    """
    row_hash = xxhash64(*columns, *map(isnull, columns))
    return concat_ws("/", count("*"), F.sum(row_hash.cast("decimal(28, 0)")))
