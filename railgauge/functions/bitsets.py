"""Integer bitsets, stored as a block index and a 64-bit word per row.

Grouping by ``block_index`` and aggregating ``bit_mask`` with ``bit_or`` deduplicates values in a
fixed-size buffer, and leaves up to 64 times fewer rows to join than one row per value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, shiftright


def block_index(value: Column) -> Column:
    """Return the index of the block of 64 consecutive integers that contains ``value``."""
    return shiftright(value, 6)


def bit_mask(value: Column) -> Column:
    """Return a 64-bit mask with only the bit for ``value`` set."""
    return call_function("shiftleft", lit(1).cast("long"), value.bitwiseAND(63))


def is_bit_set(word: Column, value: Column) -> Column:
    """Return whether the bit for ``value`` is set in its block's ``word``."""
    return word.bitwiseAND(bit_mask(value)) != 0
