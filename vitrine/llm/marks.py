"""A bit array of fixed size that tells which 64-bit hashes a table may hold.

Hashes with the same lowest bits share a mark, so a hash may be marked by mistake, but none of the
table is ever missed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARK_BITS = 28


def marks_of(found: DataFrame, column: str) -> np.ndarray:
    """Set the bits of all values in the long ``column`` of ``found``; 32 MB at any number of rows."""
    slot = F.col(column).bitwiseAND((1 << MARK_BITS) - 1)
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    # No more rows than there are groups of 64 marks.
    table = found.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << MARK_BITS - 6, np.uint64)
    bits[table["at"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return bits


def may_hold(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the table."""
    slot = hashes & np.uint64((1 << MARK_BITS) - 1)
    return (bits[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
