"""Exact integer sets stored as bitmaps, with one row per block of 64 consecutive values.

Dense values, such as week indices or sequential ids, compress by up to 64x. Unlike
`F.collect_set`, `F.bit_or` can union these sets on Spark's fast hash aggregation path.
"""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, getbit, lit, pmod, shiftright, when

_BLOCK_BITS = 6
BLOCK_SIZE = 2**_BLOCK_BITS


def block_index(value: Column | str) -> Column:
    """Return the index of the block containing `value`."""
    return shiftright(value, _BLOCK_BITS)


def bit_mask(value: Column | str) -> Column:
    """Return the single-bit mask for `value` within its block."""
    offset = pmod(value, lit(BLOCK_SIZE)).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), offset)


def has_bit(bitmap: Column | str, offset: Column) -> Column:
    """Return whether the bit at `offset` is set, or null if the offset is outside the block."""
    return when(offset.between(0, BLOCK_SIZE - 1), getbit(bitmap, offset) == 1)
