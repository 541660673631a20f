"""Exact sums of 64-bit integers without allocating a decimal per row.

Each value is split into three *limbs* of at most 22 bits. Each limb is summed as a long, which
supports two trillion rows without overflow, and the three sums are then recombined.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, shiftleft, shiftright, when

from flowslice.functions.columns import ColumnOrName, as_column, int_div, to_decimal

LIMBS = ["_low", "_middle", "_high"]

_BITS = 22
_MASK = (1 << _BITS) - 1
_HIGH_LIMIT = 1 << (63 - 2 * _BITS)


def split_into_limbs(column: ColumnOrName) -> list[Column]:
    """Split a long into low, middle and high limbs. Only the high limb is signed."""
    low = as_column(column)
    middle = shiftright(column, _BITS)
    return [
        low.bitwiseAND(_MASK),
        middle.bitwiseAND(_MASK),
        shiftright(column, 2 * _BITS),
    ]


def limbs_to_long(low: Column, middle: Column, high: Column) -> Column:
    """Combine three limb sums into a long, returning null on overflow."""
    middle = middle + shiftright(low, _BITS)
    high = high + shiftright(middle, _BITS)
    lower_bits = shiftleft(middle.bitwiseAND(_MASK), _BITS) + low.bitwiseAND(_MASK)
    return when(
        high.between(-_HIGH_LIMIT, _HIGH_LIMIT - 1),
        shiftleft(high, 2 * _BITS) + lower_bits,
    )


def decimal_to_limbs(total: ColumnOrName) -> list[Column]:
    """Convert a decimal total to three limb sums for further aggregation."""
    remainder = (as_column(total) % (1 << 2 * _BITS)).cast("long")
    return [remainder, lit(0), int_div(total, 1 << 2 * _BITS)]


def limbs_to_decimal(low: Column, middle: Column, high: Column) -> Column:
    """Combine three limb sums into a decimal, using decimal arithmetic only on long overflow."""
    decimal_total = (to_decimal(high) * (1 << _BITS) + to_decimal(middle)) * (
        1 << _BITS
    ) + to_decimal(low)
    return coalesce(to_decimal(limbs_to_long(low, middle, high)), decimal_total)
