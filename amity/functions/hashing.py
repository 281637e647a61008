"""Repeatable pseudo-random numbers from column values."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def unit_hash(*cols) -> Column:
    """A number in [0, 1) with 53 bits, so that samples of any rate can be drawn from any table."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 11) / F.lit(float(1 << 53))
