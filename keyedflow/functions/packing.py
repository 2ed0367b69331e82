"""Pack an (int, long) pair into one sortable number.

``min`` over a struct forces Spark onto a sort-based aggregate; ``min`` over a
``decimal(32, 0)`` stays in the hash aggregate with map-side combining. The
pair ``(hi, lo)`` becomes ``hi * 2^64 + (lo + 2^63)``, which orders exactly as
the pair does, so "least ``hi``, then least ``lo``" is one ``min``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_64 = "18446744073709551616"
_TWO_63 = "9223372036854775808"


def _dec(text: str, precision: int) -> Column:
    return F.lit(text).cast(f"decimal({precision},0)")


def pack_int_long(hi: Column, lo: Column) -> Column:
    """Order-preserving packing of an int and a long; null if either is null."""
    return hi.cast("decimal(10,0)") * _dec(_TWO_64, 20) + (
        lo.cast("decimal(20,0)") + _dec(_TWO_63, 20)
    )


def unpack_hi(packed: Column) -> Column:
    """The int half of ``pack_int_long``."""
    return F.floor(packed / _dec(_TWO_64, 20)).cast("int")


def unpack_lo(packed: Column) -> Column:
    """The long half of ``pack_int_long``."""
    hi = F.floor(packed / _dec(_TWO_64, 20))
    return (packed - hi * _dec(_TWO_64, 20) - _dec(_TWO_63, 20)).cast("long")
