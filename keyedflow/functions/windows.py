"""Window sizes.

All windows are half-open ``[start, start + size)`` with ``start`` a multiple of
the slide since 1970-01-01 UTC, which is what Spark's ``window`` function
computes. Sizes are duration strings such as ``"3 seconds"``.
"""

from __future__ import annotations

_UNIT_MS = {
    "millisecond": 1,
    "second": 1000,
    "minute": 60_000,
    "hour": 3_600_000,
    "day": 86_400_000,
}


def duration_ms(duration: str) -> int:
    """Milliseconds in a simple duration string such as '10 seconds' or '1 day'."""
    amount, unit = duration.split()
    return int(amount) * _UNIT_MS[unit.lower().rstrip("s")]
