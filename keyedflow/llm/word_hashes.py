"""Split UTF-8 text into words and hash every word, without a Python step per word.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return. Its hash is a polynomial over its bytes, read off
a running sum, so that a text costs a few array passes whatever its word count.
Long texts are worked through in pieces that end between words.
"""

from __future__ import annotations

from functools import cache

import numpy as np

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


@cache
def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def is_space(raw: np.ndarray) -> np.ndarray:
    """True where a byte separates words."""
    return (raw == 32) | ((raw - np.uint8(9)) < 5)


def _pieces(text: bytes):
    """(offset, end) of consecutive pieces, each cut after a separator where there is one."""
    at = 0
    while at < len(text):
        end = min(len(text), at + PIECE_BYTES)
        while end < len(text) and text[end - 1] not in b" \t\n\v\f\r":
            end += 1
        yield at, end
        at = end


def words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Byte offset, end offset and 64-bit hash of every word of ``text``."""
    starts, ends, hashes = [], [], []
    for at, end in _pieces(text):
        raw = np.frombuffer(text, np.uint8, end - at, at)
        edges = np.flatnonzero(np.diff(is_space(raw), prepend=True, append=True))
        s, e = edges[::2], edges[1::2]
        size = PIECE_BYTES if len(raw) <= PIECE_BYTES else 1 << (len(raw) - 1).bit_length()
        total = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum((raw + np.uint64(1)) * _powers(_BASE, size)[: len(raw)], out=total[1:])
        inverse = _powers(pow(_BASE, -1, 1 << 64), size)
        starts.append(s + at)
        ends.append(e + at)
        hashes.append(mix((total[e] - total[s]) * inverse[s]) if len(s) else np.empty(0, np.uint64))
    if not starts:
        none = np.empty(0, np.int64)
        return none, none, np.empty(0, np.uint64)
    return np.concatenate(starts), np.concatenate(ends), np.concatenate(hashes)


def window_hashes(symbols: np.ndarray, size: int, base: int = 0xD6E8FEB86659FD93) -> np.ndarray:
    """One hash for each run of ``size`` consecutive symbols, by the run's first position."""
    n = len(symbols) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    room = max(PIECE_BYTES, 1 << len(symbols).bit_length())
    total = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(symbols * _powers(base, room)[: len(symbols)], out=total[1:])
    return mix((total[size:] - total[:-size]) * _powers(pow(base, -1, 1 << 64), room)[:n])
