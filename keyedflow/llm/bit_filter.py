"""Sets of 64-bit hashes as one bit per range of hashes: never wrong about a member."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

#: Bits of the largest filter (256 MB); a larger set fills it more, and it lets more through.
MAX_LOG_SIZE = 31
#: Bits that one task sets at a time.
LOG_BLOCK = 16


@dataclass
class BitFilter:
    """``2 ** log_size`` bits; a hash belongs to the bit that its leading digits name."""

    bits: np.ndarray
    log_size: int

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """True where a hash may be in the set; never false for one that is."""
        slot = hashes >> np.uint64(64 - self.log_size)
        return (self.bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def log_size_for(members: int, room: int) -> int:
    """Size of a filter with about ``room`` bits for each member, within the bounds."""
    return int(np.clip(np.ceil(np.log2(members * room + 1)), LOG_BLOCK, MAX_LOG_SIZE))


def packed_bits(chosen: np.ndarray) -> bytes:
    """One block of a filter, from a true or false for each of its bits."""
    return np.packbits(chosen, bitorder="little").tobytes()


def gathered(blocks: DataFrame, log_size: int) -> BitFilter:
    """The filter of the rows (block, bits); its size bounds what reaches Spark's driver."""
    bits = np.zeros(1 << (log_size - 3), np.uint8)
    for row in blocks.select("block", "bits").toLocalIterator():
        at = row["block"] << (LOG_BLOCK - 3)
        bits[at : at + (1 << (LOG_BLOCK - 3))] = np.frombuffer(row["bits"], np.uint8)
    return BitFilter(bits, log_size)
