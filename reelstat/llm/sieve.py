"""Bitmaps of hashes, of bounded size, that spare a shuffle most rows without a match."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Most bits of a bitmap: 8 MB, however many hashes there are.
BITS = 1 << 26


def bitmap(hashes: DataFrame, column: str) -> np.ndarray:
    """A bitmap of 64-bit hashes; a larger number of them lets more others through, but none is missed."""
    bits = min(BITS, 1 << max(16, (16 * hashes.count()).bit_length()))
    at = F.col(column).bitwiseAND(F.lit(bits - 1))
    # The last six bits say which bit of a 64-bit slot it is.
    slots = hashes.select(F.shiftright(at, 6).alias("slot"), F.expr(f"shiftleft(1L, cast({column} & 63 as int))").alias("bit"))
    found = slots.groupBy("slot").agg(F.bit_or("bit").alias("bits")).toArrow()
    out = np.zeros(bits // 64, np.uint64)
    out[found["slot"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return out


def holds(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of ``hashes`` the bitmap lets through."""
    at = hashes & np.uint64(64 * len(sieve) - 1)
    return (sieve[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63)) & np.uint64(1)).astype(bool)
