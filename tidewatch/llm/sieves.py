"""Sieves: bitmaps of a set's hashes, small enough to send to every worker.

A sieve says "surely not" or "perhaps".  It spares the shuffle most rows that
could match nothing; what passes is still decided exactly afterwards.  Its
size follows the set up to a fixed bound, beyond which it only lets more pass.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2 ** 29 bits are 64 MB.
MOST_BITS = 29


def build_sieve(df: DataFrame, column: str, expected: int) -> Broadcast:
    """The sieve of a column of 64-bit hashes, of which about ``expected`` are distinct."""
    bits = min(max(int(expected).bit_length() + 3, 16), MOST_BITS)
    slot = F.col(column).bitwiseAND(F.lit((1 << bits) - 1))
    words = df.select(slot.alias("slot")).selectExpr("shiftright(slot, 6) word",
                                                     "shiftleft(1L, cast(slot & 63L as int)) bit")
    found = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toPandas()
    sieve = np.zeros(1 << bits - 6, np.int64)
    sieve[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return df.sparkSession.sparkContext.broadcast(sieve)


def may_hold(sieve: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes the sieve lets pass."""
    hashes = hashes.view(np.int64)
    slot = hashes & np.int64(len(sieve) * 64 - 1)
    return (sieve[slot >> 6] >> (slot & 63)) & 1 == 1
