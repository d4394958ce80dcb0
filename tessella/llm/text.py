"""Words, word windows and narrow lookups shared by the text jobs.

Words are runs of anything but ASCII white space. Texts travel as UTF-8 bytes, so ill-formed
strings pass through unharmed.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tessella.sources.tables import stored

SPACES = b" \t\n\v\f\r"
BROADCAST_ROWS = 500_000  # rows of a narrow lookup table that every executor may hold
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xFF51AFD7ED558CCD)


def word_hashes(text: bytes | None) -> np.ndarray:
    """A 64-bit hash of each word, in text order; a null text has no words."""
    words = (text or b"").split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` consecutive words; none if there are fewer words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    out = np.zeros(count, np.uint64)
    for i in range(size):
        out = out * _STEP + words[i : i + count]
    out ^= out >> np.uint64(33)
    out *= _MIX
    return out ^ (out >> np.uint64(29))


def lookup(table: DataFrame) -> DataFrame:
    """A narrow stored table, marked for broadcast if it has at most BROADCAST_ROWS rows."""
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def lookup_join(rows: DataFrame, table: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Join ``rows`` with a narrow lookup table that has one row per key.

    The table is stored first. Up to BROADCAST_ROWS rows it is sent to all executors and
    ``rows`` stay where they are. A longer table meets them in a shuffled join, both of whose
    sides Spark can split when a key is hot.
    """
    return rows.join(lookup(stored(table, "lookup")), on, how)
