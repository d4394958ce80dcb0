"""Exact and near duplicate detection over record pixels.

Exact copies share the SHA-256 digest of their 3,072 pixel bytes. Near copies
(every byte within +-3) are found by locality-sensitive blocking: each
distinct content gets band keys from randomly offset, quantized block means
with the image mean removed (so a uniform brightness shift keeps its keys);
contents that share a band key are candidates, and every candidate pair is
verified byte by byte before it is reported.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessella.functions.arrow import binary_rows
from tessella.sources.records import RECORD_BYTES

BANDS = 24  # band keys per content
BAND_WIDTH = 24  # block means per band
BUCKET = 8.0  # quantization step of a block mean
MAX_NEAR = 3  # largest per-byte difference of a near pair


def _band_plan(seed: int = 7):
    rng = np.random.default_rng(seed)
    positions = np.stack([rng.choice(192, BAND_WIDTH, replace=False) for _ in range(BANDS)])
    offsets = rng.uniform(0, BUCKET, size=(BANDS, BAND_WIDTH + 1))
    return positions, offsets


def block_signature(raw: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(n, 192) 4x4 block means of each plane minus that plane's mean, and (n,) image means.

    A near pair's image means differ by at most 3, so the mean, bucketed with
    a random offset per band, separates contents of different brightness
    (for example flat images) without losing near pairs.
    """
    px = raw.reshape(-1, 3, 8, 4, 8, 4).astype(np.float64)
    blocks = px.mean(axis=(3, 5)).reshape(-1, 3, 64)
    means = blocks.mean(axis=(1, 2))
    blocks -= blocks.mean(axis=2, keepdims=True)
    return blocks.reshape(-1, 192), means


def band_keys_column(payload: str = "payload"):
    positions, offsets = _band_plan()

    @F.arrow_udf(T.ArrayType(T.LongType()))
    def _keys(p: pa.Array) -> pa.Array:
        raw, _ = binary_rows(p, RECORD_BYTES)
        sig, means = block_signature(raw[:, 1:])
        keys = np.empty((sig.shape[0], BANDS), dtype=np.int64)
        for b in range(BANDS):
            q = np.floor((sig[:, positions[b]] + offsets[b, :BAND_WIDTH]) / BUCKET).astype(np.int64)
            level = np.floor((means + offsets[b, BAND_WIDTH]) / BUCKET).astype(np.int64)
            h = np.full(sig.shape[0], b * 1_000_003, dtype=np.int64) + level
            for j in range(BAND_WIDTH):
                h = h * np.int64(1_000_000_007) + q[:, j]
            keys[:, b] = h
        offs = np.arange(0, (sig.shape[0] + 1) * BANDS, BANDS, dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(offs), pa.array(keys.reshape(-1)))

    return _keys(F.col(payload))


@F.arrow_udf(T.IntegerType())
def max_byte_difference(a: pa.Array, b: pa.Array) -> pa.Array:
    """Largest absolute difference between the pixel bytes of two payloads."""
    ra, _ = binary_rows(a, RECORD_BYTES)
    rb, _ = binary_rows(b, RECORD_BYTES)
    d = np.abs(ra[:, 1:].astype(np.int16) - rb[:, 1:].astype(np.int16)).max(axis=1)
    return pa.array(d.astype(np.int32))


def near_content_pairs(contents: DataFrame) -> DataFrame:
    """Pairs (digest_a < digest_b) of distinct contents within +-3 on every byte.

    ``contents`` holds one row per digest with a representative payload.
    Candidates come from shared band keys; only candidates are verified.
    """
    keyed = contents.select("digest", F.posexplode(band_keys_column()).alias("band", "key"))
    a = keyed.select(F.col("digest").alias("da"), "band", "key")
    b = keyed.select(F.col("digest").alias("db"), "band", "key")
    cand = a.join(b, ["band", "key"]).where(F.col("da") < F.col("db")).select("da", "db").distinct()
    pa_ = contents.select(F.col("digest").alias("da"), F.col("payload").alias("pa"))
    pb_ = contents.select(F.col("digest").alias("db"), F.col("payload").alias("pb"))
    checked = cand.join(pa_, "da").join(pb_, "db").withColumn("max_diff", max_byte_difference("pa", "pb"))
    return checked.where((F.col("max_diff") >= 1) & (F.col("max_diff") <= MAX_NEAR)).select("da", "db", "max_diff")


