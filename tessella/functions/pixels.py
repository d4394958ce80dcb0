"""Column functions over record payloads: decoded images, gray vectors, byte facts."""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessella.functions.arrow import binary_rows
from tessella.functions.featurizers import ColourPixels, GrayPixels
from tessella.functions.udfs import feature_column
from tessella.sources.records import IMAGE_CHANNELS, IMAGE_SIDE, RECORD_BYTES

IMAGE_TYPE = T.StructType(
    [
        T.StructField("height", T.IntegerType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("channels", T.IntegerType()),
        T.StructField("data", T.ArrayType(T.DoubleType())),
    ]
)


def image_struct(data: Column, height, width, channels) -> Column:
    def lit(v):
        return F.lit(v) if isinstance(v, int) else v

    return F.struct(
        lit(height).cast("int").alias("height"),
        lit(width).cast("int").alias("width"),
        lit(channels).cast("int").alias("channels"),
        data.alias("data"),
    )


def decoded_image(payload: str = "payload") -> Column:
    """The payload as a 32x32x3 image struct, pixel (y, x, c) at (32y + x)*3 + c."""
    return image_struct(feature_column(ColourPixels(payload)), IMAGE_SIDE, IMAGE_SIDE, IMAGE_CHANNELS)


def gray_features(payload: str = "payload") -> Column:
    """The 1,024 gray values of a payload, row-major."""
    return feature_column(GrayPixels(payload))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def payload_bytes(payload: pa.Array) -> pa.Array:
    """All payload bytes as unsigned ints (label byte first)."""
    arr = payload.combine_chunks() if isinstance(payload, pa.ChunkedArray) else payload
    return pa.array(
        [None if b is None else np.frombuffer(b, np.uint8).astype(np.int32).tolist() for b in arr.to_pylist()],
        type=pa.list_(pa.int32()),
    )


@F.arrow_udf(T.IntegerType())
def constant_pixel(payload: pa.Array) -> pa.Array:
    """The common value of the 3,072 pixel bytes when all are equal, else null."""
    raw, mask = binary_rows(payload, RECORD_BYTES)
    px = raw[:, 1:]
    flat = (px == px[:, :1]).all(axis=1) & mask
    return pa.array(np.where(flat, px[:, 0], 0).astype(np.int32), mask=~flat)


@F.arrow_udf(T.BinaryType())
def gray_digest(payload: pa.Array) -> pa.Array:
    """A digest of the exact gray vector: equal for payloads of equal gray values."""
    raw, _ = binary_rows(payload, RECORD_BYTES)
    red, green, blue = raw[:, 1:].reshape(len(raw), 3, -1).transpose(1, 0, 2).astype(np.int32)
    return pa.array([hashlib.md5(row.tobytes()).digest() for row in 299 * red + 587 * green + 114 * blue], pa.binary())
