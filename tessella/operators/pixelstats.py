"""Pixel-level statistics reduced per task before the shuffle.

Per-pixel facts (byte histograms, channel moments, per-class sums) would be
thousands of rows per image if exploded. Each task instead reduces its Arrow
batches with NumPy into a handful of partial rows keyed by group, and Spark
adds the partials up by key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tessella.functions.arrow import binary_rows, matrix_to_list, row_parts
from tessella.operators.reduce import sum_arrays_by_key
from tessella.sources.records import COPY_WEIGHT, RECORD_BYTES

PLANE = 1024


def _pixels(batch) -> np.ndarray:
    raw, _ = binary_rows(batch.column("payload"), RECORD_BYTES)
    return raw[:, 1:]


def _value_counts(df: DataFrame, schema: str, count) -> DataFrame:
    """Histograms of copy-weighted rows by split.

    ``count`` takes (rows, 3,072) pixel bytes and returns {channel: counts by value}; channel is
    None if the counts have no channel. Each task sends one row for each value it has seen.
    """
    def run(batches):
        acc: dict = {}
        for b in (part for batch in batches for part in row_parts(batch)):
            splits, weights = np.asarray(b.column("split").to_pylist(), dtype=object), b.column(COPY_WEIGHT).to_numpy()
            for split, weight in set(zip(splits, weights.tolist())):
                for channel, found in count(_pixels(b)[(splits == split) & (weights == weight)]).items():
                    acc[split, channel] = acc.get((split, channel), 0) + weight * found
        for (split, channel), h in acc.items():
            values = np.flatnonzero(h)
            columns = {"split": [split] * len(values), "channel": pa.array([channel] * len(values), pa.int32()),
                       "value": pa.array(values.astype(np.int32)), "count": pa.array(h[values].astype(np.int64))}
            yield pa.RecordBatch.from_pydict({k: v for k, v in columns.items() if k in keys or k == "count"})

    keys = [c.split()[0] for c in schema.split(", ")]
    partial = df.select("split", COPY_WEIGHT, "payload").mapInArrow(run, f"{schema}, count bigint")
    return partial.groupBy(*keys).agg(F.sum("count").cast("bigint").alias("count")).where("count > 0")


def byte_histogram(df: DataFrame) -> DataFrame:
    """Counts of each byte value per split and channel over copy-weighted rows."""
    def count(px: np.ndarray) -> dict:
        return {c: np.bincount(px[:, c * PLANE:(c + 1) * PLANE].reshape(-1), minlength=256) for c in range(3)}

    return _value_counts(df, "split string, channel int, value int", count)


def gray_histogram(df: DataFrame) -> DataFrame:
    """Counts of each gray value per split over copy-weighted rows, in thousandths."""
    def count(px: np.ndarray) -> dict:
        red, green, blue = px.reshape(-1, 3, PLANE).transpose(1, 0, 2).astype(np.int32)
        return {None: np.bincount((299 * red + 587 * green + 114 * blue).reshape(-1), minlength=255_001)}

    return _value_counts(df, "split string, value int", count)


def partial_class_sums(batches, keys: list[str]) -> dict[tuple, np.ndarray]:
    """Per key group: the weighted sums of the 3,072 pixel values, then of the weights."""
    acc: dict = {}
    for b in (part for batch in batches for part in row_parts(batch)):
        px = _pixels(b).astype(np.float64).reshape(-1, 3, PLANE).transpose(0, 2, 1).reshape(-1, 3 * PLANE)
        weights = b.column(COPY_WEIGHT).to_numpy().astype(np.float64)
        groups: dict = {}
        for i, key in enumerate(zip(*(b.column(k).to_pylist() for k in keys))):
            groups.setdefault(key, []).append(i)
        for key, rows in groups.items():
            acc[key] = acc.get(key, 0) + np.append(weights[rows] @ px[rows], weights[rows].sum())
    return acc


def class_pixel_sums(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key group of copy-weighted rows: n and the summed 3,072 pixel values in (y, x, c) order."""
    schema = T.StructType([*(df.schema[k] for k in keys), T.StructField("v", T.ArrayType(T.DoubleType()))])
    arrow_schema = to_arrow_schema(schema)

    def run(batches):
        acc = partial_class_sums(batches, keys)
        if acc:
            data = dict(zip(keys, map(list, zip(*acc)))) | {"v": matrix_to_list(np.vstack(list(acc.values())))}
            yield pa.RecordBatch.from_pydict(data, schema=arrow_schema)

    sums = sum_arrays_by_key(df.select(*keys, COPY_WEIGHT, "payload").mapInArrow(run, schema), keys)
    n = F.element_at("v", -1).cast("bigint")
    return sums.select(*keys, n.alias("n"), F.slice("v", 1, 3 * PLANE).alias("sum")).where("n > 0")
