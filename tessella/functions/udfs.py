"""Arrow UDFs built from featurizers: vectorized Python, one batch at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessella.functions.arrow import matrix_to_list
from tessella.functions.featurizers import Featurizer

DOUBLE_ARRAY = T.ArrayType(T.DoubleType())


def _per_part(featurizer: Featurizer, out_type, make) -> Column:
    """``make`` of each feature matrix as a column; input and output are held in parts, not whole batches."""
    names = list(featurizer.columns)

    @F.arrow_udf(out_type)
    def _made(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            for part in featurizer.parts(pa.RecordBatch.from_arrays(rows.flatten(), names=names)):
                yield make(featurizer.matrix(part))

    return _made(F.struct(*names))


def feature_column(featurizer: Featurizer) -> Column:
    """The featurizer's output as an ``array<double>`` column."""
    return _per_part(featurizer, DOUBLE_ARRAY, matrix_to_list)


def score_column(featurizer: Featurizer, weights_broadcast) -> Column:
    """Class scores x W as ``array<double>``, W read from a broadcast variable."""
    return _per_part(featurizer, DOUBLE_ARRAY, lambda x: matrix_to_list(x @ weights_broadcast.value))


def nearest_centre_column(featurizer: Featurizer, centres_broadcast) -> Column:
    """struct<prediction int, distance double>: nearest centre by squared distance.

    Ties go to the lower centre index (``argmin`` keeps the first minimum).
    """
    out_type = T.StructType(
        [T.StructField("prediction", T.IntegerType()), T.StructField("distance", T.DoubleType())]
    )

    def _nearest(x: np.ndarray) -> pa.Array:
        idx, dist = nearest(x, centres_broadcast.value)
        return pa.StructArray.from_arrays(
            [pa.array(idx.astype(np.int32)), pa.array(dist)], names=["prediction", "distance"]
        )

    return _per_part(featurizer, out_type, _nearest)


def squared_distances(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Exact squared Euclidean distances (n, k), computed by differences.

    Differences rather than the |x|^2 - 2xc + |c|^2 expansion keep distances
    between identical vectors exactly 0, which decides ties reproducibly.
    """
    out = np.empty((x.shape[0], c.shape[0]))
    for j in range(c.shape[0]):
        d = x - c[j]
        out[:, j] = np.einsum("ij,ij->i", d, d)
    return out


def nearest(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest centre (the lower one of equals) and the squared distance, both as by differences."""
    if not len(c):
        return np.zeros(len(x), dtype=np.int64), np.zeros(len(x))
    idx, _ = nearest_only(x, c)
    d = x - c[idx]
    return idx, np.einsum("ij,ij->i", d, d)


def nearest_only(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, None]:
    """The index that ``nearest`` gives, without distances.

    One matrix product rules out most centres. Rows where its rounding leaves more than one are decided
    by differences.
    """
    if not len(c):
        return np.zeros(len(x), dtype=np.int64), None
    xx, cc = np.einsum("ij,ij->i", x, x), np.einsum("ij,ij->i", c, c)
    rough = xx[:, None] + cc - 2.0 * (x @ c.T)
    rounding = 8 * (x.shape[1] + 1) * np.finfo(np.float64).eps * (xx + cc.max())
    near = ~(rough > (rough.min(axis=1) + rounding)[:, None])
    idx = np.argmax(near, axis=1)
    unclear = np.flatnonzero(near.sum(axis=1) != 1)
    if len(unclear):
        idx[unclear] = np.argmin(squared_distances(x[unclear], c), axis=1)
    return idx, None


def nearest_by_products(x: np.ndarray, c: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As ``nearest``, from one matrix product; distances within 1e-9 of the least count as ties."""
    d = np.maximum((x * x).sum(1)[:, None] + (c * c).sum(1) - 2.0 * (x @ c.T), 0.0)
    least = d.min(axis=1)
    return np.argmax(d <= (least * (1 + 1e-9))[:, None], axis=1), least
