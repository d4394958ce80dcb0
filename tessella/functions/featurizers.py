"""Featurizers: picklable recipes that turn an Arrow batch into a feature matrix.

Fits, scoring and clustering take a featurizer instead of a materialized
feature column, so that decoding and featurizing happen inside the same
Python stage as the matrix work: payloads cross from the JVM once, and wide
intermediate features never enter Spark rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa

from tessella.functions import kernels
from tessella.functions.arrow import binary_rows, list_rows, row_parts
from tessella.sources.records import PIXEL_BYTES, RECORD_BYTES


class Featurizer:
    """Base class: ``columns`` are read from the batch, ``matrix`` builds (n, d)."""

    columns: tuple[str, ...] = ()

    def matrix(self, batch: pa.RecordBatch) -> np.ndarray:
        raise NotImplementedError

    def parts(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """The batch in parts whose matrices fit in memory."""
        yield from row_parts(batch)

    def width(self) -> int | None:
        return None


@dataclass(frozen=True)
class GrayPixels(Featurizer):
    """1,024 gray values 0.299R + 0.587G + 0.114B of a record payload, row-major."""

    payload: str = "payload"

    @property
    def columns(self):
        return (self.payload,)

    def matrix(self, batch):
        raw, _ = binary_rows(batch.column(self.payload), RECORD_BYTES)
        return kernels.gray_from_planes(raw[:, 1:])

    def width(self):
        return PIXEL_BYTES // 3


@dataclass(frozen=True)
class ColourPixels(Featurizer):
    """3,072 pixel values of a record payload in (y, x, c) order."""

    payload: str = "payload"

    @property
    def columns(self):
        return (self.payload,)

    def images(self, batch) -> np.ndarray:
        raw, _ = binary_rows(batch.column(self.payload), RECORD_BYTES)
        return kernels.planar_to_images(raw[:, 1:])

    def matrix(self, batch):
        imgs = self.images(batch)
        return imgs.reshape(imgs.shape[0], -1)

    def width(self):
        return PIXEL_BYTES


@dataclass(frozen=True)
class ArrayColumn(Featurizer):
    """An existing array column, widened to double."""

    column: str = "features"
    size: int | None = None

    @property
    def columns(self):
        return (self.column,)

    def matrix(self, batch):
        mat, mask = list_rows(batch.column(self.column), self.size)
        if not mask.all():
            raise ValueError(f"column {self.column!r} holds null or mixed-length vectors")
        return mat

    def width(self):
        return self.size


@dataclass(frozen=True)
class TileImages(Featurizer):
    """Images of one fixed shape from a tile ``image`` struct column."""

    height: int
    width_px: int
    channels: int
    column: str = "image"

    @property
    def columns(self):
        return (self.column,)

    def images(self, batch) -> np.ndarray:
        img = batch.column(self.column)
        if isinstance(img, pa.ChunkedArray):
            img = img.combine_chunks()
        size = self.height * self.width_px * self.channels
        mat, mask = list_rows(img.field("data"), size)
        if not mask.all():
            raise ValueError("tile batch holds images of another shape")
        return mat.reshape(-1, self.height, self.width_px, self.channels)

    def matrix(self, batch):
        imgs = self.images(batch)
        return imgs.reshape(imgs.shape[0], -1)

    def width(self):
        return self.height * self.width_px * self.channels


@dataclass(frozen=True)
class ConvFeatures(Featurizer):
    """Normalized correlation -> symmetric rectification -> sum pooling -> flatten."""

    filters: np.ndarray = field(compare=False)
    alpha: float = 0.25
    pool_size: int = 14
    pool_stride: int = 13
    normalize: bool = True
    var_const: float = 10.0
    floor: float = 0.0
    source: Featurizer = field(default_factory=ColourPixels)
    whitener: tuple | None = field(default=None, compare=False)  # (W, mu) from fit_zca
    kind: type = np.float64  # of the filter responses and the features

    @property
    def columns(self):
        return self.source.columns

    def matrix(self, batch):
        imgs = self.source.images(batch)
        return kernels.conv_pooled(
            imgs, self.filters, self.alpha, self.pool_size, self.pool_stride,
            self.normalize, self.var_const, self.floor, whitener=self.whitener, kind=self.kind,
        )

    def out_shape(self, height: int, width: int) -> tuple[int, int, int]:
        p = self.filters.shape[1]
        oh = len(kernels.pool_starts(height - p + 1, self.pool_size, self.pool_stride))
        ow = len(kernels.pool_starts(width - p + 1, self.pool_size, self.pool_stride))
        return oh, ow, 2 * self.filters.shape[0]


@dataclass(frozen=True)
class ImagePatches(Featurizer):
    """Every normalized (optionally whitened) p x p patch of an image: one matrix row per patch, not per image."""

    p: int = 6
    var_const: float = 10.0
    source: Featurizer = field(default_factory=ColourPixels)
    whitener: tuple | None = field(default=None, compare=False)  # (W, mu) from fit_zca

    @property
    def columns(self):
        return self.source.columns

    def parts(self, batch):
        yield from row_parts(batch, 2)  # their patches take 1.3 MB and stay in the processor's cache

    def grid(self, batch) -> np.ndarray:
        """The patches as (images, rows, columns, values)."""
        pt = kernels.normalize_patches(kernels.patches(self.source.images(batch), self.p), self.var_const)
        if self.whitener is None:
            return pt
        w, mu = self.whitener
        return (pt - mu) @ w

    def matrix(self, batch):
        pt = self.grid(batch)
        return pt.reshape(-1, pt.shape[-1])


@dataclass(frozen=True)
class Standardized(Featurizer):
    """(x - mean) / scale per column, on top of another featurizer."""

    inner: Featurizer
    mean: np.ndarray = field(compare=False)
    scale: np.ndarray = field(compare=False)

    @property
    def columns(self):
        return self.inner.columns

    def matrix(self, batch):
        return (self.inner.matrix(batch) - self.mean) / self.scale

    def width(self):
        return len(self.mean)


@dataclass(frozen=True)
class WithIntercept(Featurizer):
    """Another featurizer's matrix with a constant 1.0 column appended last."""

    inner: Featurizer

    @property
    def columns(self):
        return self.inner.columns

    def matrix(self, batch):
        x = self.inner.matrix(batch)
        return np.hstack([x, np.ones((x.shape[0], 1))])

    def width(self):
        w = self.inner.width()
        return None if w is None else w + 1
