"""Image operators on ``struct<height, width, channels, data>`` columns.

Element-wise operators (gray, rectify, flatten) are built-in array
expressions and stay in the JVM. Operators that slide windows over an image
(correlation, pooling, patch statistics) run as NumPy kernels on Arrow
batches; rows of one shape are processed together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.functions import kernels
from tessella.functions.arrow import matrix_to_list, row_parts
from tessella.functions.featurizers import Featurizer, ImagePatches
from tessella.functions.pixels import IMAGE_TYPE, image_struct
from tessella.functions.vectors import gray_image_data, unit_hash
from tessella.operators.linear import PARTIAL_ARROW, PARTIAL_SCHEMA
from tessella.operators.reduce import sum_arrays_by_key
from tessella.sources.records import IMAGE_CHANNELS, IMAGE_SIDE

PART_IMAGES = 64  # images that a kernel works on at a time; with many filters, an output has many times the size of an image


def grayscale(image: str = "image") -> Column:
    """One gray channel: 0.299 c0 + 0.587 c1 + 0.114 c2; one-channel images pass through."""
    img = F.col(image)
    return image_struct(gray_image_data(image), img["height"], img["width"], F.lit(1))


def vectorize(image: str = "image") -> Column:
    """The image data as doubles in stored (y, x, c) order."""
    return F.col(image)["data"].cast("array<double>")


def symmetric_rectify(image: str = "image", alpha: float = 0.25, floor: float = 0.0) -> Column:
    """2C channels: c -> max(floor, v - alpha), C + c -> max(floor, -v - alpha)."""
    img = F.col(image)
    c = img["channels"]
    data = img["data"].cast("array<double>")
    total = img["height"] * img["width"] * c * 2

    def value(i):
        pixel = F.floor(i / (c * 2)).cast("int")
        ch = i % (c * 2)
        v = F.element_at(data, pixel * c + (ch % c) + 1)
        return F.when(ch < c, F.greatest(F.lit(floor), v - F.lit(alpha))).otherwise(
            F.greatest(F.lit(floor), -v - F.lit(alpha))
        )

    out = F.transform(F.sequence(F.lit(0), total - 1), value)
    return image_struct(out, img["height"], img["width"], c * 2)


def _images_by_shape(img: pa.StructArray):
    """Group the rows of an image struct array by shape: {(h, w, c): (rows, array n x h x w x c)}."""
    if isinstance(img, pa.ChunkedArray):
        img = img.combine_chunks()
    names = [img.type.field(i).name for i in range(img.type.num_fields)]
    fields = dict(zip(names, img.flatten()))
    dims = [fields[k].fill_null(-1).to_numpy(zero_copy_only=False) for k in ("height", "width", "channels")]
    data = fields["data"]
    lengths = pc.list_value_length(data).fill_null(-1).to_numpy(zero_copy_only=False)
    flat = data.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    starts = np.concatenate([[0], np.cumsum(np.maximum(lengths, 0))[:-1]])
    groups: dict = {}
    for i in range(len(img)):
        h, w, c = int(dims[0][i]), int(dims[1][i]), int(dims[2][i])
        if lengths[i] < 0 or min(h, w, c) < 1 or lengths[i] != h * w * c:
            continue
        if not np.isfinite(flat[starts[i] : starts[i] + lengths[i]]).all():
            continue
        groups.setdefault((h, w, c), []).append(i)
    out = {}
    for shape, rows in groups.items():
        size = shape[0] * shape[1] * shape[2]
        arr = np.stack([flat[starts[i] : starts[i] + size] for i in rows]).reshape(len(rows), *shape)
        out[shape] = (rows, arr)
    return out, len(img)


def _assemble(n: int, results: dict) -> pa.StructArray:
    """Rows in input order from {row: (h, w, c, flat data)}; missing rows are null."""
    hs, ws, cs, lens, pieces = [], [], [], [], []
    mask = np.ones(n, dtype=bool)
    for i in range(n):
        r = results.get(i)
        if r is None:
            hs.append(0), ws.append(0), cs.append(0), lens.append(0)
            continue
        mask[i] = False
        hs.append(r[0]), ws.append(r[1]), cs.append(r[2]), lens.append(len(r[3]))
        pieces.append(r[3])
    offsets = np.concatenate([[0], np.cumsum(lens)]).astype(np.int32)
    values = np.concatenate(pieces) if pieces else np.zeros(0)
    data = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.float64()))
    return pa.StructArray.from_arrays(
        [pa.array(hs, pa.int32()), pa.array(ws, pa.int32()), pa.array(cs, pa.int32()), data],
        names=["height", "width", "channels", "data"],
        mask=pa.array(mask),
    )


def image_kernel(fn, image: str = "image") -> Column:
    """Apply ``fn`` to (n, h, w, c) arrays of each shape; it returns (n, oh, ow, oc) or None.

    Rows whose shape ``fn`` rejects (None) or whose image is unusable are null.
    """

    @F.arrow_udf(IMAGE_TYPE)
    def _apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for img in batches:
            for part in row_parts(img, PART_IMAGES):
                yield apply_to(part)

    def apply_to(img: pa.Array) -> pa.Array:
        groups, n = _images_by_shape(img)
        results = {}
        for _, (rows, arr) in groups.items():
            out = fn(arr)
            if out is None:
                continue
            _, oh, ow, oc = out.shape
            for j, i in enumerate(rows):
                results[i] = (oh, ow, oc, out[j].reshape(-1))
        return _assemble(n, results)

    return _apply(F.col(image))


def correlate(image: str, filters: np.ndarray, normalize: bool = False, var_const: float = 10.0) -> Column:
    """Cross-correlation with every filter, stride 1, no padding, no flip."""
    nf, p, _, fc = filters.shape

    def fn(arr):
        _, h, w, c = arr.shape
        if c != fc or h < p or w < p:
            return None
        return kernels.correlate(arr, filters, normalize, var_const)

    return image_kernel(fn, image)


def resized(image: str, side: int, channels: int) -> Column:
    """The image as ``side`` x ``side``: value (y, x) is the one at row floor(y * height / side) and
    column floor(x * width / side). A single channel is repeated; other numbers of channels give null.
    """
    return image_kernel(lambda arr: _nearest_values(arr, side, channels), image)


def _nearest_values(arr: np.ndarray, side: int, channels: int) -> np.ndarray | None:
    _, h, w, c = arr.shape
    if c not in (1, channels):
        return None
    to = np.arange(side)
    out = arr[:, to * h // side][:, :, to * w // side]
    return out if c == channels else np.repeat(out, channels, axis=3)


@dataclass(frozen=True)
class ResizedImages(Featurizer):
    """Images of any size as ``resized`` makes them, for featurizers that start from images of one shape."""

    column: str = "image"
    side: int = IMAGE_SIDE
    channels: int = IMAGE_CHANNELS

    @property
    def columns(self):
        return (self.column,)

    def images(self, batch) -> np.ndarray:
        groups, n = _images_by_shape(batch.column(self.column))
        out, made = np.empty((n, self.side, self.side, self.channels)), 0
        for rows, arr in groups.values():
            values = _nearest_values(arr, self.side, self.channels)
            if values is not None:
                out[rows] = values
                made += len(rows)
        if made < n:
            raise ValueError(f"column {self.column!r} holds images that cannot be resized")
        return out

    def matrix(self, batch):
        return self.images(batch).reshape(batch.num_rows, -1)

    def width(self):
        return self.side**2 * self.channels


def pool(image: str, size: int, stride: int, reducer="sum", pixel_fn=None) -> Column:
    """Reduce each channel over strided windows of side ``size`` that fit entirely."""

    def fn(arr):
        _, h, w, _ = arr.shape
        if h < size or w < size:
            return None
        return kernels.pool(arr, size, stride, reducer, pixel_fn)

    return image_kernel(fn, image)


def conv_features(image: str, filters: np.ndarray, alpha: float, pool_size: int, pool_stride: int,
                  normalize: bool = True, var_const: float = 10.0, whitener=None) -> Column:
    """Fused normalized (optionally whitened) correlation, rectification and sum pooling, as an image."""
    p, fc = filters.shape[1], filters.shape[3]

    def fn(arr):
        _, h, w, c = arr.shape
        if c != fc or h < p or w < p or h - p + 1 < pool_size or w - p + 1 < pool_size:
            return None
        resp = kernels.correlate(arr, filters, normalize, var_const, whitener)
        return kernels.pool(kernels.rectify(resp, alpha), pool_size, pool_stride, "sum")

    return image_kernel(fn, image)


def _tile_patches(image: str, p: int, channels: int, var_const: float):
    def patches_of(batch):
        groups, _ = _images_by_shape(batch.column(image))
        for (h, w, c), (_, arr) in groups.items():
            if c == channels and h >= p and w >= p:
                yield kernels.normalize_patches(kernels.patches(arr, p), var_const).reshape(-1, p * p * channels)

    return patches_of


def _patch_moment_kernel(patches_of, width: int):
    def run(batches):
        s = np.zeros(width)
        ss = np.zeros((width, width))
        n = 0
        for pt in (pt for batch in batches if batch.num_rows for pt in patches_of(batch)):
            s += pt.sum(axis=0)
            ss += pt.T @ pt
            n += pt.shape[0]
        if n == 0:
            return
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.zeros(width + 1, np.int64)), pa.array(np.arange(-1, width, dtype=np.int32)),
             matrix_to_list(np.vstack([np.concatenate([[float(n)], np.zeros(width)]), np.hstack([ss, s[:, None]])]))],
            schema=PARTIAL_ARROW,
        )

    return run


def fit_zca(tiles: DataFrame, image: str = "image", p: int = 3, channels: int = 3,
            var_const: float = 10.0, eps: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """Whitening matrix V diag((e + eps)^-1/2) V^T of normalized patches, and their mean."""
    return _fit_whitener(tiles.select(image), _tile_patches(image, p, channels, var_const), p * p * channels, eps)


def fit_record_zca(records: DataFrame, patches: ImagePatches, eps: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """As ``fit_zca``, over all patches of record payloads."""
    def patches_of(batch):
        return (patches.matrix(part) for part in patches.parts(batch))

    return _fit_whitener(records.select(*patches.columns), patches_of, patches.p**2 * IMAGE_CHANNELS, eps)


def _fit_whitener(rows: DataFrame, patches_of, width: int, eps: float) -> tuple[np.ndarray, np.ndarray]:
    """Patch sums and cross-products are accumulated per task and added up by Spark; the covariance
    (divisor n - 1) is decomposed on the driver."""
    summed = sum_arrays_by_key(rows.mapInArrow(_patch_moment_kernel(patches_of, width), PARTIAL_SCHEMA), ["row"])
    ss = np.zeros((width, width))
    s = np.zeros(width)
    n = 0
    for r in summed.collect():
        v = np.asarray(r["v"])
        if r["row"] < 0:
            n = int(round(v[0]))
        else:
            ss[r["row"]] = v[:width]
            s[r["row"]] = v[width]
    if n < 2:
        raise ValueError("whitening needs at least two patches")
    mu = s / n
    cov = (ss - n * np.outer(mu, mu)) / (n - 1)
    e, v = np.linalg.eigh(cov)
    return (v * (1.0 / np.sqrt(e + eps))) @ v.T, mu


def flat_features(image_col: Column) -> Column:
    return image_col["data"]



def draw_filters(spark, num_filters: int, p: int, channels: int, key: int) -> np.ndarray:
    """Reproducible standard-normal filters (num_filters, p, p, channels).

    Weight j of filter f is sqrt(-2 ln u_a) cos(2 pi u_b) (Box-Muller) with
    u_a, u_b the md5-based uniforms of "{key}:{f}:{j}:a" and "...:b", so the
    same key draws the same bank on any cluster, in (dy, dx, c) order.
    """
    width = p * p * channels
    cells = spark.range(num_filters * width).select(
        (F.col("id") / width).cast("int").alias("f"), (F.col("id") % width).cast("int").alias("j")
    )
    tag = F.concat_ws(":", F.col("f").cast("string"), F.col("j").cast("string"))
    ua = unit_hash(F.lit(key), F.concat(tag, F.lit(":a")))
    ub = unit_hash(F.lit(key), F.concat(tag, F.lit(":b")))
    w = F.sqrt(F.lit(-2.0) * F.log(ua)) * F.cos(F.lit(2 * np.pi) * ub)
    got = cells.select("f", "j", w.alias("w")).orderBy("f", "j").toArrow()
    values = got.column("w").to_numpy()
    return values.reshape(num_filters, p, p, channels)
