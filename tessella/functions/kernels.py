"""NumPy image kernels. They run inside Spark tasks on Arrow batches.

Images are arrays of shape (n, height, width, channels); pixel (y, x, c) of a
flat image sits at ``(y*width + x)*channels + c``. Filters have shape
(filters, p, p, channels), weight (dy, dx, c) at ``(dy*p + dx)*channels + c``.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

CACHED_VALUES = 1 << 17  # doubles in a block of filter responses: 1 MB
GRAY_ROWS = 64
GRAY_WEIGHTS = (0.299, 0.587, 0.114)  # ITU-R BT.601 luma weights for R, G, B


def planar_to_images(pixels: np.ndarray, side: int = 32, channels: int = 3) -> np.ndarray:
    """uint8 (n, channels*side*side) planar rows -> float64 (n, side, side, channels)."""
    n = pixels.shape[0]
    planes = pixels.reshape(n, channels, side, side)
    return planes.transpose(0, 2, 3, 1).astype(np.float64)


def gray_from_planes(pixels: np.ndarray, plane: int = 1024) -> np.ndarray:
    """uint8 (n, 3*plane) planar RGB -> float64 (n, plane) gray, 0.299R + 0.587G + 0.114B.

    GRAY_ROWS rows are made at a time, so their sums stay in the processor's cache.
    """
    out = np.empty((len(pixels), plane))
    part = np.empty((min(len(pixels), GRAY_ROWS), plane))
    for s in range(0, len(pixels), GRAY_ROWS):
        gray, rows = out[s : s + GRAY_ROWS], pixels[s : s + GRAY_ROWS]
        np.multiply(rows[:, :plane], GRAY_WEIGHTS[0], out=gray, dtype=np.float64)
        for colour in (1, 2):
            values = rows[:, colour * plane : (colour + 1) * plane]
            gray += np.multiply(values, GRAY_WEIGHTS[colour], out=part[: len(gray)], dtype=np.float64)
    return out


def patches(images: np.ndarray, p: int) -> np.ndarray:
    """All p x p patches at stride 1: (n, H-p+1, W-p+1, p*p*C) in (dy, dx, c) order."""
    n, h, w, c = images.shape
    win = sliding_window_view(images, (p, p), axis=(1, 2))  # n, oh, ow, c, p, p
    win = win.transpose(0, 1, 2, 4, 5, 3)
    return win.reshape(n, h - p + 1, w - p + 1, p * p * c)


def normalize_patches(pt: np.ndarray, var_const: float) -> np.ndarray:
    """(p - mean) / sqrt(var + var_const) per patch, var with divisor n-1."""
    m = pt.shape[-1]
    mean = pt.mean(axis=-1, keepdims=True)
    centred = pt - mean
    var = np.einsum("...i,...i->...", centred, centred)[..., None] / max(m - 1, 1)
    return np.divide(centred, np.sqrt(var + var_const), out=centred)


def correlate(images: np.ndarray, filters: np.ndarray, normalize: bool = False, var_const: float = 10.0,
              whitener: tuple[np.ndarray, np.ndarray] | None = None) -> np.ndarray:
    """Cross-correlation (no flip), stride 1, no padding, one channel per filter.

    ``whitener`` = (W, mu) maps every (normalized) patch p to (p - mu) W first.
    """
    return prepared_patches(images, filters.shape[1], normalize, var_const, whitener) @ filters.reshape(len(filters), -1).T


def prepared_patches(images: np.ndarray, p: int, normalize: bool, var_const: float, whitener: tuple | None) -> np.ndarray:
    """All p x p patches, normalized and whitened as asked."""
    pt = patches(images, p)
    if normalize:
        pt = normalize_patches(pt, var_const)
    if whitener is not None:
        w, mu = whitener
        pt = (pt - mu) @ w
    return pt


def rectify(x: np.ndarray, alpha: float, floor: float = 0.0) -> np.ndarray:
    """Channels c -> max(floor, x - alpha) and C + c -> max(floor, -x - alpha)."""
    pos = np.maximum(floor, x - alpha)
    neg = np.maximum(floor, -x - alpha)
    return np.concatenate([pos, neg], axis=-1)


def pool_starts(extent: int, size: int, stride: int) -> list[int]:
    """Window starts 0, stride, 2*stride, ... whose window fits inside ``extent``."""
    if extent < size:
        return []
    return list(range(0, (extent - size) // stride * stride + 1, stride))


def pool(x: np.ndarray, size: int, stride: int, reducer: str | callable = "sum", pixel_fn=None) -> np.ndarray:
    """Reduce each channel over strided square windows that fit entirely.

    ``reducer`` is "sum", "max", "min", "mean" or a callable taking an array
    of shape (n, size, size, C) and the axes (1, 2). ``pixel_fn`` is applied
    to every value first (identity when None).
    """
    if pixel_fn is not None:
        x = pixel_fn(x)
    n, h, w, c = x.shape
    ys, xs = pool_starts(h, size, stride), pool_starts(w, size, stride)
    out = np.empty((n, len(ys), len(xs), c))
    fn = {"sum": np.sum, "max": np.max, "min": np.min, "mean": np.mean}.get(reducer, reducer)
    for i, y0 in enumerate(ys):
        for j, x0 in enumerate(xs):
            out[:, i, j, :] = fn(x[:, y0 : y0 + size, x0 : x0 + size, :], axis=(1, 2))
    return out


def conv_pooled(
    images: np.ndarray,
    filters: np.ndarray,
    alpha: float,
    pool_size: int,
    pool_stride: int,
    normalize: bool = True,
    var_const: float = 10.0,
    floor: float = 0.0,
    chunk: int | None = None,
    whitener: tuple[np.ndarray, np.ndarray] | None = None,
    kind: type = np.float64,
) -> np.ndarray:
    """Fused correlate -> rectify -> sum-pool -> flatten, a few images and filters at a time.

    Responses are made in blocks of about CACHED_VALUES (27x27 per CIFAR image and filter), rectified
    in place and summed over all windows by a matrix product, so they never leave the processor's cache.
    A whitener is applied to the filters instead of the patches. ``chunk`` sets the images in a block,
    ``kind`` the float type of the responses and of the result.
    """
    n, nf, p = len(images), len(filters), filters.shape[1]
    oh, ow = images.shape[1] - p + 1, images.shape[2] - p + 1
    corners = [(y, x) for y in pool_starts(oh, pool_size, pool_stride) for x in pool_starts(ow, pool_size, pool_stride)]
    windows = np.zeros((len(corners), oh, ow), kind)
    for window, (y, x) in zip(windows, corners):
        window[y : y + pool_size, x : x + pool_size] = 1.0
    windows = windows.reshape(len(corners), -1)
    out = np.empty((n, len(corners), 2, nf), kind)
    if not corners:
        return out.reshape(n, 0)
    flat, shift = filters.reshape(nf, -1).T, np.zeros(nf)
    if whitener is not None:
        flat = whitener[0] @ flat
        shift = whitener[1] @ flat
    high, low = (shift + alpha).astype(kind), (shift - alpha).astype(kind)
    flat = np.ascontiguousarray(flat, kind)
    some = max(1, min(nf, CACHED_VALUES // (oh * ow)))
    chunk = chunk or max(1, CACHED_VALUES // (oh * ow * max(some, len(flat))))
    for s in range(0, n, chunk):
        pt = prepared_patches(images[s : s + chunk], p, normalize, var_const, None).reshape(-1, oh * ow, len(flat)).astype(kind, copy=False)
        for f in range(0, nf, some):
            resp = pt @ flat[:, f : f + some]
            positive = resp - high[f : f + some]
            out[s : s + chunk, :, 0, f : f + some] = windows @ np.maximum(positive, floor, out=positive)
            np.subtract(low[f : f + some], resp, out=resp)
            out[s : s + chunk, :, 1, f : f + some] = windows @ np.maximum(resp, floor, out=resp)
    return out.reshape(n, -1)
