"""Conversions between Arrow columns and NumPy matrices, without per-row Python."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


PART_ROWS = 1024


def row_parts(rows, size: int = PART_ROWS):
    """An Arrow batch or array in slices of at most ``size`` rows, one at least.

    A batch of payloads grows to eight times its size or more as a matrix of doubles, so matrices are
    made of one slice at a time.
    """
    for start in range(0, max(len(rows), 1), size):
        yield rows.slice(start, size)


def _chunk(arr):
    if isinstance(arr, pa.ChunkedArray):
        return arr.combine_chunks()
    return arr


def binary_rows(arr, nbytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Binary column -> (uint8 matrix n x nbytes, mask of rows of exactly nbytes).

    Rows that are null or of another length are left as zeros with mask False.
    """
    arr = _chunk(arr)
    n = len(arr)
    out = np.zeros((n, nbytes), dtype=np.uint8)
    if n == 0:
        return out, np.zeros(0, dtype=bool)
    lengths = pc.binary_length(arr).to_numpy(zero_copy_only=False)
    lengths = np.where(np.isnan(lengths.astype(float)), -1, lengths).astype(np.int64)
    mask = lengths == nbytes
    offset_type = np.int64 if pa.types.is_large_binary(arr.type) else np.int32
    offsets = np.frombuffer(arr.buffers()[1], dtype=offset_type)[arr.offset : arr.offset + n + 1]
    data = np.frombuffer(arr.buffers()[2], dtype=np.uint8) if arr.buffers()[2] is not None else None
    if mask.all():
        out[:] = data[offsets[0] : offsets[0] + n * nbytes].reshape(n, nbytes)
        return out, mask
    for i in np.flatnonzero(mask):
        out[i] = data[offsets[i] : offsets[i] + nbytes]
    return out, mask


def list_rows(arr, width: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """List-of-numbers column -> (float64 matrix n x width, mask of usable rows).

    ``width`` defaults to the length of the first non-null row; rows that are
    null or of another length get mask False.
    """
    arr = _chunk(arr)
    n = len(arr)
    if n == 0:
        return np.zeros((0, width or 0)), np.zeros(0, dtype=bool)
    lengths = pc.list_value_length(arr).to_numpy(zero_copy_only=False)
    lengths = np.where(np.isnan(lengths.astype(float)), -1, lengths).astype(np.int64)
    if width is None:
        present = lengths[lengths >= 0]
        width = int(present[0]) if len(present) else 0
    mask = lengths == width
    flat = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    if mask.all():
        return flat.reshape(n, width), mask
    out = np.zeros((n, width))
    starts = np.concatenate([[0], np.cumsum(np.maximum(lengths, 0))[:-1]])
    for i in np.flatnonzero(mask):
        out[i] = flat[starts[i] : starts[i] + width]
    return out, mask


def matrix_to_list(mat: np.ndarray, mask: np.ndarray | None = None, value_type=pa.float64()) -> pa.Array:
    """Matrix n x d -> list<double> column; rows with mask False become null."""
    mat = np.ascontiguousarray(mat)
    n = mat.shape[0]
    d = mat.shape[1] if mat.ndim == 2 else 0
    offsets = pa.array(np.arange(0, (n + 1) * d, d, dtype=np.int32) if n else np.zeros(1, np.int32))
    values = pa.array(mat.reshape(-1), type=value_type)
    if mask is not None and not mask.all():
        return pa.ListArray.from_arrays(offsets, values, mask=pa.array(~mask))
    return pa.ListArray.from_arrays(offsets, values)


def ragged_to_list(rows: list, value_type=pa.float64()) -> pa.Array:
    """Sequence of 1-d arrays (or None) -> list column."""
    return pa.array([None if r is None else np.asarray(r).tolist() for r in rows], type=pa.list_(value_type))
