"""Exact nearest-train-neighbour classification against an all-pairs NumPy search."""

from __future__ import annotations

import datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import gray, valid_records
from tessella.plans import pixels


def brute_force(t):
    train = t[t.split == "train"].sort_values("record_id")
    test = t[t.split == "test"]
    xr = gray(np.stack(train.px.values))
    xq = gray(np.stack(test.px.values))
    out = {}
    for rid, lab, x in zip(test.record_id, test.label, xq):
        d = ((xr - x) ** 2).sum(1)
        near = np.flatnonzero(d <= d.min() + 1e-6)  # float sums: treat equal-up-to-rounding as tied
        j = near[0]  # train rows are sorted by id, so the first is the lowest id
        out[int(rid)] = (int(train.record_id.iloc[j]), float(d[j]), int(lab), int(train.label.iloc[j]))
    return out


@pytest.mark.parametrize("which", ["tiny", "small", "odd"])
def test_knn_matches_all_pairs(spark, which, request):
    folder = request.getfixturevalue(which)
    want = brute_force(valid_records(folder))
    got = {r["record_id"]: r for r in pixels.knn_pixels_error(spark, folder).collect()}
    assert set(got) == set(want)
    for rid, (nid, d, lab, pred) in want.items():
        r = got[rid]
        assert (r["neighbour_id"], r["label"], r["predicted"]) == (nid, lab, pred)
        assert r["distance"] == pytest.approx(d, rel=1e-9, abs=1e-6)


def _payload(label: int, pixels: np.ndarray) -> bytes:
    return bytes([label]) + pixels.astype(np.uint8).tobytes()


def test_knn_built_rows(spark, tmp_path):
    # Made-up records: pixel-identical train images with different labels,
    # a repeated record, a null payload, a short payload and a bad label byte.
    rng = np.random.default_rng(11)
    a = rng.integers(0, 256, 3072)
    b = rng.integers(0, 256, 3072)
    near_b = b.copy()
    near_b[:5] = np.clip(near_b[:5] + 2, 0, 255)
    rows = [
        (10, "train", _payload(3, a)),
        (5, "train", _payload(7, a)),
        (20, "train", _payload(1, b)),
        (21, "train", b"\x01" * 100),
        (22, "train", _payload(12, near_b)),
        (100, "test", _payload(2, a)),
        (101, "test", _payload(1, near_b)),
        (101, "test", _payload(1, near_b)),
        (102, "test", None),
    ]
    ts = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    table = pa.table(
        {
            "record_id": pa.array([r[0] for r in rows], pa.int64()),
            "file_name": pa.array(["f"] * len(rows)),
            "split": pa.array([r[1] for r in rows]),
            "record_no": pa.array(range(len(rows)), pa.int64()),
            "payload": pa.array([r[2] for r in rows], pa.binary()),
            "written_at": pa.array([ts] * len(rows), pa.timestamp("us", tz="UTC")),
            "loaded_at": pa.array([ts] * len(rows), pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(table, tmp_path / "image_records.parquet")
    got = {r["record_id"]: r for r in pixels.knn_pixels_error(spark, str(tmp_path)).collect()}
    assert set(got) == {100, 101}
    assert (got[100]["neighbour_id"], got[100]["distance"], got[100]["predicted"], got[100]["label"]) == (5, 0.0, 7, 2)
    g = gray(np.stack([near_b, b]).astype(float))
    assert got[101]["neighbour_id"] == 20 and got[101]["predicted"] == 1
    assert got[101]["distance"] == pytest.approx(((g[0] - g[1]) ** 2).sum(), rel=1e-12)


@pytest.mark.parametrize("which", ["tiny", "odd", "small"])
def test_approximate_neighbours(spark, which, request):
    folder = request.getfixturevalue(which)
    records = valid_records(folder)
    known = {int(r): (gray(p), int(label)) for r, p, label in zip(records.record_id, records.px, records.label)}
    train = {int(r) for r in records.record_id[records.split == "train"]}
    want = brute_force(records)
    got = pixels.approx_knn_pixels_error(spark, folder).collect()
    assert sorted(r["record_id"] for r in got) == sorted(want)
    nearest = 0
    for r in got:
        x, label = known[r["record_id"]]
        y, neighbours_label = known[r["neighbour_id"]]
        assert r["neighbour_id"] in train and (r["label"], r["predicted"]) == (label, neighbours_label)
        assert r["distance"] == pytest.approx(float(((x - y) ** 2).sum()), rel=1e-9, abs=1e-6)
        nearest += r["distance"] <= want[r["record_id"]][1] * (1 + 1e-6) + 1e-6
    assert nearest >= 0.9 * len(want)
