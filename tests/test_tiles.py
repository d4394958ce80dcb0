"""Tile operators against plain loops over the stored tiles."""

from __future__ import annotations

import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tessella.plans import tiles


def load_tiles(folder):
    return pq.read_table(f"{folder}/image_tiles.parquet").to_pylist()


def usable(t):
    img = t["image"]
    if img is None or img["data"] is None:
        return False
    h, w, c = img["height"], img["width"], img["channels"]
    if None in (h, w, c) or len(img["data"]) != h * w * c:
        return False
    return all(v is not None and math.isfinite(v) for v in img["data"])


def as_array(img):
    return np.asarray(img["data"], dtype=float).reshape(img["height"], img["width"], img["channels"])


def bank1(folder):
    rows = sorted((r for r in pq.read_table(f"{folder}/filter_banks.parquet").to_pylist() if r["bank_id"] == 1),
                  key=lambda r: r["filter_id"])
    return np.array([np.asarray(r["weights"], dtype=float).reshape(3, 3, 3) for r in rows])


def by_id(df):
    return {r["tile_id"]: r for r in df.collect()}


def test_grayscale(spark, small):
    got = by_id(tiles.grayscale(spark, small))
    expected = {t["tile_id"]: t for t in load_tiles(small) if usable(t) and t["image"]["channels"] in (1, 3)}
    assert set(got) == set(expected)
    for tid, t in expected.items():
        a = as_array(t["image"])
        ref = a[..., 0] if a.shape[2] == 1 else 0.299 * a[..., 0] + 0.587 * a[..., 1] + 0.114 * a[..., 2]
        assert np.allclose(got[tid]["image"]["data"], ref.reshape(-1))
        assert got[tid]["image"]["channels"] == 1


def test_convolve_and_normalized(spark, small):
    f = bank1(small)
    plain = by_id(tiles.convolve(spark, small))
    norm = by_id(tiles.convolve_normalized(spark, small))
    expected = [t for t in load_tiles(small) if usable(t) and t["image"]["channels"] == 3
                and t["image"]["height"] >= 3 and t["image"]["width"] >= 3]
    assert set(plain) == {t["tile_id"] for t in expected} == set(norm)
    for t in expected[:12]:
        a = as_array(t["image"])
        h, w = a.shape[0] - 2, a.shape[1] - 2
        out_p = np.asarray(plain[t["tile_id"]]["image"]["data"]).reshape(h, w, 4)
        out_n = np.asarray(norm[t["tile_id"]]["image"]["data"]).reshape(h, w, 4)
        for y in range(h):
            for x in range(w):
                patch = a[y:y + 3, x:x + 3, :]
                z = (patch - patch.mean()) / math.sqrt(patch.var(ddof=1) + 10)
                for k in range(4):
                    assert out_p[y, x, k] == pytest.approx((patch * f[k]).sum(), rel=1e-9, abs=1e-9)
                    assert out_n[y, x, k] == pytest.approx((z * f[k]).sum(), rel=1e-9, abs=1e-9)


def test_rectify_pool_and_flatten(spark, small):
    rect = by_id(tiles.symmetric_rectify(spark, small))
    summed = by_id(tiles.sum_pool(spark, small))
    maxed = by_id(tiles.custom_pool(spark, small))
    vec = by_id(tiles.vectorize_feature_map(spark, small))
    ones = by_id(tiles.add_intercept(spark, small))
    for t in (t for t in load_tiles(small) if usable(t)):
        a = as_array(t["image"])
        h, w, c = a.shape
        r = np.concatenate([np.maximum(0, a - 0.25), np.maximum(0, -a - 0.25)], axis=2)
        assert np.allclose(rect[t["tile_id"]]["image"]["data"], r.reshape(-1))
        assert vec[t["tile_id"]]["n_features"] == h * w * c
        assert ones[t["tile_id"]]["features"][-1] == 1.0
        if h >= 14 and w >= 14:
            oh, ow = (h - 14) // 13 + 1, (w - 14) // 13 + 1
            ref = [a[13 * i:13 * i + 14, 13 * j:13 * j + 14, :].sum((0, 1)) for i in range(oh) for j in range(ow)]
            assert np.allclose(summed[t["tile_id"]]["image"]["data"], np.concatenate(ref))
        else:
            assert t["tile_id"] not in summed
        if h >= 2 and w >= 2:
            oh, ow = (h - 2) // 2 + 1, (w - 2) // 2 + 1
            ref = [a[2 * i:2 * i + 2, 2 * j:2 * j + 2, :].max((0, 1)) for i in range(oh) for j in range(ow)]
            assert np.allclose(maxed[t["tile_id"]]["image"]["data"], np.concatenate(ref))


def test_shape_check_reasons(spark, odd):
    got = by_id(tiles.image_shape_check(spark, odd))
    for t in load_tiles(odd):
        img = t["image"]
        if img is None:
            reason = "null_image"
        elif img["data"] is None:
            reason = "null_data"
        elif any(v is None or v < 1 for v in (img["height"], img["width"], img["channels"])):
            reason = "bad_shape"
        elif len(img["data"]) != img["height"] * img["width"] * img["channels"]:
            reason = "bad_length"
        elif not all(v is not None and math.isfinite(v) for v in img["data"]):
            reason = "non_finite"
        elif t["label"] is not None and not 0 <= t["label"] <= 9:
            reason = "bad_label"
        else:
            reason = None
        assert (got[t["tile_id"]]["reason"] if t["tile_id"] in got else None) == reason


def test_zca_whitens(spark, small):
    rows = tiles.zca_whiten(spark, small).collect()
    w = np.zeros((27, 27))
    for r in rows:
        if r["j"] >= 0:
            w[r["i"], r["j"]] = r["value"]
    assert np.allclose(w, w.T)
    pts = []
    for t in load_tiles(small):
        if usable(t) and t["split"] == "train" and t["image"]["channels"] == 3 and min(t["image"]["height"], t["image"]["width"]) >= 3:
            a = as_array(t["image"])
            for y in range(a.shape[0] - 2):
                for x in range(a.shape[1] - 2):
                    p = a[y:y + 3, x:x + 3, :].reshape(-1)
                    pts.append((p - p.mean()) / math.sqrt(p.var(ddof=1) + 10))
    cov = np.cov(np.array(pts), rowvar=False)
    e, v = np.linalg.eigh(cov)
    assert np.allclose(w, (v / np.sqrt(e + 0.1)) @ v.T, atol=1e-8)


def test_tile_conv_features_shape(spark, small):
    got = by_id(tiles.tile_conv_features(spark, small))
    for t in load_tiles(small):
        if t["tile_id"] in got and t["image"]["height"] == 8 and t["image"]["width"] == 8:
            assert len(got[t["tile_id"]]["features"]) == 32


def test_whitened_classifier_matches_numpy(spark, small):
    rows = [t for t in load_tiles(small) if usable(t)]
    train_patches = []
    for t in rows:
        img = t["image"]
        if t["split"] == "train" and img["channels"] == 3 and min(img["height"], img["width"]) >= 3:
            a = as_array(img)
            for y in range(a.shape[0] - 2):
                for x in range(a.shape[1] - 2):
                    p = a[y:y + 3, x:x + 3, :].reshape(-1)
                    train_patches.append((p - p.mean()) / math.sqrt(p.var(ddof=1) + 10))
    pts = np.array(train_patches)
    mu = pts.mean(0)
    e, v = np.linalg.eigh(np.cov(pts, rowvar=False))
    w = (v / np.sqrt(e + 0.1)) @ v.T
    f = bank1(small).reshape(4, -1)
    picked = [t for t in rows if (t["image"]["height"], t["image"]["width"], t["image"]["channels"]) == (8, 8, 3)
              and t["label"] is not None and 0 <= t["label"] <= 9]
    feats = []
    for t in picked:
        a = as_array(t["image"])
        resp = np.zeros((6, 6, 4))
        for y in range(6):
            for x in range(6):
                p = a[y:y + 3, x:x + 3, :].reshape(-1)
                z = (p - p.mean()) / math.sqrt(p.var(ddof=1) + 10)
                resp[y, x] = ((z - mu) @ w) @ f.T
        r = np.concatenate([np.maximum(0, resp - 0.25), np.maximum(0, -resp - 0.25)], axis=2)
        feats.append(np.concatenate([r[i:i + 4, j:j + 4].sum((0, 1)) for i in (0, 2) for j in (0, 2)]))
    x = np.array(feats)
    split = np.array([t["split"] for t in picked])
    lab = np.array([t["label"] for t in picked])
    tr = split == "train"
    xs = np.hstack([(x - x[tr].mean(0)) / np.sqrt(x[tr].var(0, ddof=1) + 1e-12), np.ones((len(x), 1))])
    y = -np.ones((tr.sum(), 10))
    y[np.arange(tr.sum()), lab[tr]] = 1
    wr = np.linalg.solve(xs[tr].T @ xs[tr] + 10 * np.eye(33), xs[tr].T @ y)
    s = xs @ wr
    m = s.max(1, keepdims=True)
    pred = np.argmax(s >= m - 1e-9 * np.abs(s).max(1, keepdims=True), 1)
    got = {r["split"]: r for r in tiles.whitened_tile_conv_classifier(spark, small).collect()}
    for sp in ("train", "test"):
        assert got[sp]["n"] == (split == sp).sum()
        assert got[sp]["errors"] == int((pred[split == sp] != lab[split == sp]).sum())
