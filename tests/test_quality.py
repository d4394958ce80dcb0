"""Approximate and pairwise quality jobs against brute force."""

from __future__ import annotations

import numpy as np

from tests.helpers import gray, valid_records
from tessella.plans import quality


def test_near_duplicate_pairs_precision_and_recall(spark, small):
    t = valid_records(small)
    px = np.stack(t.px.values).astype(np.int16)
    ids = t.record_id.values
    truth = {}
    for i in range(len(px)):
        d = np.abs(px[i + 1:] - px[i]).max(axis=1)
        for j in np.flatnonzero((d >= 1) & (d <= 3)):
            a, b = sorted((ids[i], ids[i + 1 + j]))
            truth[(a, b)] = int(d[j])
    got = {(r["record_id_a"], r["record_id_b"]): r["max_diff"] for r in quality.near_duplicate_pairs(spark, small).collect()}
    assert all(truth.get(k) == v for k, v in got.items())
    assert len(truth) > 0
    assert len(set(got) & set(truth)) >= 0.95 * len(truth)


def test_approx_distinct_within_two_percent(spark, small):
    t = valid_records(small)
    exact = t.assign(c=t.px.map(bytes)).groupby("split").c.nunique()
    records = t.groupby("split").record_id.nunique()
    for r in quality.approx_distinct_images(spark, small).collect():
        assert r["records"] == records[r["split"]]
        assert abs(r["distinct_images"] - exact[r["split"]]) <= 0.02 * exact[r["split"]]
        assert r["distinct_images"] <= r["records"]


def test_gray_quantile_ranks(spark, small):
    t = valid_records(small)
    rows = quality.approx_gray_quantiles(spark, small).collect()
    for split in ("train", "test"):
        v = np.sort(gray(np.stack(t[t.split == split].px.values)).reshape(-1))
        n = len(v)
        mine = sorted((r for r in rows if r["split"] == split), key=lambda r: r["q"])
        assert [r["value"] for r in mine] == sorted(r["value"] for r in mine)
        for r in mine:
            lo = np.searchsorted(v, r["value"], "left")
            hi = np.searchsorted(v, r["value"], "right")
            target = r["q"] * n
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_mean_image_per_class(spark, small):
    t = valid_records(small)
    got = {(r["split"], r["label"]): r for r in quality.mean_image_per_class(spark, small).collect()}
    for (split, label), g in t.groupby(["split", "label"]):
        px = np.stack(g.px.values).astype(float)
        inter = px.reshape(-1, 3, 1024).transpose(0, 2, 1).reshape(-1, 3072)
        assert got[(split, label)]["n"] == len(g)
        assert np.allclose(got[(split, label)]["mean_image"], inter.mean(0))
