"""Jobs derived from the pixel models and clusterings, against brute-force NumPy versions."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.helpers import gray, valid_records
from tests.test_linear import numpy_fit, predict
from tessella.plans import kmeans, pixels


@pytest.fixture(scope="module")
def scored(small):
    t = valid_records(small)
    w = numpy_fit(t)
    pred, s = predict(gray(np.stack(t.px.values)), w)
    t = t.assign(predicted=pred)
    t["scores"] = list(s)
    return t, w


def rank_of_label(s, lab):
    mine = s[lab]
    tol = 1e-9 * np.abs(s).max()
    return int(((s > mine + tol) | ((np.abs(s - mine) <= tol) & (np.arange(len(s)) < lab))).sum())


def test_topk(spark, small, scored):
    t, _ = scored
    got = {(r["split"], r["k"]): r["errors"] for r in pixels.classification_error_topk(spark, small).collect()}
    for split in ("train", "test"):
        sub = t[t.split == split]
        ranks = [rank_of_label(s, lab) for s, lab in zip(sub.scores, sub.label)]
        for k in (1, 2, 3):
            assert got[(split, k)] == sum(r >= k for r in ranks)


def test_error_breakdowns(spark, small, scored):
    t, _ = scored
    t = t.assign(wrong=(t.predicted != t.label).astype(int))
    per_class = {(r["split"], r["label"]): (r["n"], r["errors"]) for r in pixels.per_class_error(spark, small).collect()}
    want = t.groupby(["split", "label"]).wrong.agg(["count", "sum"])
    assert per_class == {k: (int(v["count"]), int(v["sum"])) for k, v in want.iterrows()}
    per_file = {r["file_name"]: (r["n"], r["errors"]) for r in pixels.per_file_error(spark, small).collect()}
    want = t.groupby("file_name").wrong.agg(["count", "sum"])
    assert per_file == {k: (int(v["count"]), int(v["sum"])) for k, v in want.iterrows()}
    conf = {(r["split"], r["label"], r["predicted"]): r["count"] for r in pixels.confusion_matrix(spark, small).collect()}
    want = t.groupby(["split", "label", "predicted"]).size()
    assert conf == {k: int(v) for k, v in want.items()}
    daily = {r["day"]: (r["n"], r["errors"]) for r in pixels.daily_error_monitor(spark, small).collect()}
    te = t[t.split == "test"].assign(day=lambda d: pd.to_datetime(d.loaded_at, utc=True).dt.date)
    want = te.groupby("day").wrong.agg(["count", "sum"])
    assert daily == {k: (int(v["count"]), int(v["sum"])) for k, v in want.iterrows()}


def test_least_squares_weights_predict_like_lstsq(spark, small, scored):
    t, w = scored
    rows = pixels.least_squares_fit(spark, small).collect()
    got = np.zeros((1024, 10))
    for r in rows:
        got[r["feature_idx"], r["class"]] = r["weight"]
    x = gray(np.stack(t.px.values))
    assert np.allclose(x @ got, x @ w, atol=1e-6)
    assert np.linalg.norm(got) <= np.linalg.norm(w) * (1 + 1e-6)


def test_lambda_sweep(spark, small):
    t = valid_records(small)
    x = gray(np.stack(t.px.values))
    lams = sorted({r["lambda"] for r in pq.read_table(f"{small}/run_params.parquet").to_pylist() if r["lambda"] is not None})
    got = {(r["lambda"], r["split"]): r["errors"] for r in pixels.ridge_lambda_sweep(spark, small).collect()}
    for lam in lams:
        pred, _ = predict(x, numpy_fit(t, lam))
        for split in ("train", "test"):
            sel = (t.split == split).values
            assert got[(lam, split)] == int((pred[sel] != t.label.values[sel]).sum())


def nearest(x, c):
    d = ((x[:, None, :] - c[None]) ** 2).sum(-1)
    return np.argmin(d, 1)


def lloyd(x, c):
    c = c.copy()
    prev = None
    for _ in range(100):
        a = nearest(x, c)
        for k in range(len(c)):
            if (a == k).any():
                c[k] = x[a == k].mean(0)
        if prev is not None and (a == prev).all():
            break
        prev = a
    return c


def purity(a, labels):
    return sum(np.bincount(labels[a == k]).max() for k in set(a))


def test_holdout_assign(spark, small):
    t = valid_records(small)
    x = gray(np.stack(t.px.values))
    tr = (t.split == "train").values
    c = lloyd(x[tr], x[tr][:10])
    got = {r["split"]: r for r in kmeans.kmeans_holdout_assign(spark, small).collect()}
    for split, sel in (("train", tr), ("test", ~tr)):
        a = nearest(x[sel], c)
        assert got[split]["n"] == sel.sum()
        assert got[split]["majority"] == purity(a, t.label.values[sel])


def test_label_counts_and_export(spark, small):
    t = valid_records(small)
    te = t[t.split == "test"]
    x = gray(np.stack(te.px.values))
    a = nearest(x, x[:10])
    counts = {(r["cluster"], r["label"]): r["count"] for r in kmeans.cluster_label_counts(spark, small).collect()}
    want = pd.Series(list(zip(a, te.label))).value_counts()
    assert counts == {k: int(v) for k, v in want.items()}
    exported = sorted(r["prediction"] for r in kmeans.prediction_export(spark, small).collect())
    assert exported == sorted(a.tolist())


def test_kmeans_pixels_laws(spark, small):
    t = valid_records(small)
    te = t[t.split == "test"]
    rows = kmeans.kmeans_pixels(spark, small).collect()
    assert sorted(r["record_id"] for r in rows) == sorted(te.record_id)
    x = np.array([r["features"] for r in rows])
    a = np.array([r["prediction"] for r in rows])
    centres = np.array([x[a == k].mean(0) for k in range(a.max() + 1) if (a == k).any()])
    assert len(centres) == 10
    assert (nearest(x, centres) == a).all()


def test_drawn_filters_are_standard_normal(spark):
    from tessella.operators.image import draw_filters

    a = draw_filters(spark, 50, 6, 3, 42)
    b = draw_filters(spark, 50, 6, 3, 42)
    assert a.shape == (50, 6, 6, 3) and np.array_equal(a, b)
    assert abs(a.mean()) < 0.05 and abs(a.std() - 1) < 0.05
    assert not np.array_equal(a, draw_filters(spark, 50, 6, 3, 7))
