"""Least squares, ridge and their derived jobs against direct NumPy computations."""

from __future__ import annotations

import datetime

import numpy as np
import pytest

from tests.helpers import gray, valid_records
from tessella.plans import pixels
from tessella.plans.common import records
from tessella.session import new_work_dir
from tessella.sources.records import RECORD_SCHEMA


def numpy_fit(t, lam=0.0):
    tr = t[t.split == "train"]
    x = gray(np.stack(tr.px.values))
    y = -np.ones((len(tr), 10))
    y[np.arange(len(tr)), tr.label.values] = 1
    if lam == 0:
        return np.linalg.lstsq(x, y, rcond=None)[0]
    return np.linalg.solve(x.T @ x + lam * np.eye(1024), x.T @ y)


def predict(x, w):
    s = x @ w
    m = s.max(1, keepdims=True)
    scale = np.abs(s).max(1, keepdims=True)
    return np.argmax(s >= m - 1e-9 * scale, axis=1), s


@pytest.mark.parametrize("which", ["tiny", "small", "odd"])
def test_linear_pixels_matches_numpy(spark, request, which):
    folder = request.getfixturevalue(which)
    t = valid_records(folder)
    w = numpy_fit(t)
    pred, _ = predict(gray(np.stack(t.px.values)), w)
    got = {r["split"]: r for r in pixels.linear_pixels(spark, folder).collect()}
    for split in ("train", "test"):
        sel = (t.split == split).values
        assert got[split]["n"] == sel.sum()
        assert got[split]["errors"] == int((pred[sel] != t.label.values[sel]).sum())


def test_ridge_weights_match_normal_equations(spark, small):
    t = valid_records(small)
    w = numpy_fit(t, 10.0)
    rows = pixels.ridge_fit(spark, small).collect()
    got = np.zeros((1024, 10))
    for r in rows:
        got[r["feature_idx"], r["class"]] = r["weight"]
    assert np.allclose(got, w, rtol=1e-6, atol=1e-9)


def test_least_squares_predictions(spark, small):
    t = valid_records(small)
    w = numpy_fit(t)
    te = t[t.split == "test"]
    pred, scores = predict(gray(np.stack(te.px.values)), w)
    got = {r["record_id"]: r for r in pixels.linear_predict(spark, small).collect()}
    assert set(got) == set(te.record_id)
    for rid, p, s in zip(te.record_id, pred, scores):
        assert got[rid]["predicted"] == p
        assert np.allclose(got[rid]["scores"], s, rtol=1e-6, atol=1e-6)


def test_gram_statistics(spark, tiny):
    t = valid_records(tiny)
    tr = t[t.split == "train"]
    x = gray(np.stack(tr.px.values))
    y = -np.ones((len(tr), 10))
    y[np.arange(len(tr)), tr.label.values] = 1
    rows = pixels.gram_statistics_table(spark, tiny).collect()
    xx = {(r["i"], r["j"]): r["value"] for r in rows if r["block"] == "xx"}
    xy = {(r["i"], r["j"]): r["value"] for r in rows if r["block"] == "xy"}
    n = [r["value"] for r in rows if r["block"] == "n"]
    g = x.T @ x
    assert n == [len(tr)]
    assert len(xx) == 1024 * 1025 // 2
    assert all(np.isclose(v, g[i, j]) for (i, j), v in list(xx.items())[:5000])
    b = x.T @ y
    assert all(np.isclose(v, b[i, j]) for (i, j), v in xy.items())


def test_topk_errors_never_grow(spark, small):
    rows = pixels.classification_error_topk(spark, small).collect()
    for split in ("train", "test"):
        errs = [r["errors"] for r in sorted((r for r in rows if r["split"] == split), key=lambda r: r["k"])]
        assert errs == sorted(errs, reverse=True)


def test_confusion_counts_sum_to_records(spark, small):
    t = valid_records(small)
    rows = pixels.confusion_matrix(spark, small).collect()
    for split in ("train", "test"):
        assert sum(r["count"] for r in rows if r["split"] == split) == (t.split == split).sum()


def test_incremental_refit_equals_batch_ridge(spark, tiny):
    inc = {(r["feature_idx"], r["class"]): r["weight"] for r in pixels.incremental_ridge_refit(spark, tiny).collect()}
    batch = {(r["feature_idx"], r["class"]): r["weight"] for r in pixels.ridge_fit(spark, tiny).collect()}
    assert inc.keys() == batch.keys()
    assert all(np.isclose(inc[k], batch[k], rtol=1e-6, atol=1e-10) for k in batch)


def test_cross_validation_matches_numpy(spark, small):
    t = valid_records(small)
    tr = t[t.split == "train"].reset_index(drop=True)
    x = gray(np.stack(tr.px.values))
    y = -np.ones((len(tr), 10))
    y[np.arange(len(tr)), tr.label.values] = 1
    fold = tr.record_id.values % 5
    got = {(r["lambda"], r["fold"]): r for r in pixels.cross_validated_lambda(spark, small).collect()}
    totals = {}
    for lam in (0.1, 1.0, 10.0, 100.0):
        for f in range(5):
            out = fold == f
            if not out.any():
                continue
            w = np.linalg.solve(x[~out].T @ x[~out] + lam * np.eye(1024), x[~out].T @ y[~out])
            pred, _ = predict(x[out], w)
            errors = int((pred != tr.label.values[out]).sum())
            assert got[(lam, f)]["errors"] == errors
            totals[lam] = totals.get(lam, 0) + errors
    best = min(totals, key=lambda lam: (totals[lam], lam))
    assert all(r["best"] == (k[0] == best) for k, r in got.items())


def test_feature_stats_and_normalize(spark, small):
    t = valid_records(small)
    x = gray(np.stack(t[t.split == "train"].px.values))
    stats = sorted(pixels.feature_stats(spark, small).collect(), key=lambda r: r["feature_idx"])
    assert np.allclose([r["mean"] for r in stats], x.mean(0))
    assert np.allclose([r["variance"] for r in stats], x.var(0, ddof=1))
    norm = {r["record_id"]: r["features"] for r in pixels.feature_normalize(spark, small).collect()}
    rid = t.record_id.iloc[0]
    expected = (gray(t.px.iloc[0]) - x.mean(0)) / np.sqrt(x.var(0, ddof=1) + 1e-12)
    assert np.allclose(norm[rid], expected)


def test_pca_spectrum(spark, small):
    t = valid_records(small)
    x = gray(np.stack(t[t.split == "train"].px.values))
    eig = np.sort(np.linalg.eigvalsh(np.cov(x, rowvar=False)))[::-1]
    rows = sorted(pixels.pixel_pca_spectrum(spark, small).collect(), key=lambda r: r["rank"])
    assert len(rows) == 20
    assert np.allclose([r["eigenvalue"] for r in rows], eig[:20], rtol=1e-6)


def test_nearest_class_mean(spark, small):
    t = valid_records(small)
    x = gray(np.stack(t.px.values))
    tr = (t.split == "train").values
    labels = sorted(set(t.label[tr]))
    means = np.stack([x[tr & (t.label.values == c)].mean(0) for c in labels])
    d = ((x[:, None, :] - means[None]) ** 2).sum(-1)
    pred = np.array(labels)[np.argmin(d, 1)]
    got = {r["split"]: r["errors"] for r in pixels.nearest_class_mean_error(spark, small).collect()}
    for split in ("train", "test"):
        sel = (t.split == split).values
        assert got[split] == int((pred[sel] != t.label.values[sel]).sum())


def test_daily_refit_goes_on_after_a_stop(spark, tiny):
    work = new_work_dir(spark, "refit")
    days = pixels.arrival_days(spark, tiny)
    for day in days[:3]:
        pixels.refit_with_day(spark, tiny, work, day)
    # A day cut short has left ids but no totals.
    spark.range(5).withColumnRenamed("id", "record_id").write.parquet(f"{work}/counted-before-the-stop")
    for day in [days[1], *days[3:], days[0]]:  # days that are done add nothing
        model = pixels.refit_with_day(spark, tiny, work, day)
    want = np.zeros((1024, 10))
    for r in pixels.ridge_fit(spark, tiny).collect():
        want[r["feature_idx"], r["class"]] = r["weight"]
    assert model.n == (valid_records(tiny).split == "train").sum()
    assert np.allclose(model.weights, want, rtol=1e-6, atol=1e-9)


def test_daily_refits_read_the_whole_table_once_for_all_days(spark, tmp_path, monkeypatch):
    draw = np.random.default_rng(3)  # images made up for the test
    rows = [(i, "made-up", "train", i, bytes([i % 10]) + draw.bytes(3072), None, datetime.datetime(2024, 1, 1 + i % 6)) for i in range(30)]
    spark.createDataFrame([*rows, rows[4]], RECORD_SCHEMA).write.parquet(f"{tmp_path}/image_records.parquet")
    whole = {(r["feature_idx"], r["class"]): r["weight"] for r in pixels.ridge_fit(spark, str(tmp_path)).collect()}
    opened = []
    monkeypatch.setattr(pixels, "records", lambda *a: opened.append(a) or records(*a))
    daily = {(r["feature_idx"], r["class"]): r["weight"] for r in pixels.incremental_ridge_refit(spark, str(tmp_path)).collect()}
    assert daily == pytest.approx(whole, rel=1e-6, abs=1e-9)
    assert len(opened) == 2  # for the days and to store the records by day, not for each of six days
