"""The pyspark.ml stages compose into a Pipeline that reproduces the plain jobs."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from tessella.ml import FeatureStandardizer, GrayPixelFeaturizer, InterceptAdder, LabelIndicators, LinearClassifier
from tessella.operators.metrics import error_by_split
from tessella.plans import pixels
from tessella.plans.common import valid


def test_pipeline_matches_linear_pixels(spark, small):
    recs = valid(spark, small, None, ["record_id", "split", "payload"])
    pipe = Pipeline(stages=[GrayPixelFeaturizer(), LinearClassifier(lam=0.0)])
    model = pipe.fit(recs.where(F.col("split") == "train"))
    got = {r["split"]: r["errors"] for r in error_by_split(model.transform(recs)).collect()}
    want = {r["split"]: r["errors"] for r in pixels.linear_pixels(spark, small).collect()}
    assert got == want


def test_standardize_intercept_and_indicators(spark, small):
    recs = valid(spark, small, "train", ["record_id", "payload"])
    pipe = Pipeline(stages=[GrayPixelFeaturizer(), FeatureStandardizer(), InterceptAdder(), LabelIndicators()])
    out = pipe.fit(recs).transform(recs).select("features", "indicators", "label").collect()
    assert all(len(r["features"]) == 1025 and r["features"][-1] == 1.0 for r in out)
    assert all(r["indicators"][r["label"]] == 1.0 and sum(r["indicators"]) == -8.0 for r in out)


def test_pipeline_holdout_matches_numpy(spark, small):
    import numpy as np

    from tests.helpers import gray, valid_records

    t = valid_records(small)
    x = gray(np.stack(t.px.values))
    tr = (t.split == "train").values
    mean, var = x[tr].mean(0), x[tr].var(0, ddof=1)
    xs = np.hstack([(x - mean) / np.sqrt(var + 1e-12), np.ones((len(x), 1))])
    y = -np.ones((tr.sum(), 10))
    y[np.arange(tr.sum()), t.label.values[tr]] = 1
    w = np.linalg.solve(xs[tr].T @ xs[tr] + 10 * np.eye(1025), xs[tr].T @ y)
    s = xs @ w
    m = s.max(1, keepdims=True)
    pred = np.argmax(s >= m - 1e-9 * np.abs(s).max(1, keepdims=True), 1)
    got = {r["split"]: r["errors"] for r in pixels.pipeline_holdout(spark, small).collect()}
    for split in ("train", "test"):
        sel = (t.split == split).values
        assert got[split] == int((pred[sel] != t.label.values[sel]).sum())
