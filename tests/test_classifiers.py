"""Saved, compared and doubting classifiers agree with the error reports of their models."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
from pyspark.ml import Pipeline, PipelineModel
from tessella.ml import ConvFeaturizer, FeatureStandardizer, FeatureStandardizerModel, GrayPixelFeaturizer, ImageResizer, InterceptAdder
from tessella.ml import LinearClassifier, LinearClassifierModel, scored_at_once
from tessella.plans import classifiers
from tessella.plans.common import valid
from tessella.session import new_work_dir


def test_doubtful_labels_are_ranked_by_margin(spark, small):
    queue: dict = {}
    for r in classifiers.doubtful_labels(spark, small).orderBy("label", "rank").collect():
        assert r["margin"] > 0 and r["suggested"] != r["label"] and 0 <= r["suggested"] < 10
        queue.setdefault(r["label"], []).append(r)
    assert queue
    for rows in queue.values():
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= classifiers.QUEUE
        assert all(a["margin"] >= b["margin"] - 1e-8 for a, b in zip(rows, rows[1:]))


def test_reloaded_pipelines_predict_identically(spark, tiny):
    records = valid(spark, tiny, None, ["record_id", "split", "payload"])
    filters = np.random.default_rng(1).standard_normal((5, 6, 6, 3))
    for featurizer in (GrayPixelFeaturizer(), ConvFeaturizer(filters, alpha=0.5)):
        stages = [featurizer, FeatureStandardizer(), InterceptAdder(), LinearClassifier(lam=3.0)]
        path = new_work_dir(spark, "pipeline")
        Pipeline(stages=stages).write().save(f"{path}/stages")
        model = Pipeline.load(f"{path}/stages").fit(records.where("split = 'train'"))
        model.write().save(f"{path}/model")
        a, b = ({r["record_id"]: r["scores"] for r in m.transform(records).collect()} for m in (model, PipelineModel.load(f"{path}/model")))
        assert a == b and len(a) > 30


def test_chain_scores_in_one_python_stage(spark, tiny):
    filters = np.random.default_rng(2).standard_normal((5, 6, 6, 3))
    rows = [(i, (h, w, c, [float((7 * i + 3 * j) % 256) for j in range(h * w * c)])) for i, (h, w, c) in enumerate([(8, 8, 3), (5, 9, 1), (40, 33, 3)] * 3)]
    images = spark.createDataFrame(rows, "id int, image struct<height int, width int, channels int, data array<float>>")
    width = 4 * 2 * len(filters)
    chain = PipelineModel([ImageResizer(), ConvFeaturizer(filters, "resized"), FeatureStandardizerModel(np.arange(width) * 1.0, np.full(width, 9.0)),
                           InterceptAdder(), LinearClassifierModel(np.random.default_rng(3).standard_normal((width + 1, 10)))])
    got = scored_at_once(chain, images)
    assert got._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    want = {r["id"]: r for r in chain.transform(images).collect()}
    for r in got.collect():
        assert np.allclose(r["scores"], want[r["id"]]["scores"], rtol=1e-12) and r["predicted"] == want[r["id"]]["predicted"]
