"""One-pass clustering against full k-means: cost, weights and later additions."""

from __future__ import annotations

import numpy as np
import pytest

from tests.helpers import gray, valid_records
from tessella.operators import coreset
from tessella.plans import kmeans, one_pass


def cost(x: np.ndarray, centres: np.ndarray) -> float:
    return sum(((centres - p) ** 2).sum(1).min() for p in x)


@pytest.mark.parametrize("which", ["tiny", "small", "odd"])
def test_cost_is_close_to_full_kmeans(spark, which, request):
    folder = request.getfixturevalue(which)
    t = valid_records(folder)
    x = gray(np.stack(t.px[t.split == "test"]))
    centres = np.array([r["center"] for r in one_pass.one_pass_kmeans(spark, folder).orderBy("cluster").collect()])
    assert len(centres) == len(np.unique(centres, axis=0)) == min(10, len(np.unique(x, axis=0)))
    full = sum(r["cost"] for r in kmeans.kmeans_fixed_start(spark, folder).collect())
    assert cost(x, centres) <= 1.05 * full + 1e-6 * len(x)


def records(spark, x: np.ndarray, first: int = 0):
    rows = [(first + i, b"\x01" + np.tile(p, 3).astype(np.uint8).tobytes()) for i, p in enumerate(x)]
    return spark.createDataFrame(rows, "record_id bigint, payload binary").repartition(5)


def test_small_summaries_and_later_records(spark):
    rng = np.random.default_rng(9)
    middle = rng.integers(20, 200, (12, 1024))
    own = rng.choice(12, 3000, p=[0.3, 0.3, *[0.04] * 10])
    x = np.clip(middle[own] + rng.normal(0, 25, (3000, 1024)), 0, 255).astype(np.uint8).astype(float)
    first = coreset.summary(records(spark, x[:1800]), size=1000)
    both = coreset.summary(records(spark, x[1500:], 1500), first, 1000)  # 300 records come again
    at_once = coreset.summary(records(spark, x), size=1000)
    assert {r["record_id"] for r in both.collect()} == {r["record_id"] for r in at_once.collect()}
    for rows, n in ((first, 1800), (both, 3000)):
        _, weights = coreset.weighted_points(rows, 1000)
        assert len(weights) == 1000 and weights.sum() == pytest.approx(n, rel=0.1)
        means = np.array([x[:n][own[:n] == i].mean(0) for i in range(12)])
        assert cost(x[:n], coreset.summary_centres(rows, 12, 1000)) <= 1.05 * cost(x[:n], means)


def test_no_points_have_no_centres(spark):
    assert coreset.summary_centres(coreset.summary(records(spark, np.zeros((1, 1024))).limit(0)), 10).shape == (0, 1024)
