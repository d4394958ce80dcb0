"""Hand-checked cases for the NumPy kernels and built-in vector expressions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessella.functions import kernels
from tessella.functions.vectors import (
    add_intercept,
    indicator_positions,
    label_indicators,
    label_rank,
    positions_text,
    top_class,
    unit_hash,
)
from tessella.operators.linear import GramSums, solve

G = np.arange(1, 10, dtype=float).reshape(1, 3, 3, 1)


def test_correlate_is_not_flipped():
    f = np.array([1.0, 0, 0, -1]).reshape(1, 2, 2, 1)
    assert np.allclose(kernels.correlate(G, f)[0, :, :, 0], -4)


def test_correlate_normalized():
    f = np.array([1.0, 0, 0, -1]).reshape(1, 2, 2, 1)
    assert np.allclose(kernels.correlate(G, f, normalize=True)[0, :, :, 0], -1.095445, atol=1e-6)


def test_constant_patch_normalizes_to_zero():
    img = np.full((1, 4, 4, 3), 7.0)
    f = np.random.default_rng(0).normal(size=(2, 3, 3, 3))
    assert np.allclose(kernels.correlate(img, f, normalize=True), 0)


def test_rectify():
    x = np.array([1, -1, 0.1]).reshape(1, 1, 3, 1)
    out = kernels.rectify(x, 0.25).reshape(-1)
    assert np.allclose(out, [0.75, 0, 0, 0.75, 0, 0])


def test_sum_pool_and_max_pool():
    assert np.allclose(kernels.pool(G, 2, 1, "sum").reshape(-1), [12, 16, 24, 28])
    assert np.allclose(kernels.pool(G, 2, 1, "max").reshape(-1), [5, 6, 8, 9])
    ones = np.ones((1, 27, 27, 1))
    assert np.allclose(kernels.pool(ones, 14, 13, "sum").reshape(-1), 196)


def test_pool_windows_must_fit():
    assert kernels.pool_starts(27, 14, 13) == [0, 13]
    assert kernels.pool_starts(5, 2, 2) == [0, 2]
    assert kernels.pool_starts(3, 4, 1) == []


def test_correlate_matches_loops_on_non_square_image():
    rng = np.random.default_rng(1)
    img = rng.uniform(0, 255, size=(2, 5, 7, 3))
    f = rng.normal(size=(4, 3, 3, 3))
    got = kernels.correlate(img, f)
    for n in range(2):
        for y in range(3):
            for x in range(5):
                for k in range(4):
                    ref = (img[n, y:y + 3, x:x + 3, :] * f[k]).sum()
                    assert got[n, y, x, k] == pytest.approx(ref)


def test_least_squares_and_ridge_by_hand():
    x = np.array([[1.0, 0], [0, 1], [1, 1]])
    y = np.array([[1.0, -1], [-1, 1], [1, -1]])
    sums = GramSums(x.T @ x, x.T @ y, 3)
    assert np.allclose(solve(sums, 0.0), [[4 / 3, -4 / 3], [-2 / 3, 2 / 3]])
    w = solve(sums, 1.0)
    assert np.allclose(w, [[0.75, -0.75], [-0.25, 0.25]])
    assert np.allclose(np.array([1.0, 1.0]) @ w, [0.5, -0.5])


def test_minimum_norm_solution_for_duplicated_feature():
    x = np.array([[1.0, 1.0], [2.0, 2.0]])
    y = np.array([[1.0], [2.0]])
    w = solve(GramSums(x.T @ x, x.T @ y, 2), 0.0)
    assert np.allclose(w, np.linalg.pinv(x) @ y)


def test_vector_expressions(spark):
    df = spark.createDataFrame(
        [(1, 2, [1.0, 3.0, 3.0]), (2, 2, [1.0, 3.0, 3.0]), (3, 2, [5.0, 2.0, 1.0])], "id int, label int, s array<double>"
    )
    got = df.select(
        "id",
        label_indicators(F.lit(2), 4).alias("ind"),
        top_class("s").alias("top"),
        label_rank("s", "label").alias("rank"),
        add_intercept(F.array(F.lit(2.0), F.lit(3.0))).alias("xi"),
    ).orderBy("id").collect()
    assert got[0]["ind"] == [-1.0, -1.0, 1.0, -1.0]
    assert [r["top"] for r in got] == [1, 1, 0]
    assert [r["rank"] >= 1 for r in got] == [True, True, True]
    assert [r["rank"] >= 2 for r in got] == [False, False, True]
    assert got[0]["xi"] == [2.0, 3.0, 1.0]


def test_indicator_positions(spark):
    df = spark.createDataFrame([([-1.0, -1.0, 1.0, -1.0],), ([1.0, 0.0, 1.0],), ([0.0, 0.0],), ([0.999999, 1.0],)], "v array<double>")
    got = df.select(indicator_positions("v").alias("p")).select("p", positions_text("p").alias("t")).collect()
    assert [r["p"] for r in got] == [[3], [1, 3], [], [2]]
    assert [r["t"] for r in got] == [" 3", " 1 3", "", " 2"]


def test_unit_hash_is_md5_based(spark):
    import hashlib

    row = spark.range(1).select(unit_hash(F.lit(42), F.lit(1000003)).alias("u")).first()
    expected = (int(hashlib.md5(b"42:1000003").hexdigest()[:8], 16) + 0.5) / 2**32
    assert row["u"] == pytest.approx(expected, abs=1e-15)


def test_whitened_correlation_applies_zca_to_patches():
    rng = np.random.default_rng(3)
    img = rng.uniform(0, 255, size=(1, 4, 4, 1))
    f = rng.normal(size=(2, 2, 2, 1))
    w = rng.normal(size=(4, 4))
    mu = rng.normal(size=4)
    got = kernels.correlate(img, f, normalize=True, whitener=(w, mu))
    p = img[0, 1:3, 2:4, 0].reshape(-1)
    z = (p - p.mean()) / np.sqrt(p.var(ddof=1) + 10)
    assert np.allclose(got[0, 1, 2], ((z - mu) @ w) @ f.reshape(2, -1).T)


@pytest.mark.parametrize("cached", [1, 40, 1 << 17])
def test_blocks_of_filter_responses_give_the_same_features(monkeypatch, cached):
    monkeypatch.setattr(kernels, "CACHED_VALUES", cached)
    rng = np.random.default_rng(4)
    images, filters = rng.uniform(0, 255, size=(5, 9, 8, 3)), rng.normal(size=(7, 3, 3, 3))
    maps = kernels.rectify(kernels.correlate(images, filters, normalize=True), 0.25, 0.1)
    want = kernels.pool(maps, 4, 2).reshape(5, -1)
    assert np.allclose(kernels.conv_pooled(images, filters, 0.25, 4, 2, floor=0.1), want)


@pytest.mark.parametrize("kind", [np.float64, np.float32])
def test_responses_below_the_threshold_leave_features_of_exactly_zero(kind):
    rng = np.random.default_rng(6)
    images, filters = rng.uniform(0, 255, size=(3, 9, 8, 3)), rng.normal(size=(7, 3, 3, 3))
    assert not kernels.conv_pooled(images, filters, 1000.0, 4, 2, kind=kind).any()
