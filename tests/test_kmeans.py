"""k-means jobs against NumPy: fixed-centre assignment, Lloyd from a fixed start, fit laws, JSON sinks."""

from __future__ import annotations

import numpy as np
import pytest

from tests.helpers import gray, valid_records
from tessella.functions.udfs import nearest as nearest_centre, squared_distances
from tessella.operators import cluster
from tessella.plans import kmeans


def points_of(folder, split="test"):
    t = valid_records(folder)
    t = t[t.split == split].sort_values("record_id").reset_index(drop=True)
    return t, gray(np.stack(t.px.values))


def nearest(x, c):
    d = ((x[:, None, :] - c[None]) ** 2).sum(-1)
    return np.argmin(d, 1), d.min(1)


def test_assign_matches_numpy(spark, small):
    t, x = points_of(small)
    idx, dist = nearest(x, x[:10])
    got = {r["record_id"]: r for r in kmeans.kmeans_assign(spark, small).collect()}
    for rid, i, d in zip(t.record_id, idx, dist):
        assert got[rid]["prediction"] == i
        assert got[rid]["distance"] == pytest.approx(d, rel=1e-9, abs=1e-6)


def test_fixed_start_matches_numpy_lloyd(spark, small):
    _, x = points_of(small)
    c = x[:10].copy()
    prev = None
    rounds = 0
    while rounds < 100:
        a, _ = nearest(x, c)
        rounds += 1
        for k in range(len(c)):
            if (a == k).any():
                c[k] = x[a == k].mean(0)
        if prev is not None and (a == prev).all():
            break
        prev = a
    a, d = nearest(x, c)
    rows = sorted(kmeans.kmeans_fixed_start(spark, small).collect(), key=lambda r: r["cluster"])
    assert rows[0]["rounds"] == rounds
    for k, r in enumerate(rows):
        assert r["size"] == (a == k).sum()
        assert np.allclose(r["center"], c[k])
        assert r["cost"] == pytest.approx(d[a == k].sum(), rel=1e-9, abs=1e-6)


def test_fit_satisfies_laws(spark, small):
    _, x = points_of(small)
    rows = sorted(kmeans.kmeans_fit(spark, small).collect(), key=lambda r: r["cluster"])
    c = np.array([r["center"] for r in rows])
    a, _ = nearest(x, c)
    assert sum(r["size"] for r in rows) == len(x)
    for k, r in enumerate(rows):
        assert (a == k).sum() == r["size"]
        assert np.allclose(c[k], x[a == k].mean(0), rtol=1e-3)
    assert len({tuple(v) for v in c}) == len(c)


def test_centers_cost_and_purity(spark, small):
    t, x = points_of(small)
    a, d = nearest(x, x[:10])
    centers = {r["cluster"]: r for r in kmeans.kmeans_centers(spark, small).collect()}
    for k, r in centers.items():
        assert r["size"] == (a == k).sum()
        assert np.allclose(r["center"], x[a == k].mean(0))
    cost = {r["cluster"]: r for r in kmeans.kmeans_cost(spark, small).collect()}
    assert cost[-1]["size"] == len(x)
    assert cost[-1]["cost"] == pytest.approx(d.sum())
    majority = sum(np.bincount(t.label.values[a == k]).max() for k in set(a))
    acc = kmeans.cluster_accuracy(spark, small).first()
    assert acc["majority"] == majority and acc["n"] == len(x)


def test_json_assignments_round_trip_and_refuse_overwrite(spark, small, tmp_path):
    from tessella.sources.sinks import write_json_lines

    rows = kmeans.cluster_assignments_json(spark, small)
    assign = {r["record_id"]: r["prediction"] for r in kmeans.kmeans_assign(spark, small).collect()}
    back = rows.collect()
    assert {r["record_id"]: r["prediction"] for r in back} == assign
    assert len(back[0]["features"]) == 1024
    target = str(tmp_path / "out")
    df = spark.createDataFrame([(1, [1.0, 2.0])], "id long, v array<double>")
    write_json_lines(df, target)
    with pytest.raises(Exception):
        write_json_lines(df, target)
    assert write_json_lines.__name__ and spark.read.json(target).count() == 1


def test_several_starts_share_each_pass(spark, tiny, monkeypatch):
    points = cluster.stable_points(kmeans.test_points(spark, tiny))
    first = kmeans.fixed_centres(points, 6)
    alone = [cluster.lloyd(points, kmeans.GRAY, first[:k]) for k in (2, 4, 6)]
    passes, one_pass = [], cluster.sums_of_sets
    monkeypatch.setattr(cluster, "sums_of_sets", lambda *given: passes.append(1) or one_pass(*given))
    together = cluster.lloyd_from_each(points, kmeans.GRAY, [first[:k] for k in (2, 4, 6)])
    assert len(passes) == max(r.rounds for r in alone) + 1
    for a, b in zip(alone, together):
        assert a.rounds == b.rounds and np.allclose(a.centres, b.centres) and np.allclose(a.final.cost, b.final.cost)


def test_nearest_equals_the_search_by_differences():
    x = np.random.default_rng(5).integers(0, 256, (300, 64)).astype(float)
    centres = np.vstack([x[:9], x[3:5], (x[20] + x[21])[None] / 2])  # equal ones, and one halfway between two points
    all_distances = squared_distances(x, centres)
    found, distance = nearest_centre(x, centres)
    assert (found == all_distances.argmin(1)).all() and (distance == all_distances.min(1)).all()


def test_small_sums_are_added_up_without_a_shuffle(spark, small, monkeypatch):
    points = kmeans.test_points(spark, small)
    centres = kmeans.fixed_centres(points)
    shuffled = []
    add = cluster.sum_arrays_by_key
    monkeypatch.setattr(cluster, "sum_arrays_by_key", lambda *a, **k: shuffled.append(1) or add(*a, **k))
    direct = cluster.cluster_sums(points, kmeans.GRAY, centres)
    assert not shuffled
    monkeypatch.setattr(cluster, "DIRECT_VALUES", 0)
    by_spark = cluster.cluster_sums(points, kmeans.GRAY, centres)
    assert shuffled
    assert (direct.size == by_spark.size).all() and direct.changed == by_spark.changed
    assert np.allclose(direct.sums, by_spark.sums, rtol=1e-12) and np.allclose(direct.cost, by_spark.cost, rtol=1e-12)
