"""k-means on gray pixels of test records: fits, fixed starts, assignments and quality."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tessella.functions.featurizers import GrayPixels
from tessella.functions.pixels import gray_digest, gray_features
from tessella.operators.cluster import (
    assign,
    centres_table,
    cluster_sums,
    LloydResult,
    lloyd,
    lloyd_from_each,
    lowest_id_start,
    mllib_centres,
    stable_points,
)
from tessella.operators.metrics import purity
from tessella.plans.common import label_names, table_path, valid
from tessella.session import new_work_dir
from tessella.sources.sinks import write_json_lines

GRAY = GrayPixels()
DEFAULT_K = 10


def test_points(spark: SparkSession, folder: str, split: str = "test") -> DataFrame:
    """Valid records of a split once each: the k-means points (payload kept)."""
    return valid(spark, folder, split, ["record_id", "split", "payload"])


def fixed_centres(points: DataFrame, k: int = DEFAULT_K) -> np.ndarray:
    """The gray vectors of the k lowest record_ids (fewer when there are fewer points)."""
    return lowest_id_start(points, GRAY, k)


def fixed_assignment(spark: SparkSession, folder: str) -> tuple[DataFrame, np.ndarray]:
    points = test_points(spark, folder)
    centres = fixed_centres(points)
    return assign(points, GRAY, centres), centres


def kmeans_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest of the fixed centres for every valid test record, with squared distance."""
    assigned, _ = fixed_assignment(spark, folder)
    return assigned.select("record_id", "label", "prediction", "distance")


def kmeans_centers(spark: SparkSession, folder: str) -> DataFrame:
    """Mean gray vector and size of each non-empty cluster of the fixed assignment."""
    points = test_points(spark, folder)
    sums = cluster_sums(points, GRAY, fixed_centres(points))
    keep = np.flatnonzero(sums.size > 0)
    means = sums.sums[keep] / sums.size[keep][:, None]
    table = centres_table(spark, means, {"size": sums.size[keep].astype(np.int64)}, clusters=keep)
    return table.select("cluster", F.col("size").cast("bigint"), "center")


def kmeans_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Size and summed squared distance per cluster of the fixed assignment, plus a total row -1."""
    assigned, _ = fixed_assignment(spark, folder)
    per = assigned.groupBy(F.col("prediction").alias("cluster")).agg(
        F.count(F.lit(1)).cast("bigint").alias("size"), F.sum("distance").alias("cost")
    )
    total = assigned.agg(
        F.lit(-1).alias("cluster"), F.count(F.lit(1)).cast("bigint").alias("size"), F.sum("distance").alias("cost")
    ).where(F.col("size") > 0)
    return per.unionByName(total)


def cluster_label_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Records per (cluster, true label) of the fixed assignment, with class names."""
    assigned, _ = fixed_assignment(spark, folder)
    counts = assigned.groupBy(F.col("prediction").alias("cluster"), "label").agg(
        F.count(F.lit(1)).cast("bigint").alias("count")
    )
    names = F.broadcast(label_names(spark, folder))
    return counts.join(names, "label", "left").select("cluster", "label", "name", "count")


def cluster_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Purity of the fixed assignment: summed per-cluster label maxima over n."""
    assigned, _ = fixed_assignment(spark, folder)
    p = purity(assigned)
    empty = spark.createDataFrame([(0, 0, 0, None)], "n bigint, clusters bigint, majority bigint, purity double")
    return p.unionByName(empty).orderBy(F.col("n").desc()).limit(1)


def kmeans_fixed_start(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """Lloyd's algorithm from the k lowest-id points until stable (at most 100 rounds)."""
    points = stable_points(test_points(spark, folder))
    start = fixed_centres(points, k)
    res = lloyd(points, GRAY, start)
    return centres_table(
        spark,
        res.centres,
        {
            "rounds": np.full(len(res.centres), res.rounds, dtype=np.int32),
            "size": res.final.size.astype(np.int64),
            "cost": res.final.cost,
        },
    ).select("cluster", "rounds", "size", "cost", "center")


def distinct_points(points: DataFrame, most: int) -> int:
    """The number of distinct gray vectors, counted up to ``most``; different colours may have one gray."""
    return points.select(gray_digest("payload").alias("d")).distinct().limit(most).count()


def fit_centres(points: DataFrame, k: int, seed: int = 42) -> tuple[np.ndarray, int]:
    """MLlib k-means|| centres, refined by Lloyd rounds to a converged assignment.

    k is capped by the number of distinct points, so no cluster must stay empty.
    """
    k = distinct_points(points, k)
    if k == 0:
        return np.zeros((0, GRAY.width())), 0
    start = mllib_centres(points, GRAY, k, seed)
    if len(start) < k:
        start = np.vstack([start, lowest_id_start(points, GRAY, k)[len(start):]])
    res = lloyd(points, GRAY, start, max_rounds=None)
    return res.centres, res.rounds


def kmeans_fit(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """Fit k centres to the test gray vectors and store them as a model table."""
    points = stable_points(test_points(spark, folder))
    centres, _ = fit_centres(points, k)
    sizes = cluster_sums(points, GRAY, centres).size.astype(np.int64)
    out = new_work_dir(spark, "kmeans-model")
    centres_table(spark, centres, {"size": sizes}).write.parquet(out)
    return spark.read.parquet(out).select("cluster", F.col("size").cast("bigint"), "center")


def kmeans_pixels(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """The k-means program: fit, write centres and JSON assignments, return the assignments."""
    points = stable_points(test_points(spark, folder))
    centres, _ = fit_centres(points, k)
    out = new_work_dir(spark, "kmeans-pixels")
    centres_table(spark, centres).write.parquet(f"{out}/centres")
    assigned = assign(points, GRAY, centres).select(
        "record_id", "label", gray_features().alias("features"), "prediction"
    )
    return write_json_lines(assigned, f"{out}/assignments")


def cluster_assignments_json(spark: SparkSession, folder: str) -> DataFrame:
    """Fixed-centre assignments written as JSON lines to a new folder, read back."""
    assigned, _ = fixed_assignment(spark, folder)
    rows = assigned.select("record_id", "label", gray_features().alias("features"), "prediction")
    return write_json_lines(rows, new_work_dir(spark, "assignments"))


def prediction_export(spark: SparkSession, folder: str) -> DataFrame:
    """Only the cluster number of each assigned test record, as JSON lines."""
    assigned, _ = fixed_assignment(spark, folder)
    return write_json_lines(assigned.select("prediction"), new_work_dir(spark, "predictions"))


def kmeans_holdout_assign(spark: SparkSession, folder: str, k: int = DEFAULT_K) -> DataFrame:
    """Fixed-start Lloyd on train points; test points assigned to the final centres; purity per split."""
    train = stable_points(test_points(spark, folder, "train"))
    res = lloyd(train, GRAY, fixed_centres(train, k))
    both = valid(spark, folder, None, ["record_id", "split", "payload"])
    p = purity(assign(both, GRAY, res.centres), by=["split"])
    return p.select("split", "n", "majority", "purity")


def fixed_start_fits(points: DataFrame, runs: list[Row]) -> Iterator[tuple[Row, int, LloydResult, int, int]]:
    """Each run with its k, its fixed-start fit, the number of points and how many have their cluster's commonest label."""
    ks = [int(r["k"] or DEFAULT_K) for r in runs]
    first = fixed_centres(points, max(ks, default=0))
    for r, k, res in zip(runs, ks, lloyd_from_each(points, GRAY, [first[:k] for k in ks])):
        found = purity(assign(points, GRAY, res.centres)).first()
        yield r, k, res, *((int(found["n"]), int(found["majority"])) if found else (0, 0))


def kmeans_k_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """For each k-means run in the run settings: rounds, cost and purity of a fixed-start fit on test points."""
    params = spark.read.parquet(table_path(folder, "run_params"))
    runs = params.where(F.col("program") == "kmeans_pixels").select("run_id", "k").orderBy("run_id").collect()
    points = stable_points(test_points(spark, folder))
    rows = []
    for r, k, res, n, majority in fixed_start_fits(points, runs):
        rows.append((int(r["run_id"]), k, res.rounds, n, float(res.final.cost.sum()), majority, (majority / n) if n else None))
    schema = "run_id int, k int, rounds int, n bigint, cost double, majority bigint, purity double"
    return spark.createDataFrame(rows, schema)
