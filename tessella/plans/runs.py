"""Run every configured experiment of the run settings table with its own program."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessella.functions.featurizers import GrayPixels
from tessella.operators.cluster import stable_points
from tessella.operators.linear import fit_linear
from tessella.operators.metrics import error_by_split
from tessella.plans.common import table_path, valid
from tessella.plans.conv import conv_runs, run_grid, sampled_train
from tessella.plans.kmeans import fixed_start_fits, test_points

GRAY = GrayPixels()
SCHEMA = ("run_id int, program string, split string, n bigint, errors bigint, error_rate double, "
          "k int, rounds int, cost double, purity double")


def run_params_batch(spark: SparkSession, folder: str) -> DataFrame:
    """One result row per run and split: errors for classifiers, cost and purity for k-means.

    linear_pixels runs fit least squares or ridge (their lambda) on a hash
    sample of train records and report train and test error; random_conv runs
    report training error (runs sharing filters share one feature pass);
    kmeans_pixels runs fit k centres from the k lowest-id test points.
    """
    params = spark.read.parquet(table_path(folder, "run_params")).orderBy("run_id").collect()
    out = []
    for r in params:
        if r["program"] != "linear_pixels":
            continue
        train = sampled_train(spark, folder, float(r["sample_fraction"]), int(r["random_key"]))
        model = fit_linear(train, GRAY, float(r["lambda"] or 0.0))
        both = valid(spark, folder, None, ["record_id", "split", "payload"])
        for e in error_by_split(model.score(both)).collect():
            out.append((int(r["run_id"]), "linear_pixels", e["split"], e["n"], e["errors"], e["error_rate"],
                        None, None, None, None))
    runs = conv_runs(spark, folder, True) + conv_runs(spark, folder, False)
    for run_id, _, n, errors, err_rate in run_grid(spark, folder, runs):
        out.append((run_id, "random_conv", "train", n, errors, err_rate, None, None, None, None))
    kruns = [r for r in params if r["program"] == "kmeans_pixels"]
    if kruns:
        points = stable_points(test_points(spark, folder))
        for r, k, res, n, majority in fixed_start_fits(points, kruns):
            out.append((int(r["run_id"]), "kmeans_pixels", "test", n, None, None, k, res.rounds,
                        float(res.final.cost.sum()), majority / n if n else None))
    return spark.createDataFrame(sorted(out, key=lambda x: (x[0], x[2])), SCHEMA)


