"""Streaming k-means: centres updated per micro-batch with decaying weight on the past.

Re-delivered records are dropped by the stream's state store. For each
batch, every arriving valid test record is assigned to the nearest
current centre; cluster c's centre becomes
``(decay * w_c * centre_c + sum of its batch points) / (decay * w_c + n_c)``
and its weight ``decay * w_c + n_c``. The state (centres and weights) is a
versioned table keyed by batch id, read back at the start of every batch, so
a restart resumes from the last completed batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.arrow import matrix_to_list
from tessella.functions.featurizers import GrayPixels
from tessella.operators.cluster import cluster_sums, lowest_id_start
from tessella.session import new_work_dir
from tessella.sources.records import is_valid
from tessella.sources.tables import read_if_exists
from tessella.streaming.records import distinct_record_stream
from tessella.streaming.runner import run_to_completion

GRAY = GrayPixels()


def _load_state(spark: SparkSession, path: str):
    state = read_if_exists(spark, path)
    if state is None:
        return None, None, -1
    last = state.agg(F.max("batch_id")).first()[0]
    rows = state.where(F.col("batch_id") == last).orderBy("cluster").collect()
    return np.array([np.asarray(r["center"]) for r in rows]), np.array([r["weight"] for r in rows]), last


def _save_state(spark: SparkSession, path: str, batch_id: int, centres: np.ndarray, weights: np.ndarray) -> None:
    k = len(centres)
    table = pa.table({
        "batch_id": pa.array(np.full(k, batch_id, dtype=np.int64)),
        "cluster": pa.array(np.arange(k, dtype=np.int32)),
        "weight": pa.array(weights.astype(np.float64)),
        "center": matrix_to_list(centres),
    })
    spark.createDataFrame(table).write.mode("append").parquet(path)


def streaming_kmeans(spark: SparkSession, folder: str, k: int = 10, decay: float = 0.5) -> DataFrame:
    """Final centres and weights after the record stream, one row per cluster."""
    out = new_work_dir(spark, "stream-kmeans")
    state_path = f"{out}/state"

    def handle(batch: DataFrame, batch_id: int) -> None:
        centres, weights, last = _load_state(spark, state_path)
        if last >= batch_id:
            return
        points = batch.where(is_valid() & (F.col("split") == "test")).select("record_id", "payload").persist()
        try:
            if centres is None or len(centres) < k:
                # Start (or top up, when earlier batches held fewer than k
                # points) from the lowest-id points of this batch.
                have = 0 if centres is None else len(centres)
                extra = lowest_id_start(points, GRAY, k - have)
                if have + len(extra) == 0:
                    return
                centres = extra if centres is None else np.vstack([centres, extra])
                weights = np.concatenate([np.zeros(0) if weights is None else weights, np.zeros(len(extra))])
            sums = cluster_sums(points, GRAY, centres)
            mass = decay * weights + sums.size
            keep = mass > 0
            new = centres.copy()
            new[keep] = (decay * weights[keep, None] * centres[keep] + sums.sums[keep]) / mass[keep, None]
            _save_state(spark, state_path, batch_id, new, mass)
        finally:
            points.unpersist()

    run_to_completion(distinct_record_stream(spark, folder), handle, f"{out}/_checkpoint")
    state = read_if_exists(spark, state_path)
    if state is None:
        return spark.createDataFrame([], "cluster int, batches bigint, weight double, center array<double>")
    last = state.agg(F.max("batch_id")).first()[0]
    batches = state.select("batch_id").distinct().count()
    return state.where(F.col("batch_id") == last).select(
        "cluster", F.lit(batches).cast("bigint").alias("batches"), "weight", "center")
