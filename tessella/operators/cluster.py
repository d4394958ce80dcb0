"""k-means clustering: nearest-centre assignment, Lloyd rounds and MLlib fits.

A Lloyd round is one distributed pass: each task assigns its points to the
broadcast centres and emits per-cluster sums, sizes and costs, and the driver
divides k sums into k new centres. Where the sums of all tasks are too many
for the driver, Spark adds them up by cluster first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.arrow import matrix_to_list, row_parts
from tessella.functions.featurizers import Featurizer
from tessella.functions.udfs import feature_column, nearest, nearest_centre_column, nearest_only
from tessella.operators.linear import PARTIAL_ARROW, PARTIAL_SCHEMA, gram_tasks
from tessella.operators.reduce import sum_arrays_by_key
from tessella.session import ensure_checkpoint_dir
from tessella.sources.records import spread

MAX_ROUNDS = 100
SUMS_PER_TASK = 64  # clusters whose partial sums one task adds up
ROUND_ROWS = 128  # points that are assigned at a time: 1 MB of gray values, which stay in the processor's cache
FEW_CLUSTERS = 32
DIRECT_VALUES = 1 << 22  # numbers in all tasks' sums (32 MB) up to which they are added up without a shuffle


def _sums_by_cluster(x: np.ndarray, idx: np.ndarray, k: int) -> np.ndarray:
    """The sum of the rows of each cluster, (k, d)."""
    if k <= FEW_CLUSTERS:
        member = np.zeros((k, len(x)))
        member[idx, np.arange(len(x))] = 1.0
        return member @ x
    sums = np.zeros((k, x.shape[1]))
    order = np.argsort(idx, kind="stable")
    found, first = np.unique(idx[order], return_index=True)
    sums[found] = np.add.reduceat(x[order], first, axis=0)
    return sums


def _round_kernel(featurizer: Featurizer, sent, nearest):
    """Per task and set of centres: [size, cost, sum of points] per cluster, and the number reassigned."""

    def run(batches):
        sets = sent.value
        sums = [np.zeros((len(c), c.shape[1] + 2)) for c, _ in sets]
        changed = [0] * len(sets)
        seen = False
        slices = (rows for batch in batches if batch.num_rows for rows in row_parts(batch, ROUND_ROWS))
        for part in (part for rows in slices for part in featurizer.parts(rows)):
            seen = True
            x = featurizer.matrix(part)
            for i, (c, prev) in enumerate(sets):
                idx, dist = nearest(x, c)
                if len(c):
                    sums[i][:, 0] += np.bincount(idx, minlength=len(c))
                    if dist is not None:
                        sums[i][:, 1] += np.bincount(idx, dist, minlength=len(c))
                    sums[i][:, 2:] += _sums_by_cluster(x, idx, len(c))
                changed[i] += len(x) if prev is None else int((nearest(x, prev)[0] != idx).sum())
        if not seen:
            return
        for i, rows in enumerate(sums):
            k = len(rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(k, i, np.int64)), pa.array(np.arange(k, dtype=np.int32)), matrix_to_list(rows)],
                schema=PARTIAL_ARROW,
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array([i], pa.int64()), pa.array([-1], pa.int32()), matrix_to_list(np.array([[float(changed[i])]]))],
                schema=PARTIAL_ARROW,
            )

    return run


@dataclass
class ClusterSums:
    size: np.ndarray  # (k,)
    cost: np.ndarray  # (k,)
    sums: np.ndarray  # (k, d)
    changed: int

    def means(self, fallback: np.ndarray) -> np.ndarray:
        """Mean of each non-empty cluster; an empty cluster keeps its ``fallback`` centre."""
        out = fallback.copy()
        nz = self.size > 0
        out[nz] = self.sums[nz] / self.size[nz][:, None]
        return out


def cluster_sums(points: DataFrame, featurizer: Featurizer, centres: np.ndarray, nearest=nearest) -> ClusterSums:
    """One distributed pass: sizes, costs and sums per nearest centre; costs are 0 if ``nearest`` gives no distances."""
    return sums_of_sets(points, featurizer, [(centres, None)], nearest)[0]


def sums_of_sets(points: DataFrame, featurizer: Featurizer, sets: list[tuple[np.ndarray, np.ndarray | None]],
                 nearest=nearest) -> list[ClusterSums]:
    """As ``cluster_sums`` for several sets of centres in one pass.

    A set is (centres, previous centres or None); ``changed`` counts the points whose cluster differs
    between the two.
    """
    spark = points.sparkSession
    sent = spark.sparkContext.broadcast([tuple(None if c is None else np.asarray(c, dtype=np.float64) for c in s) for s in sets])
    rows = points.select(*featurizer.columns).coalesce(gram_tasks(spark))
    partial = rows.mapInArrow(_round_kernel(featurizer, sent, nearest), PARTIAL_SCHEMA)
    clusters = sum(len(c) for c, _ in sets)
    if gram_tasks(spark) * sum(c.size for c, _ in sets) > DIRECT_VALUES:
        partial = sum_arrays_by_key(partial, ["grp", "row"], partitions=1 + clusters // SUMS_PER_TASK)
    out = [ClusterSums(np.zeros(len(c)), np.zeros(len(c)), np.zeros(c.shape), 0) for c, _ in sets]
    for batch in partial.toArrow().to_batches():
        for grp, row, values in zip(batch["grp"].to_pylist(), batch["row"].to_pylist(), batch["v"]):
            v, found = values.values.to_numpy(), out[grp]
            if row < 0:
                found.changed += int(round(v[0]))
            else:
                found.size[row] += v[0]
                found.cost[row] += v[1]
                found.sums[row] += v[2:]
    sent.unpersist()
    return out


@dataclass
class LloydResult:
    centres: np.ndarray
    rounds: int
    final: ClusterSums  # sizes and costs of the final assignment to the final centres


def stable_points(points: DataFrame) -> DataFrame:
    """Checkpoint the points to the shared folder so every round rereads them, not their lineage.

    Rows are spread round-robin first, so each Lloyd round runs on every core.
    """
    ensure_checkpoint_dir(points.sparkSession)
    return spread(points).checkpoint(eager=True)


def lloyd(points: DataFrame, featurizer: Featurizer, start: np.ndarray, max_rounds: int | None = MAX_ROUNDS) -> LloydResult:
    """Lloyd's algorithm from ``start`` until no point changes cluster, or ``max_rounds``.

    Round t assigns every point to the nearest of the current centres (ties
    to the lower index) and moves each non-empty cluster's centre to the mean
    of its points; an empty cluster keeps its centre. ``max_rounds`` None goes on until then.
    """
    return lloyd_from_each(points, featurizer, [start], max_rounds)[0]


def lloyd_from_each(points: DataFrame, featurizer: Featurizer, starts: list[np.ndarray],
                    max_rounds: int | None = MAX_ROUNDS) -> list[LloydResult]:
    """``lloyd`` from each start; a round of all those that still change is one pass over the points."""
    centres = [np.asarray(start, dtype=np.float64) for start in starts]
    previous: list = [None] * len(starts)
    rounds = [0] * len(starts)
    moving = list(range(len(starts)))
    passes = 0
    while moving and (max_rounds is None or passes < max_rounds):
        passes += 1
        found = sums_of_sets(points, featurizer, [(centres[i], previous[i]) for i in moving], nearest_only)
        settled = set()
        for i, sums in zip(moving, found):
            if previous[i] is not None and sums.changed == 0:
                settled.add(i)
            rounds[i], previous[i], centres[i] = passes, centres[i], sums.means(centres[i])
        moving = [i for i in moving if i not in settled]
    final = sums_of_sets(points, featurizer, [(c, None) for c in centres]) if starts else []
    return [LloydResult(*result) for result in zip(centres, rounds, final)]


def lowest_id_start(points: DataFrame, featurizer: Featurizer, k: int, id_col: str = "record_id") -> np.ndarray:
    """Centres taken from the points of the k lowest ids, centre i the i-th lowest.

    A distributed top-k: only k rows reach the driver.
    """
    first = points.orderBy(id_col).limit(k).select(*dict.fromkeys(featurizer.columns))
    table = first.toArrow()
    if table.num_rows == 0:
        return np.zeros((0, featurizer.width() or 0))
    return featurizer.matrix(table.combine_chunks().to_batches()[0])


def assign(points: DataFrame, featurizer: Featurizer, centres: np.ndarray) -> DataFrame:
    """Add ``prediction`` (nearest centre, ties to the lower index) and its squared ``distance``."""
    bc = points.sparkSession.sparkContext.broadcast(np.asarray(centres, dtype=np.float64))
    near = nearest_centre_column(featurizer, bc)
    return points.withColumn("_near", near).select(
        "*", F.col("_near.prediction").alias("prediction"), F.col("_near.distance").alias("distance")
    ).drop("_near")


def mllib_centres(points: DataFrame, featurizer: Featurizer, k: int, seed: int = 42, max_iter: int = 20) -> np.ndarray:
    """Centres from Spark MLlib k-means (k-means|| start, Euclidean distance).

    The vectors are cached for the fit, so the featurizer runs once rather
    than once per MLlib pass.
    """
    vecs = points.select(array_to_vector(feature_column(featurizer)).alias("features")).persist()
    try:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features").fit(vecs)
    finally:
        vecs.unpersist()
    return np.array([np.asarray(c) for c in model.clusterCenters()])


def centres_table(spark: SparkSession, centres: np.ndarray, extra: dict | None = None, clusters=None) -> DataFrame:
    """Centres as rows (cluster, center), plus any per-cluster columns in ``extra``."""
    k = centres.shape[0]
    ids = np.arange(k) if clusters is None else np.asarray(clusters)
    cols = {"cluster": pa.array(ids.astype(np.int32))}
    for name, values in (extra or {}).items():
        cols[name] = pa.array(values)
    cols["center"] = matrix_to_list(centres) if k else pa.array([], pa.list_(pa.float64()))
    return spark.createDataFrame(pa.table(cols))
