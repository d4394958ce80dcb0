"""Multi-output least squares and ridge regression as distributed jobs.

The fit minimizes ||XW - Y||^2 + lambda ||W||^2 with Y the +1/-1 class
indicators. The pass over rows is distributed: every task accumulates its
partial X^T X and X^T Y in NumPy, one row of the partial Gram matrix per
Spark row, and Spark sums the partials by matrix row with map-side combine.
Only the d x (d + k) sums reach the driver, where one d x d system is solved.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessella.functions.arrow import matrix_to_list
from tessella.functions.featurizers import Featurizer
from tessella.functions.udfs import score_column
from tessella.functions.vectors import top_class
from tessella.operators.reduce import sum_arrays_by_key

MAX_FEATURES = 8192  # widest system solved on the driver (8192^2 doubles = 512 MB)

PARTIAL_SCHEMA = T.StructType(
    [
        T.StructField("grp", T.LongType()),
        T.StructField("row", T.IntegerType()),
        T.StructField("v", T.ArrayType(T.DoubleType())),
    ]
)


PARTIAL_ARROW = pa.schema(
    [pa.field("grp", pa.int64()), pa.field("row", pa.int32()), pa.field("v", pa.list_(pa.float64()))]
)


def indicator_matrix(labels: np.ndarray, num_classes: int, on: float = 1.0, off: float = -1.0) -> np.ndarray:
    y = np.full((len(labels), num_classes), float(off))
    y[np.arange(len(labels)), labels.astype(np.int64)] = float(on)
    return y


GRAM_TASKS_CONF = "spark.tessella.gramTasks"


def gram_tasks(spark: SparkSession) -> int:
    """Tasks that accumulate partial Gram matrices (``spark.tessella.gramTasks``).

    Every task emits one d x (d + k) partial, so fewer, larger tasks shuffle
    less; the default of two per core keeps every core busy. Set the conf
    explicitly under dynamic allocation, where the core count at planning time
    can be far below the cluster's.
    """
    configured = spark.conf.get(GRAM_TASKS_CONF, None)
    if configured:
        return int(configured)
    return 2 * spark.sparkContext.defaultParallelism


def _gram_kernel(featurizer: Featurizer, label_col: str, group_col: str | None, num_classes: int,
                 weight_col: str | None = None):
    def run(batches):
        acc: dict[int, list] = {}
        for batch in (part for whole in batches if whole.num_rows for part in featurizer.parts(whole)):
            x = featurizer.matrix(batch)
            y = indicator_matrix(batch.column(label_col).to_numpy(zero_copy_only=False), num_classes)
            if weight_col is None:
                w = np.ones(batch.num_rows)
            else:
                w = batch.column(weight_col).to_numpy(zero_copy_only=False).astype(np.float64)
            if group_col is None:
                groups = np.zeros(batch.num_rows, dtype=np.int64)
            else:
                groups = batch.column(group_col).to_numpy(zero_copy_only=False).astype(np.int64)
            for g in np.unique(groups):
                sel = groups == g
                xs, ys, ws = x[sel], y[sel], w[sel]
                slot = acc.get(int(g))
                if slot is None:
                    d = x.shape[1]
                    slot = acc[int(g)] = [np.zeros((d, d)), np.zeros((d, num_classes)), 0]
                if weight_col is None:
                    slot[0] += xs.T @ xs
                    slot[1] += xs.T @ ys
                else:
                    xw = xs * ws[:, None]
                    slot[0] += xw.T @ xs
                    slot[1] += xw.T @ ys
                slot[2] += int(round(ws.sum()))
        for g, (gram, xty, n) in acc.items():
            d = gram.shape[0]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.full(d, g, dtype=np.int64)),
                    pa.array(np.arange(d, dtype=np.int32)),
                    matrix_to_list(np.hstack([gram, xty])),
                ],
                schema=PARTIAL_ARROW,
            )
            yield pa.RecordBatch.from_arrays(
                [pa.array([g], pa.int64()), pa.array([-1], pa.int32()), matrix_to_list(np.array([[float(n)]]))],
                schema=PARTIAL_ARROW,
            )

    return run


def gram_statistics(
    df: DataFrame,
    featurizer: Featurizer,
    label_col: str = "label",
    num_classes: int = 10,
    group_col: str | None = None,
    weight_col: str | None = None,
) -> DataFrame:
    """Summed sufficient statistics per group: rows (grp, row, v).

    Row i < d holds [G[i, :], B[i, :]] with G = X^T X and B = X^T Y; row -1
    holds [n]. ``group_col`` (integer) keeps separate sums per value, e.g.
    cross-validation folds or arrival days, in the same pass. ``weight_col``
    (integer) multiplies each row's contribution, n included.
    """
    extra = [c for c in (group_col, weight_col) if c]
    cols = list(dict.fromkeys([*featurizer.columns, label_col, *extra]))
    rows = df.select(*cols).coalesce(gram_tasks(df.sparkSession))
    partial = rows.mapInArrow(
        _gram_kernel(featurizer, label_col, group_col, num_classes, weight_col), PARTIAL_SCHEMA
    )
    return sum_arrays_by_key(partial, ["grp", "row"])


@dataclass
class GramSums:
    """Sufficient statistics of least squares: X^T X, X^T Y and the row count."""

    gram: np.ndarray
    xty: np.ndarray
    n: int

    def __add__(self, other: "GramSums") -> "GramSums":
        return GramSums(self.gram + other.gram, self.xty + other.xty, self.n + other.n)


def collect_gram(stats: DataFrame, width: int, num_classes: int = 10) -> dict[int, GramSums]:
    """Bring the (model-sized) summed statistics to the driver, one entry per group."""
    if width > MAX_FEATURES:
        raise ValueError(f"{width} features exceed the driver-side solve limit {MAX_FEATURES}")
    table = stats.toArrow()
    out: dict[int, GramSums] = {}
    if table.num_rows == 0:
        return out
    grp = table.column("grp").to_numpy()
    row = table.column("row").to_numpy()
    values = table.column("v").combine_chunks()
    for g in np.unique(grp):
        sel = np.flatnonzero(grp == g)
        slot = out[int(g)] = GramSums(np.zeros((width, width)), np.zeros((width, num_classes)), 0)
        for i in sel:
            v = values[int(i)].values.to_numpy()
            if row[i] < 0:
                slot.n = int(round(v[0]))
            else:
                slot.gram[row[i]] = v[:width]
                slot.xty[row[i]] = v[width:]
    return out


def solve(sums: GramSums, lam: float) -> np.ndarray:
    """W with (G + lam I) W = B; for lam = 0 the minimum-norm least-squares W.

    The minimum-norm solution is pinv(G) B, taken from the eigendecomposition
    of the symmetric G with eigenvalues below a relative cutoff treated as 0.
    """
    g, b = sums.gram, sums.xty
    d = g.shape[0]
    if lam > 0:
        return np.linalg.solve(g + lam * np.eye(d), b)
    w, v = np.linalg.eigh(g)
    top = w.max() if len(w) else 0.0
    if top <= 0:
        return np.zeros_like(b)
    keep = w > top * d * np.finfo(np.float64).eps * 16
    vk = v[:, keep]
    return vk @ ((vk.T @ b) / w[keep][:, None])


def fit_without_each(groups: dict[int, GramSums], lam: float, eps: np.ndarray) -> dict[int, np.ndarray]:
    """For each group, the weights of ridge on the standardized features of all other groups.

    The sums are those of features x with a constant 1 last. Columns are standardized by their mean and
    variance (+ ``eps``) over the other groups, which follow from the same sums, so no further pass is needed.
    The weights are given for x itself. Columns should be near mean 0 and variance 1 over all groups, as
    the sums would round badly otherwise.
    """
    out = {}
    for left_out in groups:
        others = [sums for g, sums in groups.items() if g != left_out]
        rest = sum(others[1:], others[0])
        gram, xty, n = rest.gram[:-1, :-1], rest.xty, rest.n
        mean = rest.gram[-1, :-1] / n
        squares = np.diag(gram)
        centred = gram - n * np.outer(mean, mean)
        spread = np.diag(centred).copy()
        flat = spread <= 1e-12 * squares  # rounding alone; the column is constant
        spread[flat] = 0.0
        scale = np.sqrt(spread / max(n - 1, 1) + eps)
        centred[flat], centred[:, flat] = 0.0, 0.0
        total = xty[-1]
        b = (xty[:-1] - np.outer(mean, total)) / scale[:, None]
        b[flat] = 0.0
        weights = solve(GramSums(centred / np.outer(scale, scale), b, n), lam) / scale[:, None]
        out[left_out] = np.vstack([weights, total / (n + lam) - mean @ weights])
    return out


@dataclass
class LinearModel:
    """A fitted linear map from features to class scores."""

    weights: np.ndarray  # (d, k)
    featurizer: Featurizer
    n: int = 0
    lam: float = 0.0

    def weights_table(self, spark: SparkSession) -> DataFrame:
        """The weights as rows (feature_idx, class, weight)."""
        d, k = self.weights.shape
        idx = np.repeat(np.arange(d), k)
        cls = np.tile(np.arange(k), d)
        table = pa.table(
            {
                "feature_idx": pa.array(idx.astype(np.int32)),
                "class": pa.array(cls.astype(np.int32)),
                "weight": pa.array(self.weights.reshape(-1)),
            }
        )
        return spark.createDataFrame(table)

    def score(self, df: DataFrame, scores: str = "scores", predicted: str = "predicted") -> DataFrame:
        """Add class scores x W and the top class (ties to the lower index)."""
        spark = df.sparkSession
        bc = spark.sparkContext.broadcast(self.weights)
        return df.withColumn(scores, score_column(self.featurizer, bc)).withColumn(
            predicted, top_class(scores)
        )


def fit_linear(
    df: DataFrame,
    featurizer: Featurizer,
    lam: float = 0.0,
    label_col: str = "label",
    num_classes: int = 10,
    weight_col: str | None = None,
) -> LinearModel:
    """Fit W minimizing ||XW - Y||^2 + lam ||W||^2 over the rows of ``df`` (weighted by ``weight_col``)."""
    width = featurizer.width()
    if width is None:
        raise ValueError("featurizer width must be known to fit")
    stats = collect_gram(gram_statistics(df, featurizer, label_col, num_classes, weight_col=weight_col),
                         width, num_classes)
    sums = stats.get(0, GramSums(np.zeros((width, width)), np.zeros((width, num_classes)), 0))
    return LinearModel(solve(sums, lam), featurizer, sums.n, lam)


def stacked_scores(df: DataFrame, featurizer: Featurizer, weights: list[np.ndarray], out: str = "all_scores") -> DataFrame:
    """Scores of several models in one pass: model m's k scores at [m*k, (m+1)*k)."""
    stacked = np.hstack(weights)
    bc = df.sparkSession.sparkContext.broadcast(stacked)
    return df.withColumn(out, score_column(featurizer, bc))


def model_scores(all_scores: str, m: int, k: int):
    """Scores of model m from a stacked score column."""
    return F.slice(F.col(all_scores), m * k + 1, k)


def statistics_table(stats: DataFrame, width: int) -> DataFrame:
    """Summed statistics as rows (block, i, j, value) without leaving Spark.

    Block 'xx' holds X^T X for i <= j, 'xy' holds X^T Y with j the class,
    and 'n' the row count at (0, 0).
    """
    body = stats.where(F.col("row") >= 0).select("row", F.posexplode("v").alias("pos", "value"))
    xx = body.where((F.col("pos") < width) & (F.col("pos") >= F.col("row"))).select(
        F.lit("xx").alias("block"), F.col("row").alias("i"), F.col("pos").alias("j"), "value"
    )
    xy = body.where(F.col("pos") >= width).select(
        F.lit("xy").alias("block"), F.col("row").alias("i"), (F.col("pos") - width).alias("j"), "value"
    )
    n = stats.where(F.col("row") < 0).select(
        F.lit("n").alias("block"), F.lit(0).alias("i"), F.lit(0).alias("j"), F.col("v")[0].alias("value")
    )
    return xx.unionByName(xy).unionByName(n)
