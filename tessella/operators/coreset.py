"""A small weighted sample that stands for all points in k-means, made in one pass.

Each record draws a random number from its id. Its priority is its spread divided by that number,
and the records of highest priority are kept (priority sampling). A record's weight makes up for
those like it that were left out, so the weighted cost of any centres over the sample is close to
their cost over all records. Priorities don't depend on other records: later records are added by
keeping the highest of both, which gives the sample that all of them together would have given.

Centres fitted to a sample of m records cost about k / m more than the best ones: a quarter of a
percent for 10 clusters and the default size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from tessella.operators.neighbours import gray_thousandths
from tessella.sources.tables import stored

SIZE = 4096  # records of 3 KB in a summary
TRIED = 8  # points tried as the next start centre


@F.arrow_udf(DoubleType())
def _spread(payload: pa.Array) -> pa.Array:
    """How far an image is from plain gray; far ones count for more in the cost, so they are kept more often."""
    x = gray_thousandths(payload) / 1000.0
    return pa.array(1.0 + ((x - 128.0) ** 2).mean(axis=1) / 64.0**2)


def summary(records: DataFrame, earlier: DataFrame | None = None, size: int = SIZE) -> DataFrame:
    """The stored summary of ``records`` (record_id, payload), one row per record_id, and of an earlier summary.

    Records that the earlier summary has seen may come again; they count once. One row more than
    ``size`` is kept, as its priority sets the weights.
    """
    drawn = (F.shiftrightunsigned(F.xxhash64("record_id"), 11) + 1) / F.lit(2.0**53)
    rows = records.select("record_id", "payload", _spread("payload").alias("spread")).withColumn("priority", F.col("spread") / drawn)
    if earlier is not None:
        rows = rows.union(earlier).dropDuplicates(["record_id"])
    return stored(rows.orderBy(F.desc("priority"), "record_id").limit(size + 1), "summary")


def weighted_points(summary: DataFrame, size: int = SIZE) -> tuple[np.ndarray, np.ndarray]:
    """The gray vectors of a summary and the number of records that each stands for."""
    table = summary.orderBy(F.desc("priority"), "record_id").toArrow().combine_chunks()
    if not table.num_rows:
        return np.zeros((0, 1024)), np.zeros(0)
    x, spread, priority = gray_thousandths(table["payload"]) / 1000.0, table["spread"].to_numpy(), table["priority"].to_numpy()
    if len(x) <= size:
        return x, np.ones(len(x))
    return x[:size], np.maximum(1.0, priority[size] / spread[:size])


def summary_centres(summary: DataFrame, k: int, size: int = SIZE, starts: int = 10, rounds: int = 100) -> np.ndarray:
    """The best of several weighted k-means fits to a summary; fewer centres if it has fewer distinct points."""
    x, w = weighted_points(summary, size)
    k = min(k, len(np.unique(x, axis=0)))
    if not k:
        return x
    squares, best = (x * x).sum(1), (np.inf, x)
    for seed in range(starts):
        rng = np.random.default_rng(seed)
        chosen = [rng.choice(len(x), p=w / w.sum())]
        near = ((x - x[chosen[0]]) ** 2).sum(1)
        while len(chosen) < k:  # of several points drawn by their distance, the one that lowers the cost most
            tried = rng.choice(len(x), TRIED, p=w * near / (w * near).sum())
            left = np.minimum(near[:, None], np.maximum(squares[:, None] + squares[tried] - 2.0 * (x @ x[tried].T), 0.0))
            i = int((w @ left).argmin())
            chosen.append(tried[i])
            near = left[:, i] * (np.abs(left[:, i]) > 1e-6)
        centres, before = x[chosen], None
        for _ in range(rounds):
            d = squares[:, None] + (centres * centres).sum(1) - 2.0 * (x @ centres.T)
            home = d.argmin(1)
            if before is not None and (home == before).all():
                break
            before, member = home, (home == np.arange(k)[:, None]) * w
            held = member.sum(1)
            centres = np.where(held[:, None] > 0, member @ x / np.maximum(held, 1e-300)[:, None], centres)
        cost = float(w @ np.maximum(d.min(1), 0.0))
        if cost < best[0]:
            best = (cost, centres)
    return best[1]
