"""Dataset-wide feature statistics and standardization."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.ml.stat import Summarizer

from tessella.functions.featurizers import Featurizer, Standardized
from tessella.functions.udfs import feature_column

STANDARDIZE_EPS = 1e-12  # added to the variance before the square root


@dataclass
class Moments:
    n: int
    mean: np.ndarray
    variance: np.ndarray  # divisor n - 1; 0 when n = 1

    def scale(self, eps: float = STANDARDIZE_EPS) -> np.ndarray:
        return np.sqrt(self.variance + eps)


def moments(df: DataFrame, features) -> Moments:
    """Per-column count, mean and sample variance in one JVM-side aggregate.

    ``features`` is an array column name or a featurizer, evaluated in the
    same stage.
    """
    col = feature_column(features) if isinstance(features, Featurizer) else df[features]
    summary = Summarizer.metrics("count", "mean", "variance")
    got = df.select(array_to_vector(col).alias("v")).agg(summary.summary(F.col("v")).alias("s")).collect()[0]["s"]
    if got is None:
        raise ValueError("no rows to compute feature statistics")
    n = int(got["count"])
    var = np.asarray(got["variance"].toArray()) if n > 1 else np.zeros(len(got["mean"]))
    return Moments(n, np.asarray(got["mean"].toArray()), var)


def standardized(featurizer: Featurizer, m: Moments, eps: float = STANDARDIZE_EPS) -> Featurizer:
    """The featurizer followed by (x - mean) / sqrt(variance + eps) with fitted moments."""
    return Standardized(featurizer, m.mean, m.scale(eps))
