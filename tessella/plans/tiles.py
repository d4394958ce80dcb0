"""Image operators applied to the tile table, and the small convolution classifier."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.featurizers import ArrayColumn, WithIntercept
from tessella.functions.vectors import add_intercept as append_one
from tessella.operators.features import moments, standardized
from tessella.operators.image import (
    conv_features,
    correlate,
    fit_zca,
    grayscale as gray_op,
    pool,
    symmetric_rectify as rectify_op,
    vectorize,
)
from tessella.operators.linear import fit_linear
from tessella.operators.metrics import error_by_split
from tessella.plans.common import table_path
from tessella.session import new_work_dir
from tessella.sources.tables import filter_bank
from tessella.sources.tiles import expected_length, read_tiles, tile_problem, usable_tiles

SMALL_BANK = 1  # 4 filters of 3x3x3


def tiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_tiles(spark, table_path(folder, "image_tiles"))


def usable(spark: SparkSession, folder: str) -> DataFrame:
    return usable_tiles(tiles(spark, folder))


def bank(spark: SparkSession, folder: str, bank_id: int = SMALL_BANK, count: int | None = None) -> np.ndarray:
    return filter_bank(spark, table_path(folder, "filter_banks"), bank_id, count)


def grayscale(spark: SparkSession, folder: str) -> DataFrame:
    """Gray version of every usable one- or three-channel tile."""
    t = usable(spark, folder).where(F.col("image.channels").isin(1, 3))
    return t.select("tile_id", gray_op().alias("image"))


def vectorize_feature_map(spark: SparkSession, folder: str) -> DataFrame:
    """Usable tiles flattened to feature vectors in (y, x, c) order."""
    t = usable(spark, folder)
    return t.select("tile_id", F.size("image.data").alias("n_features"), vectorize().alias("features"))


def add_intercept(spark: SparkSession, folder: str) -> DataFrame:
    """Usable tiles' data with a constant 1.0 appended."""
    return usable(spark, folder).select("tile_id", append_one(vectorize()).alias("features"))


def _windowed(t: DataFrame, column) -> DataFrame:
    return t.select("tile_id", column.alias("image")).where(F.col("image").isNotNull())


def convolve(spark: SparkSession, folder: str) -> DataFrame:
    """Correlate usable three-channel tiles with the four stored 3x3x3 filters."""
    return _windowed(usable(spark, folder), correlate("image", bank(spark, folder)))


def convolve_normalized(spark: SparkSession, folder: str) -> DataFrame:
    """As convolve, with each patch brightness- and contrast-normalized first."""
    return _windowed(usable(spark, folder), correlate("image", bank(spark, folder), normalize=True))


def symmetric_rectify(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and negative parts of every usable tile, thresholded at 0.25."""
    return usable(spark, folder).select("tile_id", rectify_op("image", 0.25).alias("image"))


def sum_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Channel sums over 14x14 windows at stride 13."""
    return _windowed(usable(spark, folder), pool("image", 14, 13, "sum"))


def custom_pool(spark: SparkSession, folder: str) -> DataFrame:
    """Channel maxima over 2x2 windows at stride 2, identity pixel function."""
    return _windowed(usable(spark, folder), pool("image", 2, 2, "max", pixel_fn=None))


def image_shape_check(spark: SparkSession, folder: str) -> DataFrame:
    """Write the tiles no image operator may use, with the reason, to a quarantine table."""
    t = tiles(spark, folder)
    flagged = t.select(
        "tile_id",
        tile_problem("image", "label").alias("reason"),
        expected_length("image").cast("int").alias("expected"),
        F.when(F.col("image.data").isNotNull(), F.size("image.data")).cast("int").alias("actual"),
    ).where(F.col("reason").isNotNull())
    out = new_work_dir(spark, "tile-quarantine")
    flagged.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def zca_whiten(spark: SparkSession, folder: str) -> DataFrame:
    """Whitening matrix of normalized 3x3x3 patches of train tiles, and the mean patch (j = -1)."""
    t = usable(spark, folder).where((F.col("split") == "train") & (F.col("image.channels") == 3))
    w, mu = fit_zca(t)
    d = len(mu)
    rows = [(i, j, float(w[i, j])) for i in range(d) for j in range(d)] + [(i, -1, float(mu[i])) for i in range(d)]
    return spark.createDataFrame(rows, "i int, j int, value double")


def tile_conv_column(spark: SparkSession, folder: str, whitener=None):
    return conv_features("image", bank(spark, folder), 0.25, 4, 2, whitener=whitener)


def tile_conv_features(spark: SparkSession, folder: str) -> DataFrame:
    """Normalized correlation, rectification, 4x4/2 sum pooling and flattening of three-channel tiles."""
    t = usable(spark, folder).where((F.col("image.channels") == 3))
    out = t.select("tile_id", "split", "label", tile_conv_column(spark, folder).alias("fm"))
    return out.where(F.col("fm").isNotNull()).select("tile_id", "split", "label", F.col("fm.data").alias("features"))


def _labelled_8x8(spark: SparkSession, folder: str) -> DataFrame:
    return usable(spark, folder).where(
        (F.col("image.height") == 8) & (F.col("image.width") == 8) & (F.col("image.channels") == 3)
        & F.col("label").between(0, 9)
    )


def _tile_classifier_errors(spark: SparkSession, folder: str, whitener=None) -> DataFrame:
    t = _labelled_8x8(spark, folder)
    feats = t.select("tile_id", "split", "label", tile_conv_column(spark, folder, whitener)["data"].alias("features"))
    feats = feats.persist()
    train = feats.where(F.col("split") == "train")
    featurizer = WithIntercept(standardized(ArrayColumn("features", 32), moments(train, "features")))
    model = fit_linear(train, featurizer, lam=10.0)
    return error_by_split(model.score(feats))


def tile_conv_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Ridge classifier (lambda 10) on standardized convolution features of labelled 8x8 tiles."""
    return _tile_classifier_errors(spark, folder)


def whitened_tile_conv_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """The small convolution classifier with ZCA-whitened patches.

    The whitener is fitted on the normalized 3x3x3 patches of the train tiles
    (zca_whiten) and applied to every patch before the filters, for train and
    test alike.
    """
    t = usable(spark, folder).where((F.col("split") == "train") & (F.col("image.channels") == 3))
    w, mu = fit_zca(t)
    return _tile_classifier_errors(spark, folder, (w, mu))
