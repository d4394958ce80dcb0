"""Decoded image tiles of assorted shapes and the rules for using them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

INF = float("inf")


def read_tiles(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _finite(data: Column) -> Column:
    return F.forall(data, lambda x: ~F.isnan(x) & (F.abs(x) != F.lit(INF)))


def expected_length(image: str = "image") -> Column:
    img = F.col(image)
    return img["height"] * img["width"] * img["channels"]


def tile_problem(image: str = "image", label: str | None = "label") -> Column:
    """The first problem that keeps a tile from every image operator, or null.

    null_image, null_data, bad_shape (a dimension null or below 1),
    bad_length (data length differs from height*width*channels), non_finite
    (NaN or infinity), then bad_label (a label present but outside 0-9).
    """
    img = F.col(image)
    h, w, c = img["height"], img["width"], img["channels"]
    data = img["data"]
    bad_shape = h.isNull() | w.isNull() | c.isNull() | (h < 1) | (w < 1) | (c < 1)
    reason = (
        F.when(img.isNull(), F.lit("null_image"))
        .when(data.isNull(), F.lit("null_data"))
        .when(bad_shape, F.lit("bad_shape"))
        .when(F.size(data) != expected_length(image), F.lit("bad_length"))
        .when(~_finite(data), F.lit("non_finite"))
    )
    if label is not None:
        lab = F.col(label)
        reason = reason.when(lab.isNotNull() & ((lab < 0) | (lab > 9)), F.lit("bad_label"))
    return reason


def usable_image(image: str = "image") -> Column:
    """True when the image and its data are present, of the stated length, and finite."""
    img = F.col(image)
    data = img["data"]
    ok = (
        img.isNotNull()
        & data.isNotNull()
        & (F.size(data) == expected_length(image))
        & _finite(data)
    )
    return F.coalesce(ok, F.lit(False))


def usable_tiles(tiles: DataFrame, image: str = "image") -> DataFrame:
    return tiles.where(usable_image(image))
