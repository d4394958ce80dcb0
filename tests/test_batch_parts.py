"""Large Arrow batches are worked on in parts, so that memory does not grow with them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessella.functions.arrow import PART_ROWS
from tessella.functions.featurizers import GrayPixels
from tessella.functions.udfs import feature_column, nearest_centre_column, score_column
from tessella.operators import image, pixelstats
from tessella.operators.linear import collect_gram, gram_statistics

ROWS = 2 * PART_ROWS + 5


@dataclass(frozen=True)
class SmallParts(GrayPixels):
    """Gray pixels that refuse a batch of more rows than a part has."""

    def matrix(self, batch):
        assert batch.num_rows <= PART_ROWS
        return super().matrix(batch)


@pytest.fixture(scope="module")
def rows(spark):
    """Payloads whose gray value is their id modulo 7, in one partition and so in one batch."""
    shade = F.unhex(F.repeat(F.format_string("%02x", F.col("record_id") % 7), 3073))
    return spark.range(0, ROWS, 1, 1).select(F.col("id").alias("record_id"), (F.col("id") % 7).cast("int").alias("label")).withColumn("payload", shade)


def test_features_are_made_in_parts(rows):
    got = rows.select("label", F.size(feature_column(SmallParts())).alias("n"), feature_column(SmallParts())[9].alias("v")).collect()
    assert len(got) == ROWS
    assert all(r["n"] == 1024 and r["v"] == pytest.approx(r["label"]) for r in got)


def test_scores_are_made_in_parts(spark, rows):
    weights = spark.sparkContext.broadcast(np.full((1024, 1), 1 / 1024))
    got = rows.select("label", score_column(SmallParts(), weights)[0].alias("v")).collect()
    assert len(got) == ROWS and all(r["v"] == pytest.approx(r["label"]) for r in got)


def test_nearest_centres_are_found_in_parts(spark, rows):
    centres = spark.sparkContext.broadcast(np.repeat(np.arange(7.0)[:, None], 1024, axis=1))
    got = rows.select("label", nearest_centre_column(SmallParts(), centres)["prediction"].alias("p")).collect()
    assert len(got) == ROWS and all(r["p"] == r["label"] for r in got)


def test_gram_sums_are_made_in_parts(rows):
    sums = collect_gram(gram_statistics(rows, SmallParts()), 1024)[0]
    assert sums.n == ROWS
    assert sums.gram[3, 4] == pytest.approx(sum((i % 7) ** 2 for i in range(ROWS)))


def test_class_sums_are_made_in_parts(rows, monkeypatch):
    most, pixels = PART_ROWS, pixelstats._pixels

    def small(batch):
        assert batch.num_rows <= most
        return pixels(batch)

    monkeypatch.setattr(pixelstats, "_pixels", small)
    batch = pa.RecordBatch.from_pydict({"label": [1] * ROWS, "copy_weight": [1] * ROWS, "payload": [bytes([1, *[2] * 3072])] * ROWS})
    (got,) = pixelstats.partial_class_sums([batch], ["label"]).items()
    assert got[0] == (1,) and got[1][-1] == ROWS and got[1][0] == 2 * ROWS


def test_images_are_worked_on_in_parts(spark):
    most = image.PART_IMAGES

    def halved(images):
        assert len(images) <= most
        return images / 2

    picture = F.struct(F.lit(1).alias("height"), F.lit(1).alias("width"), F.lit(1).alias("channels"), F.array(F.col("id").cast("double")).alias("data"))
    got = spark.range(0, ROWS, 1, 1).select("id", picture.alias("image")).select("id", image.image_kernel(halved)["data"][0].alias("v")).collect()
    assert len(got) == ROWS and all(r["v"] == r["id"] / 2 for r in got)
