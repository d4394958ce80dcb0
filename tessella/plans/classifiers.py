"""Uses of the fitted classifiers: scoring in a later run, comparison, and doubtful labels."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessella.functions.featurizers import ArrayColumn, WithIntercept
from tessella.functions.vectors import top_class
from tessella.ml import ConvFeaturizer, FeatureStandardizerModel, ImageResizer, InterceptAdder, LinearClassifierModel, scored_at_once
from tessella.operators.features import STANDARDIZE_EPS, moments, standardized
from tessella.operators.linear import collect_gram, fit_without_each, gram_statistics, stacked_scores
from tessella.plans.conv import ConvClassifier, ConvSettings, conv_featurizer, filters_for, saved_classifier, store_features
from tessella.plans.common import label_names, table_path, valid
from tessella.plans.pixels import pixel_model
from tessella.session import new_work_dir
from tessella.sources.records import NUM_CLASSES, pixel_bytes
from tessella.sources.tiles import read_tiles, usable_image

FOLDS = 5
QUEUE = 100  # doubtful records listed for each label


def saved_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Fit and save the convolution classifier, then score the test records with the saved model alone."""
    path, _ = saved_classifier(spark, folder)
    return score_with_saved_model(valid(spark, folder, "test", ["record_id", "payload"]), path)


def score_with_saved_model(records: DataFrame, path: str) -> DataFrame:
    """Scores and top class of each record under the model saved at ``path``, stored as a table."""
    spark = records.sparkSession
    model = ConvClassifier.load(spark, path)
    scored = model.score(model.featurize(records, "scoring-features", ["record_id", "label"]))
    out = new_work_dir(spark, "predictions")
    scored.select("record_id", "label", "scores", "predicted").write.parquet(out)
    return spark.read.parquet(out)


def compare_classifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Per class, how many test records the pixel and the convolution classifier get right, alone or both.

    The pixel model's verdict travels with each record into the convolution features, so no join is needed.
    """
    test = pixel_model(spark, folder).score(valid(spark, folder, "test", ["record_id", "payload"]), "pixel_scores", "pixel_class")
    path, _ = saved_classifier(spark, folder)
    model = ConvClassifier.load(spark, path)
    scored = model.score(model.featurize(test, "compared-features", ["record_id", "label", "pixel_class"]))
    pixels, conv = F.col("pixel_class") == F.col("label"), F.col("predicted") == F.col("label")
    return scored.groupBy("label").agg(
        F.count("*").alias("n"),
        F.count_if(pixels & conv).alias("both_right"),
        F.count_if(pixels & ~conv).alias("pixels_only"),
        F.count_if(~pixels & conv).alias("conv_only"),
        F.count_if(~pixels & ~conv).alias("both_wrong"),
    )


def doubtful_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The records whose labels a classifier that never saw them doubts most, up to QUEUE for each label.

    Folds follow from the pixels, so copies of an image never help to judge each other. ``margin``
    is how far the best other class scores above the label. Margins are compared to nine decimals,
    and equal ones go to the lower record_id.
    """
    s = ConvSettings(sample_fraction=1.0)
    filters = filters_for(spark, folder, s)
    fold = F.conv(F.substring(F.md5(pixel_bytes()), 1, 8), 16, 10).cast("bigint") % FOLDS
    rows = valid(spark, folder, None, ["record_id", "split", "payload"], fold=fold)
    feats = store_features(rows, conv_featurizer(filters, s), "conv-folds", ["record_id", "split", "label", "fold"])
    scored = scored_by_other_folds(feats, s.lam)
    others = F.filter("scores", lambda _, i: i != F.col("label"))
    best = top_class(others)
    judged = scored.withColumn("suggested", (best + (best >= F.col("label")).cast("int")).cast("int"))
    judged = judged.withColumn("margin", F.get("scores", F.col("suggested")) - F.get("scores", F.col("label"))).where("margin > 0")
    order = Window.partitionBy("label").orderBy(F.round("margin", 9).desc(), "record_id")
    return judged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= QUEUE).select(
        "record_id", "split", "label", "rank", "suggested", "margin")


def scored_by_other_folds(feats: DataFrame, lam: float) -> DataFrame:
    """``scores`` of each row by the classifier fitted on all rows of other folds; no rows if there is one fold.

    One pass adds up the sums of every fold, and one scores all rows, however many folds there are.
    """
    if feats.isEmpty():
        return feats.withColumn("scores", F.array().cast("array<double>"))
    m = moments(feats, "features")
    x = WithIntercept(standardized(ArrayColumn("features", len(m.mean)), m))
    folds = collect_gram(gram_statistics(feats, x, group_col="fold"), x.width())
    if len(folds) < 2:  # nothing is left to learn from
        return feats.where("false").withColumn("scores", F.array().cast("array<double>"))
    models = fit_without_each(folds, lam, STANDARDIZE_EPS / m.scale() ** 2)
    place = F.element_at(F.create_map(*[F.lit(v) for pair in zip(models, range(len(models))) for v in pair]), F.col("fold").cast("int"))
    scored = stacked_scores(feats, x, list(models.values()))
    return scored.withColumn("scores", F.slice("all_scores", place * NUM_CLASSES + 1, NUM_CLASSES)).drop("all_scores")


def as_pipeline(model: ConvClassifier) -> PipelineModel:
    """The fitted classifier as one chain of stages, from an ``image`` of any size to scores."""
    s = model.settings
    return PipelineModel([
        ImageResizer(), ConvFeaturizer(model.filters, "resized", "features", s.alpha, s.pool_size, s.pool_stride),
        FeatureStandardizerModel(model.mean, model.scale), InterceptAdder(), LinearClassifierModel(model.weights),
    ])


def classify_assorted_images(spark: SparkSession, folder: str) -> DataFrame:
    """Scores and class of every usable tile under a classifier trained on the records.

    The whole chain is saved, and only the loaded chain scores. Tiles have one or three channels and
    any size; their own labels are not used.
    """
    path, _ = saved_classifier(spark, folder)
    chain = new_work_dir(spark, "image-chain")
    as_pipeline(ConvClassifier.load(spark, path)).write().save(chain)
    tiles = read_tiles(spark, table_path(folder, "image_tiles")).where(usable_image() & (F.col("image.height") >= 1) & (F.col("image.width") >= 1) & F.col("image.channels").isin(1, 3))
    scored = scored_at_once(PipelineModel.load(chain), tiles.select("tile_id", "image")).select("tile_id", "scores", "predicted")
    names = label_names(spark, folder).withColumnRenamed("label", "predicted")
    return scored.join(F.broadcast(names), "predicted", "left").select("tile_id", "scores", "predicted", "name")
