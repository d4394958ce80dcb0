"""pyspark.ml wrappers: the featurizers and linear classifier as Pipeline stages.

    Pipeline(stages=[GrayPixelFeaturizer(), LinearClassifier(lam=0.0)]).fit(train).transform(test)

Transformers add a column and keep the rest; estimators fit with the same
distributed jobs as the plain functions (Gram sums per task, one solve on
the driver, Summarizer moments) and return models that score in Arrow batches.
Stages and fitted pipelines are saved with ``model.write().save(path)`` and loaded with
``PipelineModel.load(path)``.
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasLabelCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tessella.functions.featurizers import ArrayColumn, ColourPixels, ConvFeatures, Featurizer, GrayPixels, Standardized, TileImages, WithIntercept
from tessella.functions.udfs import feature_column
from tessella.functions.vectors import add_intercept, label_indicators
from tessella.operators.features import moments
from tessella.operators.image import ResizedImages, resized
from tessella.operators.linear import LinearModel, fit_linear
from tessella.sources.records import IMAGE_CHANNELS, IMAGE_SIDE


class Saved(DefaultParamsReadable, DefaultParamsWritable):
    """A stage that its parameters describe in full."""


class SavedWithArrays(MLReadable, MLWritable):
    """A stage with fitted arrays: the first arguments of its constructor, kept under the names in ``arrays``."""

    arrays: tuple[str, ...] = ()

    def write(self) -> "ArraysWriter":
        return ArraysWriter(self)

    @classmethod
    def read(cls) -> "ArraysReader":
        return ArraysReader(cls)


class ArraysWriter(MLWriter):
    def __init__(self, stage: SavedWithArrays):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        rows = [(name, list(value.shape), value.astype(np.float64).ravel().tolist()) for name in self.stage.arrays for value in [getattr(self.stage, name)]]
        self.sparkSession.createDataFrame(rows, "name string, shape array<int>, data array<double>").write.parquet(f"{path}/arrays")


class ArraysReader(MLReader):
    def __init__(self, cls: type):
        super().__init__()
        self.cls = cls

    def load(self, path: str):
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        rows = self.sparkSession.read.parquet(f"{path}/arrays").collect()
        found = {r["name"]: np.array(r["data"]).reshape(r["shape"]) for r in rows}
        stage = self.cls(*[found[name] for name in self.cls.arrays])
        stage._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(stage, metadata)
        return stage


class ImageResizer(Transformer, HasInputCol, HasOutputCol, Saved):
    """An image of any size with one or three channels -> 32x32x3, taking the nearest value above and to the left."""

    @keyword_only
    def __init__(self, inputCol: str = "image", outputCol: str = "resized"):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), resized(self.getInputCol(), IMAGE_SIDE, IMAGE_CHANNELS))

    def featurizer(self, source: Featurizer | None) -> Featurizer:
        return ResizedImages(self.getInputCol())


class GrayPixelFeaturizer(Transformer, HasInputCol, HasOutputCol, Saved):
    """Record payload -> 1,024 gray values (0.299R + 0.587G + 0.114B), row-major."""

    @keyword_only
    def __init__(self, inputCol: str = "payload", outputCol: str = "features"):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), feature_column(GrayPixels(self.getInputCol())))


class ConvFeaturizer(Transformer, HasInputCol, HasOutputCol, SavedWithArrays):
    """Record payload or 32x32x3 image -> pooled features of normalized correlation with ``filters`` and rectification."""

    arrays = ("filters",)

    alpha = Param(Params._dummy(), "alpha", "rectifier threshold", TypeConverters.toFloat)
    poolSize = Param(Params._dummy(), "poolSize", "pooling window side", TypeConverters.toInt)
    poolStride = Param(Params._dummy(), "poolStride", "pooling step", TypeConverters.toInt)

    def __init__(self, filters: np.ndarray, inputCol: str = "payload", outputCol: str = "features",
                 alpha: float = 0.25, poolSize: int = 14, poolStride: int = 13):
        super().__init__()
        self.filters = np.asarray(filters, dtype=np.float64)
        self._set(inputCol=inputCol, outputCol=outputCol, alpha=alpha, poolSize=poolSize, poolStride=poolStride)

    def _transform(self, df: DataFrame) -> DataFrame:
        column = self.getInputCol()
        image = isinstance(df.schema[column].dataType, T.StructType)
        source = TileImages(IMAGE_SIDE, IMAGE_SIDE, IMAGE_CHANNELS, column) if image else ColourPixels(column)
        return df.withColumn(self.getOutputCol(), feature_column(self.featurizer(source)))

    def featurizer(self, source: Featurizer | None) -> Featurizer:
        return ConvFeatures(self.filters, self.getOrDefault(self.alpha), self.getOrDefault(self.poolSize), self.getOrDefault(self.poolStride),
                            source=source or ColourPixels(self.getInputCol()))


class InterceptAdder(Transformer, HasInputCol, HasOutputCol, Saved):
    """Append 1.0 to a vector column."""

    @keyword_only
    def __init__(self, inputCol: str = "features", outputCol: str = "features"):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), add_intercept(self.getInputCol()))

    def featurizer(self, source: Featurizer | None) -> Featurizer:
        return WithIntercept(source or ArrayColumn(self.getInputCol()))


class LabelIndicators(Transformer, HasLabelCol, HasOutputCol, Saved):
    """Integer label -> +1/-1 indicator vector of ``numClasses`` values."""

    numClasses = Param(Params._dummy(), "numClasses", "number of classes", TypeConverters.toInt)

    @keyword_only
    def __init__(self, labelCol: str = "label", outputCol: str = "indicators", numClasses: int = 10):
        super().__init__()
        self._set(labelCol=labelCol, outputCol=outputCol, numClasses=numClasses)

    def _transform(self, df: DataFrame) -> DataFrame:
        k = self.getOrDefault(self.numClasses)
        return df.withColumn(self.getOutputCol(), label_indicators(self.getLabelCol(), k))


class FeatureStandardizer(Estimator, HasInputCol, HasOutputCol, Saved):
    """Fit per-column mean and sample variance; the model maps x -> (x - mean) / sqrt(var + 1e-12)."""

    @keyword_only
    def __init__(self, inputCol: str = "features", outputCol: str = "features"):
        super().__init__()
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _fit(self, df: DataFrame) -> "FeatureStandardizerModel":
        m = moments(df, self.getInputCol())
        return FeatureStandardizerModel(m.mean, m.scale(), self.getInputCol(), self.getOutputCol())


class FeatureStandardizerModel(Model, HasInputCol, HasOutputCol, SavedWithArrays):
    arrays = ("mean", "scale")

    def __init__(self, mean: np.ndarray, scale: np.ndarray, inputCol: str = "features", outputCol: str = "features"):
        super().__init__()
        self.mean, self.scale = mean, scale
        self._set(inputCol=inputCol, outputCol=outputCol)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), feature_column(self.featurizer(None)))

    def featurizer(self, source: Featurizer | None) -> Featurizer:
        return Standardized(source or ArrayColumn(self.getInputCol(), len(self.mean)), self.mean, self.scale)


class LinearClassifier(Estimator, HasInputCol, HasLabelCol, Saved):
    """Multi-output least squares (lam 0, minimum norm) or ridge on +1/-1 indicators."""

    lam = Param(Params._dummy(), "lam", "L2 penalty, not scaled by n", TypeConverters.toFloat)
    numClasses = Param(Params._dummy(), "numClasses", "number of classes", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCol: str = "features", labelCol: str = "label", lam: float = 0.0, numClasses: int = 10):
        super().__init__()
        self._set(inputCol=inputCol, labelCol=labelCol, lam=lam, numClasses=numClasses)

    def _fit(self, df: DataFrame) -> "LinearClassifierModel":
        first = df.select(self.getInputCol()).first()
        width = len(first[0]) if first is not None else 0
        model = fit_linear(df, ArrayColumn(self.getInputCol(), width), self.getOrDefault(self.lam),
                           self.getLabelCol(), self.getOrDefault(self.numClasses))
        return LinearClassifierModel(model.weights, self.getInputCol())


class LinearClassifierModel(Model, HasInputCol, SavedWithArrays):
    """Adds ``scores`` (x W) and ``predicted`` (top class, ties to the lower index)."""

    arrays = ("weights",)

    def __init__(self, weights: np.ndarray, inputCol: str = "features"):
        super().__init__()
        self.weights = weights
        self._set(inputCol=inputCol)

    def _transform(self, df: DataFrame) -> DataFrame:
        return LinearModel(self.weights, ArrayColumn(self.getInputCol(), self.weights.shape[0])).score(df)


def scored_at_once(chain: PipelineModel, df: DataFrame) -> DataFrame:
    """``chain.transform(df)`` without the columns in between, for a chain that ends in a linear classifier.

    Each stage reads what the one before it made. All run in one Python worker a task instead of one worker
    each, and the wide values between them never become Spark rows.
    """
    *steps, classifier = chain.stages
    source = None
    for step in steps:
        source = step.featurizer(source)
    return LinearModel(classifier.weights, source or ArrayColumn(classifier.getInputCol(), len(classifier.weights))).score(df)
