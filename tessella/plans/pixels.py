"""Linear classifiers and statistics on gray pixels: fit on train records, score both splits."""

from __future__ import annotations

import datetime
import uuid

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.arrow import matrix_to_list
from tessella.functions.featurizers import ArrayColumn, GrayPixels, WithIntercept
from tessella.functions.pixels import gray_features
from tessella.functions.udfs import feature_column, nearest_centre_column
from tessella.functions.vectors import top_class
from tessella.ml import FeatureStandardizer, GrayPixelFeaturizer, InterceptAdder, LinearClassifier
from tessella.operators.coarse_index import approximate_neighbours, build_index
from tessella.operators.features import moments, standardized
from tessella.operators.image import grayscale
from tessella.operators.linear import (
    GramSums,
    LinearModel,
    collect_gram,
    fit_linear,
    gram_statistics,
    model_scores,
    solve,
    stacked_scores,
    statistics_table,
)
from tessella.operators.metrics import error_by_split, error_counts, topk_errors
from tessella.operators.neighbours import nearest_neighbours
from tessella.operators.pixelstats import class_pixel_sums
from tessella.plans.common import label_names, records, table_path, valid
from tessella.session import new_work_dir
from tessella.sources.cifar import read_cifar
from tessella.sources.records import (
    COPY_WEIGHT,
    content_digest,
    copy_weighted,
    is_valid,
    label_byte,
    on_utc_day,
    once_per_record,
    utc_day,
)
from tessella.sources.tables import read_if_exists

GRAY = GrayPixels()
WIDTH = 1024
CLASSES = 10
DEFAULT_RIDGE = 10.0
CV_PENALTIES = (0.1, 1.0, 10.0, 100.0)
CV_FOLDS = 5


def pixel_model(spark: SparkSession, folder: str, lam: float = 0.0) -> LinearModel:
    """Least squares (lam = 0, minimum norm) or ridge on gray pixels of valid train records.

    The split filter comes first so it reaches the scan; copy weights count
    each record_id once without shuffling unrepeated payloads.
    """
    train = copy_weighted(records(spark, folder).where(F.col("split") == "train"), ["record_id", "payload"])
    return fit_linear(train, GRAY, lam, weight_col=COPY_WEIGHT)


def weighted_scores(spark: SparkSession, folder: str, model: LinearModel) -> DataFrame:
    """Scores of copy-weighted valid rows of both splits: for counts, not per-record output."""
    return model.score(copy_weighted(records(spark, folder), ["record_id", "split", "payload"]))


def scored_records(spark: SparkSession, folder: str, model: LinearModel, columns: list[str], split: str | None = None) -> DataFrame:
    """``columns``, label, scores and predicted of every valid record once.

    Records are scored where they are read. Copies are dropped afterwards, when a row is 80 bytes of
    scores instead of a payload.
    """
    rows = records(spark, folder).where(is_valid())
    if split is not None:
        rows = rows.where(F.col("split") == split)
    rows = rows.select("record_id", *columns, "payload", label_byte().cast("int").alias("label"))
    return once_per_record(model.score(rows).drop("payload"))


def linear_pixels(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test error of the least-squares gray-pixel classifier.

    The fit and the error counts both run on copy-weighted rows, which count
    every record_id once without shuffling the payload of any record whose id
    does not repeat.
    """
    model = pixel_model(spark, folder)
    return error_by_split(weighted_scores(spark, folder, model), weight=COPY_WEIGHT)


def errors_from_image_files(spark: SparkSession, path: str) -> DataFrame:
    """Train the gray-pixel classifier on the binary image files in ``path``/train and score those in both folders.

    Rows are (split, n, errors, error_rate); files are read in parallel, in parts of whole records.
    """
    scans = {split: read_cifar(spark, f"{path}/{split}").select(
        F.lit(split).alias("split"), "label", grayscale("image")["data"].alias("gray")) for split in ("train", "test")}
    model = fit_linear(scans["train"], ArrayColumn("gray", WIDTH))
    return error_by_split(model.score(scans["train"].union(scans["test"])))


def _stored_weights(spark: SparkSession, model: LinearModel, name: str) -> DataFrame:
    out = new_work_dir(spark, name)
    model.weights_table(spark).write.parquet(out)
    return spark.read.parquet(out)


def least_squares_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Minimum-norm least-squares weights (feature_idx, class, weight), stored as a model table."""
    return _stored_weights(spark, pixel_model(spark, folder, 0.0), "least-squares")


def ridge_fit(spark: SparkSession, folder: str, lam: float = DEFAULT_RIDGE) -> DataFrame:
    """Ridge weights for lambda 10 (not scaled by n), stored as a model table."""
    return _stored_weights(spark, pixel_model(spark, folder, lam), "ridge")


def linear_predict(spark: SparkSession, folder: str) -> DataFrame:
    """Class scores and top class of every valid test record under the least-squares model."""
    return scored_records(spark, folder, pixel_model(spark, folder), [], "test").select("record_id", "label", "scores", "predicted")


def _all_splits(spark: SparkSession, df: DataFrame, extra: list[tuple], extra_schema: str, keys: list[str]) -> DataFrame:
    """Left-join counts onto a fixed frame so empty groups still get a row (n 0)."""
    frame = spark.createDataFrame(extra, extra_schema)
    j = frame.join(df, keys, "left")
    return j.select(
        *keys,
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.coalesce("errors", F.lit(0)).cast("bigint").alias("errors"),
        "error_rate",
    )


def classification_error_topk(spark: SparkSession, folder: str) -> DataFrame:
    """Top-1, top-2 and top-3 error of the least-squares model on both splits."""
    model = pixel_model(spark, folder)
    errs = topk_errors(weighted_scores(spark, folder, model), [1, 2, 3], ["split"], weight=COPY_WEIGHT)
    frame = [(s, k) for s in ("train", "test") for k in (1, 2, 3)]
    return _all_splits(spark, errs, frame, "split string, k int", ["split", "k"])


def confusion_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Records per (split, true class, predicted class) with both class names."""
    model = pixel_model(spark, folder)
    scored = weighted_scores(spark, folder, model)
    counts = scored.groupBy("split", "label", "predicted").agg(F.sum(COPY_WEIGHT).cast("bigint").alias("count"))
    names = F.broadcast(label_names(spark, folder))
    a = names.select(F.col("label"), F.col("name").alias("label_name"))
    b = names.select(F.col("label").alias("predicted"), F.col("name").alias("predicted_name"))
    return counts.join(a, "label", "left").join(b, "predicted", "left").select(
        "split", "label", "predicted", "label_name", "predicted_name", "count"
    )


def per_class_error(spark: SparkSession, folder: str) -> DataFrame:
    """Error rate of the least-squares model for each (split, true class)."""
    model = pixel_model(spark, folder)
    errs = error_counts(weighted_scores(spark, folder, model), ["split", "label"], weight=COPY_WEIGHT)
    names = F.broadcast(label_names(spark, folder))
    return errs.join(names, "label", "left").select("split", "label", "name", "n", "errors", "error_rate")


def per_file_error(spark: SparkSession, folder: str) -> DataFrame:
    """Error rate of the least-squares model for each source file."""
    model = pixel_model(spark, folder)
    scored = scored_records(spark, folder, model, ["file_name", "split"])
    return error_counts(scored, ["file_name", "split"]).select("file_name", "split", "n", "errors", "error_rate")


def daily_error_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Test error of the least-squares model per UTC day the records arrived."""
    model = pixel_model(spark, folder)
    scored = scored_records(spark, folder, model, ["loaded_at"], "test").withColumn("day", utc_day("loaded_at"))
    return error_counts(scored, ["day"]).select("day", "n", "errors", "error_rate")


def gram_statistics_table(spark: SparkSession, folder: str) -> DataFrame:
    """X^T X (i <= j), X^T Y and n over valid train records, as (block, i, j, value)."""
    train = _weighted_train(spark, folder)
    return statistics_table(gram_statistics(train, GRAY, weight_col=COPY_WEIGHT), WIDTH)


def _sums(spark: SparkSession, df: DataFrame, group_col: str | None = None,
          weight_col: str | None = None) -> dict[int, GramSums]:
    return collect_gram(gram_statistics(df, GRAY, group_col=group_col, weight_col=weight_col), WIDTH, CLASSES)


def _weighted_train(spark: SparkSession, folder: str) -> DataFrame:
    return copy_weighted(records(spark, folder).where(F.col("split") == "train"), ["record_id", "payload"])


def ridge_lambda_sweep(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test error for every distinct penalty in the run settings, from one Gram pass."""
    params = spark.read.parquet(table_path(folder, "run_params"))
    lams = sorted(r[0] for r in params.where(F.col("lambda").isNotNull()).select("lambda").distinct().collect())
    sums = _sums(spark, _weighted_train(spark, folder), weight_col=COPY_WEIGHT).get(0)
    if sums is None or not lams:
        return spark.createDataFrame([], "lambda double, split string, n bigint, errors bigint, error_rate double")
    weights = [solve(sums, lam) for lam in lams]
    rows = copy_weighted(records(spark, folder), ["record_id", "split", "payload"])
    scored = stacked_scores(rows, GRAY, weights)
    per_model = F.array(
        *[F.struct(F.lit(float(lam)).alias("lambda"), top_class(model_scores("all_scores", m, CLASSES)).alias("p"))
          for m, lam in enumerate(lams)]
    )
    long = scored.select("split", "label", COPY_WEIGHT, F.explode(per_model).alias("m")).select(
        "split", "label", COPY_WEIGHT, F.col("m.lambda").alias("lambda"), F.col("m.p").alias("predicted")
    )
    return error_counts(long, ["lambda", "split"], weight=COPY_WEIGHT).select(
        "lambda", "split", "n", "errors", "error_rate")


def cross_validated_lambda(spark: SparkSession, folder: str) -> DataFrame:
    """Five-fold cross-validation (fold = record_id mod 5) over penalties 0.1, 1, 10, 100.

    One pass accumulates the Gram sums of every fold; each held-out fit is
    the total minus its fold, solved on the driver; one more pass scores
    every record under the models of its own fold.
    """
    train = _weighted_train(spark, folder).withColumn("fold", F.pmod(F.col("record_id"), F.lit(CV_FOLDS)))
    by_fold = _sums(spark, train, "fold", weight_col=COPY_WEIGHT)
    total = None
    for s in by_fold.values():
        total = s if total is None else total + s
    weights = []
    for f in range(CV_FOLDS):
        held = by_fold.get(f)
        rest = total if held is None else GramSums(total.gram - held.gram, total.xty - held.xty, total.n - held.n)
        for lam in CV_PENALTIES:
            weights.append(solve(rest, lam))
    scored = stacked_scores(train, GRAY, weights)
    nl = len(CV_PENALTIES)
    per_model = F.array(
        *[F.struct(F.lit(lam).alias("lambda"),
                   top_class(F.slice("all_scores", (F.col("fold") * nl + m) * CLASSES + 1, CLASSES)).alias("p"))
          for m, lam in enumerate(CV_PENALTIES)]
    )
    long = scored.withColumn("_models", per_model).select(
        F.col("fold").cast("int").alias("fold"), "label", COPY_WEIGHT, F.explode("_models").alias("m")
    ).select("fold", "label", COPY_WEIGHT, F.col("m.lambda").alias("lambda"), F.col("m.p").alias("predicted"))
    errs = [tuple(r) for r in error_counts(long, ["lambda", "fold"], weight=COPY_WEIGHT).select("lambda", "fold", "n", "errors").collect()]
    totals = {lam: sum(e[3] for e in errs if e[0] == lam) for lam in CV_PENALTIES}
    best = min(totals, key=lambda lam: (totals[lam], lam))
    return spark.createDataFrame([(*e, e[0] == best) for e in errs], "lambda double, fold int, n bigint, errors bigint, best boolean")


def incremental_ridge_refit(spark: SparkSession, folder: str, lam: float = DEFAULT_RIDGE) -> DataFrame:
    """Ridge weights from statistics that are kept up to date over daily arrivals of train records."""
    work = new_work_dir(spark, "incremental-ridge")
    model = LinearModel(np.zeros((WIDTH, CLASSES)), GRAY, 0, lam)
    arrivals = arrivals_by_day(spark, folder)
    for day in arrival_days(spark, folder):
        model = refit_with_day(spark, folder, work, day, lam, arrivals)
    return model.weights_table(spark)


def arrivals_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """The valid train records, stored apart for each UTC ``day`` of arrival: a day is read without the others."""
    path = new_work_dir(spark, "arrivals")
    rows = _valid_train(spark, folder).select("record_id", "payload", utc_day("loaded_at").alias("day"))
    rows.write.partitionBy("day").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def arrival_days(spark: SparkSession, folder: str) -> list[datetime.date]:
    """The UTC days on which valid train records arrived, in order."""
    return [r[0] for r in _valid_train(spark, folder).select(utc_day("loaded_at").alias("d")).distinct().orderBy("d").collect()]


def _valid_train(spark: SparkSession, folder: str) -> DataFrame:
    return records(spark, folder).where((F.col("split") == "train") & is_valid())


def refit_with_day(spark: SparkSession, folder: str, work: str, day: datetime.date, lam: float = DEFAULT_RIDGE,
                   arrivals: DataFrame | None = None) -> LinearModel:
    """Add the train records that arrived on ``day`` to the statistics stored in ``work``, and refit.

    Every day leaves the ids it counted and then the new totals, which mark it as done. A day that
    was cut short is done again, one that is done adds only records that it has not counted. Copies
    of a record carry the same arrival time, so only the ids of the same day are compared. The day's
    records are taken from ``arrivals`` (see ``arrivals_by_day``) or else looked up in the whole table.
    """
    done = spark.createDataFrame([], "day date, version bigint, counted string, row int, v array<double>, n bigint")
    stored = read_if_exists(spark, f"{work}/totals", done.schema)
    totals = done if stored is None else stored
    last = totals.agg(F.max("version")).first()[0]
    sums = _read_stats(totals.where(F.col("version") == last)) if last is not None else GramSums(np.zeros((WIDTH, WIDTH)), np.zeros((WIDTH, CLASSES)), 0)

    if arrivals is None:
        batch = _valid_train(spark, folder).where(on_utc_day("loaded_at", day))
    else:
        batch = arrivals.where(F.col("day") == F.lit(day))
    batch = batch.select("record_id", "payload")
    for earlier in totals.where(F.col("day") == F.lit(day)).select("counted").distinct().collect():
        batch = batch.join(spark.read.parquet(f"{work}/{earlier['counted']}"), "record_id", "left_anti")
    batch = once_per_record(batch).withColumn("label", label_byte().cast("int")).persist()
    got = _sums(spark, batch).get(0)
    if got is not None:
        sums, counted = sums + got, f"counted-{uuid.uuid4().hex}"
        batch.select("record_id").write.parquet(f"{work}/{counted}")
        rows = pa.table({"row": pa.array(np.arange(WIDTH, dtype=np.int32)), "v": matrix_to_list(np.hstack([sums.gram, sums.xty]))})
        rows = spark.createDataFrame(rows).select(F.lit(day).alias("day"), F.lit((last or 0) + 1).cast("bigint").alias("version"), F.lit(counted).alias("counted"), "row", "v", F.lit(sums.n).cast("bigint").alias("n"))
        rows.coalesce(1).write.mode("append").parquet(f"{work}/totals")
    batch.unpersist()
    return LinearModel(solve(sums, lam), GRAY, sums.n, lam)


def _read_stats(rows: DataFrame) -> GramSums:
    found = rows.orderBy("row").select("v", "n").toArrow()
    matrix = found.column("v").combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(found.num_rows, -1)
    return GramSums(matrix[:, :WIDTH], matrix[:, WIDTH:], found.column("n")[0].as_py())


def gray_pixel_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 1,024 gray values and label of every valid record: the pixel programs' feature table."""
    v = valid(spark, folder, None, ["record_id", "split", "payload"])
    return v.select("record_id", "split", "label", gray_features().alias("features"))


def feature_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per gray feature over valid train records: n, mean, sample variance and its square root."""
    train = valid(spark, folder, "train", ["record_id", "payload"])
    summary = Summarizer.metrics("count", "mean", "variance")
    agg = train.select(array_to_vector(gray_features()).alias("v")).agg(summary.summary(F.col("v")).alias("s"))
    cols = agg.select(
        F.col("s.count").alias("n"),
        vector_to_array("s.mean").alias("mean"),
        vector_to_array("s.variance").alias("variance"),
    )
    exploded = cols.select("n", F.posexplode(F.arrays_zip("mean", "variance")).alias("feature_idx", "z"))
    var = F.when(F.col("n") > 1, F.col("z.variance")).otherwise(F.lit(0.0))
    return exploded.select(
        F.col("feature_idx").cast("int"), F.col("n").cast("bigint"), F.col("z.mean").alias("mean"),
        var.alias("variance"), F.sqrt(var).alias("stddev"),
    )


def feature_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Gray features standardized with train moments, applied unchanged to both splits."""
    train = valid(spark, folder, "train", ["record_id", "payload"])
    featurizer = standardized(GRAY, moments(train, GRAY))
    v = valid(spark, folder, None, ["record_id", "split", "payload"])
    return v.select("record_id", "split", feature_column(featurizer).alias("features"))


def pixel_pca_spectrum(spark: SparkSession, folder: str, ranks: int = 20) -> DataFrame:
    """Leading eigenvalues of the gray-pixel sample covariance of train records, with shares of the trace."""
    aug = WithIntercept(GRAY)
    stats = collect_gram(gram_statistics(_weighted_train(spark, folder), aug, weight_col=COPY_WEIGHT), WIDTH + 1, CLASSES).get(0)
    if stats is None or stats.n < 2:
        return spark.createDataFrame([], "rank int, eigenvalue double, explained double")
    n = stats.n
    mean = stats.gram[:WIDTH, WIDTH] / n
    cov = (stats.gram[:WIDTH, :WIDTH] - n * np.outer(mean, mean)) / (n - 1)
    eig = np.sort(np.linalg.eigvalsh(cov))[::-1]
    trace = float(np.trace(cov))
    top = min(ranks, n - 1)
    rows = [(i + 1, float(eig[i]), float(eig[i] / trace) if trace > 0 else None) for i in range(top)]
    return spark.createDataFrame(rows, "rank int, eigenvalue double, explained double")


def nearest_class_mean_error(spark: SparkSession, folder: str) -> DataFrame:
    """Error per split when each record takes the label of the nearest train class-mean image."""
    means = class_pixel_sums(_weighted_train(spark, folder), ["label"]).orderBy("label").collect()
    labels = np.array([r["label"] for r in means], dtype=np.int32)
    colour = np.array([np.asarray(r["sum"]) / r["n"] for r in means]).reshape(-1, WIDTH, 3)
    centres = colour @ np.array([0.299, 0.587, 0.114])  # the gray of a mean image is the mean of the gray images
    bc = spark.sparkContext.broadcast(centres)
    v = copy_weighted(records(spark, folder), ["record_id", "split", "payload"])
    lab_arr = F.array(*[F.lit(int(x)) for x in labels]) if len(labels) else F.array().cast("array<int>")
    near = v.withColumn("_near", nearest_centre_column(GRAY, bc))
    pred = near.withColumn("predicted", F.element_at(lab_arr, F.col("_near.prediction") + 1))
    return error_by_split(pred, weight=COPY_WEIGHT)


def pipeline_holdout(spark: SparkSession, folder: str, lam: float = DEFAULT_RIDGE) -> DataFrame:
    """A pyspark.ml Pipeline (gray pixels, standardization, intercept, ridge) fitted on train, applied to both splits."""
    recs = valid(spark, folder, None, ["record_id", "split", "payload"])
    stages = [GrayPixelFeaturizer(), FeatureStandardizer(), InterceptAdder(), LinearClassifier(lam=lam)]
    model = Pipeline(stages=stages).fit(recs.where(F.col("split") == "train"))
    return error_by_split(model.transform(recs))


def knn_pixels_error(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid test record labelled like its nearest valid train record in gray pixel space.

    Exact one-nearest-neighbour: squared Euclidean distance over the 1,024
    gray values, ties to the lower train record_id; pixel-identical train
    records count at distance 0. Rows whose predicted differs from label are
    the errors.
    """
    test = valid(spark, folder, "test", ["record_id", "payload"])
    train = valid(spark, folder, "train", ["record_id", "payload"])
    nn = nearest_neighbours(test, train)
    return nn.select("record_id", "neighbour_id", "distance", "label",
                     F.col("neighbour_label").alias("predicted"))


def approx_knn_pixels_error(spark: SparkSession, folder: str) -> DataFrame:
    """As ``knn_pixels_error``, with a neighbour that is the nearest one for at least nine records in ten.

    All train records are indexed; images of equal pixels are searched once, under one of their ids.
    """
    train = records(spark, folder).where((F.col("split") == "train") & is_valid())
    images = train.select("record_id", label_byte().cast("int").alias("label"), "payload", content_digest().alias("content"))
    test = valid(spark, folder, "test", ["record_id", "payload"])
    near = approximate_neighbours(test, build_index(images.dropDuplicates(["content"])))
    return near.select("record_id", "neighbour_id", "distance", "label", F.col("neighbour_label").alias("predicted"))
