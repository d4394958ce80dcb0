"""Score the quality of texts by a ranking learned from pairs of a better and a worse text.

The Bradley-Terry model gives each text a strength, here linear in features of its writing; the
chance that one text beats another is the logistic function of the difference. The threshold is
the quantile of strengths that leaves out as large a share as the labels do.

All labelled texts are learned from. As all pairs of many texts can't be compared, texts are dealt
to blocks by a hash of their id, and each meets all texts of the other kind in its block.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.arrow import list_rows, matrix_to_list
from tessella.operators.features import moments
from tessella.operators.linear import PARTIAL_ARROW, PARTIAL_SCHEMA
from tessella.operators.reduce import sum_arrays_by_key
from tessella.sources.tables import stored

BLOCK_TEXTS = 1000
RIVALS = 8  # texts of the rarer kind in a block, at least, on average
PENALTY = 1e-3
CUT = 0.3  # score at the threshold
_CAPITALS = bytes(range(65, 91))
_LETTERS = _CAPITALS + bytes(range(97, 123)) + bytes(range(128, 256))
FEATURES = (
    "length", "letters", "capitals", "symbols", "bars", "exclamations", "digits", "long_words", "distinct_words",
    "repeated_neighbours", "repeated_lines", "repeated_pairs", "short_words",
)


def text_features(text: bytes | None) -> list[float]:
    """The FEATURES of one UTF-8 text; all 0 for a null one or one without words."""
    text = text or b""
    words = text.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(text)
    share = lambda characters: (size - len(text.translate(None, characters))) / size
    lines = [line for line in text.split(b"\n") if line]
    lengths = np.fromiter(map(len, words), np.int64, n)
    hashes = np.fromiter(map(hash, words), np.int64, n)  # compared within this text only
    distinct = lambda values: len(np.unique(values)) / max(len(values), 1)
    return [
        np.log1p(n), share(_LETTERS), share(_CAPITALS), share(b"#*$%&<>{}[]\\^~_="), share(b"|"), share(b"!"), share(b"0123456789"),
        float(np.mean(lengths > 12)), distinct(hashes) * np.log1p(n), float(np.mean(hashes[1:] == hashes[:-1])) if n > 1 else 0.0,
        1 - len(set(lines)) / len(lines), 1 - distinct(hashes[1:] * 31 + hashes[:-1]) if n > 1 else 0.0, float(np.mean(lengths < 4)),
    ]


@dataclass(frozen=True)
class PairwiseModel:
    """Feature weights of the strength, and the strength at the threshold."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def standard(self, features: np.ndarray) -> np.ndarray:
        # Beyond six deviations a feature says no more.
        return np.clip((features - self.centre) / self.scale, -6, 6)

    def strength(self, features: np.ndarray) -> np.ndarray:
        return self.standard(features) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """From 0 to 1, and CUT at the threshold."""
        return 1 / (1 + np.exp(np.clip(self.cut - self.strength(features), -30, 30)) * (1 - CUT) / CUT)


def unranked(width: int) -> PairwiseModel:
    """Without texts of both kinds nothing can be ranked, and every text will score CUT."""
    return PairwiseModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0)


def pair_sums(x: np.ndarray, good: np.ndarray, w: np.ndarray) -> np.ndarray:
    """Over all pairs of a good and a bad text: their number, then gradient and curvature of the log-likelihood at ``w``."""
    better, worse = x[good], x[~good]
    p = 1 / (1 + np.exp(np.clip((better @ w)[:, None] - worse @ w, -30, 30)))  # chance that the worse text wins
    h = p * (1 - p)
    cross = better.T @ h @ worse
    curvature = (better.T * h.sum(1)) @ better + (worse.T * h.sum(0)) @ worse - cross - cross.T
    return np.concatenate([[p.size], p.sum(1) @ better - p.sum(0) @ worse, curvature.ravel()])


def fit_weights(width: int, sums: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Weights of the strength by Newton's method; ``sums`` gives the ``pair_sums`` at given weights."""
    w = np.zeros(width)
    for _ in range(25):
        pairs, *rest = sums(w)
        gradient, curvature = np.array(rest[:width]) / pairs, np.reshape(rest[width:], (width, width)) / pairs
        step = np.linalg.solve(curvature + PENALTY * np.eye(width), gradient - PENALTY * w)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w


def fit_pairwise(features: np.ndarray, good: np.ndarray) -> PairwiseModel:
    """Fit strengths to all pairs of a good and a bad text, for few texts."""
    if good.all() or not good.any():
        return unranked(features.shape[1])
    model = PairwiseModel(features.mean(axis=0), features.std(axis=0) + 1e-9, np.zeros(0), 0.0)
    x = model.standard(features)
    weights = fit_weights(x.shape[1], lambda w: pair_sums(x, good, w))
    return replace(model, weights=weights, cut=float(np.quantile(x @ weights, 1 - good.mean(), method="midpoint")))


def fit_blocks(labelled: DataFrame) -> PairwiseModel:
    """As ``fit_pairwise``, for any number of rows (doc_id, features, quality): all pairs within blocks of them.

    A text of a kind that is rare goes to several blocks, so that no text is without a rival.
    """
    counts = {r["quality"]: r["count"] for r in labelled.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return unranked(len(FEATURES))
    n, rare = sum(counts.values()), min(counts, key=counts.get)
    m = moments(labelled, "features")
    model = PairwiseModel(m.mean, np.sqrt(m.variance * (n - 1) / n) + 1e-9, np.zeros(0), 0.0)

    blocks = -(-n // BLOCK_TEXTS)
    copies = min(blocks, -(-RIVALS * blocks // counts[rare]))
    copy = F.explode(F.sequence(F.lit(0), F.when(F.col("quality") == rare, copies - 1).otherwise(0)))
    dealt = labelled.select("*", copy.alias("copy")).groupBy(F.pmod(F.xxhash64("doc_id") + F.col("copy"), F.lit(blocks)).alias("block"))
    dealt = stored(dealt.agg(F.flatten(F.collect_list("features")).alias("features"), F.collect_list(F.col("quality") == 1).alias("good")), "quality-pairs")

    def sums(w: np.ndarray) -> np.ndarray:
        def add(batches):
            total = np.zeros(1 + len(w) + len(w) ** 2)
            for features, good in (block for batch in batches for block in zip(*batch.columns)):
                x = model.standard(features.values.to_numpy().reshape(-1, len(w)))
                total += pair_sums(x, good.values.to_numpy(zero_copy_only=False), w)
            yield pa.RecordBatch.from_arrays([pa.array([0], pa.int64()), pa.array([0], pa.int32()), matrix_to_list(total[None])], schema=PARTIAL_ARROW)

        partial = dealt.select("features", "good").mapInArrow(add, PARTIAL_SCHEMA)
        return np.array(sum_arrays_by_key(partial, ["row"], partitions=1).first()["v"])

    model = replace(model, weights=fit_weights(len(FEATURES), sums))

    @F.arrow_udf("double")
    def strength(features: pa.Array) -> pa.Array:
        return pa.array(model.strength(list_rows(features, len(FEATURES))[0]))

    # Between the strongest text that is left out and the weakest that is not.
    bad = counts[0]
    ends = F.percentile_approx("strength", F.array(F.lit((bad - 0.5) / n), F.lit((bad + 0.5) / n)), F.lit(1_000_000))
    return replace(model, cut=float(np.mean(labelled.select(strength("features").alias("strength")).agg(ends).first()[0])))


def labelled_features(documents: DataFrame, labels: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, features, quality) of every labelled text, stored: rows (doc_id, quality) of ``labels``."""
    chosen = labels.where("doc_id is not null and quality in (0, 1)").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array) -> pa.Array:
        return pa.array([text_features(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    return stored(documents.select("doc_id", measured(F.col(text).cast("binary")).alias("features")).join(chosen, "doc_id"), "quality-features")


def score_quality(documents: DataFrame, model: PairwiseModel, text: str = "text") -> DataFrame:
    """``documents`` with a column ``score`` (replaced if there); every row gets one, whatever its text."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        features = np.array([text_features(t) for t in texts.to_pylist()]).reshape(-1, len(FEATURES))
        return pa.array(model.score(features), pa.float64())

    return documents.withColumn("score", score(F.col(text).cast("binary")))


def held_out(doc_id: str = "doc_id"):
    """Whether a document is kept from training: a fifth of them, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels of documents not held out."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out())
    model = fit_blocks(labelled_features(documents.where(~held_out()), labels))
    scored = score_quality(documents.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))
