"""Classification and clustering quality as aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessella.functions.vectors import label_rank


def error_counts(df: DataFrame, by: list[str], label: str = "label", predicted: str = "predicted",
                 weight: str | None = None) -> DataFrame:
    """Per group: n, errors (predicted != label) and error_rate (null when n = 0).

    With ``weight``, each row counts that many times (see ``copy_weighted``).
    """
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    return df.groupBy(*by).agg(
        F.sum(w).alias("n"),
        F.sum(F.when(F.col(predicted) != F.col(label), w).otherwise(0)).cast("bigint").alias("errors"),
    ).withColumn("error_rate", rate("errors", "n"))


def rate(num: str, den: str):
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def error_by_split(df: DataFrame, splits=("train", "test"), label: str = "label", predicted: str = "predicted",
                   weight: str | None = None) -> DataFrame:
    """One row per listed split, present even when it has no rows (n 0, rate null)."""
    spark = df.sparkSession
    frame = spark.createDataFrame([(s,) for s in splits], "split string")
    counts = error_counts(df, ["split"], label, predicted, weight)
    return (
        frame.join(counts, "split", "left")
        .select(
            "split",
            F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
            F.coalesce("errors", F.lit(0)).cast("bigint").alias("errors"),
            "error_rate",
        )
    )


def topk_errors(df: DataFrame, ks, by: list[str], scores: str = "scores", label: str = "label",
                weight: str | None = None) -> DataFrame:
    """Top-k misclassification: wrong at k when the label's rank is k or more.

    With ``weight``, each row counts that many times (see ``copy_weighted``).
    """
    w = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    ranked = df.select(*by, label_rank(scores, label).alias("_rank"), w.alias("_w"))
    karr = F.array(*[F.lit(int(k)) for k in ks])
    exploded = ranked.select(*by, "_rank", "_w", F.explode(karr).alias("k"))
    return exploded.groupBy(*by, "k").agg(
        F.sum("_w").alias("n"),
        F.sum(F.when(F.col("_rank") >= F.col("k"), F.col("_w")).otherwise(0)).cast("bigint").alias("errors"),
    ).withColumn("error_rate", rate("errors", "n"))


def purity(assigned: DataFrame, cluster: str = "prediction", label: str = "label", by: list[str] | None = None) -> DataFrame:
    """n, non-empty clusters, summed per-cluster label maxima and their share of n."""
    by = by or []
    counts = assigned.groupBy(*by, cluster, label).agg(F.count(F.lit(1)).alias("c"))
    per_cluster = counts.groupBy(*by, cluster).agg(F.max("c").alias("top"), F.sum("c").alias("size"))
    return per_cluster.groupBy(*by).agg(
        F.sum("size").cast("bigint").alias("n"),
        F.count(F.lit(1)).cast("bigint").alias("clusters"),
        F.sum("top").cast("bigint").alias("majority"),
    ).withColumn("purity", rate("majority", "n"))
