"""Data quality over record pixels: duplicates, leakage, label conflicts and pixel statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessella.functions.pixels import constant_pixel
from tessella.operators.duplicates import near_content_pairs
from tessella.operators.pixelstats import byte_histogram, class_pixel_sums, gray_histogram
from tessella.plans.common import label_names, records, valid
from tessella.sources.records import content_digest, copy_weighted, is_valid

QUANTILES = (0.01, 0.25, 0.5, 0.75, 0.99)


def digests(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records once each with the digest of their pixel bytes (payload dropped)."""
    return valid(spark, folder, None, ["record_id", "split"], digest=content_digest()).select("record_id", "split", "label", "digest")


def exact_duplicate_images(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of two or more valid records with identical pixel bytes.

    Group sizes are counted first with a partial aggregate; member lists are
    built only for digests that repeat.
    """
    d = digests(spark, folder)
    repeated = d.groupBy("digest").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") >= 2).select("digest")
    members = d.join(repeated, "digest", "left_semi")
    return members.groupBy("digest").agg(
        F.min("record_id").alias("first_record_id"),
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.sort_array(F.collect_list("record_id")).alias("record_ids"),
        F.sort_array(F.collect_set("label")).alias("labels"),
        F.sort_array(F.collect_set("split")).alias("splits"),
    ).drop("digest")


def train_test_leakage(spark: SparkSession, folder: str) -> DataFrame:
    """(test record, train record) pairs with identical pixel bytes."""
    d = digests(spark, folder)
    test = d.where(F.col("split") == "test").select(
        F.col("record_id").alias("test_record_id"), F.col("label").alias("test_label"), "digest")
    train = d.where(F.col("split") == "train").select(
        F.col("record_id").alias("train_record_id"), F.col("label").alias("train_label"), "digest")
    pairs = test.join(train, "digest")
    return pairs.select("test_record_id", "train_record_id", "test_label", "train_label",
                        (F.col("test_label") == F.col("train_label")).alias("same_label"))


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Members of pixel-identical groups that carry two or more labels."""
    d = digests(spark, folder)
    groups = d.groupBy("digest").agg(
        F.min("record_id").alias("group_id"), F.countDistinct("label").alias("labels")
    ).where(F.col("labels") >= 2)
    names = F.broadcast(label_names(spark, folder))
    return d.join(groups, "digest").join(names, "label", "left").select(
        "record_id", "group_id", "split", "label", "name")


def near_duplicate_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Record pairs (a < b) whose pixels differ by 1 to 3 at most, everywhere."""
    rows = records(spark, folder).where(is_valid()).select("payload", content_digest().alias("digest"))
    near = near_content_pairs(rows.groupBy("digest").agg(F.first("payload").alias("payload")))
    ids = digests(spark, folder)
    a = ids.select(F.col("record_id").alias("ra"), F.col("split").alias("sa"), F.col("digest").alias("da"))
    b = ids.select(F.col("record_id").alias("rb"), F.col("split").alias("sb"), F.col("digest").alias("db"))
    pairs = near.join(a, "da").join(b, "db")
    lo = F.least("ra", "rb")
    hi = F.greatest("ra", "rb")
    return pairs.select(lo.alias("record_id_a"), hi.alias("record_id_b"), "max_diff",
                        (F.col("sa") == F.col("sb")).alias("same_split"))


def approx_distinct_images(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct records and a HyperLogLog estimate of distinct pixel contents per split."""
    v = records(spark, folder).where(is_valid()).select("split", "record_id", content_digest().alias("digest"))
    # Exact records from a narrow (split, record_id) de-duplication; the sketch
    # runs over all valid rows, since copies add no distinct content, so only
    # per-task HyperLogLog buffers are shuffled for it.
    records_per_split = v.select("split", "record_id").distinct().groupBy("split").agg(F.count(F.lit(1)).alias("records"))
    sketch = v.groupBy("split").agg(F.approx_count_distinct("digest", 0.005).alias("est"))
    agg = records_per_split.join(sketch, "split")
    return agg.select("split", F.col("records").cast("bigint"),
                      F.least("est", "records").cast("bigint").alias("distinct_images"))


def approx_gray_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Gray-value quantiles per split: the smallest value that a share q of all values doesn't exceed.

    Gray values are whole thousandths, so their counts hold at most 255,001 rows a split.
    """
    counts = gray_histogram(copy_weighted(records(spark, folder), ["record_id", "split", "payload"]))
    upto = Window.partitionBy("split").orderBy("value")
    ranked = counts.select("split", "value", F.sum("count").over(upto).alias("upto"), F.sum("count").over(Window.partitionBy("split")).alias("n"))
    wanted = ranked.withColumn("q", F.explode(F.array(*map(F.lit, QUANTILES)))).where(F.col("upto") >= F.col("q") * F.col("n"))
    return wanted.groupBy("split", "q").agg((F.min("value") / 1000).alias("value"))


def constant_images(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records whose 3,072 pixel bytes all hold one value."""
    v = valid(spark, folder, None, ["record_id", "split"], value=constant_pixel("payload"))
    return v.select("record_id", "split", "label", "value").where(F.col("value").isNotNull())


def pixel_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-value counts per split and colour channel over valid records."""
    return byte_histogram(copy_weighted(records(spark, folder), ["record_id", "split", "payload"]))


def pixel_channel_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per split and channel: value count, mean, population stddev, min and max."""
    value, count = F.col("value").cast("decimal(38,0)"), F.col("count").cast("decimal(38,0)")
    m = pixel_histogram(spark, folder).groupBy("split", "channel").agg(
        F.sum("count").alias("n"), F.sum((value * count).cast("decimal(38,0)")).alias("s1"),
        F.sum((value * value * count).cast("decimal(38,0)")).alias("s2"), F.min("value").alias("lo"), F.max("value").alias("hi"),
    )
    n = F.col("n").cast("double")
    mean = F.col("s1").cast("double") / n
    var = ((F.col("s2") - F.col("s1") * F.col("s1") / F.col("n")) / F.col("n")).cast("double")
    return m.select("split", "channel", F.col("n").cast("bigint").alias("n_values"), mean.alias("mean"),
                    F.sqrt(F.greatest(var, F.lit(0.0))).alias("stddev"),
                    F.col("lo").alias("min_value"), F.col("hi").alias("max_value"))


def mean_image_per_class(spark: SparkSession, folder: str) -> DataFrame:
    """Mean colour image of each (split, class), 3,072 values in (y, x, c) order."""
    sums = class_pixel_sums(copy_weighted(records(spark, folder), ["record_id", "split", "payload"]), ["split", "label"])
    names = F.broadcast(label_names(spark, folder))
    mean = F.transform("sum", lambda x: x / F.col("n"))
    return sums.join(names, "label", "left").select("split", "label", "name", "n", mean.alias("mean_image"))
