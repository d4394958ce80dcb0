"""Record bookkeeping: decode, quarantine, de-duplicate, merge, audit and count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessella.functions.pixels import decoded_image, payload_bytes
from tessella.functions.vectors import indicator_positions, label_indicators, positions_text, unit_hash
from tessella.plans.common import label_names, records, valid
from tessella.session import new_work_dir
from tessella.sources.records import RECORD_COLUMNS, is_valid, label_byte, on_utc_day, once_per_record, record_status, utc_day
from tessella.sources.tables import merge_new_keys

LATE_SECONDS = 86_400


def delay_micros() -> F.Column:
    return F.unix_micros("loaded_at") - F.unix_micros("written_at")


def is_late() -> F.Column:
    """Loaded more than a day (86,400 s) after the record was written."""
    return delay_micros() > F.lit(LATE_SECONDS * 1_000_000)


def decoded_records(spark: SparkSession, folder: str) -> DataFrame:
    """Valid records, once each, with the decoded 32x32x3 image."""
    return valid(spark, folder).select(
        "record_id", "file_name", "split", "record_no", "label", decoded_image().alias("image")
    )


def quarantined(recs: DataFrame) -> DataFrame:
    """Records that cannot be decoded, once per record_id, with the first failing rule."""
    bad = record_status(recs).where(F.col("reason").isNotNull())
    return once_per_record(
        bad.select("record_id", "file_name", "record_no", "reason", "payload_bytes", "label_byte")
    )


def decode_image_records(spark: SparkSession, folder: str) -> DataFrame:
    """Decode records into an image table, writing invalid ones to a quarantine table."""
    out = new_work_dir(spark, "decoded")
    quarantined(records(spark, folder)).write.mode("errorifexists").parquet(f"{out}/quarantine")
    decoded_records(spark, folder).write.mode("errorifexists").partitionBy("split").parquet(f"{out}/images")
    images = spark.read.parquet(f"{out}/images")
    return images.select("record_id", "file_name", "split", "record_no", "label", "image")


def quarantine_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    """Write the undecodable records to a quarantine table and return it."""
    out = new_work_dir(spark, "quarantine")
    quarantined(records(spark, folder)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def dedup_image_records(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record_id, all columns unchanged; invalid payloads are kept."""
    return once_per_record(records(spark, folder)).select(*RECORD_COLUMNS)


def _per_record(recs: DataFrame, *extra) -> DataFrame:
    """Collapse deliveries to one row per (group columns, record_id) with row counts.

    Two-level aggregation: the first level combines map-side, so a record
    delivered very many times never lands in one task as many rows.
    """
    status = record_status(recs)
    return status.groupBy(*extra, "record_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.first("reason").alias("reason"),
        F.max(is_late().cast("int")).alias("late"),
        F.min("loaded_at").alias("first_loaded"),
        F.max("loaded_at").alias("last_loaded"),
    )


def image_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per split: delivered rows, distinct records and decodable images."""
    per = _per_record(records(spark, folder), "split")
    return per.groupBy("split").agg(
        F.sum("deliveries").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("records"),
        F.count(F.when(F.col("reason").isNull(), 1)).cast("bigint").alias("images"),
    )


def per_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file: rows, records, repeats, bad records by kind, late records, load span."""
    per = _per_record(records(spark, folder), "file_name")

    def kind(reason: str) -> F.Column:
        return F.count(F.when(F.col("reason") == reason, 1)).cast("bigint")

    return per.groupBy("file_name").agg(
        F.sum("deliveries").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("records"),
        (F.sum("deliveries") - F.count(F.lit(1))).cast("bigint").alias("repeats"),
        kind("null_payload").alias("null_payload"),
        kind("partial_record").alias("partial"),
        kind("bad_label").alias("bad_label"),
        F.count(F.when(F.col("reason").isNull(), 1)).cast("bigint").alias("valid"),
        F.sum("late").cast("bigint").alias("late"),
        F.min("first_loaded").alias("first_loaded"),
        F.max("last_loaded").alias("last_loaded"),
    )


def late_record_report(spark: SparkSession, folder: str) -> DataFrame:
    """Records ingested more than a day after they were written, with the delay."""
    recs = records(spark, folder).where(is_late())
    late = once_per_record(recs.select("record_id", "file_name", "split", "written_at", "loaded_at"))
    return late.withColumn("delay_seconds", F.floor(delay_micros() / F.lit(1_000_000)).cast("bigint"))


def first_record_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """The valid record with the lowest record_no in each file, with pixel facts.

    min over a struct led by record_no is an ordinary partial aggregate, so a
    file holding a large share of all rows does not skew one task. Copies of a
    record do not change a minimum, so none have to be removed first.
    """
    v = records(spark, folder).where(is_valid()).withColumn("label", label_byte().cast("int"))
    first = v.groupBy("file_name").agg(F.min(F.struct("record_no", "record_id", "label", "payload")).alias("r"))
    b = payload_bytes(F.col("r.payload"))
    return first.select(
        "file_name",
        F.col("r.record_id").alias("record_id"),
        F.col("r.record_no").alias("record_no"),
        F.col("r.label").alias("label"),
        F.aggregate(F.slice(b, 2, 3072), F.lit(0).cast("bigint"), lambda a, x: a + x).alias("pixel_sum"),
        F.slice(b, 2, 6).alias("first_pixels"),
    )


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Valid images per split and class, with class names and share of the split."""
    counts = valid(spark, folder, None, ["record_id", "split"]).groupBy("split", "label").agg(
        F.count(F.lit(1)).cast("bigint").alias("images")
    )
    names = F.broadcast(label_names(spark, folder))  # ten fixed rows
    share = F.col("images") / F.sum("images").over(Window.partitionBy("split"))
    return counts.join(names, "label", "left").select("split", "label", "name", "images", share.alias("share"))


def merge_image_records(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the records, one batch per UTC day of loading, into a keyed target table.

    Each batch inserts the record_ids the target lacks and leaves the others
    alone, so replaying any batch is a no-op.
    """
    recs = records(spark, folder)
    target = new_work_dir(spark, "merged")
    days = [r[0] for r in recs.select(utc_day("loaded_at").alias("d")).distinct().orderBy("d").collect()]
    for day in days:
        batch = recs.where(on_utc_day("loaded_at", day)).select(*RECORD_COLUMNS)
        merge_new_keys(spark, target, batch, "record_id")
    return spark.read.parquet(target).select(*RECORD_COLUMNS)


def label_indicator_table(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid record's label as a 10-value +1/-1 indicator vector."""
    v = valid(spark, folder, None, ["record_id"])
    return v.select("record_id", "label", label_indicators("label").alias("indicators"))


def decode_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Indicator vectors back to 1-based positions and the printed text line."""
    ind = label_indicator_table(spark, folder)
    pos = ind.select("record_id", indicator_positions("indicators").alias("positions"))
    return pos.select("record_id", "positions", positions_text("positions").alias("text"))


def down_sample(spark: SparkSession, folder: str, fraction: float = 0.2, key: int = 42) -> DataFrame:
    """A reproducible Bernoulli sample of valid train records, by a hash of the id."""
    v = valid(spark, folder, "train", ["record_id"])
    return v.where(unit_hash(F.lit(key), F.col("record_id")) < F.lit(fraction)).select("record_id", "label")
