"""Streaming decode, arrival counts, daily counts and scoring of image records."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessella.functions.featurizers import GrayPixels
from tessella.functions.pixels import decoded_image
from tessella.operators.linear import LinearModel
from tessella.plans.pixels import least_squares_fit
from tessella.session import new_work_dir
from tessella.sources.records import MICROS_PER_DAY, is_valid, label_byte, record_status, utc_day
from tessella.sources.tables import read_if_exists
from tessella.streaming.runner import read_batches, record_stream, run_to_completion, write_batch

LATE_MICROS = 86_400 * 1_000_000


def _quarantine_rows(batch: DataFrame) -> DataFrame:
    return record_status(batch).where(F.col("reason").isNotNull()).select(
        "record_id", "file_name", "record_no", "reason", "payload_bytes", "label_byte")


def distinct_record_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The record stream with re-deliveries removed by the streaming state store.

    Seen record_ids live in the query's state (sharded by key and saved in the
    checkpoint), so a copy arriving in a later batch or after a restart is
    dropped without looking at the output tables.
    """
    return record_stream(spark, folder).dropDuplicates(["record_id"])


def stream_decode(spark: SparkSession, folder: str, out: str | None = None) -> str:
    """Decode arriving records into an image table; invalid ones go to a quarantine table.

    Returns the folder holding ``images``, ``quarantine`` and ``_checkpoint``.
    Calling it again with the same ``out`` resumes where it stopped.
    """
    out = out or new_work_dir(spark, "stream-decode")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(_quarantine_rows(batch), f"{out}/quarantine", batch_id)
        good = batch.where(is_valid()).select(
            "record_id", "file_name", "split", "record_no", label_byte().cast("int").alias("label"),
            decoded_image().alias("image"))
        write_batch(good, f"{out}/images", batch_id)
        batch.unpersist()

    run_to_completion(distinct_record_stream(spark, folder), handle, f"{out}/_checkpoint")
    return out


def stream_decode_records(spark: SparkSession, folder: str) -> DataFrame:
    """Final image table of the streaming decode: one row per valid record."""
    out = stream_decode(spark, folder)
    return read_batches(spark, f"{out}/images")


def stream_arrivals(spark: SparkSession, folder: str, out: str | None = None) -> str:
    """Row counts by (hour, split) from the raw stream, and first arrivals from the de-duplicated stream.

    Two streaming queries over the same source, each with its own checkpoint;
    both sinks are per-batch partitions, so replays and restarts add nothing.
    """
    out = out or new_work_dir(spark, "stream-arrivals")
    micros = F.unix_micros("loaded_at")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))  # of UTC, whatever the session's zone

    def count_rows(batch: DataFrame, batch_id: int) -> None:
        rows = batch.groupBy(hour.alias("hour"), "split").agg(F.count(F.lit(1)).cast("bigint").alias("rows"))
        write_batch(rows, f"{out}/row_counts", batch_id)

    def first_arrivals(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.select("record_id", hour.alias("hour"), "split", is_valid().alias("valid"))
        write_batch(firsts, f"{out}/records", batch_id)

    run_to_completion(record_stream(spark, folder), count_rows, f"{out}/_checkpoint_rows")
    run_to_completion(distinct_record_stream(spark, folder), first_arrivals, f"{out}/_checkpoint_records")
    return out


def stream_arrival_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, first-seen records and valid records per (hour of arrival, split)."""
    out = stream_arrivals(spark, folder)
    rows = read_batches(spark, f"{out}/row_counts").groupBy("hour", "split").agg(F.sum("rows").alias("rows"))
    recs = read_batches(spark, f"{out}/records").groupBy("hour", "split").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("valid"), 1)).alias("valid"))
    return rows.join(recs, ["hour", "split"], "left").select(
        "hour", "split", F.col("rows").cast("bigint"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.coalesce("valid", F.lit(0)).cast("bigint").alias("valid"))


def stream_daily(spark: SparkSession, folder: str, out: str | None = None) -> str:
    """Per-batch counts of valid first arrivals by (write day, split, on time); closed days emitted once.

    A record is on time when loaded at most a day after it was written. Once the stream has reached
    a loaded_at a day after a day's end, no record can still be on time for that day: it is closed,
    and its on-time counts are appended to ``closed_days``. Invalid records move the stream on too.
    Closing reads only the small per-batch count table, never raw arrivals.
    """
    out = out or new_work_dir(spark, "stream-daily")

    def handle(batch: DataFrame, batch_id: int) -> None:
        late = (F.unix_micros("loaded_at") - F.unix_micros("written_at")) > F.lit(LATE_MICROS)
        valid = F.coalesce(is_valid(), F.lit(False))
        counts = batch.groupBy(utc_day("written_at").alias("day"), "split").agg(
            F.count_if(valid & ~late).alias("on_time"), F.count_if(valid & late).alias("dropped"), F.max("loaded_at").alias("latest"))
        write_batch(counts, f"{out}/day_counts", batch_id)
        _close_days(spark, out)

    run_to_completion(distinct_record_stream(spark, folder), handle, f"{out}/_checkpoint")
    return out


def _day_totals(spark: SparkSession, out: str) -> DataFrame:
    """Totals of the days and splits with valid records."""
    return read_batches(spark, f"{out}/day_counts").groupBy("day", "split").agg(
        F.sum("on_time").alias("on_time"), F.sum("dropped").alias("dropped")).where("on_time + dropped > 0")


def _close_days(spark: SparkSession, out: str) -> None:
    reached = F.max(F.unix_micros("latest")).alias("reached")
    mark = read_batches(spark, f"{out}/day_counts").agg(reached).first()["reached"]
    if mark is None:
        return
    end = (F.unix_date("day") + 1).cast("bigint") * MICROS_PER_DAY
    totals = _day_totals(spark, out).where(end + LATE_MICROS <= mark)
    emitted = read_if_exists(spark, f"{out}/closed_days")
    if emitted is not None:
        totals = totals.join(emitted, ["day", "split"], "left_anti")
    totals.select("day", "split", "on_time").write.mode("append").parquet(f"{out}/closed_days")


def stream_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """On-time and late distinct valid records per (write day, split), from the stream."""
    out = stream_daily(spark, folder)
    return _day_totals(spark, out).select("day", "split", "on_time", "dropped")


def stream_score(spark: SparkSession, folder: str, weights_path: str, out: str | None = None) -> str:
    """Score arriving valid test records with a stored model; quarantine invalid records.

    The model table is read once when the stream starts and broadcast to the
    scoring tasks of every micro-batch.
    """
    out = out or new_work_dir(spark, "stream-score")
    rows = spark.read.parquet(weights_path).orderBy("feature_idx", "class").toArrow()
    d = int(pc.max(rows.column("feature_idx")).as_py()) + 1
    k = int(pc.max(rows.column("class")).as_py()) + 1
    model = LinearModel(rows.column("weight").to_numpy().reshape(d, k), GrayPixels())

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(_quarantine_rows(batch), f"{out}/quarantine", batch_id)
        test = batch.where(is_valid() & (F.col("split") == "test")).withColumn("label", label_byte().cast("int"))
        scored = model.score(test).select(
            "record_id", "loaded_at", "label", "predicted", (F.col("predicted") == F.col("label")).alias("correct"))
        write_batch(scored, f"{out}/predictions", batch_id)
        batch.unpersist()

    run_to_completion(distinct_record_stream(spark, folder), handle, f"{out}/_checkpoint")
    return out


def stream_score_records(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the least-squares pixel model in batch, store it, then score the record stream."""
    weights = least_squares_fit(spark, folder)
    path = new_work_dir(spark, "stream-model")
    weights.write.parquet(path)
    out = stream_score(spark, folder, path)
    return read_batches(spark, f"{out}/predictions")
