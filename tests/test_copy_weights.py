"""Copy-weighted rows: sums over them count every valid record_id exactly once."""

from __future__ import annotations

import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tessella.plans import pixels, quality
from tessella.plans import records as records_jobs
from tessella.plans.common import records
from tessella.sources.records import COPY_WEIGHT, copy_weighted, may_hold


def _table(rows):
    ts = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)
    return pa.table(
        {
            "record_id": pa.array([r[0] for r in rows], pa.int64()),
            "file_name": pa.array([r[1] for r in rows]),
            "split": pa.array(["train"] * len(rows)),
            "record_no": pa.array(range(len(rows)), pa.int64()),
            "payload": pa.array([r[2] for r in rows], pa.binary()),
            "written_at": pa.array([ts] * len(rows), pa.timestamp("us", tz="UTC")),
            "loaded_at": pa.array([ts] * len(rows), pa.timestamp("us", tz="UTC")),
        }
    )


def test_weights_count_each_record_once(spark, tmp_path):
    # Made-up records: one delivered three times from two files, one invalid copy, one single.
    good = bytes([4]) + bytes(range(256)) * 12
    other = bytes([9]) + bytes(3072)
    rows = [(1, "a", good), (1, "a", good), (1, "b", good), (2, "a", other), (3, "b", good[:100])]
    pq.write_table(_table(rows), tmp_path / "image_records.parquet")
    w = copy_weighted(records(spark, str(tmp_path)), ["record_id", "payload"])
    per_id = {r["record_id"]: r["w"] for r in w.groupBy("record_id").agg(F.sum(COPY_WEIGHT).alias("w")).collect()}
    assert per_id == {1: 1, 2: 1}
    labels = {r["record_id"]: r["label"] for r in w.select("record_id", "label").distinct().collect()}
    assert labels == {1: 4, 2: 9}


def test_weights_match_distinct_records(spark, odd):
    w = copy_weighted(records(spark, odd), ["record_id", "split", "payload"])
    got = {r["split"]: r["n"] for r in w.groupBy("split").agg(F.sum(COPY_WEIGHT).alias("n")).collect()}
    want = {r["split"]: r["n"] for r in records(spark, odd).where(
        (F.length("payload") == 3073) & (F.conv(F.hex(F.substring("payload", 1, 1)), 16, 10).cast("int") <= 9)
    ).groupBy("split").agg(F.countDistinct("record_id").alias("n")).collect()}
    assert got == want


def test_repeated_records_under_any_broadcast_limit(spark, odd):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        for limit in ("64MB", "-1"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
            test_weights_match_distinct_records(spark, odd)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_narrow_answers_do_not_shuffle_payloads(spark, tiny):
    for job in (records_jobs.class_balance, records_jobs.label_indicator_table, records_jobs.down_sample,
                quality.exact_duplicate_images, quality.label_conflicts, quality.constant_images):
        plan = job(spark, tiny)._jdf.queryExecution().executedPlan().toString()
        below = [line for line in plan.splitlines() if "Aggregate" in line and "payload" in line and "first(payload" in line]
        assert not below, job.__name__


def test_payloads_of_unrepeated_records_stay_where_they_are(spark):
    rows, repeated = spark.range(200_000).withColumnRenamed("id", "record_id"), spark.range(0, 200_000, 100).withColumnRenamed("id", "record_id")
    passed = {r["record_id"] for r in may_hold(rows, repeated, "record_id").collect()}
    assert set(range(0, 200_000, 100)) <= passed and len(passed) < 2_100
    assert may_hold(rows, repeated.limit(0), "record_id").count() == 0


def test_jobs_that_score_shuffle_no_payload(spark, tiny):
    for job in (pixels.linear_predict, pixels.per_file_error, pixels.daily_error_monitor):
        plan = job(spark, tiny)._jdf.queryExecution().executedPlan().toString()
        assert "first(payload" not in plan and "payload" in plan, job.__name__
