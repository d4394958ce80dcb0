"""Streaming jobs: files arriving over several micro-batches, and restarts from the checkpoint."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.helpers import rows_of
from tessella.plans import records
from tessella.streaming import records as stream_records


@pytest.fixture()
def arriving(spark, tmp_path, small):
    """The record table cut into four files by loaded_at, copied into a fresh folder, plus one repeat file.

    The streams take one file in a micro-batch.
    """
    spark.conf.set("spark.tessella.filesPerBatch", "1")
    t = pq.read_table(os.path.join(small, "image_records.parquet")).sort_by("loaded_at")
    step = (t.num_rows + 3) // 4
    folder = tmp_path / "arriving"
    table = folder / "image_records.parquet"
    table.mkdir(parents=True)
    for i in range(4):
        pq.write_table(t.slice(i * step, step), table / f"part-{i}.parquet")
    pq.write_table(t.slice(0, 20), table / "part-9.parquet")  # a re-delivered slice
    yield str(folder)
    spark.conf.unset("spark.tessella.filesPerBatch")


def test_stream_decode_equals_batch_and_survives_restart(spark, arriving, small, tmp_path):
    out = str(tmp_path / "decode")
    stream_records.stream_decode(spark, arriving, out)
    first = spark.read.parquet(f"{out}/images").drop("batch_id").toPandas()
    stream_records.stream_decode(spark, arriving, out)
    again = spark.read.parquet(f"{out}/images").drop("batch_id").toPandas()
    batch = records.decode_image_records(spark, small).toPandas()
    cols = ["record_id", "file_name", "split", "record_no", "label"]
    assert rows_of(first, cols) == rows_of(batch, cols) == rows_of(again, cols)
    assert first.record_id.is_unique
    assert spark.read.parquet(f"{out}/images").select("batch_id").distinct().count() > 1
    quarantine = spark.read.parquet(f"{out}/quarantine").toPandas()
    assert set(quarantine.record_id) == {r["record_id"] for r in records.quarantine_bad_records(spark, small).collect()}


def test_replayed_batch_adds_nothing(spark, arriving, tmp_path):
    out = str(tmp_path / "arrivals")
    stream_records.stream_arrivals(spark, arriving, out)
    n1 = spark.read.parquet(f"{out}/records").count()
    r1 = spark.read.parquet(f"{out}/row_counts").agg({"rows": "sum"}).first()[0]
    stream_records.stream_arrivals(spark, arriving, out)
    assert spark.read.parquet(f"{out}/records").count() == n1
    assert spark.read.parquet(f"{out}/row_counts").agg({"rows": "sum"}).first()[0] == r1


def test_daily_counts_close_days(spark, arriving, tmp_path):
    out = str(tmp_path / "daily")
    stream_records.stream_daily(spark, arriving, out)
    closed = spark.read.parquet(f"{out}/closed_days").toPandas()
    assert not closed.duplicated(["day", "split"]).any()
    assert sorted(map(tuple, closed.values)) == plain_closed_days(arriving)


def plain_closed_days(folder):
    """(day, split, on_time) of the days that end a day or more before the latest arrival."""
    t = pq.read_table(os.path.join(folder, "image_records.parquet")).to_pandas()
    day, end = pd.Timedelta(days=1), t.loaded_at.max()
    t = t[t.payload.map(lambda p: p is not None and len(p) == 3073 and p[0] < 10)].drop_duplicates("record_id")
    t["day"] = t.written_at.dt.floor("D")
    t = t[t.day + 2 * day <= end]
    on_time = (t.loaded_at - t.written_at <= day).groupby([t.day, t.split]).sum()
    return sorted((d.date(), split, n) for (d, split), n in on_time.items())


def test_closed_days_after_stops_within_a_day(spark, arriving, tmp_path):
    parts = sorted(os.listdir(f"{arriving}/image_records.parquet"))
    folder, out = tmp_path / "slowly", str(tmp_path / "daily")
    (folder / "image_records.parquet").mkdir(parents=True)
    closed = 0
    for part in parts:
        os.link(f"{arriving}/image_records.parquet/{part}", folder / "image_records.parquet" / part)
        stream_records.stream_daily(spark, str(folder), out)
        got = spark.read.parquet(f"{out}/closed_days").collect()
        assert sorted(map(tuple, got)) == plain_closed_days(str(folder))
        assert len(got) >= closed
        closed = len(got)
    assert closed > 10


def test_decode_after_lost_checkpoint_rewrites_same_batches(spark, arriving, tmp_path):
    out = str(tmp_path / "decode-lost")
    stream_records.stream_decode(spark, arriving, out)
    n = spark.read.parquet(f"{out}/images").count()
    os.rename(f"{out}/_checkpoint", f"{out}/_checkpoint_old")
    stream_records.stream_decode(spark, arriving, out)
    assert spark.read.parquet(f"{out}/images").count() == n


def test_stream_scores_equal_batch_predictions(spark, small):
    from tessella.plans import pixels

    streamed = {r["record_id"]: r["predicted"] for r in stream_records.stream_score_records(spark, small).collect()}
    batch = {r["record_id"]: r["predicted"] for r in pixels.linear_predict(spark, small).collect()}
    assert streamed == batch


def test_streaming_kmeans_over_several_batches(spark, arriving):
    from tessella.streaming.kmeans import streaming_kmeans

    rows = streaming_kmeans(spark, arriving).collect()
    assert len(rows) == 10
    assert rows[0]["batches"] >= 2
    assert all(len(r["center"]) == 1024 and r["weight"] >= 0 for r in rows)


def test_streaming_kmeans_tops_up_centres(spark, tmp_path, small):
    from tessella.streaming.kmeans import streaming_kmeans

    t = pq.read_table(os.path.join(small, "image_records.parquet"))
    test_rows = t.filter(pq_filter_split(t, "test"))
    folder = tmp_path / "few"
    table = folder / "image_records.parquet"
    table.mkdir(parents=True)
    pq.write_table(test_rows.slice(0, 4), table / "part-0.parquet")
    pq.write_table(test_rows.slice(4), table / "part-1.parquet")
    rows = streaming_kmeans(spark, str(folder)).collect()
    assert len(rows) == 10


def pq_filter_split(table, split):
    import pyarrow.compute as pc

    return pc.equal(table.column("split"), split)
