"""UTC day helpers: independent of the session time zone, and pushed to the scan."""

from __future__ import annotations

import datetime

from tessella.plans.common import records
from tessella.sources.records import on_utc_day, utc_day

UTC = datetime.timezone.utc


def test_utc_day_ignores_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        stamps = [datetime.datetime(2024, 1, 2, 3, 0, tzinfo=UTC),
                  datetime.datetime(2024, 1, 1, 23, 59, 59, 999999, tzinfo=UTC),
                  datetime.datetime(1969, 12, 31, 12, 0, tzinfo=UTC)]
        df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp")
        got = [r[0] for r in df.select(utc_day("ts")).collect()]
        assert got == [datetime.date(2024, 1, 2), datetime.date(2024, 1, 1), datetime.date(1969, 12, 31)]
        inside = df.where(on_utc_day("ts", datetime.date(2024, 1, 1))).count()
        assert inside == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_day_filter_reaches_scan(spark, tiny, capsys):
    records(spark, tiny).where(on_utc_day("loaded_at", datetime.date(2024, 1, 1))).explain()
    plan = capsys.readouterr().out
    assert "GreaterThanOrEqual(loaded_at" in plan and "LessThan(loaded_at" in plan
