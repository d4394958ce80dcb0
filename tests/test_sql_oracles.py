"""Each job with a reference SQL statement returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from tests.helpers import assert_same_rows, duck
from tessella.plans import pixels, pixels_sql, quality, quality_sql, records, records_sql
from tessella.streaming import records as stream_records
from tessella.streaming import records_sql as stream_sql

CASES = [
    (records.image_count, records_sql.IMAGE_COUNT),
    (records.per_file_audit, records_sql.PER_FILE_AUDIT),
    (records.late_record_report, records_sql.LATE_RECORD_REPORT),
    (records.quarantine_bad_records, records_sql.QUARANTINE_BAD_RECORDS),
    (records.dedup_image_records, records_sql.DEDUP_IMAGE_RECORDS),
    (records.class_balance, records_sql.CLASS_BALANCE),
    (records.label_indicator_table, records_sql.LABEL_INDICATORS),
    (records.decode_indicators, records_sql.DECODE_INDICATORS),
    (records.down_sample, records_sql.DOWN_SAMPLE),
    (records.first_record_per_file, records_sql.FIRST_RECORD_PER_FILE),
    (records.merge_image_records, records_sql.DEDUP_IMAGE_RECORDS),
    (records.decode_image_records, records_sql.DECODE_IMAGE_RECORDS),
    (pixels.gray_pixel_features, records_sql.GRAY_PIXEL_FEATURES),
    (pixels.knn_pixels_error, pixels_sql.KNN_PIXELS_ERROR),
    (stream_records.stream_decode_records, records_sql.DECODE_IMAGE_RECORDS),
    (quality.exact_duplicate_images, quality_sql.EXACT_DUPLICATE_IMAGES),
    (quality.train_test_leakage, quality_sql.TRAIN_TEST_LEAKAGE),
    (quality.label_conflicts, quality_sql.LABEL_CONFLICTS),
    (quality.constant_images, quality_sql.CONSTANT_IMAGES),
    (quality.pixel_histogram, quality_sql.PIXEL_HISTOGRAM),
    (quality.pixel_channel_stats, quality_sql.PIXEL_CHANNEL_STATS),
    (stream_records.stream_arrival_counts, stream_sql.STREAM_ARRIVAL_COUNTS),
    (stream_records.stream_daily_counts, stream_sql.STREAM_DAILY_COUNTS),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    expected = duck(sql, folder)
    got = job(spark, folder)
    assert sorted(got.columns) == sorted(expected.columns)
    assert_same_rows(got, expected, got.columns)
