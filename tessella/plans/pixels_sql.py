"""Reference SQL (DuckDB dialect) for the gray-pixel nearest-neighbour job."""

from tessella.plans.records_sql import VALID_RECORDS

# Gray values of a valid record as exact integers: 299R + 587G + 114B (thousandths of the gray value).
GRAY_THOUSANDTHS = f"""
SELECT record_id, split, label,
  list_transform(range(1024), lambda p:
      299 * ('0x' || substr(hex(payload), 2 * (1 + p) + 1, 2))::INTEGER
    + 587 * ('0x' || substr(hex(payload), 2 * (1025 + p) + 1, 2))::INTEGER
    + 114 * ('0x' || substr(hex(payload), 2 * (2049 + p) + 1, 2))::INTEGER) AS g
FROM ({VALID_RECORDS})
"""

# All test-train distances, kept as an exact brute-force statement of the result.
KNN_PIXELS_ERROR = f"""
WITH g AS ({GRAY_THOUSANDTHS}),
d AS (
  SELECT t.record_id, t.label, r.record_id AS neighbour_id, r.label AS predicted,
    list_sum(list_transform(range(1, 1025), lambda i: (t.g[i] - r.g[i])::BIGINT * (t.g[i] - r.g[i])::BIGINT)) AS d2
  FROM g t JOIN g r ON t.split = 'test' AND r.split = 'train')
SELECT record_id, neighbour_id, d2::DOUBLE / 1e6 AS distance, label::INTEGER AS label, predicted::INTEGER AS predicted
FROM d QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY d2, neighbour_id) = 1
"""
