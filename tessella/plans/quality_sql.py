"""Reference SQL (DuckDB dialect) for the duplicate and pixel statistics jobs."""

from tessella.plans.records_sql import VALID_RECORDS

# Pixel content of a valid record as the hex text of bytes 1-3,072.
CONTENTS = f"SELECT record_id, split, label, substr(hex(payload), 3) AS pixels FROM ({VALID_RECORDS})"

EXACT_DUPLICATE_IMAGES = f"""
SELECT min(record_id) AS first_record_id, count(*)::BIGINT AS records,
  list_sort(list(record_id)) AS record_ids, list_sort(list(DISTINCT label)) AS labels,
  list_sort(list(DISTINCT split)) AS splits
FROM ({CONTENTS}) GROUP BY pixels HAVING count(*) >= 2
"""

TRAIN_TEST_LEAKAGE = f"""
WITH c AS ({CONTENTS})
SELECT t.record_id AS test_record_id, r.record_id AS train_record_id, t.label AS test_label,
  r.label AS train_label, t.label = r.label AS same_label
FROM c t JOIN c r ON t.pixels = r.pixels AND t.split = 'test' AND r.split = 'train'
"""

LABEL_CONFLICTS = f"""
WITH c AS ({CONTENTS}),
g AS (SELECT pixels, min(record_id) AS group_id FROM c GROUP BY pixels HAVING count(DISTINCT label) >= 2)
SELECT c.record_id, g.group_id, c.split, c.label, n.name
FROM c JOIN g USING (pixels) LEFT JOIN label_names n USING (label)
"""

CONSTANT_IMAGES = f"""
SELECT record_id, split, label, ('0x' || substr(pixels, 1, 2))::INTEGER AS value
FROM ({CONTENTS}) WHERE pixels = repeat(substr(pixels, 1, 2), 3072)
"""

PIXEL_BYTES = f"""
SELECT v.split, (i // 1024)::INTEGER AS channel, ('0x' || substr(hex(v.payload), 2 * (i + 1) + 1, 2))::INTEGER AS value
FROM ({VALID_RECORDS}) v, range(0, 3072) t(i)
"""

PIXEL_HISTOGRAM = f"""
SELECT split, channel, value, count(*)::BIGINT AS count FROM ({PIXEL_BYTES}) GROUP BY split, channel, value
"""

PIXEL_CHANNEL_STATS = f"""
SELECT split, channel, count(*)::BIGINT AS n_values, avg(value) AS mean, stddev_pop(value) AS stddev,
  min(value) AS min_value, max(value) AS max_value
FROM ({PIXEL_BYTES}) GROUP BY split, channel
"""
