"""Reference SQL (DuckDB dialect) for the record bookkeeping jobs, used to test them.

Tables are views named after the Parquet files. A payload byte i (0-based)
is read as ('0x' || substr(hex(payload), 2*i + 1, 2))::INTEGER.
"""

# One row per record_id, with the label byte and the first failing rule.
RECORD_STATUS = """
WITH recs AS (SELECT DISTINCT ON (record_id) * FROM image_records ORDER BY record_id),
status AS (
  SELECT *,
    CASE WHEN octet_length(payload) >= 1 THEN ('0x' || substr(hex(payload), 1, 2))::INTEGER END AS label_byte,
    octet_length(payload)::INTEGER AS payload_bytes
  FROM recs)
SELECT *,
  CASE WHEN payload IS NULL THEN 'null_payload'
       WHEN payload_bytes <> 3073 THEN 'partial_record'
       WHEN label_byte > 9 THEN 'bad_label' END AS reason
FROM status
"""

VALID_RECORDS = f"""
SELECT *, label_byte AS label FROM ({RECORD_STATUS}) WHERE reason IS NULL
"""

IMAGE_COUNT = f"""
WITH per AS (SELECT split, record_id, count(*) AS deliveries FROM image_records GROUP BY split, record_id),
st AS ({RECORD_STATUS})
SELECT per.split, sum(deliveries)::BIGINT AS rows, count(*)::BIGINT AS records,
       count(*) FILTER (WHERE st.reason IS NULL)::BIGINT AS images
FROM per JOIN st USING (record_id) GROUP BY per.split
"""

PER_FILE_AUDIT = f"""
WITH per AS (
  SELECT file_name, record_id, count(*) AS deliveries, min(loaded_at) AS lo, max(loaded_at) AS hi,
         max(CASE WHEN epoch_us(loaded_at) - epoch_us(written_at) > 86400000000 THEN 1 ELSE 0 END) AS late
  FROM image_records GROUP BY file_name, record_id),
st AS (SELECT record_id, reason FROM ({RECORD_STATUS}))
SELECT file_name, sum(deliveries)::BIGINT AS rows, count(*)::BIGINT AS records,
  (sum(deliveries) - count(*))::BIGINT AS repeats,
  count(*) FILTER (WHERE reason = 'null_payload')::BIGINT AS null_payload,
  count(*) FILTER (WHERE reason = 'partial_record')::BIGINT AS partial,
  count(*) FILTER (WHERE reason = 'bad_label')::BIGINT AS bad_label,
  count(*) FILTER (WHERE reason IS NULL)::BIGINT AS valid,
  sum(late)::BIGINT AS late, min(lo) AS first_loaded, max(hi) AS last_loaded
FROM per JOIN st USING (record_id) GROUP BY file_name
"""

LATE_RECORD_REPORT = """
SELECT DISTINCT ON (record_id) record_id, file_name, split, written_at, loaded_at,
  floor((epoch_us(loaded_at) - epoch_us(written_at)) / 1000000)::BIGINT AS delay_seconds
FROM image_records WHERE epoch_us(loaded_at) - epoch_us(written_at) > 86400000000
"""

QUARANTINE_BAD_RECORDS = f"""
SELECT record_id, file_name, record_no, reason, payload_bytes, label_byte
FROM ({RECORD_STATUS}) WHERE reason IS NOT NULL
"""

DEDUP_IMAGE_RECORDS = """
SELECT DISTINCT ON (record_id) record_id, file_name, split, record_no, payload, written_at, loaded_at
FROM image_records
"""

CLASS_BALANCE = f"""
WITH v AS ({VALID_RECORDS}),
c AS (SELECT split, label, count(*)::BIGINT AS images FROM v GROUP BY split, label)
SELECT c.split, c.label, n.name, c.images, c.images / sum(c.images) OVER (PARTITION BY c.split) AS share
FROM c LEFT JOIN label_names n USING (label)
"""

LABEL_INDICATORS = f"""
SELECT record_id, label,
  list_transform(range(10), lambda i: CASE WHEN i = label THEN 1.0 ELSE -1.0 END)::DOUBLE[] AS indicators
FROM ({VALID_RECORDS})
"""

DECODE_INDICATORS = f"""
SELECT record_id, [label + 1]::INTEGER[] AS positions, ' ' || (label + 1)::VARCHAR AS text
FROM ({VALID_RECORDS})
"""

DOWN_SAMPLE = f"""
SELECT record_id, label FROM ({VALID_RECORDS})
WHERE split = 'train'
  AND (('0x' || substr(md5('42:' || record_id::VARCHAR), 1, 8))::BIGINT + 0.5) / 4294967296.0 < 0.2
"""

FIRST_RECORD_PER_FILE = f"""
WITH v AS ({VALID_RECORDS}),
f AS (SELECT DISTINCT ON (file_name) * FROM v ORDER BY file_name, record_no)
SELECT file_name, record_id, record_no, label,
  (SELECT sum(('0x' || substr(hex(payload), 2 * i + 1, 2))::INTEGER) FROM range(1, 3073) t(i))::BIGINT AS pixel_sum,
  list_transform(range(1, 7), lambda i: ('0x' || substr(hex(payload), 2 * i + 1, 2))::INTEGER) AS first_pixels
FROM f
"""

# Decoded image: element i = (32y + x)*3 + c holds payload byte 1 + 1024c + 32y + x.
DECODE_IMAGE_RECORDS = f"""
SELECT record_id, file_name, split, record_no, label,
  struct_pack(height := 32, width := 32, channels := 3,
    data := list_transform(range(3072), lambda i:
      ('0x' || substr(hex(payload), 2 * (1 + 1024 * (i % 3) + i // 3) + 1, 2))::INTEGER::DOUBLE)) AS image
FROM ({VALID_RECORDS})
"""

GRAY_PIXEL_FEATURES = f"""
SELECT record_id, split, label,
  list_transform(range(1024), lambda p:
      0.299 * ('0x' || substr(hex(payload), 2 * (1 + p) + 1, 2))::INTEGER
    + 0.587 * ('0x' || substr(hex(payload), 2 * (1025 + p) + 1, 2))::INTEGER
    + 0.114 * ('0x' || substr(hex(payload), 2 * (2049 + p) + 1, 2))::INTEGER) AS features
FROM ({VALID_RECORDS})
"""
