"""Reference SQL (DuckDB dialect) for the final tables of the streaming record jobs."""

from tessella.plans.records_sql import RECORD_STATUS, VALID_RECORDS

STREAM_ARRIVAL_COUNTS = f"""
WITH r AS (SELECT date_trunc('hour', timezone('UTC', loaded_at)) AS hour, split, count(*)::BIGINT AS rows
           FROM image_records GROUP BY ALL),
f AS (SELECT date_trunc('hour', timezone('UTC', loaded_at)) AS hour, split, count(*)::BIGINT AS records,
             count(*) FILTER (WHERE reason IS NULL)::BIGINT AS valid
      FROM ({RECORD_STATUS}) GROUP BY ALL)
SELECT r.hour, r.split, r.rows, coalesce(f.records, 0)::BIGINT AS records, coalesce(f.valid, 0)::BIGINT AS valid
FROM r LEFT JOIN f USING (hour, split)
"""

STREAM_DAILY_COUNTS = f"""
SELECT CAST(timezone('UTC', written_at) AS DATE) AS day, split,
  count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(written_at) <= 86400000000)::BIGINT AS on_time,
  count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(written_at) > 86400000000)::BIGINT AS dropped
FROM ({VALID_RECORDS}) GROUP BY ALL
"""
