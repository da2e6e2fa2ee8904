-- after: records_text, decoded
SELECT DISTINCT code || '_' || strftime(ingest_ts AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS rowkey, '1' AS test FROM ticks
