-- after: records_text, decoded
SELECT topic, "partition", "offset", code,
       code || '_' || strftime(ingest_ts AT TIME ZONE 'UTC', '%Y-%m-%d') || ' ' || "time" AS rowkey
FROM ticks WHERE "time" IS NOT NULL
