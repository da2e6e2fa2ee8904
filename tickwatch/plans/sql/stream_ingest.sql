-- after: records_text, decoded
SELECT topic, "partition", "offset", ingest_ts, code, "time", close, pct_change, turnover_rate, lots FROM ticks
