-- after: records_text, decoded
, writes AS (
  SELECT code || '_' || strftime(ingest_ts AT TIME ZONE 'UTC', '%Y-%m-%d') || ' ' || "time" AS rowkey, code, "time", close, pct_change, turnover_rate, lots,
         (topic, "partition", "offset", coalesce(pos, 0)) AS w
  FROM ticks WHERE lots > 0 AND "time" IS NOT NULL)
, trades AS (SELECT rowkey,
       arg_max(code, w) FILTER (WHERE code IS NOT NULL) AS code,
       arg_max("time", w) FILTER (WHERE "time" IS NOT NULL) AS "time",
       arg_max(close, w) FILTER (WHERE close IS NOT NULL) AS close,
       arg_max(pct_change, w) FILTER (WHERE pct_change IS NOT NULL) AS pct_change,
       arg_max(turnover_rate, w) FILTER (WHERE turnover_rate IS NOT NULL) AS turnover_rate,
       arg_max(lots, w) FILTER (WHERE lots IS NOT NULL) AS lots
FROM writes GROUP BY rowkey)
SELECT rowkey, 'rtf' AS family, qualifier, value FROM (
  SELECT rowkey, 'rowkey' AS qualifier, rowkey AS value FROM trades
  UNION ALL SELECT rowkey, 'code', code FROM trades
  UNION ALL SELECT rowkey, 'time', "time" FROM trades
  UNION ALL SELECT rowkey, 'close', CAST(close AS VARCHAR) FROM trades
  UNION ALL SELECT rowkey, 'zhangdiefudu', CAST(pct_change AS VARCHAR) FROM trades
  UNION ALL SELECT rowkey, 'huanshoulv', CAST(turnover_rate AS VARCHAR) FROM trades
  UNION ALL SELECT rowkey, 'dealnowShou', CAST(lots AS VARCHAR) FROM trades)
WHERE value IS NOT NULL
