firsts AS (
  SELECT *, regexp_extract(text, '^\s*(\{[^{}]*\})', 1) AS obj FROM txt),
norm AS (
  SELECT *, regexp_replace(replace(obj, '''', '"'), '([{,]\s*)([A-Za-z_][A-Za-z0-9_]*)\s*:', '\1"\2":', 'g') AS alt
  FROM firsts),
valid AS (
  SELECT *, CASE WHEN obj <> '' AND json_valid(obj) THEN obj WHEN alt <> '' AND json_valid(alt) THEN alt END AS j
  FROM norm),
typed AS (
  SELECT *, j IS NOT NULL AS is_obj,
         json_type(j, '$.code') AS t_code, json_extract_string(j, '$.code') AS code,
         json_extract_string(j, '$.time') AS "time",
         json_type(j, '$.close') AS t_close, json_extract_string(j, '$.close') AS s_close,
         json_type(j, '$.zhangdiefudu') AS t_pct, json_extract_string(j, '$.zhangdiefudu') AS s_pct,
         json_type(j, '$.huanshoulv') AS t_turn, json_extract_string(j, '$.huanshoulv') AS s_turn,
         json_type(j, '$.dealnowShou') AS t_lots, json_extract_string(j, '$.dealnowShou') AS s_lots
  FROM valid),
vals AS (
  SELECT *,
    CASE WHEN t_close IN ('DOUBLE', 'UBIGINT', 'BIGINT')
           OR (t_close = 'VARCHAR' AND regexp_full_match(s_close, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
         THEN try_cast(s_close AS DECIMAL(20, 8)) END AS close,
    CASE WHEN t_pct IN ('DOUBLE', 'UBIGINT', 'BIGINT')
           OR (t_pct = 'VARCHAR' AND regexp_full_match(s_pct, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
         THEN try_cast(s_pct AS DECIMAL(20, 8)) END AS pct_change,
    CASE WHEN t_turn IN ('DOUBLE', 'UBIGINT', 'BIGINT')
           OR (t_turn = 'VARCHAR' AND regexp_full_match(s_turn, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'))
         THEN try_cast(s_turn AS DECIMAL(20, 8)) END AS turnover_rate,
    CASE WHEN (t_lots IN ('DOUBLE', 'UBIGINT', 'BIGINT')
           OR (t_lots = 'VARCHAR' AND regexp_full_match(s_lots, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')))
           AND try_cast(s_lots AS DECIMAL(38, 15)) % 1 = 0
         THEN try_cast(s_lots AS BIGINT) END AS lots
  FROM typed),
classified AS (
  SELECT topic, "partition", "offset", pos, "timestamp" AS ingest_ts, text AS value, code, "time", close, pct_change,
         turnover_rate, lots,
    CASE WHEN text IS NULL OR trim(text) = '' OR NOT is_obj THEN 'malformed'
         WHEN code IS NULL OR code = '' THEN 'missing_code'
         WHEN (coalesce(t_close, 'NULL') <> 'NULL' AND close IS NULL)
           OR (coalesce(t_pct, 'NULL') <> 'NULL' AND pct_change IS NULL)
           OR (coalesce(t_turn, 'NULL') <> 'NULL' AND turnover_rate IS NULL)
           OR (coalesce(t_lots, 'NULL') <> 'NULL' AND lots IS NULL) THEN 'bad_number' END AS reason
  FROM vals),
ticks AS (SELECT * FROM classified WHERE reason IS NULL)
