, typed_rules AS (
  SELECT rowkey, code, status, CASE WHEN regexp_full_match(price_high, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(price_high AS DECIMAL(20, 8)) END AS price_high, CASE WHEN regexp_full_match(price_low, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(price_low AS DECIMAL(20, 8)) END AS price_low, CASE WHEN regexp_full_match(rise_limit, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(rise_limit AS DECIMAL(20, 8)) END AS rise_limit,
         CASE WHEN regexp_full_match(fall_limit, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(fall_limit AS DECIMAL(20, 8)) END AS fall_limit, CASE WHEN regexp_full_match(turnover_limit, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(turnover_limit AS DECIMAL(20, 8)) END AS turnover_limit
  FROM alert_rules),
armed AS (SELECT * FROM typed_rules WHERE status = '2'),
idx AS (
  SELECT code, best.rowkey AS rowkey, best.price_high AS price_high, best.price_low AS price_low,
         best.rise_limit AS rise_limit, best.fall_limit AS fall_limit, best.turnover_limit AS turnover_limit
  FROM (SELECT code, arg_max(struct_pack(rowkey, price_high, price_low, rise_limit, fall_limit, turnover_limit), rowkey) AS best
        FROM armed WHERE code IS NOT NULL GROUP BY code)),
timed AS (
  SELECT *, code || '_' || strftime(ingest_ts AT TIME ZONE 'UTC', '%Y-%m-%d') || ' ' || "time" AS rowkey,
         CAST(floor(epoch(ingest_ts) / 3) AS BIGINT) AS batch_id
  FROM ticks WHERE "time" IS NOT NULL),
flagged AS (
  SELECT t.* EXCLUDE (reason), i.rowkey AS rule_rowkey,
         CASE WHEN t.close >= i.price_high THEN 'price_high'
              WHEN t.close < i.price_low THEN 'price_low'
              WHEN t.pct_change >= i.rise_limit THEN 'rise'
              WHEN t.pct_change < i.fall_limit THEN 'fall'
              WHEN t.turnover_rate >= i.turnover_limit THEN 'turnover' END AS reason
  FROM ticks t LEFT JOIN idx i ON t.code = i.code),
matches AS (
  SELECT m.topic, m."partition", m."offset", t.rowkey, m.code, m.close, m.reason, t.batch_id
  FROM flagged m JOIN timed t USING (topic, "partition", "offset")
  WHERE m.reason IS NOT NULL AND m.rule_rowkey IS NOT NULL),
fired AS (
  SELECT * FROM matches QUALIFY batch_id = min(batch_id) OVER (PARTITION BY code))
