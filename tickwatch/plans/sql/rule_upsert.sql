WITH writes AS (
  SELECT rowkey, code, status, price_high, price_low, rise_limit, fall_limit, turnover_limit,
         (0, CAST(-1 AS BIGINT), CAST(-1 AS BIGINT)) AS w
  FROM alert_rules
  UNION ALL
  SELECT coalesce(rowkey, code), code, status, price_high, price_low, rise_limit, fall_limit, turnover_limit,
         (1, epoch_us(edit_ts), edit_id)
  FROM (SELECT DISTINCT ON (edit_id) * FROM rule_edits)
  WHERE coalesce(rowkey, code) IS NOT NULL)
SELECT rowkey,
       arg_max(code, w) FILTER (WHERE code IS NOT NULL) AS code,
       arg_max(status, w) FILTER (WHERE status IS NOT NULL) AS status,
       arg_max(price_high, w) FILTER (WHERE price_high IS NOT NULL) AS price_high,
       arg_max(price_low, w) FILTER (WHERE price_low IS NOT NULL) AS price_low,
       arg_max(rise_limit, w) FILTER (WHERE rise_limit IS NOT NULL) AS rise_limit,
       arg_max(fall_limit, w) FILTER (WHERE fall_limit IS NOT NULL) AS fall_limit,
       arg_max(turnover_limit, w) FILTER (WHERE turnover_limit IS NOT NULL) AS turnover_limit
FROM writes GROUP BY rowkey
