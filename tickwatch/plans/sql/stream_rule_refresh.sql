-- after: records_text, decoded
, writes AS (
  SELECT rowkey, code, status, price_high, price_low, rise_limit, fall_limit, turnover_limit,
         0 AS phase, CAST(-1 AS BIGINT) AS wt, CAST(-1 AS BIGINT) AS eid
  FROM alert_rules
  UNION ALL
  SELECT coalesce(rowkey, code), code, status, price_high, price_low, rise_limit, fall_limit, turnover_limit,
         1, epoch_us(edit_ts), edit_id
  FROM (SELECT DISTINCT ON (edit_id) * FROM rule_edits)
  WHERE coalesce(rowkey, code) IS NOT NULL),
pairs AS (
  SELECT DISTINCT CAST(floor(epoch(ingest_ts) / 3) AS BIGINT) AS batch_id, code FROM ticks),
batches AS (SELECT DISTINCT batch_id FROM pairs),
snapshot AS (
  SELECT b.batch_id, w.rowkey,
         arg_max(w.code, (w.phase, w.wt, w.eid)) FILTER (WHERE w.code IS NOT NULL) AS code,
         arg_max(w.status, (w.phase, w.wt, w.eid)) FILTER (WHERE w.status IS NOT NULL) AS status,
         arg_max(w.price_high, (w.phase, w.wt, w.eid)) FILTER (WHERE w.price_high IS NOT NULL) AS price_high,
         arg_max(w.price_low, (w.phase, w.wt, w.eid)) FILTER (WHERE w.price_low IS NOT NULL) AS price_low,
         arg_max(w.rise_limit, (w.phase, w.wt, w.eid)) FILTER (WHERE w.rise_limit IS NOT NULL) AS rise_limit,
         arg_max(w.fall_limit, (w.phase, w.wt, w.eid)) FILTER (WHERE w.fall_limit IS NOT NULL) AS fall_limit,
         arg_max(w.turnover_limit, (w.phase, w.wt, w.eid)) FILTER (WHERE w.turnover_limit IS NOT NULL) AS turnover_limit
  FROM batches b JOIN writes w ON w.phase = 0 OR w.wt < b.batch_id * 3000000
  GROUP BY b.batch_id, w.rowkey),
typed_snapshot AS (
  SELECT batch_id, rowkey, code, CASE WHEN regexp_full_match(price_high, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(price_high AS DECIMAL(20, 8)) END AS price_high, CASE WHEN regexp_full_match(price_low, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(price_low AS DECIMAL(20, 8)) END AS price_low, CASE WHEN regexp_full_match(rise_limit, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(rise_limit AS DECIMAL(20, 8)) END AS rise_limit, CASE WHEN regexp_full_match(fall_limit, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(fall_limit AS DECIMAL(20, 8)) END AS fall_limit,
         CASE WHEN regexp_full_match(turnover_limit, '-?[0-9]+(\.[0-9]+)?') THEN try_cast(turnover_limit AS DECIMAL(20, 8)) END AS turnover_limit
  FROM snapshot WHERE status = '2' AND code IS NOT NULL),
indexed AS (
  SELECT batch_id, code, arg_max(struct_pack(rowkey, price_high, price_low, rise_limit, fall_limit, turnover_limit), rowkey) AS best
  FROM typed_snapshot GROUP BY batch_id, code)
SELECT p.batch_id, p.code, i.best.rowkey AS rule_rowkey, i.best.price_high AS price_high, i.best.price_low AS price_low,
       i.best.rise_limit AS rise_limit, i.best.fall_limit AS fall_limit, i.best.turnover_limit AS turnover_limit
FROM pairs p JOIN indexed i ON p.batch_id = i.batch_id AND p.code = i.code
