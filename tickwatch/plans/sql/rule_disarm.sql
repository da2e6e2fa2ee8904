-- after: records_text, decoded, rules
SELECT rowkey, code,
       CASE WHEN status = '2' AND code IN (SELECT code FROM fired) THEN '1' ELSE status END AS status,
       price_high, price_low, rise_limit, fall_limit, turnover_limit
FROM alert_rules
