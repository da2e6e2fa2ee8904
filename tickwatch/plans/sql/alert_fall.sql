-- after: records_text, decoded, rules
SELECT t.topic, t."partition", t."offset", t.code, i.rowkey AS rule_rowkey, t.pct_change, i.fall_limit
FROM ticks t JOIN idx i ON t.code = i.code
WHERE t.pct_change < i.fall_limit
