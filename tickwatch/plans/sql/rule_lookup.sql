-- after: records_text, decoded, rules
SELECT t.topic, t."partition", t."offset", t.code, t.close, t.pct_change, t.turnover_rate, t.lots, i.rowkey AS rule_rowkey
FROM ticks t JOIN idx i ON t.code = i.code
