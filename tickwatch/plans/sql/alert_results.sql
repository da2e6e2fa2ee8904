-- after: records_text, decoded, rules
SELECT DISTINCT rowkey, code FROM fired
