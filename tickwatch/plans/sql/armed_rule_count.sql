-- after: records_text, decoded, rules
SELECT count(*) AS n FROM armed
