-- after: records_text, decoded, rules
SELECT topic, "partition", "offset", code, close, reason FROM flagged
