-- after: records_text, decoded
SELECT topic, "partition", "offset", value, reason FROM classified WHERE reason IS NOT NULL
