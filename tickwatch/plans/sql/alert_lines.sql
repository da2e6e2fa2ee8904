-- after: records_text, decoded, rules
SELECT topic, "partition", "offset", code || '--' || coalesce(CAST(close AS VARCHAR), 'null') AS line FROM fired
