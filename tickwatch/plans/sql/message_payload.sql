SELECT topic, "partition", "offset", CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) END AS value
FROM tick_messages
