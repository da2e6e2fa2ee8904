WITH txt AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", CAST(NULL AS INTEGER) AS pos,
         "timestamp", CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) END AS text
  FROM tick_messages),
