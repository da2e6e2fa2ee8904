WITH records AS (
  SELECT DISTINCT ON (topic, "partition", "offset") topic, "partition", "offset", "timestamp",
         CASE WHEN value IS NULL THEN NULL ELSE try(decode(value)) END AS payload
  FROM tick_messages),
token_lists AS (
  SELECT *, CASE WHEN payload = '' THEN [''] WHEN rtrim(payload, ' ') = '' THEN []
                 ELSE string_split(rtrim(payload, ' '), ' ') END AS tokens
  FROM records WHERE payload IS NOT NULL),
txt AS (
  SELECT topic, "partition", "offset", CAST(i AS INTEGER) AS pos, "timestamp", tokens[i + 1] AS text
  FROM token_lists, unnest(range(len(tokens))) AS r(i)),
