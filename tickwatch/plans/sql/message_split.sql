-- after: tokens_text
SELECT topic, "partition", "offset", pos, text AS token FROM txt
