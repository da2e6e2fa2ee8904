-- after: records_text, decoded, rules
SELECT * FROM matches
