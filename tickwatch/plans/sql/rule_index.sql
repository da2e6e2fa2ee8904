-- after: records_text, decoded, rules
SELECT code, rowkey, price_high, price_low, rise_limit, fall_limit, turnover_limit FROM idx
