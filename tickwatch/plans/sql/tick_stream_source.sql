SELECT "key", value, topic, "partition", "offset", "timestamp" FROM tick_messages
WHERE topic IN ('md.level1.a', 'md.level1.b')
