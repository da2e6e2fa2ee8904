SELECT "key", value, topic, "partition", "offset", "timestamp" FROM tick_messages
