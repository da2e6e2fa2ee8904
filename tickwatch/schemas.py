"""Column sets and types shared by the jobs.

Field names on the wire are those the tick producers use; table columns use
descriptive names. Prices, percents and thresholds are DECIMAL(20,8), compared
numerically and scale-blind.
"""

from __future__ import annotations

from pyspark.sql import types as T

DECIMAL = T.DecimalType(20, 8)

# Broker record columns, as a Kafka source delivers them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])

# Records of a relayed feed also say when they came in.
CAPTURE_SCHEMA = T.StructType([*MESSAGE_SCHEMA.fields, T.StructField("received", T.TimestampType())])

# Wire field name -> tick column name.
WIRE_TO_COLUMN = {
    "code": "code",
    "time": "time",
    "close": "close",
    "zhangdiefudu": "pct_change",
    "huanshoulv": "turnover_rate",
    "dealnowShou": "lots",
}
COLUMN_TO_WIRE = {v: k for k, v in WIRE_TO_COLUMN.items()}
DECIMAL_WIRE_FIELDS = ("close", "zhangdiefudu", "huanshoulv")

RECORD_ID = ["topic", "partition", "offset"]
TICK_VALUES = ["code", "time", "close", "pct_change", "turnover_rate", "lots"]
TICK_COLUMNS = RECORD_ID + ["ingest_ts"] + TICK_VALUES
# Whether a record of a relayed feed was sent in an earlier batch than it came in. Only such feeds have the column.
LATE = "late"

THRESHOLDS = ["price_high", "price_low", "rise_limit", "fall_limit", "turnover_limit"]
RULE_COLUMNS = ["rowkey", "code", "status"] + THRESHOLDS

# Status values stored in the rule table.
ARMED = "2"
FIRED = "1"

# Column family names of the keyed stores.
TICK_FAMILY = "rtf"
RULE_FAMILY = "base_cf"

TOPICS = ("md.level1.a", "md.level1.b")
RELAY_TOPICS = ("md.relay.a", "md.relay.b")
