"""Alerts that fired on numbers which the feed corrected later.

A relayed feed may quote a tick again with other numbers. Such a correction has the trade key of the
tick that fired and came in after it. A record sent again unchanged (equal payload and time stamp) corrects nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.operators.alerts import alert_reason, with_trade_key
from tickwatch.operators.decode import parse_ticks, payload_text
from tickwatch.schemas import RECORD_ID, THRESHOLDS, TICK_COLUMNS

#: What tells a record from one sent again unchanged.
SENDING = ["payload", "sent"]
NUMBERS = ["close", "pct_change", "turnover_rate"]


def received_ticks(captures: DataFrame) -> DataFrame:
    """Decoded ticks with their time of receipt as ``ingest_ts``, a digest of their ``payload`` and when they were ``sent``."""
    records = captures.select(*RECORD_ID, F.md5("value").alias("payload"), F.col("timestamp").alias("sent"), "received",
                              payload_text(F.col("value")).alias("text"))
    return parse_ticks(records, "text", RECORD_ID + SENDING, "received").where(F.col("reason").isNull()).select(
        *TICK_COLUMNS, *SENDING).distinct()


def later_corrections(ticks: DataFrame) -> DataFrame:
    """What followed each instant of receipt of a trade key: ``rowkey, ingest_ts, corrections, last``.

    ``last`` has the numbers of the latest correction. Ticks are counted by instant first, so the windows hold
    instants, however many ticks a key has.
    """
    rank = F.struct(*RECORD_ID, *NUMBERS)
    sendings = ticks.groupBy("rowkey", *SENDING, "ingest_ts").agg(F.count("*").alias("n"), F.max(rank).alias("last"))
    first = F.min("ingest_ts").over(Window.partitionBy("rowkey", *SENDING))
    instants = sendings.withColumn("new", F.col("ingest_ts") == first).groupBy("rowkey", "ingest_ts").agg(
        F.sum(F.when(F.col("new"), F.col("n")).otherwise(0)).alias("n"), F.max(F.when(F.col("new"), F.col("last"))).alias("last"))
    later = Window.partitionBy("rowkey").orderBy(F.desc("ingest_ts")).rowsBetween(Window.unboundedPreceding, -1)
    return instants.select(
        "rowkey", "ingest_ts", F.coalesce(F.sum("n").over(later), F.lit(0)).alias("corrections"),
        F.max(F.when(F.col("n") > 0, F.struct("ingest_ts", "last"))).over(later)["last"].alias("last"))


def judge_alerts(fired: DataFrame, ticks: DataFrame) -> DataFrame:
    """Each fired tick with its corrections and a verdict.

    ``fired`` has the record's identity, ``reason`` and the thresholds that it met; ``ticks`` are ``received_ticks``. The verdict is
    ``unchanged`` if the last correction has the same numbers (or there is none), ``confirmed`` if its
    numbers breach the rule as well, and ``withdrawn`` if they don't.
    """
    keyed = with_trade_key(ticks.where(F.col("time").isNotNull()))
    alerts = keyed.select(*RECORD_ID, "rowkey", "code", "ingest_ts", F.struct(*NUMBERS).alias("own")).join(
        fired.select(*RECORD_ID, "reason", F.struct(*THRESHOLDS).alias("rule")), RECORD_ID)
    touched = keyed.join(fired.select("rowkey").distinct(), "rowkey", "left_semi")
    judged = alerts.join(later_corrections(touched), ["rowkey", "ingest_ts"])
    same = F.lit(True)
    for name in NUMBERS:
        same = same & F.col("last")[name].eqNullSafe(F.col("own")[name])
    tested = judged.select("*", "rule.*", *[F.col("last")[name].alias(name) for name in NUMBERS])
    verdict = F.when((F.col("corrections") == 0) | same, "unchanged").when(alert_reason().isNotNull(), "confirmed").otherwise("withdrawn")
    return tested.select(*RECORD_ID, "rowkey", "code", "reason", F.col("own.close").alias("close"), "corrections",
                         F.col("last.close").alias("last_close"), verdict.alias("verdict"))
