"""What the price did after an alert.

Every (code, instant) with an alert asks for the ticks of the following half hour, say. Instead of meeting those
ticks one by one, it combines partial results: of the rest of its own time bucket, of the whole buckets after
it, and of the last bucket up to the end of the horizon. Whole buckets are aggregated once. Parts of a bucket come from running
aggregates over its ticks. So the work grows with ticks plus alerts, and a busy code is spread over as many tasks as it has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwatch.schemas import RECORD_ID

#: Whole buckets in a horizon.
BUCKETS = 30


def _summary(fold) -> list[Column]:
    """Count, extremes and last price of ticks, by an aggregate or over a window (``fold`` wraps each)."""
    latest = F.when(F.col("close").isNotNull(), F.struct("at", *RECORD_ID, "close"))
    return [fold(F.count("close")).alias("n"), fold(F.max("close")).alias("high"), fold(F.min("close")).alias("low"),
            fold(F.max(latest)).alias("latest")]


def _running(ticks: DataFrame, marks: DataFrame, backwards: bool) -> DataFrame:
    """For each mark, the summary of the ticks of its bucket after it (``backwards``) or up to and at it."""
    rows = ticks.withColumn("since", F.lit(None).cast("long")).unionByName(marks, allowMissingColumns=True)
    # At one instant, a mark comes before the ticks that it leaves out and after those it takes in.
    order = [F.desc("at"), F.col("since").isNull()] if backwards else [F.asc("at"), F.col("since").isNotNull()]
    window = Window.partitionBy("code", "bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.select("code", "since", *_summary(lambda c: c.over(window))).where(F.col("since").isNotNull())


def followup(fired: DataFrame, ticks: DataFrame, horizon_minutes: int = 30) -> DataFrame:
    """Each fired tick with the number, extremes and last price of its code's priced ticks within the horizon after it.

    Columns: record identity, ``code, reason, close, followers, high_after, low_after, last_after, move_pct`` (the last price's
    change in percent). ``fired`` and ``ticks`` share the record identity; the instant is ``ingest_ts`` of the fired tick.
    """
    horizon = horizon_minutes * 60_000_000
    width = horizon // BUCKETS

    def bucket(at: Column) -> Column:
        return ((at - F.pmod(at, F.lit(width))) / width).cast("long").alias("bucket")

    codes = fired.select("code").distinct()
    priced = ticks.where(F.col("close").isNotNull()).join(codes, "code", "left_semi").select(
        *RECORD_ID, "code", "close", F.unix_micros("ingest_ts").alias("at")).select("*", bucket(F.col("at")))
    asked = fired.select("code", F.unix_micros("ingest_ts").alias("since")).distinct()
    starts = asked.select("code", "since", F.col("since").alias("at"), bucket(F.col("since")))
    ends = asked.select("code", "since", (F.col("since") + horizon).alias("at"), bucket(F.col("since") + horizon))

    whole = priced.groupBy("code", "bucket").agg(*_summary(lambda c: c))
    between = starts.select("code", "since", F.explode(F.sequence(F.col("bucket") + 1, F.col("bucket") + BUCKETS - 1)).alias("bucket"))
    parts = (_running(priced, starts, True).unionByName(_running(priced, ends, False))
             .unionByName(between.join(whole, ["code", "bucket"]).drop("bucket")))
    after = parts.groupBy("code", "since").agg(F.sum("n").alias("followers"), F.max("high").alias("high_after"),
                                               F.min("low").alias("low_after"), F.max("latest").alias("latest"))
    last = F.col("latest.close")
    move = F.when(F.col("f.close") != 0, ((last - F.col("f.close")).cast("double") / F.col("f.close").cast("double") * 100))
    return fired.alias("f").join(after.withColumnRenamed("code", "a_code"), (F.col("f.code") == F.col("a_code"))
                                 & (F.unix_micros("f.ingest_ts") == F.col("since")), "left").select(
        *[F.col(f"f.{c}") for c in [*RECORD_ID, "code", "reason", "close"]], F.coalesce("followers", F.lit(0)).alias("followers"),
        "high_after", "low_after", last.alias("last_after"), move.alias("move_pct"))
