"""Trading hours in which an instrument sent no tick.

Ticks are reduced to the first and last instant of each stretch as long as the silence looked for: no such
silence lies within a stretch. What is kept of a session is a few rows for each code, however many
ticks it has, and rows of ticks that come late or again merge into the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Starts of the trading sessions in minutes of the UTC day, and their length.
SESSION_STARTS = (90, 300)
SESSION_MINUTES = 120
HEARD_SCHEMA = "code string, session timestamp, stretch int, first timestamp, last timestamp"


def session_of(ts: Column) -> Column:
    """Start of the session in which ``ts`` lies; null outside trading hours."""
    second = F.unix_seconds(ts)
    day = second - F.pmod(second, F.lit(86400))
    found = F.lit(None).cast("timestamp")
    for start in SESSION_STARTS:
        begin = day + start * 60
        found = F.when((second >= begin) & (second < begin + SESSION_MINUTES * 60), F.timestamp_seconds(begin)).otherwise(found)
    return found


def session_end(session: Column) -> Column:
    return F.timestamp_seconds(F.unix_seconds(session) + SESSION_MINUTES * 60)


def heard(ticks: DataFrame, minutes: int) -> DataFrame:
    """When each code was heard in a session (``HEARD_SCHEMA``), in stretches of ``minutes``."""
    placed = ticks.select("code", session_of(F.col("ingest_ts")).alias("session"), "ingest_ts").where(F.col("session").isNotNull())
    stretch = F.floor((F.unix_seconds("ingest_ts") - F.unix_seconds("session")) / (minutes * 60)).cast("int")
    return placed.groupBy("code", "session", stretch.alias("stretch")).agg(
        F.min("ingest_ts").alias("first"), F.max("ingest_ts").alias("last"))


def silences(known: DataFrame, rules: DataFrame, minutes: int, now: Column | None = None) -> DataFrame:
    """Silences of at least ``minutes`` of every code with a rule: ``code, silent_from, silent_until``.

    ``known`` has rows of ``heard``. A session counts if any code was heard in it. With ``now`` a session
    that is still open ends there.
    """
    watched = rules.select("code").where(F.col("code").isNotNull()).distinct()
    # Two sessions a trading day, so a list of them stays small.
    sessions = [r["session"] for r in known.select(F.unix_seconds("session").alias("session")).distinct().collect()]
    end = session_end(F.col("session"))
    borders = watched.select("code", F.explode(F.array(*map(F.lit, sessions)).cast("array<bigint>")).alias("second")).select(
        "code", F.timestamp_seconds("second").alias("session")).select("code", "session", F.explode(F.array(
            F.struct(F.lit(-1).alias("stretch"), F.col("session").alias("at")),
            F.struct(F.lit(SESSION_MINUTES * 60).alias("stretch"), (end if now is None else F.least(end, now)).alias("at")))).alias("b"))
    marks = known.join(watched, "code", "left_semi").groupBy("code", "session", "stretch").agg(
        F.min("first").alias("first"), F.max("last").alias("last")).unionByName(
        borders.select("code", "session", "b.stretch", F.col("b.at").alias("first"), F.col("b.at").alias("last")))
    before = F.lag("last").over(Window.partitionBy("code", "session").orderBy("stretch"))
    return marks.select("code", before.alias("silent_from"), F.col("first").alias("silent_until")).where(
        F.unix_micros("silent_until") - F.unix_micros("silent_from") >= minutes * 60_000_000)
