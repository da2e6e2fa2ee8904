"""Price bars from stored trades: open, high, low, close, volume and average price per instrument and stretch of the day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A time of day from 00:00:00 to 23:59:59.
TIME_OF_DAY = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def usable_time(time: Column) -> Column:
    return F.coalesce(time.rlike(TIME_OF_DAY), F.lit(False))


def trade_bars(trades: DataFrame, minutes: int = 30) -> DataFrame:
    """One row per ``code, trade_date`` and bar with a trade: ``bar_start`` ('HH:mm'), ``open, high, low, close, vwap, lots, trades``.

    ``trades`` are rows of the trades table with their ``trade_date``. A bar has its start and not its end, counted from
    midnight. Trades without a price count in ``lots`` and ``trades`` only; those without a usable time are in no bar.
    """
    minute = F.substring("time", 1, 2).cast("int") * 60 + F.substring("time", 4, 2).cast("int")
    placed = trades.where(usable_time(F.col("time"))).withColumn("bar", minute - minute % minutes)
    priced = F.col("close").isNotNull()
    # Two trades of a code and day never share a time: it is part of their key.
    when = F.when(priced, F.col("time"))
    turnover = F.sum(F.when(priced, F.col("close").cast("double") * F.col("lots")))
    bars = placed.groupBy("code", "trade_date", "bar").agg(
        F.min_by("close", when).alias("open"), F.max("close").alias("high"), F.min("close").alias("low"),
        F.max_by("close", when).alias("last"), (turnover / F.sum(F.when(priced, F.col("lots")))).alias("vwap"),
        F.sum("lots").alias("lots"), F.count("*").alias("trades"))
    start = F.format_string("%02d:%02d", F.floor(F.col("bar") / 60), F.col("bar") % 60)
    return bars.select("code", "trade_date", start.alias("bar_start"), "open", "high", "low", F.col("last").alias("close"), "vwap",
                       "lots", "trades")
