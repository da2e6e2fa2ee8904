"""Suggested alert limits: as tight as possible without alerts on more than a chosen number of days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.keys import utc_date
from tickwatch.operators.alerts import TESTS
from tickwatch.schemas import DECIMAL


def rule_suggestions(ticks: DataFrame, days: int = 1) -> DataFrame:
    """One row per code: ``code, dates`` (days with a tick) and each threshold as a multiple of 0.01.

    A test passes on a day if that day's highest (or lowest) value passes it. So the limit lies just beyond the
    value of the day that comes next after the ``days`` most extreme ones. It is null without such a day.
    """
    timed = ticks.where(F.col("time").isNotNull())
    extreme = [(F.max if op == ">=" else F.min)(tick).alias(rule) for _, tick, rule, op in TESTS]
    daily = timed.groupBy("code", utc_date(F.col("ingest_ts")).alias("day")).agg(*extreme)

    def limit(rule: str, op: str) -> Column:
        nth = F.get(F.sort_array(F.collect_list(rule), asc=op == "<"), F.lit(days))
        return ((F.floor(nth * 100) + (1 if op == ">=" else 0)).cast("decimal(18,0)") / 100).cast(DECIMAL).alias(rule)

    return daily.groupBy("code").agg(F.count("*").alias("dates"), *[limit(rule, op) for _, _, rule, op in TESTS])
