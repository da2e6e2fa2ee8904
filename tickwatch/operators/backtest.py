"""Backtest of alert rules: how often and when each would have fired over a whole feed.

A code may have many rules, and each is tested against every tick of the code. Hits are counted per rule and
day where ticks and rules meet, so only these counts are shuffled, not the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.keys import utc_date
from tickwatch.operators.alerts import TESTS, test_passes
from tickwatch.schemas import THRESHOLDS

#: Names of the counts, in the order of the tests.
HITS = dict(zip((name for name, *_ in TESTS), ("high_hits", "low_hits", "rise_hits", "fall_hits", "turnover_hits")))


def rule_backtest(ticks: DataFrame, rules: DataFrame) -> DataFrame:
    """For every rule: ``rowkey, code, ticks``, the hits of each test, ``hits`` (ticks that pass any), ``hit_days`` and ``first_hit``.

    ``rules`` are typed rule rows (``rule_scan``) of any status; each is judged by itself. Ticks without time are left out.
    """
    timed = ticks.where(F.col("time").isNotNull()).select("code", "ingest_ts", *sorted({tick for _, tick, _, _ in TESTS}))
    met = timed.join(rules.select("code", "rowkey", *THRESHOLDS), "code")
    passed = {name: F.coalesce(test_passes(name), F.lit(False)) for name in HITS}
    hit = F.greatest(*passed.values())
    days = met.groupBy("rowkey", utc_date(F.col("ingest_ts")).alias("day")).agg(
        F.count("*").alias("ticks"), *[F.count_if(test).alias(HITS[name]) for name, test in passed.items()],
        F.count_if(hit).alias("hits"), F.min(F.when(hit, F.col("ingest_ts"))).alias("first_hit"))
    counts = ["ticks", *HITS.values(), "hits"]
    tested = days.groupBy("rowkey").agg(*[F.sum(c).alias(c) for c in counts], F.count_if(F.col("hits") > 0).alias("hit_days"),
                                        F.min("first_hit").alias("first_hit"))
    return rules.select("rowkey", "code").join(tested, "rowkey", "left").select(
        "rowkey", "code", *[F.coalesce(c, F.lit(0)).alias(c) for c in [*counts, "hit_days"]], "first_hit")
