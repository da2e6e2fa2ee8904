"""Matching ticks against alert rules.

A tick is matched against the one indexed rule of its code (see
``rules.rule_index``). Five level tests run in a fixed order and the first
that passes is the reason: ``price_high`` (close >= ceiling, inclusive),
``price_low`` (close < floor, strict), ``rise`` (percent change >= rise limit),
``fall`` (percent change < fall limit, signed and used as stored) and
``turnover`` (turnover rate >= limit). A test with a null operand does not
pass; the others still apply. Only the level is tested, no earlier tick.

The rule side is one row per code, so the lookup is a many-to-one equi-join.
It is left to the planner: the rule side is broadcast when its size estimate
is under the broadcast threshold, and otherwise both sides are shuffled on
``code`` with adaptive skew splitting for hot instruments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.keys import batch_id, trade_key
from tickwatch.functions.numbers import fixed_text
from tickwatch.schemas import RECORD_ID, THRESHOLDS

# (reason, tick column, rule column, comparison) in the order the tests run.
TESTS = [
    ("price_high", "close", "price_high", ">="),
    ("price_low", "close", "price_low", "<"),
    ("rise", "pct_change", "rise_limit", ">="),
    ("fall", "pct_change", "fall_limit", "<"),
    ("turnover", "turnover_rate", "turnover_limit", ">="),
]
MATCH_COLUMNS = RECORD_ID + ["rowkey", "code", "close", "reason", "batch_id"]


def _compare(left: Column, right: Column, op: str) -> Column:
    return left >= right if op == ">=" else left < right


def test_passes(reason: str) -> Column:
    """Condition of one named test over joined tick and rule columns."""
    for name, tick_col, rule_col, op in TESTS:
        if name == reason:
            return _compare(F.col(tick_col), F.col(rule_col), op)
    raise ValueError(f"unknown test {reason!r}")


def alert_reason() -> Column:
    """The first passing test's name, or null when none passes."""
    expr = None
    for name, tick_col, rule_col, op in TESTS:
        cond = _compare(F.col(tick_col), F.col(rule_col), op)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def with_trade_key(ticks: DataFrame) -> DataFrame:
    """Add ``rowkey`` (trade key) and ``batch_id`` (3-second trigger interval)."""
    return ticks.withColumn("rowkey", trade_key(F.col("code"), F.col("ingest_ts"), F.col("time"))) \
        .withColumn("batch_id", batch_id(F.col("ingest_ts")))


def _index_side(index: DataFrame) -> DataFrame:
    return index.select("code", F.col("rowkey").alias("rule_rowkey"), *THRESHOLDS)


def rule_lookup(ticks: DataFrame, index: DataFrame, how: str = "inner") -> DataFrame:
    """Ticks with the indexed rule of their code attached (``rule_rowkey`` and thresholds)."""
    return ticks.join(_index_side(index), "code", how)


def single_test(ticks: DataFrame, index: DataFrame, reason: str) -> DataFrame:
    """Ticks passing one named test against their code's rule, ignoring the others.

    Columns: identity, code, rule_rowkey, the tick operand and the rule operand.
    """
    _, tick_col, rule_col, _ = next(t for t in TESTS if t[0] == reason)
    return (rule_lookup(ticks, index).where(test_passes(reason))
            .select(*RECORD_ID, "code", "rule_rowkey", tick_col, rule_col))


def alert_matches(ticks: DataFrame, index: DataFrame) -> DataFrame:
    """Every tick with a time that passes a test: ``MATCH_COLUMNS``."""
    timed = with_trade_key(ticks.where(F.col("time").isNotNull()))
    return (rule_lookup(timed, index).withColumn("reason", alert_reason())
            .where(F.col("reason").isNotNull()).select(*MATCH_COLUMNS))


def tick_alert_flags(ticks: DataFrame, index: DataFrame) -> DataFrame:
    """Every tick with its alert reason, null when its code has no rule or no test passes."""
    return (rule_lookup(ticks, index, "left").withColumn("reason", alert_reason())
            .select(*RECORD_ID, "code", "close", "reason"))


def first_batch_fires(matches: DataFrame) -> DataFrame:
    """Matches in each code's first matching batch: fire-then-disarm with unedited rules.

    The earliest batch per code comes from a partial aggregation (skew-safe for
    hot codes) and is joined back, rather than a window that would hold one
    code's matches in one task. Both branches state the join keys' non-null
    conditions alike, so the planner reuses one scan and decode for both.
    """
    matches = matches.where(F.col("code").isNotNull() & F.col("batch_id").isNotNull())
    first = matches.groupBy("code").agg(F.min("batch_id").alias("_first"))
    return (matches.join(first, "code").where(F.col("batch_id") == F.col("_first"))
            .select(*MATCH_COLUMNS))


def alert_results(fired: DataFrame) -> DataFrame:
    """One stored alert per fired trade key: ``rowkey, code``."""
    return fired.select("rowkey", "code").distinct()


def alert_lines(fired: DataFrame) -> DataFrame:
    """One printed line per fired tick: ``code--close`` with eight places, or ``code--null``."""
    line = F.concat(F.col("code"), F.lit("--"), F.coalesce(fixed_text(F.col("close")), F.lit("null")))
    return fired.select(*RECORD_ID, line.alias("line"))
