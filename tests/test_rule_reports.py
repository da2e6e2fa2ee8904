"""Rule versions over time and suggested limits."""

from datetime import datetime, timezone
from decimal import Decimal

import pandas as pd

import brute
from helpers import assert_same
from tickwatch.operators.alerts import TESTS
from tickwatch.operators.rules import rule_history
from tickwatch.plans import catalog as C
from tickwatch.plans.replay import rule_changes
from tickwatch.schemas import RULE_COLUMNS, TICK_COLUMNS

RULE_TYPES = ", ".join(f"{c} string" for c in RULE_COLUMNS)


def test_last_versions_are_the_rules_after_the_replay(spark, odd):
    history = C.rule_history(spark, odd)
    assert history.columns == ["rowkey", "version", "valid_from", "valid_to", "cause", *RULE_COLUMNS[1:]]
    assert {r["cause"] for r in history.select("cause").distinct().collect()} == {"base", "edit", "alert"}
    assert_same(history.where("valid_to is null"), C.rules_after_replay(spark, odd).toPandas(), RULE_COLUMNS)


def test_versions_of_one_rule(spark):
    """Made-up writes: a disarm and an edit at one instant, an edit that changes nothing, and a rule that an edit creates."""
    def at(second):
        return datetime(1970, 1, 1, 0, 0, second, tzinfo=timezone.utc)

    rules = spark.createDataFrame([("a", "1", "2", "5", *[None] * 4)], RULE_TYPES)
    rows = [(1, at(4), "a", None, None, "6", *[None] * 4), (2, at(6), "a", None, "2", None, *[None] * 4),
            (3, at(8), "a", "1", None, "6", *[None] * 4), (4, at(8), None, "b", "2", None, *[None] * 4)]
    edits = spark.createDataFrame(rows, f"edit_id long, edit_ts timestamp, {RULE_TYPES}")
    firings = spark.createDataFrame([("1", 2, 0, "a", "a"), ("1", 3, 0, "a", "a")],
                                    "code string, fire_batch long, e_start long, rule_rowkey string, disarmed string")
    found = rule_history(rule_changes(rules, edits, firings)).orderBy("rowkey", "version").collect()

    def seconds(ts):
        return ts and int(ts.replace(tzinfo=ts.tzinfo or timezone.utc).timestamp())

    assert [(r["rowkey"], r["version"], seconds(r["valid_from"]), seconds(r["valid_to"]), r["cause"], r["status"], r["price_high"]) for r in found] == [
        ("a", 1, None, 4, "base", "2", "5"), ("a", 2, 4, 9, "edit", "2", "6"), ("a", 3, 9, None, "alert", "1", "6"),
        ("b", 1, 8, None, "edit", "2", None)]


def test_suggested_limits_are_the_tightest(spark, odd):
    ticks, _ = brute.decode(pd.read_parquet(f"{odd}/tick_messages.parquet"))
    by_code = {}
    for t in brute.records(ticks[TICK_COLUMNS]):
        if t["time"] is not None:
            by_code.setdefault(t["code"], []).append({**t, "day": brute.utc(t["ingest_ts"]).date()})
    for days in (1, 3):
        found = {r["code"]: r for r in C.rule_suggestions(spark, odd, days).collect()}
        assert set(found) == set(by_code)
        for code, rows in by_code.items():
            assert found[code]["dates"] == len({t["day"] for t in rows})
            for _, field, rule, op in TESTS:
                valued, limit = [(t["day"], t[field]) for t in rows if t[field] is not None], found[code][rule]
                if len({d for d, _ in valued}) <= days:
                    assert limit is None
                    continue

                def alerts(edge):
                    return len({d for d, x in valued if (x >= edge if op == ">=" else x < edge)})
                assert alerts(limit) <= days < alerts(limit + Decimal("0.01") * (1 if op == "<" else -1)), (code, rule)
