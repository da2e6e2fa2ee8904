from decimal import Decimal

import pandas as pd
import pytest

import brute
from helpers import assert_same
from tickwatch.operators import alerts as A
from tickwatch.operators import rules as R
from tickwatch.plans import catalog as C
from tickwatch.plans import replay as replay_plan
from tickwatch.plans.replay import Replay
from tickwatch.streaming import catalog as SC

MATCH = ["topic", "partition", "offset", "rowkey", "code", "close", "reason", "batch_id"]
RULE_COLS = ["rowkey", "code", "status", "price_high", "price_low", "rise_limit", "fall_limit", "turnover_limit"]
RULE_DDL = ", ".join(f"{c} string" for c in RULE_COLS)


def tables(data):
    raw = pd.read_parquet(f"{data}/tick_messages.parquet")
    ticks, _ = brute.decode(raw)
    rules = pd.read_parquet(f"{data}/alert_rules.parquet")
    edits = pd.read_parquet(f"{data}/rule_edits.parquet")
    return ticks, rules, edits


def brute_matches(ticks, rules):
    index = brute.rule_index(brute.records(rules))
    out = []
    for t in brute.records(ticks):
        if t["time"] is None or t["code"] not in index:
            continue
        why = brute.reason(t, index[t["code"]])
        if why:
            out.append({**t, "rowkey": brute.trade_key(t), "reason": why, "batch_id": brute.batch_of(t["ingest_ts"])})
    return pd.DataFrame(out)


def test_predicate_cases(spark):
    rule = spark.createDataFrame([("A", "A", "2", "12", "8", "5", "-5", "3")], RULE_DDL)
    cases = [("10", "0", "1", None), ("12.00", "0", "1", "price_high"), ("9.5", "0", "1", None), ("8", "0", "1", None),
             ("7.99", "0", "1", "price_low"), ("10", "5", "1", "rise"), ("10", "-5", "1", None),
             ("10", "-5.01", "1", "fall"), ("10", "0", "3", "turnover"), ("13", "6", "4", "price_high"),
             (None, "6", "1", "rise")]
    rows = [("t", 0, i, "A", "09:30:00", c and Decimal(c), Decimal(p), Decimal(t), 1) for i, (c, p, t, _) in enumerate(cases)]
    ticks = spark.createDataFrame(rows, "topic string, partition int, offset bigint, code string, time string, "
                                        "close decimal(20,8), pct_change decimal(20,8), turnover_rate decimal(20,8), lots bigint")
    flags = A.tick_alert_flags(ticks, R.rule_index(R.armed_rules(rule))).orderBy("offset").collect()
    assert [r["reason"] for r in flags] == [c[3] for c in cases]


def test_unarmed_or_missing_rule_never_matches(spark):
    rule = spark.createDataFrame([("A", "A", "1", "1", None, None, None, None)], RULE_DDL)
    ticks = spark.createDataFrame([("t", 0, 0, "A", Decimal(5), None, None), ("t", 0, 1, "B", Decimal(5), None, None)],
                                  "topic string, partition int, offset bigint, code string, close decimal(20,8), "
                                  "pct_change decimal(20,8), turnover_rate decimal(20,8)")
    assert all(r["reason"] is None for r in A.tick_alert_flags(ticks, R.rule_index(R.armed_rules(rule))).collect())


def test_rule_index_and_count(spark):
    rules = spark.createDataFrame([("A", "A", "2", "1", None, None, None, None),
                                   ("A_b", "A", "2", "2", None, None, None, None),
                                   ("A_c", "A", "1", "3", None, None, None, None)], RULE_DDL)
    idx = R.rule_index(R.armed_rules(rules)).collect()
    assert [(r["code"], r["rowkey"], r["price_high"]) for r in idx] == [("A", "A_b", Decimal("2.00000000"))]
    assert R.armed_rule_count(rules).collect()[0]["n"] == 2


def test_threshold_text(spark):
    rules = spark.createDataFrame([("r", "c", "2", "12", "12.00", "-4.5000", "12,5", "N/A"),
                                   ("s", "c", " 2", "", " 1", "1.", None, "7")], RULE_DDL)
    got = {r["rowkey"]: r for r in R.rule_scan(rules).collect()}
    assert got["r"]["price_high"] == got["r"]["price_low"] == Decimal(12)
    assert got["r"]["rise_limit"] == Decimal("-4.5")
    assert got["r"]["fall_limit"] is None and got["r"]["turnover_limit"] is None
    assert got["s"]["price_high"] is None and got["s"]["price_low"] is None and got["s"]["rise_limit"] is None
    assert R.armed_rules(rules).count() == 1


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_and_first_batch_fires(spark, request, folder):
    data = request.getfixturevalue(folder)
    ticks, rules, edits = tables(data)
    matches = brute_matches(ticks, rules)
    assert_same(C.alert_matches(spark, data), matches, MATCH)
    first = matches.groupby("code")["batch_id"].transform("min") if len(matches) else None
    fired = matches[matches["batch_id"] == first] if len(matches) else matches
    assert_same(C.alerts_fired(spark, data), fired, MATCH)
    assert_same(C.alert_results(spark, data), fired.drop_duplicates(["rowkey", "code"]) if len(fired) else fired,
                ["rowkey", "code"])
    lines = C.alert_lines(spark, data).collect()
    assert len(lines) == len(fired)
    assert all("--" in r["line"] for r in lines)


def test_alert_line_format(spark):
    fired = spark.createDataFrame([("t", 0, 0, "000723", Decimal("10.5")), ("t", 0, 1, "1", Decimal("-1.25")),
                                   ("t", 0, 2, "2", None), ("t", 0, 3, "3", Decimal(0))],
                                  "topic string, partition int, offset bigint, code string, close decimal(20,8)")
    assert [r["line"] for r in A.alert_lines(fired).orderBy("offset").collect()] == [
        "000723--10.50000000", "1---1.25000000", "2--null", "3--0.00000000"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_replay_matches_batch_by_batch_loop(spark, request, folder):
    data = request.getfixturevalue(folder)
    ticks, rules, edits = tables(data)
    fired, table = brute.replay(ticks, rules, edits)
    assert_same(C.alert_replay(spark, data), fired, MATCH)
    assert_same(C.rules_after_replay(spark, data), pd.DataFrame(list(table.values())), RULE_COLS)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_replay_without_edits_is_first_batch_fires(spark, request, folder):
    data = request.getfixturevalue(folder)
    ticks = C.ticks(spark, data)
    rules = C.rules(spark, data)
    no_edits = C.edits(spark, data).limit(0)
    replay = Replay(ticks, rules, no_edits)
    assert_same(replay.fired, C.alerts_fired(spark, data).toPandas(), MATCH)
    assert_same(replay.rules_after(), C.rule_disarm(spark, data).toPandas(), RULE_COLS)


def lifecycle(spark):
    """Made-up rule history: code A armed with ceiling 12; edits land between batches."""
    base = pd.Timestamp("2025-06-09 01:30:00", tz="UTC")
    rules = spark.createDataFrame([("A", "A", "2", "12", None, None, None, None)], RULE_DDL)
    batch_start = [base + pd.Timedelta(seconds=3 * k) for k in range(5)]
    edits = spark.createDataFrame([
        (1, (batch_start[3] - pd.Timedelta(seconds=1)).to_pydatetime(), "A", "A", None, "15", None, None, None, None),
        (2, (batch_start[4] - pd.Timedelta(seconds=1)).to_pydatetime(), "A", "A", "2", None, None, None, None, None)],
        "edit_id bigint, edit_ts timestamp, rowkey string, code string, status string, price_high string, "
        "price_low string, rise_limit string, fall_limit string, turnover_limit string")
    prices = {0: ["10"], 1: ["12", "13"], 2: ["14"], 3: ["16"], 4: ["14", "15"]}
    rows, off = [], 0
    for b, ps in prices.items():
        for p in ps:
            rows.append(("t", 0, off, (batch_start[b] + pd.Timedelta(milliseconds=100 * off)).to_pydatetime(), "A",
                         f"09:30:{off:02d}", Decimal(p), None, None, 1))
            off += 1
    ticks = spark.createDataFrame(rows, "topic string, partition int, offset bigint, ingest_ts timestamp, code string, "
                                        "time string, close decimal(20,8), pct_change decimal(20,8), "
                                        "turnover_rate decimal(20,8), lots bigint")
    return ticks, rules, edits


def test_rule_lifecycle(spark):
    ticks, rules, edits = lifecycle(spark)
    replay = Replay(ticks, rules, edits)
    fired = sorted(float(r["close"]) for r in replay.fired.collect())
    assert fired == [12.0, 13.0, 15.0]
    final = replay.rules_after().collect()[0]
    assert final["status"] == "1" and final["price_high"] == "15"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rule_refresh_matches_batch_by_batch_snapshots(spark, request, folder):
    data = request.getfixturevalue(folder)
    ticks, rules, edits = tables(data)
    want = brute.rule_refresh(ticks, rules, edits)
    cols = ["batch_id", "code", "rule_rowkey", "price_high", "price_low", "rise_limit", "fall_limit", "turnover_limit"]
    assert_same(SC.stream_rule_refresh(spark, data), want, cols)


def moving_rule(spark, rearm: bool):
    """Made-up history: rule r fires for code A, then edits move it to B, back to A and on to C."""
    at = lambda batch: (pd.Timestamp("2025-06-09 01:30:00", tz="UTC") + pd.Timedelta(milliseconds=round(3000 * batch))).to_pydatetime()
    rules = spark.createDataFrame([("r", "A", "2", "12", None, None, None, None), ("s", "B", "2", "50", None, None, None, None),
                                   ("t", "C", "2", "12", None, None, None, None)], RULE_DDL)
    moves = [(1, at(2), "r", "B", None), (2, at(4), "r", "A", None), (3, at(6), "r", "C", None), (4, at(6), "t", "A", None)]
    if rearm:
        moves.append((5, at(3), "r", None, "2"))
    edits = spark.createDataFrame([(*m, None, None, None, None, None) for m in moves], "edit_id bigint, edit_ts timestamp, " + RULE_DDL)
    rows = [("t", 0, 10 * b + i, at(b + i / 10), code, f"09:30:{b:02d}", Decimal(13), None, None, 1)
            for b in range(10) for i, code in enumerate("ABC")]
    ticks = spark.createDataFrame(rows, "topic string, partition int, offset bigint, ingest_ts timestamp, code string, "
                                        "time string, close decimal(20,8), pct_change decimal(20,8), "
                                        "turnover_rate decimal(20,8), lots bigint")
    return ticks, rules, edits


@pytest.mark.parametrize("rearm", [False, True])
def test_disarm_moves_with_its_rule(spark, rearm):
    ticks, rules, edits = moving_rule(spark, rearm)
    fired, table = brute.replay(ticks.toPandas(), rules.toPandas(), edits.toPandas())
    replay = Replay(ticks, rules, edits)
    assert_same(replay.fired, fired, MATCH)
    assert_same(replay.rules_after(), pd.DataFrame(list(table.values())), RULE_COLS)


@pytest.mark.parametrize("stretch", [7, 1000])
def test_thousands_of_edits_on_one_code(spark, monkeypatch, stretch):
    """Made-up: a hot code re-armed, moved between limits and disarmed by thousands of edits."""
    monkeypatch.setattr(replay_plan, "STRETCH", stretch)
    ticks, rules, _ = moving_rule(spark, False)
    start = pd.Timestamp("2025-06-09 01:30:00", tz="UTC")
    edits = spark.createDataFrame(
        [(i, (start + pd.Timedelta(seconds=2 * i + 1)).to_pydatetime(), "rst"[i % 3], "A", "2" if i % 4 else "1", str(i % 30),
          None, None, None, None) for i in range(3000)], "edit_id bigint, edit_ts timestamp, " + RULE_DDL)
    hot = spark.range(6000).selectExpr(
        "'t' as topic", "1 as partition", "id as offset", "timestamp_millis(1749432600000 + id * 1000) as ingest_ts", "'A' as code",
        "'10:00:00' as time", "cast(id * 7 % 29 as decimal(20,8)) as close", "cast(null as decimal(20,8)) as pct_change",
        "cast(null as decimal(20,8)) as turnover_rate", "id as lots")
    ticks = ticks.unionByName(hot)
    fired, table = brute.replay(ticks.toPandas(), rules.toPandas(), edits.toPandas())
    replay = Replay(ticks, rules, edits)
    assert len(fired) > 1000
    assert_same(replay.fired, fired, MATCH)
    assert_same(replay.rules_after(), pd.DataFrame(list(table.values())), RULE_COLS)
