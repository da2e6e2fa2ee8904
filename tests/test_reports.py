"""Follow-up, backtest, audit and bars against plain Python."""

import datetime
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from helpers import assert_same
from tickwatch.operators.audit import feed_audit
from tickwatch.operators.bars import trade_bars
from tickwatch.operators.corrections import judge_alerts, received_ticks
from tickwatch.operators.followup import followup
from tickwatch.plans import catalog as C
from tickwatch.schemas import CAPTURE_SCHEMA, MESSAGE_SCHEMA, THRESHOLDS, TICK_COLUMNS

FOLLOWUP = ["topic", "partition", "offset", "code", "reason", "close", "followers", "high_after", "low_after", "last_after", "move_pct"]
BARS = ["code", "trade_date", "bar_start", "open", "high", "low", "close", "vwap", "lots", "trades"]


@pytest.fixture(params=["sf001", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def raw(data, name):
    return pd.read_parquet(f"{data}/{name}.parquet")


def test_followup_equals_brute_force(spark, data):
    found = C.alert_followup(spark, data)
    assert found.columns == FOLLOWUP
    want = brute.followup(C.alert_replay(spark, data).toPandas(), brute.decode(raw(data, "tick_messages"))[0])
    assert_same(found.withColumn("move_pct", F.col("move_pct").cast("float")), want, FOLLOWUP)


CORRECTIONS = ["topic", "partition", "offset", "rowkey", "code", "reason", "close", "corrections", "last_close", "verdict"]


def test_alert_corrections_equal_brute_force(spark, data):
    found = C.alert_corrections(spark, data)
    assert found.columns == CORRECTIONS
    want = brute.corrections(*[raw(data, name) for name in ("tick_captures", "alert_rules", "rule_edits")])
    assert_same(found, want, CORRECTIONS)


def test_corrections_of_one_alert(spark):
    """Made-up feed: an alert at 12, quoted again as 9, as 11 and once more unchanged."""
    at = datetime.datetime(2024, 1, 2, 9, 30, tzinfo=datetime.timezone.utc)
    quotes = [(0, 0, 12), (1, 5, 9), (2, 60, 11), (3, 90, 12)]  # offset, seconds to its receipt, price
    payload = '{"code":"000001","time":"09:30:00","close":%d}'

    def verdict(quotes, limit="10"):
        rows = [(None, (payload % p).encode(), "a", 0, o, at + datetime.timedelta(seconds=0 if p == 12 else s), at + datetime.timedelta(seconds=s))
                for o, s, p in quotes]
        captures = spark.createDataFrame(rows * 2, CAPTURE_SCHEMA)
        fired = spark.createDataFrame([("a", 0, 0, "000001_2024-01-02 09:30:00", "price_high", Decimal(limit), None, None, None, None)],
                                      "topic string, partition int, offset long, rowkey string, reason string, " + ", ".join(
                                          f"{t} decimal(20,8)" for t in THRESHOLDS))
        row = judge_alerts(fired, received_ticks(captures)).collect()
        return [(r["corrections"], r["last_close"], r["verdict"]) for r in row]

    assert verdict(quotes) == [(2, 11, "confirmed")]
    assert verdict(quotes, "12") == [(2, 11, "withdrawn")]
    assert verdict([quotes[0], quotes[3]]) == verdict(quotes[:1]) == [(0, None, "unchanged")]


def test_followup_at_its_borders(spark):
    """Made-up ticks: at the alert's own instant, just inside and just outside the horizon, and one code with most of them."""
    start = pd.Timestamp("2024-01-02 09:59:59.999", tz="UTC")
    offsets = [0, 0, 1, 59_999, 60_000, 1_799_999, 1_800_000, 1_800_000, 1_800_001] + list(range(0, 3_600_000, 7_001))
    ticks = pd.DataFrame([{"topic": "t", "partition": 0, "offset": i, "ingest_ts": start + pd.Timedelta(milliseconds=ms),
                           "code": "1" if i % 9 else "2", "time": None, "close": None if i % 5 == 4 else Decimal(i % 17), "pct_change": None,
                           "turnover_rate": None, "lots": None} for i, ms in enumerate(offsets)])
    rows = [(*list(t)[:3], t.ingest_ts.to_pydatetime(), *list(t)[4:]) for t in ticks.itertuples(index=False)]
    table = spark.createDataFrame(rows, "topic string, partition int, offset long, ingest_ts timestamp, code string, time string, "
                                  "close decimal(20,8), pct_change decimal(20,8), turnover_rate decimal(20,8), lots long")
    assert table.columns == TICK_COLUMNS
    fired = table.where("offset % 3 = 1 or offset < 9").withColumn("reason", F.lit("rise"))
    want = brute.followup(fired.toPandas(), ticks, 30)
    assert_same(followup(fired, table).withColumn("move_pct", F.col("move_pct").cast("float")), want, FOLLOWUP)


def test_backtest_equals_brute_force(spark, data):
    found = C.rule_backtest(spark, data)
    want = brute.backtest(brute.decode(raw(data, "tick_messages"))[0], raw(data, "alert_rules"))
    assert found.columns == list(want.columns)
    assert_same(found, want, found.columns)
    hits = {r["code"]: r["hits"] for r in found.join(C.index(spark, data).select("rowkey"), "rowkey").collect() if r["hits"]}
    matches = {r["code"]: r["count"] for r in C.alert_matches(spark, data).groupBy("code").count().collect()}
    assert hits == matches


def test_audit_equals_brute_force(spark, data):
    found = C.feed_audit(spark, data)
    want = brute.audit(raw(data, "tick_messages"))
    assert set(found.columns) == set(want.columns)
    assert_same(found, want, found.columns)
    assert found.where("decoded + malformed + missing_code + bad_number != records").isEmpty()


def test_audit_of_gaps_and_copies(spark):
    """Made-up records: gaps, a payload sent three times, one that only differs in a blank, and an equal reject."""
    payloads = {3: '{"code":"1"}', 4: '{"code":"1"}', 9: '{"code":"1"}', 10: '{"code":"1" }', 11: "x", 12: "x"}
    now = datetime.datetime(2024, 1, 2, tzinfo=datetime.timezone.utc)
    rows = [(None, bytearray(p.encode()), "t", 0, o, now) for o, p in payloads.items()]
    found = feed_audit(spark.createDataFrame(rows + rows[:2], MESSAGE_SCHEMA)).first()
    assert tuple(found) == ("t", 0, 8, 6, 3, 12, 4, 2, 4, 2, 0, 0)


def test_bars_equal_brute_force(spark, data):
    found = C.trade_bars(spark, data)
    assert found.columns == BARS
    want = brute.bars(brute.store_as_of(brute.decode(raw(data, "tick_messages"))[0]))
    assert_same(found.withColumn("vwap", F.col("vwap").cast("float")), want, BARS)


def test_bar_borders_and_unusable_times(spark):
    """Made-up trades on both sides of a bar's border, without a price, and with times that are none."""
    times = ["09:29:59", "09:30:00", "09:59:59", "10:00:00", "23:59:59", "00:00:00", "24:00:00", "9:30:00", "09:60:00", "09:30:00\n", ""]
    day = datetime.date(2024, 1, 2)
    rows = [("1", day, t, None if i == 2 else Decimal(i + 1), 10 * (i + 1)) for i, t in enumerate(times)]
    rows.append(("2", day, "09:31:00", None, 5))
    trades = spark.createDataFrame(rows, "code string, trade_date date, time string, close decimal(20,8), lots long")
    for minutes in (30, 60):
        found = trade_bars(trades, minutes).withColumn("vwap", F.col("vwap").cast("float"))
        assert_same(found, brute.bars(trades.toPandas(), minutes), BARS)
