from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from helpers import assert_same
from tickwatch.operators import stores as S
from tickwatch.plans import catalog as C
from tickwatch.plans import jobs

STORE = ["rowkey", "code", "time", "close", "pct_change", "turnover_rate", "lots"]
TICK_DDL = ("topic string, partition int, offset bigint, ingest_ts timestamp, code string, time string, "
            "close decimal(20,8), pct_change decimal(20,8), turnover_rate decimal(20,8), lots bigint")


def ticks_frame(data):
    ticks, _ = brute.decode(pd.read_parquet(f"{data}/tick_messages.parquet"))
    return brute.records(ticks)


def order(t):
    return (t["topic"], t["partition"], t["offset"])


def test_three_writes_to_one_key(spark):
    ts = pd.Timestamp("2024-01-02 09:30:05", tz="UTC").to_pydatetime()
    rows = [("t", 0, 1, ts, "A", "09:30:03", Decimal(10), None, Decimal(1), 5),
            ("t", 0, 2, ts, "A", "09:30:03", Decimal(11), None, None, 7),
            ("t", 0, 3, ts, "A", "09:30:03", Decimal(99), None, Decimal(9), 0)]
    out = S.traded_tick_upsert(spark.createDataFrame(rows, TICK_DDL)).collect()
    assert len(out) == 1
    assert (out[0]["close"], out[0]["turnover_rate"], out[0]["lots"]) == (Decimal(11), Decimal(1), 7)
    assert out[0]["rowkey"] == "A_2024-01-02 09:30:03"


def test_merge_ignores_order_and_repeats(spark):
    ts = pd.Timestamp("2024-01-02 09:30:05", tz="UTC").to_pydatetime()
    rows = [("t", 0, i % 5, ts, "A", "x", Decimal(i % 5), None, None, i % 5 + 1) for i in range(20)]
    df = spark.createDataFrame(rows, TICK_DDL)
    a = S.keyed_trade_merge(df).collect()
    b = S.keyed_trade_merge(df.repartition(7).orderBy(F.rand(3))).collect()
    assert a == b and a[0]["lots"] == 5


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stores_match_plain_python(spark, request, folder):
    data = request.getfixturevalue(folder)
    ticks = ticks_frame(data)
    fields = ["code", "time", "close", "pct_change", "turnover_rate", "lots"]
    keyed = [{**t, "rowkey": brute.trade_key(t)} for t in ticks if t["time"] is not None]
    want = brute.merge_latest(keyed, "rowkey", fields, order)
    assert_same(C.keyed_merge(spark, data), pd.DataFrame(list(want.values())), STORE)
    traded = [t for t in keyed if t["lots"] is not None and t["lots"] > 0]
    want_trades = pd.DataFrame(list(brute.merge_latest(traded, "rowkey", fields, order).values()))
    assert_same(C.traded_tick_upsert(spark, data), want_trades, STORE)
    arrivals = [{**t, "rowkey": brute.arrival_key(t)} for t in ticks]
    want_arr = brute.merge_latest(arrivals, "rowkey", fields, order)
    assert_same(C.arrival_log(spark, data), pd.DataFrame(list(want_arr.values())), STORE)
    assert_same(C.arrival_marker(spark, data), pd.DataFrame({"rowkey": list(want_arr), "test": "1"}), ["rowkey", "test"])
    compacted = C.trade_compaction(spark, data)
    assert_same(compacted, want_trades, STORE)
    bad = compacted.where(F.col("trade_date").cast("string") != F.substring_index(
        F.substring_index("rowkey", "_", -1), " ", 1)).count()
    assert bad == 0


def test_compaction_of_parts_equals_one_compaction(spark, odd, tmp_dir):
    writes = S.trade_writes(C.ticks(spark, odd, distinct=False))
    jobs.write_table(writes.where(F.col("offset") % 2 == 0), tmp_dir + "/changes_a")
    jobs.write_table(writes.where(F.col("offset") % 2 == 1), tmp_dir + "/changes_b")
    first = jobs.compact_trade_changes(spark, tmp_dir + "/changes_a", tmp_dir + "/c1")
    again = jobs.compact_trade_changes(spark, tmp_dir + "/changes_b", tmp_dir + "/c2", previous_path=tmp_dir + "/c1")
    whole = S.compact_trades(writes)
    assert_same(again, whole.toPandas(), ["trade_date"] + STORE)
    assert first.count() > 0


def test_cells(spark):
    store = spark.createDataFrame([("k", "000723", "09:30:03", Decimal("10.5"), Decimal("-1.25"), None, 120)],
                                  "rowkey string, code string, time string, close decimal(20,8), "
                                  "pct_change decimal(20,8), turnover_rate decimal(20,8), lots bigint")
    cells = {(r["qualifier"], r["value"]) for r in S.tick_cells(store).collect()}
    assert cells == {("rowkey", "k"), ("code", "000723"), ("time", "09:30:03"), ("close", "10.50000000"),
                     ("zhangdiefudu", "-1.25000000"), ("dealnowShou", "120")}
    assert {r["family"] for r in S.tick_cells(store).collect()} == {"rtf"}
    raw = {(r["qualifier"], bytes(r["value"])) for r in S.tick_cells(store, as_bytes=True).collect()}
    assert ("close", b"10.50000000") in raw and ("code", b"000723") in raw
