"""The relayed feed, its trade history and the compaction of the alert store."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from helpers import assert_same, spark_rows
from tickwatch.operators import stores as S
from tickwatch.plans import catalog as C
from tickwatch.plans import jobs
from tickwatch.plans.trade_history import TradeHistory
from tickwatch.sources.manifest import Manifest
from tickwatch.sources.tables import CAPTURES, EDITS, MESSAGES, RULES, table_path
from tickwatch.streaming import compaction
from tickwatch.streaming import jobs as J
from tickwatch.streaming.catalog import run_alert_loop, stream_late_ticks

FIRED = ["topic", "partition", "offset", "rowkey", "code", "close", "reason", "batch_id"]
TRADES = ["trade_date", "rowkey", "code", "time", "close", "pct_change", "turnover_rate", "lots"]
CELLS = ["store", "rowkey", "qualifier", "value"]


def raw(data, name):
    return pd.read_parquet(f"{data}/{name}.parquet")


def copy_tables(spark, data, to, name, files=1):
    """The rule tables and one feed, dealt at random over ``files`` files."""
    for table in (RULES, EDITS):
        spark.read.parquet(table_path(data, table)).write.parquet(table_path(to, table))
    spark.read.parquet(table_path(data, name)).repartition(files).write.parquet(table_path(to, name))
    return to


@pytest.fixture(scope="module")
def late_alerts(data_root):
    def fired(folder):
        data = os.path.join(data_root, folder)
        ticks = brute.captured(raw(data, CAPTURES))
        alerts, _ = brute.replay(ticks, raw(data, RULES), raw(data, EDITS))
        late = {(t.topic, t.partition, t.offset): t.late for t in ticks.itertuples()}
        return alerts.assign(late=[late[a.topic, a.partition, a.offset] for a in alerts.itertuples()])
    return fired


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_ticks_meet_the_rules_of_their_receipt(spark, data_root, late_alerts, folder):
    found = stream_late_ticks(spark, os.path.join(data_root, folder))
    assert found.columns == FIRED + ["late"]
    want = late_alerts(folder)
    assert want["late"].any() and not want["late"].all()
    assert_same(found, want, found.columns)


def test_a_stopped_run_over_late_ticks_goes_on(spark, data_root, tmp_dir, late_alerts, monkeypatch):
    data = copy_tables(spark, os.path.join(data_root, "odd"), tmp_dir, CAPTURES, files=9)
    root, write, written = os.path.join(tmp_dir, "run"), J.write_epoch, []

    def stop_once(df, path, epoch):
        write(df, path, epoch)
        written.append((os.path.basename(path), epoch))
        if written[-1] == ("alerts", 1) and written.count(("alerts", 1)) == 1:
            raise RuntimeError("made-up failure after a write")

    monkeypatch.setattr(J, "write_epoch", stop_once)
    with pytest.raises(Exception):
        run_alert_loop(spark, data, max_files_per_trigger=3, relayed=True, root=root)
    run_alert_loop(spark, data, max_files_per_trigger=3, relayed=True, root=root)
    assert [written.count(("finished", step)) for step in range(4)] == [1, 1, 1, 0]
    assert_same(J.read_fired(spark, root), late_alerts("odd"), FIRED + ["late"])
    before = len(written)
    run_alert_loop(spark, data, max_files_per_trigger=3, relayed=True, root=root)
    assert len(written) == before


def test_without_delay_late_ticks_fire_as_in_the_replay(spark, odd, tmp_dir):
    data = copy_tables(spark, odd, tmp_dir, MESSAGES)
    topic = F.when(F.col("topic") == "md.level1.a", "md.relay.a").otherwise("md.relay.b")
    C.messages(spark, odd).withColumn("topic", topic).withColumn("received", F.col("timestamp")).write.parquet(table_path(data, CAPTURES))
    want = C.alert_replay(spark, odd).withColumn("topic", topic)
    assert_same(stream_late_ticks(spark, data).where("not late"), want.toPandas(), FIRED)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_trade_history_reads_every_instant(spark, data_root, tmp_dir, folder):
    data = os.path.join(data_root, folder)
    ticks = brute.captured(raw(data, CAPTURES))
    found = C.trade_store_compacted_merge(spark, data)
    assert found.columns == TRADES
    assert_same(found, brute.store_as_of(ticks, pd.Timestamp("2025-06-13 06:30", tz="UTC")), TRADES)

    history = TradeHistory(spark, tmp_dir)
    folders = jobs.write_receipts(spark, C.captures(spark, data), os.path.join(tmp_dir, "changes"))
    history.add(folders[::2])
    history.compact()
    history.add(folders[1::2])  # older writes may come after a compaction
    history.add(folders[1::2])
    loose = history.writes().count()
    for instant in ("2025-06-09 05:00", "2025-06-11 03:10:07"):
        instant = pd.Timestamp(instant, tz="UTC")
        want = brute.store_as_of(ticks, instant)
        for _ in range(2):
            assert_same(history.as_of(F.lit(instant.to_pydatetime())), want, TRADES)
            history.compact()
    compact = history.writes().count()
    history.compact()
    assert history.writes().count() == compact < loose
    assert_same(history.as_of(), brute.store_as_of(ticks), TRADES)


def test_superseded_writes_are_dropped_only_if_no_read_needs_them(spark):
    """Made-up writes of one key: corrections in and out of order, and one that only states a price."""
    from tickwatch.operators.merge import keyed_merge, needed_writes
    rows = [("k", 1, "a", 3), ("k", 2, "b", 1), ("k", 3, None, 9), ("k", 4, "d", 5), ("k", 4, "e", 4), ("k", 5, "f", 2), ("k", 1, "a", 3)]
    writes = spark.createDataFrame(rows, "key string, seen int, value string, rank int").withColumn("price", F.col("rank"))
    kept = needed_writes(writes, ["key"], ["value", "price"], "rank", "seen")
    assert sorted(map(tuple, kept.select("seen", "value", "price").collect())) == [(1, "a", 3), (3, None, 9), (4, "d", None)]
    for instant in range(1, 6):
        states = [keyed_merge(w.where(F.col("seen") <= instant), ["key"], ["value", "price"], F.col("rank")).first() for w in (writes, kept)]
        assert states[0] == states[1]


def want_cells(spark, data):
    rules = C.rules_after_replay(spark, data)
    trades = S.traded_tick_upsert(C.ticks(spark, data))
    alerts = C.alert_replay(spark, data).select("rowkey", "code").distinct()
    want = set()
    for store, rows in (("alerts", alerts), ("trades", trades), ("rules", rules)):
        for r in rows.collect():
            want |= {(store, r["rowkey"], c, format(v, ".8f") if hasattr(v, "as_tuple") else str(v))
                     for c, v in r.asDict().items() if v is not None}
    return want


def test_alert_store_is_the_same_however_often_it_is_compacted(spark, odd, tmp_dir, monkeypatch):
    data = copy_tables(spark, odd, tmp_dir, MESSAGES, files=8)
    rules, edits = table_path(data, RULES), table_path(data, EDITS)
    root, write, want = os.path.join(tmp_dir, "run"), J.write_epoch, want_cells(spark, odd)

    def compact_meanwhile(df, path, epoch):
        if (os.path.basename(path), epoch) in [("firings", 1), ("finished", 2)]:
            assert compaction.compact_alert_store(spark, root) == epoch - 1  # the running batch is left alone
        write(df, path, epoch)

    monkeypatch.setattr(J, "write_epoch", compact_meanwhile)
    run_alert_loop(spark, data, max_files_per_trigger=2, root=root)

    def cells():
        rows = spark_rows(compaction.alert_store_cells(spark, root, rules, edits), CELLS)
        assert set(rows.values()) == {1}
        return set(rows)

    assert cells() == want
    monkeypatch.setattr(Manifest, "publish", lambda *_: 1 / 0)  # the job stops after its last write
    with pytest.raises(ZeroDivisionError):
        compaction.compact_alert_store(spark, root)
    assert cells() == want
    monkeypatch.undo()
    assert compaction.compact_alert_store(spark, root) == 3 == compaction.compact_alert_store(spark, root)
    assert cells() == want
    monkeypatch.setattr(compaction, "_merged", lambda *_: 1 / 0)  # with no later batch, compact copies are read as they are
    assert cells() == want
    monkeypatch.undo()
    assert compaction.read_store(spark, root, "rejects").count() == J.read_rejects(spark, root).count()
    retired = compaction.retired_folders(spark, root)
    assert os.path.join(root, "fire_state", "epoch=2") in retired and not any(f.endswith("epoch=3") for f in retired)
