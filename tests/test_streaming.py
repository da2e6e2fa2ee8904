import os

import pytest
from pyspark.sql import functions as F

from helpers import assert_same
from tickwatch.functions.keys import batch_id
from tickwatch.operators import decode as D
from tickwatch.operators import stores as S
from tickwatch.plans import catalog as C
from tickwatch.plans.replay import Replay
from tickwatch.sources.stream import tick_stream
from tickwatch.sources.tables import EDITS, MESSAGES, RULES, table_path
from tickwatch.streaming import jobs as J
from tickwatch.streaming.catalog import run_alert_loop

MATCH = ["topic", "partition", "offset", "rowkey", "code", "close", "reason", "batch_id"]
RULE_COLS = ["rowkey", "code", "status", "price_high", "price_low", "rise_limit", "fall_limit", "turnover_limit"]
STORE = ["rowkey", "code", "time", "close", "pct_change", "turnover_rate", "lots"]


def land_files(spark, data, folder, parts=5, whole_batches=True):
    """Copy the records into ``parts`` files, in batch order, as a feed would land them.

    Without ``whole_batches`` every other record of a border batch comes with the next file.
    """
    late = F.lit(0) if whole_batches else F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(2)) / 2
    msgs = C.messages(spark, data).withColumn("_b", batch_id(F.col("timestamp")) + late)
    edges = msgs.approxQuantile("_b", [i / parts for i in range(1, parts)], 0.0)
    bounds = [float("-inf")] + edges + [float("inf")]
    for i in range(parts):
        part = msgs.where((F.col("_b") > bounds[i]) & (F.col("_b") <= bounds[i + 1])).drop("_b")
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"_stage{i}"))
        files = [f for f in os.listdir(os.path.join(folder, f"_stage{i}")) if f.endswith(".parquet")]
        os.rename(os.path.join(folder, f"_stage{i}", files[0]), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def run_alerts(spark, data, feed, root, fail_after=None, fail_at=1):
    J.init_alert_tables(spark, root)
    handler = J.alert_handler(spark, root, table_path(data, RULES), table_path(data, EDITS))
    state = {"failed": False}

    def flaky(batch, epoch):
        if fail_after and epoch == fail_at and not state["failed"]:
            state["failed"] = True
            inner = J.write_epoch

            def write_then_fail(df, path, ep):
                inner(df, path, ep)
                if path.endswith(fail_after):
                    raise RuntimeError("made-up failure after a write")
            J.write_epoch = write_then_fail
            try:
                handler(batch, epoch)
            finally:
                J.write_epoch = inner
        else:
            handler(batch, epoch)

    ck = os.path.join(root, "_checkpoint")
    stream = J.classified(tick_stream(spark, feed, max_files_per_trigger=1))
    try:
        J.run(J.start(stream, flaky, ck, J.AVAILABLE_NOW))
    except Exception:
        if not state["failed"]:
            raise
        stream = J.classified(tick_stream(spark, feed, max_files_per_trigger=1))
        J.run(J.start(stream, handler, ck, J.AVAILABLE_NOW))
    return root


@pytest.mark.parametrize("fail_after", [None, "firings", "fire_state", "fired", "alerts", "trade_changes"])
def test_stream_alert_loop_equals_batch_replay(spark, odd, tmp_dir, fail_after):
    feed = land_files(spark, odd, os.path.join(tmp_dir, "feed"), 3, whole_batches=False)
    root = run_alerts(spark, odd, feed, os.path.join(tmp_dir, "out"), fail_after)
    replay = Replay(C.ticks(spark, odd), C.rules(spark, odd), C.edits(spark, odd))
    assert spark.read.parquet(os.path.join(root, "fired")).select(J.EPOCH).distinct().count() > 1
    assert_same(J.read_fired(spark, root), replay.fired.toPandas(), MATCH)
    rules_now = J.read_rules_now(spark, root, table_path(odd, RULES), table_path(odd, EDITS))
    assert_same(rules_now, replay.rules_after().toPandas(), RULE_COLS)
    assert_same(J.read_trades(spark, root), S.traded_tick_upsert(C.ticks(spark, odd)).toPandas(), STORE)
    assert J.read_alert_lines(spark, root).count() == replay.fired.count()
    assert_same(J.read_alerts(spark, root), replay.fired.select("rowkey", "code").distinct().toPandas(),
                ["rowkey", "code"])


def test_backlog_in_any_order_equals_batch_replay(spark, sf001, tmp_dir):
    C.messages(spark, sf001).repartition(70).write.parquet(table_path(tmp_dir, MESSAGES))
    C.rules(spark, sf001).write.parquet(table_path(tmp_dir, RULES))
    C.edits(spark, sf001).write.parquet(table_path(tmp_dir, EDITS))
    root = run_alert_loop(spark, tmp_dir)
    assert spark.read.parquet(os.path.join(root, "fired")).select(J.EPOCH).distinct().count() > 1
    assert_same(J.read_fired(spark, root), C.alert_replay(spark, sf001).toPandas(), MATCH)


def test_ingest_restart_loses_and_repeats_nothing(spark, odd, tmp_dir):
    feed = os.path.join(tmp_dir, "feed")
    land_files(spark, odd, feed)
    later = os.path.join(tmp_dir, "later")
    os.makedirs(later)
    names = sorted(f for f in os.listdir(feed) if f.endswith(".parquet"))
    for name in names[2:]:
        os.rename(os.path.join(feed, name), os.path.join(later, name))
    root = os.path.join(tmp_dir, "out")
    ck = os.path.join(root, "_checkpoint")
    J.run(J.start(J.classified(tick_stream(spark, feed, max_files_per_trigger=1)), J.trade_store_handler(root), ck,
                  J.AVAILABLE_NOW))
    for name in names[2:]:
        os.rename(os.path.join(later, name), os.path.join(feed, name))
    J.run(J.start(J.classified(tick_stream(spark, feed, max_files_per_trigger=1)), J.trade_store_handler(root), ck,
                  J.AVAILABLE_NOW))
    assert_same(J.read_trades(spark, root), S.traded_tick_upsert(C.ticks(spark, odd)).toPandas(), STORE)
    rejects = J.read_rejects(spark, root)
    want = D.tick_rejects(C.messages(spark, odd))
    timeless = C.ticks(spark, odd).where(F.col("time").isNull()).count()
    assert rejects.count() == want.count() + timeless


def test_stream_ingest_equals_decode(spark, sf001):
    from tickwatch.streaming import catalog as SC
    assert_same(SC.stream_ingest(spark, sf001), C.tick_decode(spark, sf001).toPandas(),
                ["topic", "partition", "offset", "code", "time", "close", "pct_change", "turnover_rate", "lots"])


def test_sources_keep_every_record(spark, odd):
    from tickwatch.streaming import catalog as SC
    msgs = C.messages(spark, odd)
    cols = ["topic", "partition", "offset", "value"]
    assert_same(SC.tick_stream_source(spark, odd), msgs.toPandas(), cols)
    assert_same(SC.stream_union(spark, odd), msgs.toPandas(), cols)
    only_a = SC.tick_stream_source(spark, odd, topics="md.level1.a")
    assert_same(only_a, msgs.where(F.col("topic") == "md.level1.a").toPandas(), cols)


def test_split_arrival_jobs(spark, odd):
    from tickwatch.streaming import catalog as SC
    tokens = D.classify_tokens(C.messages(spark, odd).dropDuplicates(["topic", "partition", "offset"]))
    good = tokens.where(F.col("reason").isNull())
    want = S.arrival_log(good, with_pos=True)
    assert_same(SC.arrival_log_ingest(spark, odd), want.toPandas(), STORE)
    assert_same(SC.arrival_marker_ingest(spark, odd), S.arrival_marker(good).toPandas(), ["rowkey", "test"])


def test_rule_timeline_notices_rewrites(spark, tmp_dir):
    from tickwatch.plans.replay import RuleTimeline
    cols = "rowkey string, code string, status string, price_high string, price_low string, rise_limit string, " \
           "fall_limit string, turnover_limit string"
    edits = ("edit_id bigint, edit_ts timestamp, rowkey string, code string, status string, price_high string, "
             "price_low string, rise_limit string, fall_limit string, turnover_limit string")
    rules_path, edits_path = os.path.join(tmp_dir, "rules"), os.path.join(tmp_dir, "edits")
    spark.createDataFrame([("A", "A", "2", "12", None, None, None, None)], cols).write.parquet(rules_path)
    spark.createDataFrame([], edits).write.parquet(edits_path)
    timeline = RuleTimeline(spark, rules_path, edits_path)
    first = timeline.candidates()
    assert timeline.candidates() is first
    spark.createDataFrame([("A", "A", "1", "12", None, None, None, None)], cols).write.mode("overwrite").parquet(rules_path)
    assert timeline.candidates() is not first
    assert timeline.candidates().count() == 0


def test_batches_without_matches_write_empty_firings(spark, odd, tmp_dir):
    feed = land_files(spark, odd, os.path.join(tmp_dir, "feed"), parts=3)
    quiet = os.path.join(tmp_dir, "quiet")
    os.makedirs(quiet)
    # Made-up rule table under which no tick matches: one armed rule for a code that never ticks.
    cols = ("rowkey string, code string, status string, price_high string, price_low string, rise_limit string, "
            "fall_limit string, turnover_limit string")
    spark.createDataFrame([("NONE", "NONE", "2", "1", None, None, None, None)], cols).write.parquet(quiet + "/rules")
    C.edits(spark, odd).limit(0).write.parquet(quiet + "/edits")
    root = os.path.join(tmp_dir, "out")
    J.init_alert_tables(spark, root)
    handler = J.alert_handler(spark, root, quiet + "/rules", quiet + "/edits")
    J.run(J.start(J.classified(tick_stream(spark, feed, max_files_per_trigger=1)), handler,
                  os.path.join(root, "_checkpoint"), J.AVAILABLE_NOW))
    assert J.read_fired(spark, root).count() == 0
    assert spark.read.parquet(os.path.join(root, "firings")).count() == 0
    assert_same(J.read_trades(spark, root), S.traded_tick_upsert(C.ticks(spark, odd)).toPandas(), STORE)


def test_topic_list_and_single_file_glob(tmp_dir):
    from tickwatch.sources.stream import _file_glob, topic_list
    assert topic_list("md.level1.a, md.level1.b") == ["md.level1.a", "md.level1.b"]
    assert topic_list(["x"]) == ["x"]
    assert topic_list(None) == ["md.level1.a", "md.level1.b"]
    path = os.path.join(tmp_dir, "ticks.parquet")
    open(path, "wb").close()
    assert _file_glob(path) == os.path.join(tmp_dir, "ticks.parque[t]")
    assert _file_glob(tmp_dir) == tmp_dir


def test_batch_in_two_parts_fires_both(spark, tmp_dir):
    """Made-up ticks: two of one code in the same 3-second batch, landed as two files; a later one finds the rule disarmed."""
    rule = "rowkey string, code string, status string, price_high string, price_low string, rise_limit string, " \
           "fall_limit string, turnover_limit string"
    spark.createDataFrame([("A", "A", "2", "12", None, None, None, None)], rule).write.parquet(tmp_dir + "/rules")
    spark.createDataFrame([], "edit_id bigint, edit_ts timestamp, " + rule).write.parquet(tmp_dir + "/edits")
    J.init_alert_tables(spark, tmp_dir)
    handle = J.alert_handler(spark, tmp_dir, tmp_dir + "/rules", tmp_dir + "/edits")
    for epoch, second in enumerate([0, 1, 4]):
        message = f'{{"code":"A","close":13,"time":"09:30:0{second}"}}'
        records = spark.sql(f"select 't' topic, 0 partition, {epoch}L offset, timestamp_seconds(1749432600 + {second}) timestamp, "
                            f"cast('{message}' as binary) value")
        handle(J.classified(records), epoch)
    assert sorted(r["offset"] for r in J.read_fired(spark, tmp_dir).collect()) == [0, 1]


def test_tick_and_marker_share_an_arrivals_row(spark, odd, tmp_dir):
    tokens = J.classified_tokens(C.messages(spark, odd))
    J.arrival_handler(tmp_dir)(tokens, 0)
    J.arrival_handler(tmp_dir, markers_only=True)(tokens, 1)
    rows = J.read_arrivals(spark, tmp_dir)
    assert rows.count() == rows.where("test = '1' and code is not null").count() == J.read_markers(spark, tmp_dir).count() > 0


def test_jobs_take_topics(spark, odd):
    from tickwatch.streaming import catalog as SC
    one = C.ticks(spark, odd).where("topic = 'md.level1.a'")
    assert_same(SC.trade_store_ingest(spark, odd, "md.level1.a"), S.traded_tick_upsert(one).toPandas(), STORE)
