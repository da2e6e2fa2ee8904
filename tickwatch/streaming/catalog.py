"""Named streaming queries over a folder of tables.

Each function takes ``(spark, data_dir)``, streams ``tick_messages`` from that
folder through a job until all available input is consumed (one
``available_now`` run, checkpointed under a fresh folder of the session's
checkpoint root) and returns the job's result table read back. The same
handlers run unchanged on a processing-time trigger against a live feed.
"""

from __future__ import annotations

import math
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.functions.keys import batch_id
from tickwatch.schemas import CAPTURE_SCHEMA, MESSAGE_SCHEMA
from tickwatch.session import new_work_dir
from tickwatch.sources.manifest import Manifest
from tickwatch.sources.stream import per_topic_union, tick_stream
from tickwatch.sources.tables import CAPTURES, EDITS, MESSAGES, RULES, table_path
from tickwatch.streaming import jobs as J
from tickwatch.streaming.compaction import alert_store_cells, compact_alert_store
from tickwatch.streaming.silence import init_silence_tables, read_silences, silence_handler


def _messages_path(data_dir: str) -> str:
    return table_path(data_dir, MESSAGES)


#: Files that one micro-batch reads, so that a backlog is worked off in bounded steps.
FILES_PER_TRIGGER = 64


def _run(spark: SparkSession, name: str, handler_factory, data_dir: str, topics=None, prepare=J.classified) -> str:
    root = new_work_dir(spark, name)
    stream = prepare(tick_stream(spark, _messages_path(data_dir), topics, max_files_per_trigger=FILES_PER_TRIGGER))
    J.run(J.start(stream, handler_factory(root), os.path.join(root, "_checkpoint"), J.AVAILABLE_NOW, None))
    return root


def tick_stream_source(spark, data_dir, topics=None):
    """The records of the listed topics, read as a stream and captured once each."""
    root = new_work_dir(spark, "tick_source")
    q = J.capture_records(tick_stream(spark, _messages_path(data_dir), topics), os.path.join(root, "records"),
                          os.path.join(root, "_checkpoint"))
    J.run(q)
    return spark.read.parquet(os.path.join(root, "records"))


def stream_union(spark, data_dir, topics=None):
    """One stream per topic, unioned, captured once each."""
    root = new_work_dir(spark, "tick_union")
    q = J.capture_records(per_topic_union(spark, _messages_path(data_dir), topics), os.path.join(root, "records"),
                          os.path.join(root, "_checkpoint"))
    J.run(q)
    return spark.read.parquet(os.path.join(root, "records"))


def stream_ingest(spark, data_dir, topics=None):
    """Decoded ticks written by the streaming ingest job (rejects quarantined), read back."""
    root = _run(spark, "ingest", J.ingest_handler, data_dir=data_dir, topics=topics)
    return J.read_ticks(spark, root)


def trade_store_ingest(spark, data_dir, topics=None):
    """The trades table kept by the streaming trade-store job, read through the keyed merge."""
    root = _run(spark, "trade_store", J.trade_store_handler, data_dir=data_dir, topics=topics)
    return J.read_trades(spark, root)


def arrival_log_ingest(spark, data_dir, topics=None):
    """The arrivals table kept by the streaming arrival job (payloads split on spaces)."""
    root = _run(spark, "arrival_log", J.arrival_handler, data_dir=data_dir, topics=topics, prepare=J.classified_tokens)
    return J.read_arrivals(spark, root).drop("test")


def arrival_marker_ingest(spark, data_dir, topics=None):
    """Arrival markers kept by the streaming marker job (payloads split on spaces)."""
    root = _run(spark, "arrival_markers", lambda r: J.arrival_handler(r, markers_only=True), data_dir=data_dir, topics=topics,
                prepare=J.classified_tokens)
    return J.read_markers(spark, root)


#: Tasks that write the records of one micro-batch of a backlog.
STEP_TASKS = 8


def _backlog_steps(spark: SparkSession, path: str, root: str, max_files: int, clock: str) -> list[str]:
    """Folders (or one file) with all records, to be streamed one after the other in batch order.

    Files may hold any batches in any order, and a tick that comes after a later firing of its code is lost. So a
    backlog for more than one micro-batch is first dealt into folders by range of ``batch_id``. The list of
    folders is saved last. A run that finds it goes on with those steps, whose checkpoints tell how far they got.
    """
    plan = Manifest(spark, os.path.join(root, "steps"))
    if not plan.entries():
        records = spark.read.parquet(path)
        steps = math.ceil(len(records.inputFiles()) / max_files)
        if steps <= 1:
            folders = [path]
        else:
            backlog = os.path.join(root, f"backlog-{uuid.uuid4().hex[:12]}")
            records.repartitionByRange(steps * STEP_TASKS, batch_id(F.col(clock))).withColumn(
                "step", F.floor(F.spark_partition_id() / STEP_TASKS)).write.partitionBy("step").parquet(backlog)
            found = spark.read.parquet(backlog).select("step").distinct().collect()
            folders = [os.path.join(backlog, f"step={k}") for k in sorted(r["step"] for r in found)]
        plan.publish([("step", folder, step) for step, folder in enumerate(folders)])
    return [folder for _, folder, _ in sorted(plan.entries(), key=lambda entry: entry[2])]


def run_alert_loop(spark: SparkSession, data_dir: str, store_trades: bool = True, name: str = "alerts",
                   max_files_per_trigger: int = FILES_PER_TRIGGER, topics=None, relayed: bool = False,
                   root: str | None = None) -> str:
    """Run the alert loop over all available ticks in batch order; returns the job's table folder.

    With ``relayed`` the ticks are those of the relayed feed, by their time of receipt. A run that was
    stopped goes on when it is given the same ``root`` again.
    """
    root = root or new_work_dir(spark, name)
    table, clock, schema = (CAPTURES, "received", CAPTURE_SCHEMA) if relayed else (MESSAGES, "timestamp", MESSAGE_SCHEMA)
    steps = _backlog_steps(spark, table_path(data_dir, table), root, max_files_per_trigger, clock)
    J.init_alert_tables(spark, root)
    handler = J.alert_handler(spark, root, table_path(data_dir, RULES), table_path(data_dir, EDITS), store_trades)
    for epoch, path in enumerate(steps):
        # Without a limit on files, each folder is one micro-batch.
        J.run(J.start(J.classified(tick_stream(spark, path, topics, schema=schema)),
                      lambda batch, _, epoch=epoch: handler(batch, epoch),
                      os.path.join(root, "_checkpoint", str(epoch)), J.AVAILABLE_NOW))
    return root


def stream_late_ticks(spark, data_dir, topics=None):
    """Every alert that the loop fires over the relayed feed, where ticks meet the rules in force when they come in."""
    return J.read_fired(spark, run_alert_loop(spark, data_dir, name="late_ticks", topics=topics, relayed=True))


def alert_store_compaction(spark, data_dir):
    """The alert, trade and rule tables as cells, after the outputs of all finished batches were merged."""
    root = run_alert_loop(spark, data_dir, name="alert_store")
    compact_alert_store(spark, root)
    return alert_store_cells(spark, root, table_path(data_dir, RULES), table_path(data_dir, EDITS))


def stream_alerts_fired(spark, data_dir, topics=None):
    """Every alert fired by the streaming alert loop."""
    return J.read_fired(spark, run_alert_loop(spark, data_dir, store_trades=False, name="stream_alerts", topics=topics))


def alert_and_store(spark, data_dir, topics=None):
    """The alerts table (rowkey, code) kept by the streaming alert-and-store job."""
    return J.read_alerts(spark, run_alert_loop(spark, data_dir, store_trades=True, name="alert_and_store", topics=topics))


def stream_rule_refresh(spark, data_dir, topics=None):
    """The indexed rule each batch uses when rules and edits are re-read at its start."""
    root = _run(spark, "rule_refresh", lambda r: J.rule_refresh_handler(
        spark, r, table_path(data_dir, RULES), table_path(data_dir, EDITS)), data_dir=data_dir, topics=topics)
    return J.read_rules_used(spark, root)


def stream_silent_codes(spark, data_dir, minutes=30, topics=None):
    """Instruments with a rule that sent no tick for ``minutes`` of trading, and when."""
    rules_path = table_path(data_dir, RULES)

    def handler(root):
        init_silence_tables(spark, root)
        return silence_handler(spark, root, rules_path, minutes)

    return read_silences(spark, _run(spark, "silent_codes", handler, data_dir, topics), rules_path, minutes)


def stream_fanout(spark, data_dir):
    """Per micro-batch, how many rows each output of the alert loop received from one decode."""
    root = run_alert_loop(spark, data_dir, store_trades=True, name="fanout")

    def counts(name: str, reader=None) -> DataFrame:
        df = reader(os.path.join(root, name)) if reader else spark.read.parquet(os.path.join(root, name))
        return df.groupBy(J.EPOCH).agg(F.count(F.lit(1)).alias(name))

    lines = counts("alert_lines", lambda p: spark.read.option("lineSep", "\n").text(p))
    out = counts("fired")
    for part in [counts("alerts"), counts("firings"), lines, counts("trade_changes"), counts("rejects")]:
        out = out.join(part, J.EPOCH, "full_outer")
    return out.where(F.col(J.EPOCH) >= 0).fillna(0)
