"""Structured Streaming jobs.

Every job is a ``foreachBatch`` over the broker stream. Each micro-batch
decodes its records once (persisted while its outputs are written) and
overwrites its own ``epoch=<id>`` folder in every output table, so a batch
that is re-run after a failure replaces exactly what it wrote before.
Together with the query checkpoint (read positions and committed batches)
this makes a restart lose nothing and apply nothing twice.

Keyed tables are kept as change rows and read through the keyed merge
(``read_*`` helpers); ``plans.jobs.compact_trade_changes`` rewrites finished
change files into one table partitioned by trade date.

The alert loop re-reads the rule table and the edits at the start of every
micro-batch, together with the last-firing state left by the previous
micro-batch only: a retried batch must not see its own disarms.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.operators import decode as D
from tickwatch.operators import stores as S
from tickwatch.operators.alerts import MATCH_COLUMNS, alert_lines, alert_results
from tickwatch.operators.merge import keyed_merge
from tickwatch.plans.replay import FIRING_SCHEMA, Replay, RuleTimeline, last_firings, rule_refresh, rules_with_disarms
from tickwatch.schemas import RECORD_ID, TICK_COLUMNS, TICK_VALUES
from tickwatch.sources.manifest import read_if_written

AVAILABLE_NOW = "available_now"
DEFAULT_TRIGGER = "3 seconds"
EPOCH = "epoch"

REJECT_SCHEMA = "topic string, partition int, offset bigint, value string, reason string"
TOKEN_REJECT_SCHEMA = "topic string, partition int, offset bigint, pos int, value string, reason string"


def table(root: str, name: str) -> str:
    return os.path.join(root, name)


def write_epoch(df: DataFrame, path: str, epoch: int) -> None:
    """Overwrite one micro-batch's folder of an output table."""
    df.write.mode("overwrite").parquet(os.path.join(path, f"{EPOCH}={epoch}"))


def init_table(spark: SparkSession, path: str, schema: str) -> None:
    """Create an empty table folder so readers work before the first batch lands."""
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(os.path.join(path, f"{EPOCH}=-1"))


def start(stream: DataFrame, handler, checkpoint: str, trigger: str = DEFAULT_TRIGGER, name: str | None = None):
    """Start a ``foreachBatch`` query; ``trigger`` is an interval or ``'available_now'``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if trigger == AVAILABLE_NOW else writer.trigger(processingTime=trigger)
    return writer.start()


def run(query) -> None:
    """Wait for a query to finish (an ``available_now`` run) and raise its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


# Record capture ------------------------------------------------------------

def capture_records(stream: DataFrame, out_path: str, checkpoint: str, trigger: str = AVAILABLE_NOW):
    """Write the raw records of a stream to a Parquet folder (exactly once, via the file sink's log)."""
    writer = (stream.writeStream.format("parquet").option("path", out_path)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if trigger == AVAILABLE_NOW else writer.trigger(processingTime=trigger)
    return writer.start()


# Tick ingest ---------------------------------------------------------------

def finished_batches(spark: SparkSession, root: str) -> set[int]:
    """Micro-batches whose outputs are all written."""
    return {r[EPOCH] for r in read_if_written(spark, table(root, "finished"), f"{EPOCH} int").collect()}


def ingest_handler(root: str):
    """Write each micro-batch of classified records (see ``classified``) as ticks and rejects."""
    def handle(batch: DataFrame, epoch: int) -> None:
        records = batch.persist()
        try:
            write_epoch(records.where(F.col("reason").isNull()).select(*TICK_COLUMNS).distinct(),
                        table(root, "ticks"), epoch)
            write_epoch(records.where(F.col("reason").isNotNull()).select(*RECORD_ID, "value", "reason")
                        .distinct(), table(root, "rejects"), epoch)
        finally:
            records.unpersist()
    return handle


def read_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Decoded ticks written by the ingest job, one row per record."""
    return spark.read.parquet(table(root, "ticks")).select(*TICK_COLUMNS).distinct()


def read_rejects(spark: SparkSession, root: str, with_pos: bool = False) -> DataFrame:
    cols = RECORD_ID + (["pos"] if with_pos else []) + ["value", "reason"]
    return spark.read.parquet(table(root, "rejects")).select(*cols).distinct()


# Trade store ---------------------------------------------------------------

def _trade_outputs(records: DataFrame, root: str, epoch: int) -> None:
    ticks = records.where(F.col("reason").isNull()).select(*TICK_COLUMNS)
    write_epoch(S.trade_writes(ticks), table(root, "trade_changes"), epoch)
    rejects = records.withColumn("reason", F.when(F.col("reason").isNull() & F.col("time").isNull(),
                                                  F.lit(D.MISSING_TIME)).otherwise(F.col("reason")))
    write_epoch(rejects.where(F.col("reason").isNotNull()).select(*RECORD_ID, "value", "reason")
                .distinct(), table(root, "rejects"), epoch)


def trade_store_handler(root: str):
    """Write trade change rows and rejects (with missing_time) for each micro-batch of classified records."""
    def handle(batch: DataFrame, epoch: int) -> None:
        records = batch.persist()
        try:
            _trade_outputs(records, root, epoch)
        finally:
            records.unpersist()
    return handle


def read_trades(spark: SparkSession, root: str) -> DataFrame:
    """The trades table: every trade change row merged per trade key."""
    writes = spark.read.parquet(table(root, "trade_changes"))
    return keyed_merge(writes, ["rowkey"], TICK_VALUES, F.col("write_order")).select(*S.STORE_COLUMNS)


# Arrival log and markers (payloads split on spaces) ----------------------

def arrival_handler(root: str, markers_only: bool = False):
    """Write arrival change rows (or markers) and token rejects for each micro-batch of
    classified tokens (see ``classified_tokens``)."""
    def handle(batch: DataFrame, epoch: int) -> None:
        types = batch.schema
        # Markers need no values but the code of their key.
        tokens = (batch.drop(*[c for c in TICK_VALUES if c != "code"]) if markers_only else batch).persist()
        try:
            good = tokens.where(F.col("reason").isNull())
            key = S.arrival_key_column()
            order = S.record_order(True)
            if markers_only:
                nothing = [F.lit(None).cast(types[c].dataType).alias(c) for c in TICK_VALUES]
                changes = good.groupBy(key.alias("rowkey")).agg(F.max(order).alias("write_order")).select(
                    "rowkey", *nothing, F.lit("1").alias("test"), "write_order")
            else:
                changes = good.select(key.alias("rowkey"), *TICK_VALUES, F.lit(None).cast("string").alias("test"),
                                      order.alias("write_order"))
            write_epoch(changes, table(root, "arrival_changes"), epoch)
            rejects = tokens.where(F.col("reason").isNotNull()).select(*RECORD_ID, "pos", "value", "pieces", "reason").distinct()
            write_epoch(D.token_rows(rejects), table(root, "rejects"), epoch)
        finally:
            tokens.unpersist()
    return handle


def classified_tokens(stream: DataFrame) -> DataFrame:
    """Split payloads on spaces and decode each token, inside the streaming plan.

    Rows are those of ``classify_split``: batches are cached, and this keeps them to a few rows a record.
    """
    return D.classify_split(stream).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def read_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """The arrivals table: one row per arrival key with the latest values and, if one was written, the marker ``test``."""
    writes = spark.read.parquet(table(root, "arrival_changes"))
    return keyed_merge(writes, ["rowkey"], [*TICK_VALUES, "test"], F.col("write_order")).select(*S.STORE_COLUMNS, "test")


def read_markers(spark: SparkSession, root: str) -> DataFrame:
    """The marked keys of the arrivals table."""
    return read_arrivals(spark, root).where(F.col("test").isNotNull()).select("rowkey", "test")


# Alert loop ----------------------------------------------------------------

def alert_handler(spark: SparkSession, root: str, rules_path: str, edits_path: str, store_trades: bool = True):
    """The alert loop for one micro-batch of classified records (see ``classified``).

    1. Keep the decoded batch while its outputs are written.
    2. Re-read rules and edits (the timeline is rebuilt only when their files
       changed), and the firings of earlier micro-batches.
    3. Resolve this batch's firings and write them: they are the disarm change
       rows of the rule table (``disarmed`` row key, status '1' at ``fire_batch``).
    4. From the firings just written, write the fired ticks, the alert rows
       (``rowkey, code``) and the alert lines.
    5. Write trade change rows and rejects.
    6. Mark the batch as finished. A finished batch isn't run again, since its outputs may have been compacted.
    """
    timeline = RuleTimeline(spark, rules_path, edits_path)
    finished = finished_batches(spark, root)

    def alerts(records: DataFrame, epoch: int, pool: ThreadPoolExecutor) -> None:
        ticks = records.where(F.col("reason").isNull()).select(*D.with_late(records, TICK_COLUMNS))
        candidates = timeline.candidates()
        prior = read_fire_state(spark, root, epoch - 1)
        replay = Replay(ticks, timeline.rules, timeline.edits, prior, candidates, copies=True)
        pending = []
        try:
            # Most batches of a live feed match nothing: then the firing search
            # is skipped and no firing is written.
            firings = replay.firings if not replay.pairs.isEmpty() else spark.createDataFrame([], FIRING_SCHEMA)
            write_epoch(firings, table(root, "firings"), epoch)
            firings = spark.read.parquet(os.path.join(table(root, "firings"), f"{EPOCH}={epoch}"))
            state = last_firings(prior.unionByName(firings.select(prior.columns)))
            pending.append(pool.submit(write_epoch, state, table(root, "fire_state"), epoch))
            write_epoch(replay.fired_by(firings.select(prior.columns)), table(root, "fired"), epoch)
            fired = spark.read.parquet(os.path.join(table(root, "fired"), f"{EPOCH}={epoch}"))
            pending.append(pool.submit(write_epoch, alert_results(fired), table(root, "alerts"), epoch))
            alert_lines(fired).select("line").write.mode("overwrite").option("lineSep", "\n").text(
                os.path.join(table(root, "alert_lines"), f"{EPOCH}={epoch}"))
            for future in pending:
                future.result()
        finally:
            for future in pending:
                future.exception()
            replay.release()

    def handle(records: DataFrame, epoch: int) -> None:
        if epoch in finished:
            return
        records = records.persist()
        try:
            # Outputs that do not depend on each other are written as
            # concurrent jobs; the batch ends when every write is done.
            with ThreadPoolExecutor(max_workers=4) as pool:
                pending = [pool.submit(alerts, records, epoch, pool)]
                if store_trades:
                    pending.append(pool.submit(_trade_outputs, records, root, epoch))
                for future in pending:
                    future.result()
            write_epoch(spark.createDataFrame([(epoch,)], "batch long").coalesce(1), table(root, "finished"), epoch)
            finished.add(epoch)
        finally:
            records.unpersist()
    return handle


def rule_refresh_handler(spark: SparkSession, root: str, rules_path: str, edits_path: str):
    """Write which rule each code of a micro-batch of classified records uses, re-reading rules and edits first."""
    timeline = RuleTimeline(spark, rules_path, edits_path)

    def handle(records: DataFrame, epoch: int) -> None:
        ticks = records.where(F.col("reason").isNull()).select(*TICK_COLUMNS)
        write_epoch(rule_refresh(ticks, timeline.candidates()), table(root, "rules_used"), epoch)
    return handle


def read_rules_used(spark: SparkSession, root: str) -> DataFrame:
    """One row per batch and code; of a batch that came in parts, the rule that its last part used."""
    used = spark.read.parquet(table(root, "rules_used"))
    rest = [c for c in used.columns if c not in ("batch_id", "code", EPOCH)]
    return used.groupBy("batch_id", "code").agg(F.max_by(F.struct(*rest), EPOCH).alias("r")).select("batch_id", "code", "r.*")


def classified(stream: DataFrame) -> DataFrame:
    """Decode a record stream inside the streaming plan: built once, run per micro-batch.

    Payloads are only kept where a quarantine needs them, since batches are cached.
    """
    if "received" in stream.columns:
        stream = D.by_receipt(stream)
    rejected = F.col("reason").isNotNull() | F.col("time").isNull()
    return D.classify_records(stream).withColumn("value", F.when(rejected, F.col("value")))


def init_alert_tables(spark: SparkSession, root: str) -> None:
    init_table(spark, table(root, "firings"), FIRING_SCHEMA)
    init_table(spark, table(root, "fire_state"), FIRING_SCHEMA)


def read_fire_state(spark: SparkSession, root: str, epoch: int) -> DataFrame:
    """The last disarm of each rule row per code after micro-batch ``epoch``.

    Each micro-batch writes this small table from the previous one and its
    own firings, so a batch reads one table sized by the rule rows that ever fired
    rather than the whole firing history. Micro-batch ids are consecutive, and
    a query whose checkpoint starts over begins again from the empty state.
    """
    path = os.path.join(table(root, "fire_state"), f"{EPOCH}={epoch}")
    if epoch < 0:
        path = os.path.join(table(root, "fire_state"), f"{EPOCH}=-1")
    return spark.read.schema(FIRING_SCHEMA).parquet(path)


def read_fired(spark: SparkSession, root: str) -> DataFrame:
    """Every fired tick, one row per record."""
    fired = spark.read.parquet(table(root, "fired"))
    return fired.select(*D.with_late(fired, MATCH_COLUMNS)).distinct()


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts table: one row per fired trade key."""
    return spark.read.parquet(table(root, "alerts")).select("rowkey", "code").distinct()


def read_alert_lines(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.option("lineSep", "\n").text(table(root, "alert_lines"))


def read_rules_now(spark: SparkSession, root: str, rules_path: str, edits_path: str) -> DataFrame:
    """The rule table as the loop leaves it: base rows, all edits and every disarm written.

    The firings table holds the disarm change rows; they are merged with the
    base rows and edits, each in its place in time.
    """
    firings = spark.read.parquet(table(root, "firings"))
    return rules_with_disarms(spark.read.parquet(rules_path), spark.read.parquet(edits_path), firings)
