"""Warnings about instruments whose ticks stop coming, since their alerts can't fire then."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.operators.silence import HEARD_SCHEMA, heard, silences
from tickwatch.streaming.jobs import EPOCH, init_table, table, write_epoch

WARNING_SCHEMA = "code string, silent_from timestamp"


def init_silence_tables(spark: SparkSession, root: str) -> None:
    """Give the job's tables an empty first part, so that they can be read from the start."""
    init_table(spark, table(root, "heard"), HEARD_SCHEMA)
    init_table(spark, table(root, "warnings"), WARNING_SCHEMA)


def silence_handler(spark: SparkSession, root: str, rules_path: str, minutes: int = 30):
    """Note when codes were heard in each micro-batch of classified records, and warn of those silent since ``minutes``.

    The clock is the latest tick of the batch, so a warning needs no tick of the silent code itself. A batch that is
    run again reads only what earlier batches wrote, and so repeats its own warnings and no others. Only
    the sessions from the last one before the batch's first tick are looked at.
    """
    def handle(batch: DataFrame, epoch: int) -> None:
        ticks = batch.where(F.col("reason").isNull()).select("code", "ingest_ts").persist()
        try:
            write_epoch(heard(ticks, minutes), table(root, "heard"), epoch)
            first, now = ticks.agg(F.unix_micros(F.min("ingest_ts")), F.unix_micros(F.max("ingest_ts"))).first()
        finally:
            ticks.unpersist()
        warned = spark.read.schema(WARNING_SCHEMA + f", {EPOCH} int").parquet(table(root, "warnings")).where(F.col(EPOCH) < epoch)
        if now is None:
            write_epoch(warned.drop(EPOCH).limit(0), table(root, "warnings"), epoch)
            return
        known = spark.read.schema(HEARD_SCHEMA + f", {EPOCH} int").parquet(table(root, "heard")).where(F.col(EPOCH) <= epoch)
        since = known.where(F.unix_micros("session") < first).agg(F.unix_micros(F.max("session"))).first()[0]
        recent = known.where(F.unix_micros("session") >= (first if since is None else since))
        found = silences(recent, spark.read.parquet(rules_path), minutes, F.timestamp_micros(F.lit(now)))
        write_epoch(found.select("code", "silent_from").join(warned, ["code", "silent_from"], "left_anti"), table(root, "warnings"), epoch)
    return handle


def read_silences(spark: SparkSession, root: str, rules_path: str, minutes: int = 30) -> DataFrame:
    """All silences by what is known now. Late ticks may have ended some that were warned of."""
    return silences(spark.read.schema(HEARD_SCHEMA).parquet(table(root, "heard")), spark.read.parquet(rules_path), minutes)
