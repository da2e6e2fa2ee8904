"""Batch jobs that write tables.

Each job reads its inputs, runs the operators and overwrites its output
folder, so a rerun over the same input leaves the same table. Tables are
Parquet folders; a deployment with a table format that supports
``MERGE INTO`` can replace ``write_table``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.functions.keys import utc_date
from tickwatch.operators import rules as R
from tickwatch.operators import stores as S
from tickwatch.operators.bars import trade_bars, usable_time
from tickwatch.operators.decode import by_receipt, tick_decode, tick_rejects
from tickwatch.operators.words import word_count, word_count_lines


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Overwrite ``path`` with ``df`` as Parquet (partitioned when asked); returns the path."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def quarantine_rejects(spark: SparkSession, messages: DataFrame, path: str) -> DataFrame:
    """Write the records that do not decode, with their reason, and read them back."""
    write_table(tick_rejects(messages), path)
    return spark.read.parquet(path)


def store_arrivals(spark: SparkSession, messages: DataFrame, path: str) -> DataFrame:
    """Write every tick by arrival key to the arrivals table at ``path``; returns the rows read back."""
    return spark.read.parquet(write_table(S.arrival_log(tick_decode(messages, distinct=False)), os.path.join(path, "writer=log")))


def store_markers(spark: SparkSession, messages: DataFrame, path: str) -> DataFrame:
    """Write one marker per arrival key to the arrivals table at ``path``; returns the markers read back."""
    return spark.read.parquet(write_table(S.arrival_marker(tick_decode(messages, distinct=False)), os.path.join(path, "writer=marker")))


def read_arrivals(spark: SparkSession, path: str) -> DataFrame:
    """The arrivals table that ``store_arrivals`` and ``store_markers`` share: one row per key, values and marker."""
    parts = spark.read.option("mergeSchema", True).parquet(path).drop("writer")
    return parts.groupBy("rowkey").agg(*[F.first(c, ignorenulls=True).alias(c) for c in parts.columns if c != "rowkey"])


def store_trades(spark: SparkSession, messages: DataFrame, path: str) -> DataFrame:
    """Write the trades table (traded ticks by trade key) and read it back."""
    write_table(S.traded_tick_upsert(tick_decode(messages, distinct=False)), path)
    return spark.read.parquet(path)


def write_trade_changes(messages: DataFrame, path: str) -> str:
    """Write trade writes as change files, one folder per trade date, as a stream would leave them."""
    return write_table(S.trade_writes(tick_decode(messages, distinct=False)), path, ["trade_date"])


def compact_trade_changes(spark: SparkSession, changes_path: str, out_path: str,
                          previous_path: str | None = None) -> DataFrame:
    """Rewrite trade change files (plus an earlier compaction) into one table partitioned by trade date.

    Each field keeps its winning write order, so a later compaction can
    include this one. The output folder is overwritten, so reruns are safe.
    """
    writes = spark.read.parquet(changes_path)
    previous = spark.read.parquet(previous_path) if previous_path else None
    write_table(S.compact_trades(writes, previous), out_path, ["trade_date"])
    return spark.read.parquet(out_path)


def write_receipts(spark: SparkSession, captures: DataFrame, path: str) -> list[str]:
    """Write the trade writes of a relayed feed as change files, one folder per date of receipt; returns these in order."""
    ticks = tick_decode(by_receipt(captures), distinct=False)
    writes = S.trade_writes(ticks, keep=("ingest_ts",)).withColumn("received_date", utc_date(F.col("ingest_ts")))
    write_table(writes, path, ["received_date"])
    dates = spark.read.parquet(path).select("received_date").distinct().collect()
    return [os.path.join(path, f"received_date={date}") for date in sorted(r["received_date"] for r in dates)]


def build_bars(spark: SparkSession, messages: DataFrame, path: str, minutes: int) -> DataFrame:
    """Store the trades of a feed under ``path``, those without a usable time also in quarantine, and return the price bars."""
    stored = spark.read.parquet(write_table(S.compact_trades(S.trade_writes(tick_decode(messages, distinct=False))),
                                            os.path.join(path, "trades")))
    write_table(stored.where(~usable_time(F.col("time"))), os.path.join(path, "quarantine"))
    return trade_bars(stored, minutes)


def upsert_rules(spark: SparkSession, rules: DataFrame, edits: DataFrame, path: str) -> DataFrame:
    """Write the rule table with all edits applied and read it back."""
    write_table(R.rule_upsert(rules, edits), path)
    return spark.read.parquet(path)


def disarm_rules(spark: SparkSession, rules: DataFrame, fired_codes: DataFrame, changes_path: str) -> DataFrame:
    """Write disarms as status-only change rows, then read the rule table through them."""
    write_table(R.disarm_changes(rules, fired_codes), changes_path)
    return R.apply_disarms(rules, spark.read.parquet(changes_path))


def write_lines(lines: DataFrame, path: str) -> str:
    """Write a single text column as UTF-8 text files in a folder."""
    lines.write.mode("overwrite").option("lineSep", "\n").text(path)
    return path


def write_word_counts(lines: DataFrame, path: str) -> str:
    """Write ``(word,count)`` lines as UTF-8 text files in a folder."""
    return write_lines(word_count_lines(word_count(lines)), path)


def word_count_file(spark: SparkSession, text_path: str, out_path: str) -> DataFrame:
    """Count the words of a text file or folder and write ``(word,count)`` lines; returns them read back."""
    lines = spark.read.option("lineSep", "\n").text(text_path)
    write_word_counts(lines, out_path)
    return spark.read.option("lineSep", "\n").text(out_path)
