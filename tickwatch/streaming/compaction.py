"""Merge what the alert loop has written batch by batch into one compact copy of each table.

The job may run while the loop goes on. It takes the batches that are finished without a gap since the
last compaction, merges them with the earlier compact copy into new folders, and puts these in force
through the manifest in one step. Readers then leave out the batch folders that are merged; ``retired_folders`` names
those that can be deleted. The loop itself never reads merged outputs: what it needs to know of earlier firings
is in the state that each batch hands to the next.

An interrupted run leaves unused folders behind and changes nothing else.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.functions.numbers import fixed_text
from tickwatch.operators import stores as S
from tickwatch.plans.replay import FIRING_SCHEMA, rules_with_disarms
from tickwatch.schemas import RECORD_ID, RULE_COLUMNS
from tickwatch.sources.manifest import Manifest
from tickwatch.streaming.jobs import EPOCH, finished_batches, table

#: Compact tables, and the loop's outputs that they are merged from.
ALERTS, TRADES, RULES, REJECTS = "alerts", "trades", "rules", "rejects"
SOURCES = {ALERTS: "alerts", TRADES: "trade_changes", RULES: "firings", REJECTS: "rejects"}
#: Other outputs, which hold the same facts in another form.
DERIVED = ["fired", "alert_lines", "fire_state"]


def latest_disarms(firings: DataFrame) -> DataFrame:
    """The last disarm of every rule row; earlier ones can't win against it."""
    rest = [f.split()[0] for f in FIRING_SCHEMA.split(", ") if not f.startswith("disarmed")]
    return firings.groupBy("disarmed").agg(F.max(F.struct("fire_batch", *[c for c in rest if c != "fire_batch"])).alias("f")).select(
        *[f"f.{c}" for c in rest], "disarmed")


def _merged(name: str, new: DataFrame, old: DataFrame | None) -> DataFrame:
    """One compact table from the rows of new batches and the earlier compact copy."""
    if name == TRADES:
        return S.compact_trades(new, old)
    columns = {ALERTS: ["rowkey", "code"], RULES: [f.split()[0] for f in FIRING_SCHEMA.split(", ")],
               REJECTS: [*RECORD_ID, "value", "reason"]}[name]
    rows = new.select(*columns) if old is None else new.select(*columns).unionByName(old.select(*columns))
    return latest_disarms(rows) if name == RULES else rows.distinct()


def _in_force(spark: SparkSession, root: str) -> dict[str, tuple[str, int]]:
    """Folder and last merged batch of each compact table."""
    return {name: (folder, merged_to) for name, folder, merged_to in Manifest(spark, table(root, "manifest")).entries()}


def _parts(spark: SparkSession, root: str, name: str) -> tuple[DataFrame | None, DataFrame, int]:
    """The compact copy if there is one, all batches after it, and the last batch that it holds."""
    folder, merged_to = _in_force(spark, root).get(name, (None, -1))
    later = spark.read.parquet(table(root, SOURCES[name])).where(F.col(EPOCH) > merged_to)
    return spark.read.parquet(folder) if folder else None, later, merged_to


def compact_alert_store(spark: SparkSession, root: str) -> int:
    """Merge all finished batches that no compaction holds yet; returns the last merged batch (-1: none yet).

    Batches finish in order, so the first one that is missing ends the run; it and those after it are left alone.
    """
    finished = finished_batches(spark, root)
    done = max((merged_to for _, merged_to in _in_force(spark, root).values()), default=-1)
    last = done
    while last + 1 in finished:
        last += 1
    if last == done:
        return done
    folder = os.path.join(root, "compact", uuid.uuid4().hex[:12])
    entries = []
    for name in SOURCES:
        old, later, _ = _parts(spark, root, name)
        merged = _merged(name, later.where(F.col(EPOCH) <= last), old)
        writer = merged.write.partitionBy("trade_date") if name == TRADES else merged.write
        writer.parquet(os.path.join(folder, name))
        entries.append((name, os.path.join(folder, name), last))
    Manifest(spark, table(root, "manifest")).publish(entries)
    return last


def retired_folders(spark: SparkSession, root: str) -> list[str]:
    """Batch folders that can be deleted: all merged ones but the last, whose state the loop may still need."""
    merged_to = min((to for _, to in _in_force(spark, root).values()), default=0)
    return [os.path.join(table(root, name), f"{EPOCH}={batch}") for name in [*SOURCES.values(), *DERIVED] for batch in range(merged_to)]


def read_store(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A table of the alert store: its compact copy merged with all later batches, or as it is if there are none."""
    old, later, _ = _parts(spark, root, name)
    return old if old is not None and later.isEmpty() else _merged(name, later, old)


def _cells(store: str, rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row for each row key and non-null field, values as text."""
    def text(c: str):
        return fixed_text(F.col(c)) if dict(rows.dtypes)[c].startswith("decimal") else F.col(c).cast("string")

    cells = F.array(*[F.struct(F.lit(c).alias("qualifier"), text(c).alias("value")) for c in columns])
    return rows.select(F.lit(store).alias("store"), "rowkey", F.explode(cells).alias("cell")).select(
        "store", "rowkey", "cell.*").where(F.col("value").isNotNull())


def alert_store_cells(spark: SparkSession, root: str, rules_path: str, edits_path: str) -> DataFrame:
    """Alerts, trades and the rule table with all edits and disarms, as cells: ``store, rowkey, qualifier, value``."""
    rules = rules_with_disarms(spark.read.parquet(rules_path), spark.read.parquet(edits_path), read_store(spark, root, RULES))
    return (_cells(ALERTS, read_store(spark, root, ALERTS), ["rowkey", "code"])
            .unionAll(_cells(TRADES, read_store(spark, root, TRADES), S.STORE_COLUMNS))
            .unionAll(_cells(RULES, rules, RULE_COLUMNS)))
