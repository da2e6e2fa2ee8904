"""A trades table that can be read as it stood at an earlier instant.

Trades arrive as change files and are compacted from time to time. A late correction may have a
lower write order than what it meets, or a higher one, so the winner of a field changes as writes come in. A
compaction therefore keeps every value that won at some instant, with the instant of its receipt, and drops the
others. The manifest names the compacted folder and the change files that came after it, so an
interrupted compaction changes nothing.
"""

from __future__ import annotations

import os
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.operators.merge import keyed_merge, needed_writes
from tickwatch.operators.stores import STORE_COLUMNS
from tickwatch.schemas import TICK_VALUES
from tickwatch.sources.manifest import Manifest

KEYS = ["trade_date", "rowkey"]
#: When a write came in, and where it ranks among the writes of its key.
SEEN, ORDER = "ingest_ts", "write_order"


class TradeHistory:
    """The trades table at ``root``, with all states since its first write."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.manifest = Manifest(spark, os.path.join(root, "manifest"))

    def add(self, folders: list[str]) -> None:
        """Take in folders of change files: rows of ``trade_writes`` that keep their ``ingest_ts``."""
        known = self.manifest.entries()
        new = sorted(set(folders) - {folder for _, folder, _ in known})
        if new:
            self.manifest.publish(known + [("changes", folder, None) for folder in new])

    def writes(self) -> DataFrame:
        """Every write that some read needs, and those not compacted yet."""
        parts = [self.spark.read.parquet(folder).select(*KEYS, *TICK_VALUES, ORDER, SEEN) for _, folder, _ in self.manifest.entries()]
        return reduce(DataFrame.unionByName, parts)

    def compact(self) -> None:
        """Rewrite everything into one folder by trade date."""
        folder = os.path.join(self.root, f"compact-{uuid.uuid4().hex[:12]}")
        needed_writes(self.writes(), KEYS, TICK_VALUES, ORDER, SEEN).write.partitionBy("trade_date").parquet(folder)
        self.manifest.publish([("compact", folder, None)])

    def as_of(self, instant: Column | None = None) -> DataFrame:
        """The table as it stood at ``instant`` (default: now): per key and field the latest value received by then."""
        writes = self.writes() if instant is None else self.writes().where(F.col(SEEN) <= instant)
        return keyed_merge(writes, KEYS, TICK_VALUES, F.col(ORDER)).select("trade_date", *STORE_COLUMNS)
