"""Batch readers.

Each reader takes a path and returns a DataFrame with a fixed schema, so a
scan reads only the columns and row groups a query needs (the filters and
projections above it are pushed into the Parquet scan by the optimizer).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

MESSAGES = "tick_messages"
RULES = "alert_rules"
EDITS = "rule_edits"
TEXT_LINES = "text_lines"
CAPTURES = "tick_captures"


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table in a folder of Parquet tables."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Broker records: ``key, value, topic, partition, offset, timestamp``."""
    return spark.read.parquet(path)


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """The stored rule table, all fields as stored text."""
    return spark.read.parquet(path)


def read_edits(spark: SparkSession, path: str) -> DataFrame:
    """Rule change rows: ``edit_id, edit_ts, rowkey, code, status`` and thresholds."""
    return spark.read.parquet(path)


def read_text(spark: SparkSession, path: str) -> DataFrame:
    """A text file or folder, one row per line (``value``), line breaks removed."""
    return spark.read.option("lineSep", "\n").text(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines already held in a Parquet table with a ``value`` column."""
    return spark.read.parquet(path).select("value")
