"""Streaming sources for broker records.

``tick_stream`` reads a topic list either from a Kafka cluster (the Spark
Kafka connector must be on the classpath) or from a landing folder of Parquet
files with the broker's columns, which is also how replays and tests feed the
jobs. Read positions are kept in the query's checkpoint by Spark.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickwatch.schemas import CAPTURE_SCHEMA, MESSAGE_SCHEMA, RELAY_TOPICS, TOPICS


def topic_list(topics: str | Iterable[str] | None) -> list[str]:
    """A comma-separated topic list (or an iterable) as a list; default both tick topics."""
    if topics is None:
        return list(TOPICS)
    if isinstance(topics, str):
        return [t.strip() for t in topics.split(",") if t.strip()]
    return list(topics)


def _file_glob(path: str) -> str:
    """A folder stays as it is; a single file becomes a glob matching exactly that file."""
    if os.path.isfile(path):
        head, name = os.path.split(path)
        return os.path.join(head, f"{name[:-1]}[{name[-1]}]")
    return path


def tick_stream(spark: SparkSession, path: str | None = None, topics: str | Iterable[str] | None = None,
                source: str = "files", max_files_per_trigger: int | None = None,
                kafka_options: dict | None = None, schema: StructType = MESSAGE_SCHEMA) -> DataFrame:
    """Unbounded DataFrame of broker records for the listed topics, with the broker's columns.

    ``source="files"`` reads Parquet files under ``path`` (new files are picked
    up as they land); ``source="kafka"`` subscribes through the Kafka connector
    with ``kafka_options`` (e.g. ``kafka.bootstrap.servers``). Files of a relayed
    feed have the columns of ``CAPTURE_SCHEMA``.
    """
    names = topic_list(RELAY_TOPICS if topics is None and schema is CAPTURE_SCHEMA else topics)
    if source == "kafka":
        reader = spark.readStream.format("kafka").option("subscribe", ",".join(names))
        for key, value in (kafka_options or {}).items():
            reader = reader.option(key, value)
        return reader.load().select(*[f.name for f in MESSAGE_SCHEMA.fields])
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(_file_glob(path)).where(F.col("topic").isin(names))


def union_feeds(feeds: Iterable[DataFrame]) -> DataFrame:
    """Union several record streams by column name, keeping every record."""
    return reduce(DataFrame.unionByName, list(feeds))


def per_topic_union(spark: SparkSession, path: str, topics: str | Iterable[str] | None = None,
                    **options) -> DataFrame:
    """One stream per topic, unioned: the same records as one subscription to all of them."""
    return union_feeds(tick_stream(spark, path, [t], **options) for t in topic_list(topics))
