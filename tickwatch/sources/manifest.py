"""Which folders a stored table consists of, switched from one set to the next in one step.

A manifest is a small table to which every change adds one file. The file appears
whole or not at all, so readers see the old set of folders or the new one, never a
mixture, and a job that stops before it publishes leaves everything as it was. Folders that
a newer version no longer names stay on disk, for readers that began with an older one.

One job at a time may publish to a manifest.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "version long, name string, folder string, merged_to long"


def read_if_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The table at ``path``; an empty one if nothing has been written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


class Manifest:
    """The entries ``(name, folder, merged_to)`` in force at ``path``.

    ``merged_to`` is for tables that a stream writes in numbered batches: the folder holds all batches up to that one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def _latest(self) -> list:
        rows = read_if_written(self.spark, self.path, SCHEMA)
        return rows.join(rows.agg(F.max("version").alias("version")), "version").collect()

    def entries(self) -> list[tuple[str, str, int | None]]:
        return sorted((r["name"], r["folder"], r["merged_to"]) for r in self._latest())

    def publish(self, entries: list[tuple[str, str, int | None]]) -> None:
        """Put these entries in force, in place of all earlier ones."""
        version = max((r["version"] for r in self._latest()), default=0) + 1
        rows = [(version, *entry) for entry in entries]
        self.spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(self.path)
