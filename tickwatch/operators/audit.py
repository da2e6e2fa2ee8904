"""Audit of a feed: what each broker partition lost, repeated or sent in a form that doesn't decode.

There are only a few partitions, so nothing is grouped by them until it has been counted: deliveries per record, then
records per payload. Both counts start where the records are read, so copies of one payload never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwatch.operators.decode import BAD_NUMBER, MALFORMED, MISSING_CODE, classify_records
from tickwatch.schemas import RECORD_ID

PARTITION = RECORD_ID[:2]


def feed_audit(messages: DataFrame) -> DataFrame:
    """One row per topic and partition: ``deliveries`` (rows), ``records`` (distinct offsets), the offset range and how many are
    ``missing`` in it, how many decoded records were ``resent`` (equal payload, smaller offset), and the counts by outcome.
    """
    # Decoding carries the payload text along, and a decoded payload is valid text, so its digest identifies it.
    found = classify_records(messages).select(*RECORD_ID, "reason", F.when(F.col("reason").isNull(), F.sha2("value", 256)).alias("payload"))
    records = found.groupBy(*RECORD_ID, "reason", "payload").agg(F.count("*").alias("deliveries"))
    payloads = records.groupBy(*PARTITION, "reason", "payload").agg(
        F.count("*").alias("n"), F.sum("deliveries").alias("deliveries"), F.min("offset").alias("first"), F.max("offset").alias("last"))

    def total(condition, value="n"):
        return F.coalesce(F.sum(F.when(condition, F.col(value) if isinstance(value, str) else value)), F.lit(0))

    counts = payloads.groupBy(*PARTITION).agg(
        F.sum("deliveries").alias("deliveries"), F.sum("n").alias("records"), F.min("first").alias("first_offset"),
        F.max("last").alias("last_offset"), total(F.col("reason").isNull(), F.col("n") - 1).alias("resent"),
        total(F.col("reason").isNull()).alias("decoded"),
        *[total(F.col("reason") == reason).alias(reason) for reason in (MALFORMED, MISSING_CODE, BAD_NUMBER)])
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")
    return counts.select(*PARTITION, "deliveries", "records", "first_offset", "last_offset", missing.alias("missing"), "resent",
                         "decoded", MALFORMED, MISSING_CODE, BAD_NUMBER)
