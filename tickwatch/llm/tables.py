"""Tables that the text operators read and write."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwatch.session import new_work_dir
from tickwatch.sources.tables import table_path

#: Hashed groups of ids that ``with_ids`` tells apart: two bitmaps of 4 MB.
ID_SLOTS = 1 << 25


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table: ``doc_id, text, lang, source, n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as a table in the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor costs the tasks that it ran, not
    the steps before the table.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` is in ``ids``, all columns unchanged, with hardly a text shuffled.

    Ids are joined without their texts and hashed to slots. A bitmap has the slots of ids to take, another those
    of ids to leave. Most slots are in one of them only, which settles their documents where they are read. Those of a slot in
    both are joined by their ids.
    """
    slot = F.xxhash64("doc_id").bitwiseAND(ID_SLOTS - 1)
    part, place = F.shiftright(slot, 15), slot.bitwiseAND(32767)
    ids = ids.select("doc_id").distinct()
    known = docs.select("doc_id").join(ids.withColumn("take", F.lit(True)), "doc_id", "left")
    slots = saved(known.select(part.alias("part"), place.alias("place"), "take").repartition("part").groupBy("part").agg(
        F.bitmap_construct_agg(F.when(F.col("take"), F.col("place"))).alias("take"),
        F.bitmap_construct_agg(F.when(F.col("take").isNull(), F.col("place"))).alias("leave")), "id-slots")

    def has(bits: str) -> Column:
        byte = F.substring(slots[bits], (F.shiftright(place, 3) + 1).cast("int"), F.lit(1))
        return F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), place.bitwiseAND(7).cast("int")) == 1

    found = docs.join(F.broadcast(slots), part == slots["part"]).where(has("take"))
    columns = [docs[c] for c in docs.columns]
    # As a table, because Spark would otherwise join the ids first, with all texts.
    unsettled = saved(found.where(has("leave")).select(columns), "unsettled")
    return found.where(~has("leave")).select(columns).unionAll(unsettled.join(ids, "doc_id", "left_semi").select(docs.columns))
