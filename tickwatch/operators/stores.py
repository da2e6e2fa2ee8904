"""Keyed tick stores: arrivals, trades and markers, and their cell view.

A keyed store row is the keyed merge of every write to its row key (the
latest non-null value of each field wins). Writes are ordered by broker
record identity ``(topic, partition, offset)``, with the token position
appended when payloads are split.

* Arrivals: every decoded tick under ``code + '_' + arrival second``.
* Trades: ticks with strictly positive lots and a time, under
  ``code + '_' + delivery date + ' ' + time``. Filtering comes before merging,
  so a zero-volume tick never overwrites a trade.
* Markers: a constant cell ``test='1'`` per arrival key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.functions.keys import arrival_key, trade_key, utc_date
from tickwatch.functions.numbers import fixed_text
from tickwatch.operators.merge import keyed_merge, remerge
from tickwatch.schemas import COLUMN_TO_WIRE, RECORD_ID, TICK_FAMILY, TICK_VALUES

STORE_COLUMNS = ["rowkey"] + TICK_VALUES


def record_order(with_pos: bool = False) -> Column:
    """Write order of a tick: its broker record identity (topic compared as text)."""
    parts = [F.col(c) for c in RECORD_ID] + ([F.col("pos")] if with_pos else [])
    return F.struct(*parts)


def arrival_key_column() -> Column:
    """The arrival key of a tick row (``code`` and ``ingest_ts``)."""
    return arrival_key(F.col("code"), F.col("ingest_ts"))


def arrival_keyed(ticks: DataFrame) -> DataFrame:
    """Each tick's identity, code and arrival key ``rowkey``."""
    return ticks.select(*RECORD_ID, "code", arrival_key(F.col("code"), F.col("ingest_ts")).alias("rowkey"))


def trade_keyed(ticks: DataFrame) -> DataFrame:
    """Ticks with a time, with their trade key ``rowkey``."""
    return ticks.where(F.col("time").isNotNull()).select(
        *RECORD_ID, "code", trade_key(F.col("code"), F.col("ingest_ts"), F.col("time")).alias("rowkey"))


def traded_filter(ticks: DataFrame) -> DataFrame:
    """Ticks reporting traded volume: lots strictly positive."""
    return ticks.where(F.col("lots") > 0)


def trade_writes(ticks: DataFrame, with_pos: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Writes to the trades table: traded ticks with a time, keyed, with order, trade date and the columns to ``keep``."""
    traded = traded_filter(ticks).where(F.col("time").isNotNull())
    return traded.select(trade_key(F.col("code"), F.col("ingest_ts"), F.col("time")).alias("rowkey"),
                         *TICK_VALUES, utc_date(F.col("ingest_ts")).alias("trade_date"),
                         record_order(with_pos).alias("write_order"), *keep)


def merge_ticks(writes: DataFrame, key_expr: Column, with_pos: bool = False) -> DataFrame:
    """Keyed merge of tick writes under ``key_expr``: one row per key, ``STORE_COLUMNS``."""
    keyed = writes.withColumn("rowkey", key_expr)
    return keyed_merge(keyed, ["rowkey"], TICK_VALUES, record_order(with_pos)).select(*STORE_COLUMNS)


def keyed_trade_merge(ticks: DataFrame) -> DataFrame:
    """All ticks with a time merged under their trade key, with no volume filter."""
    timed = ticks.where(F.col("time").isNotNull())
    return merge_ticks(timed, trade_key(F.col("code"), F.col("ingest_ts"), F.col("time")))


def arrival_log(ticks: DataFrame, with_pos: bool = False) -> DataFrame:
    """The arrivals table: every tick merged under its arrival key."""
    return merge_ticks(ticks, arrival_key(F.col("code"), F.col("ingest_ts")), with_pos)


def traded_tick_upsert(ticks: DataFrame, with_pos: bool = False) -> DataFrame:
    """The trades table: traded ticks with a time merged under their trade key."""
    traded = traded_filter(ticks).where(F.col("time").isNotNull())
    return merge_ticks(traded, trade_key(F.col("code"), F.col("ingest_ts"), F.col("time")), with_pos)


def arrival_marker(ticks: DataFrame) -> DataFrame:
    """One marker row ``(rowkey, test='1')`` per distinct arrival key."""
    return (ticks.select(arrival_key(F.col("code"), F.col("ingest_ts")).alias("rowkey")).distinct()
            .withColumn("test", F.lit("1")))


def compact_trades(writes: DataFrame, previous: DataFrame | None = None) -> DataFrame:
    """Compacted trades: one row per ``(trade_date, rowkey)``, each field with its winning order.

    ``writes`` are rows of ``trade_writes``. ``previous`` is an earlier
    compaction; merging it with newer writes equals one compaction of all.
    """
    keys = ["trade_date", "rowkey"]
    if previous is None:
        return keyed_merge(writes, keys, TICK_VALUES, F.col("write_order"), keep_order=True)
    return remerge(previous, writes, keys, TICK_VALUES, F.col("write_order"))


def tick_cells(store: DataFrame, family: str = TICK_FAMILY, as_bytes: bool = False) -> DataFrame:
    """A tick store as keyed-store cells: ``rowkey, family, qualifier, value``.

    One cell per row key and non-null field, qualifiers named as on the wire;
    decimals as text with exactly eight places, lots as a plain integer. With
    ``as_bytes`` the values are the UTF-8 bytes of that text (BINARY), as a
    byte-oriented store holds them.
    """
    cells = [F.struct(F.lit("rowkey").alias("q"), F.col("rowkey").alias("v"))]
    for col in TICK_VALUES:
        text = fixed_text(F.col(col)) if col in ("close", "pct_change", "turnover_rate") else F.col(col).cast("string")
        cells.append(F.struct(F.lit(COLUMN_TO_WIRE[col]).alias("q"), text.alias("v")))
    exploded = store.select("rowkey", F.explode(F.array(*cells)).alias("c"))
    value = F.encode(F.col("c.v"), "UTF-8") if as_bytes else F.col("c.v")
    return (exploded.where(F.col("c.v").isNotNull())
            .select("rowkey", F.lit(family).alias("family"), F.col("c.q").alias("qualifier"), value.alias("value")))
