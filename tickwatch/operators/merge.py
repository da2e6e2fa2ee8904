"""Keyed merge: what repeated writes to a keyed store leave behind.

Per key and per field, the latest write in which the field is non-null wins;
a null never clears a stored value. The merge is an aggregation with a
partial (map-side) phase, so it is independent of row order and partitioning,
repeats of a write change nothing, and merging a merged result with later
writes equals merging everything at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_non_null(value: Column, order: Column) -> Column:
    """Aggregate: ``value`` from the row with the greatest ``order`` among rows where it is non-null."""
    return F.max_by(value, F.when(value.isNotNull(), order))


def keyed_merge(writes: DataFrame, keys: Sequence[str], fields: Sequence[str], order: Column,
                keep_order: bool = False, order_suffix: str = "__w") -> DataFrame:
    """Merge change rows into one row per key.

    ``order`` ranks the writes (any orderable expression, e.g. a struct of
    record identity). With ``keep_order`` each field also keeps the order of
    its winning write (``<field><order_suffix>``), so a later merge of the
    result with newer writes stays exact.
    """
    staged = writes.select(*keys, *fields, order.alias("_order"))
    aggs = [latest_non_null(F.col(f), F.col("_order")).alias(f) for f in fields]
    if keep_order:
        aggs += [F.max(F.when(F.col(f).isNotNull(), F.col("_order"))).alias(f + order_suffix) for f in fields]
    return staged.groupBy(*keys).agg(*aggs)


def remerge(merged: DataFrame, writes: DataFrame, keys: Sequence[str], fields: Sequence[str],
            order: Column, order_suffix: str = "__w") -> DataFrame:
    """Merge an earlier ``keyed_merge(..., keep_order=True)`` result with newer change rows.

    Each stored field carries the order of its winning write, so both sides are read once, as
    one (order, value) pair per field, and the greatest pair of each field wins.
    """
    def pairs(df: DataFrame, order_of) -> DataFrame:
        return df.select(*keys, *[F.when(F.col(f).isNotNull(), F.struct(order_of(f).alias("order"), F.col(f).alias("value"))).alias(f)
                                  for f in fields])

    both = pairs(merged, lambda f: F.col(f + order_suffix)).unionByName(pairs(writes, lambda f: order))
    best = both.groupBy(*keys).agg(*[F.max(f).alias(f) for f in fields])
    return best.select(*keys, *[F.col(f)["value"].alias(f) for f in fields],
                       *[F.col(f)["order"].alias(f + order_suffix) for f in fields])


def needed_writes(writes: DataFrame, keys: Sequence[str], fields: Sequence[str], order: str, seen: str) -> DataFrame:
    """The writes that a merge as of some instant takes a value from, each with only those values.

    ``seen`` is the column with the instant at which a write counts, ``order`` the one that ranks writes. A value
    is needed unless one of higher order was there by then. Merging the result as of any instant equals
    merging all writes as of it, and applying this again changes nothing.
    """
    so_far = Window.partitionBy(*keys).orderBy(seen).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    best = writes.select("*", *[F.max(F.when(F.col(f).isNotNull(), F.col(order))).over(so_far).alias(f"_best_{f}") for f in fields])
    kept = [F.when(F.col(order) == F.col(f"_best_{f}"), F.col(f)).alias(f) for f in fields]
    needed = best.select(*keys, *kept, order, seen)
    return needed.where(F.greatest(*[F.col(f).isNotNull() for f in fields])).distinct()
