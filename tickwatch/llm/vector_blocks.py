"""Let blocks of a vector table answer questions, one block in memory at a time.

Rows and questions carry the ``block`` that they go to. A task reads a block's rows
first and keeps them; the questions then stream past. So the memory of a task is bounded by the size of a
block, however many questions a block is asked.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Blocks of a small table, so that a cluster shares the work.
BLOCKS = 16
#: Rows that a block is meant to hold. Questions are sent to every block that may answer, so few large blocks are best.
BLOCK_ROWS = 200_000
#: Questions that a block answers at a time.
QUESTIONS = 512


def block_count(rows: int) -> int:
    return max(BLOCKS, math.ceil(rows / BLOCK_ROWS))


def finite(vector: str) -> Column:
    """Whether a vector is there, has components, and none of them is null or not finite."""
    return F.expr(f"`{vector}` is not null and size(`{vector}`) > 0 and "
                  f"forall(`{vector}`, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")


def padded(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Vectors of one length: shorter ones end in zeros, which changes no product or norm."""
    missing = F.array_repeat(F.lit(0).cast("float"), F.lit(dimensions) - F.size("vector"))
    return vectors.withColumn("vector", F.when(F.size("vector") == dimensions, F.col("vector")).otherwise(
        F.concat("vector", missing)))


def once_each(questions: DataFrame) -> DataFrame:
    """One question for each ``id``; of repeated ids, the row with the smallest values asks."""
    rest = [c for c in questions.columns if c != "id"]
    return questions.groupBy("id").agg(F.min(F.struct(*rest)).alias("q")).select("id", *[F.col(f"q.{c}").alias(c) for c in rest])


def matrix(column: pa.Array) -> np.ndarray:
    """A column of lists of one length as the rows of a matrix."""
    flat = column.combine_chunks().flatten() if isinstance(column, pa.ChunkedArray) else column.flatten()
    return flat.to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[int, bool, pa.RecordBatch]]:
    """Slices of a batch in which ``block`` and ``asks`` stay the same."""
    block, asks = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "asks"))
    cuts = np.flatnonzero((np.diff(block) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
    for start, end in zip([0, *cuts], [*cuts, len(batch)]):
        if end > start:
            yield int(block[start]), bool(asks[start]), batch.slice(start, end - start)


def ask_blocks(rows: DataFrame, questions: DataFrame, blocks: int, build: Callable, answer: Callable, schema: str) -> DataFrame:
    """The answers of all blocks to the questions sent to them.

    ``build(table)`` makes what a block is searched with from its rows, and ``answer(built, batch)`` returns a
    record batch for a batch of questions. Columns that only one side has are null on the other.
    """
    def work(batches):
        block, held, built = None, [], None
        for batch in batches:
            for number, asks, part in _runs(batch):
                if number != block:
                    block, held, built = number, [], None
                if not asks:
                    held.append(part)
                    continue
                if held:
                    built, held = build(pa.Table.from_batches(held)), []
                if built is not None:
                    for start in range(0, len(part), QUESTIONS):
                        yield answer(built, part.slice(start, QUESTIONS))

    both = rows.withColumn("asks", F.lit(False)).unionByName(questions.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    return both.repartition(blocks, "block").sortWithinPartitions("block", "asks").mapInArrow(work, schema)


def best_rows(found: DataFrame, keys: list[str], k: int) -> DataFrame:
    """The ``k`` best rows for each key by ``score``, ties by the smaller ``found_id``, numbered in ``rank``.

    Blocks have already cut their answers, so a key has few rows here.
    """
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def leading(group: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` best entries of every group, ties by the smaller id."""
    order = np.lexsort((ids, -score, group))
    new = np.flatnonzero(np.diff(group[order], prepend=-1))
    place = np.arange(len(order)) - np.repeat(new, np.diff(np.append(new, len(order))))
    return order[place < k]
