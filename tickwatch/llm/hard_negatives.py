"""Mine hard negatives: rows of another label that score close below an anchor's positives.

Scores are inner products of integer vectors, so they are exact. Each block of rows is searched by Fagin's threshold
algorithm. It has one sorted list for each dimension. They are read from their ends inwards, and
every row met is scored in full. What an unseen row could score at most follows from the values that the lists have
come to, at the end that the sign of the anchor's component asks for. An anchor is done once this threshold falls strictly below the
k-th score of each of its windows, or below a window that has fewer rows.

Defined cases: rows without label or with a vector that is null, empty, or holds a null or non-finite component take
no part; a vector shorter than the longest counts as ending in zeros; of rows that repeat an anchor's id one asks,
while all count as candidates for others; no positive, or nothing within its window, gives no row; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.vector_blocks import ask_blocks, best_rows, block_count, finite, leading, matrix, once_each, padded

POSITIVES, NEGATIVES = 5, 10
#: A negative's score is between so many hundredths of the positive's score.
LEAST, MOST = 30, 90
#: A component ``x`` becomes the integer ``floor(SCALE * x)``.
SCALE = 256

#: Scores held at once while a block answers.
SCORES = 1 << 21
FIRST_DEPTH = 16
NONE = -np.inf


class SortedLists:
    """A block's rows with one sorted list for each dimension."""

    def __init__(self, table: pa.Table):
        values = matrix(table.column("vector"))
        size = len(values)
        ends = np.minimum(np.arange(size), np.arange(size)[::-1])
        met = np.full(size, size)  # how deep any list is read, from either end, when the row is met
        self.lists = np.empty_like(values)
        for i in range(values.shape[1]):
            order = np.argsort(values[:, i], kind="stable")
            self.lists[:, i] = values[order, i]
            met[order] = np.minimum(met[order], ends)
        order = np.argsort(met, kind="stable")
        self.met, self.values = met[order], values[order]
        self.ids, self.labels = (table.column(c).to_numpy()[order] for c in ("id", "label"))

    def threshold(self, anchors: np.ndarray, depth: int) -> np.ndarray:
        """The most that a row can score which no list has shown within ``depth`` of the anchor's end."""
        high, low = self.lists[len(self.lists) - depth].astype(float), self.lists[depth - 1].astype(float)
        return np.maximum(anchors, 0) @ high + np.minimum(anchors, 0) @ low

    def search(self, anchors: np.ndarray, ids: np.ndarray, labels: np.ndarray, same: bool,
               low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` best rows for each anchor and window: anchor, window, row id and score.

        ``low`` and ``high`` bound each anchor's windows. With ``same`` only rows of the anchor's label
        count, else only those of other labels.
        """
        top = np.full((*low.shape, k), NONE)
        found, active, depth, start = [], np.arange(len(anchors)), FIRST_DEPTH, 0
        while len(active) and start < len(self.ids):
            end = int(np.searchsorted(self.met, depth))
            step = max(1, SCORES // (len(active) * low.shape[1]))
            for first in range(start, end, step):
                rows = slice(first, min(first + step, end))
                score = anchors[active] @ self.values[rows].astype(float).T
                fits = ((labels[active, None] == self.labels[rows]) == same) & (ids[active, None] != self.ids[rows])
                for w in range(low.shape[1]):
                    inside = np.where(fits & (score >= low[active, w, None]) & (score <= high[active, w, None]), score, NONE)
                    kept = np.concatenate([top[active, w], inside], axis=1)
                    top[active, w] = np.partition(kept, -k, axis=1)[:, -k:]
                    a, r = np.nonzero((inside >= top[active, w].min(axis=1)[:, None]) & (inside > NONE))
                    found.append((active[a], np.full(len(a), w), self.ids[rows][r], inside[a, r]))
            start = end
            if start < len(self.ids):
                needed = np.maximum(top[active].min(axis=2), low[active]).min(axis=1)
                active = active[self.threshold(anchors[active], min(depth, len(self.ids))) >= needed]
            depth *= 2
        anchor, window, row, score = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 4
        best = leading(anchor * low.shape[1] + window, score, row, k)
        return anchor[best], window[best], row[best], score[best]


def _questions(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return (matrix(batch.column("vector")).astype(float), batch.column("id").to_numpy(), batch.column("label").to_numpy())


def _nearest_positives(k: int):
    def answer(lists: SortedLists, batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors, ids, labels = _questions(batch)
        edge = np.full((len(ids), 1), np.inf)
        a, _, row, score = lists.search(vectors, ids, labels, True, -edge, edge, k)
        return pa.RecordBatch.from_arrays([pa.array(ids[a]), pa.array(row.astype(np.int64)), pa.array(score.astype(np.int64))],
                                          ["anchor_id", "found_id", "score"])
    return answer


def _negatives(k: int, least: int, most: int):
    def answer(lists: SortedLists, batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors, ids, labels = _questions(batch)
        positives = batch.column("positives")
        size = np.diff(positives.offsets.to_numpy())
        entry = positives.flatten()
        row, place = np.repeat(np.arange(len(ids)), size), np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        shape = (len(ids), int(size.max(initial=1)))
        # A missing positive has an empty window.
        low, high = np.full(shape, np.inf), np.full(shape, NONE)
        positive, score = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
        positive[row, place], score[row, place] = (entry.field(i).to_numpy() for i in range(2))
        low[row, place] = -((-least * score[row, place]) // 100)
        high[row, place] = (most * score[row, place]) // 100
        a, w, found, value = lists.search(vectors, ids, labels, False, low, high, k)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids[a]), pa.array(positive[a, w]), pa.array(score[a, w]), pa.array(found.astype(np.int64)),
             pa.array(value.astype(np.int64))], ["anchor_id", "positive_id", "positive_score", "found_id", "score"])
    return answer


def hard_negatives(table: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least: int = LEAST, most: int = MOST, scale: int = SCALE) -> DataFrame:
    """For each anchor and positive: ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``table`` has ``id`` (long), ``vector`` and ``label``; the condition ``anchors`` picks the rows that ask. Scores
    are exact as long as sums of products of scaled components stay below 2^53.
    """
    usable = table.select("id", "vector", F.col("label").cast("long").alias("label")).where(F.col("label").isNotNull() & finite("vector"))
    largest = F.max(F.greatest(F.array_max("vector"), -F.array_min("vector")).cast("double"))
    size, dimensions, largest = usable.agg(F.count("*"), F.max(F.size("vector")), largest).first()
    blocks, kind = block_count(size), "int" if (largest or 0) * scale < 2 ** 31 - 1 else "bigint"
    rows = padded(usable, dimensions or 1).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast(kind)))
    asking = once_each(rows.where(anchors))
    everywhere = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    found = ask_blocks(dealt, asking.select("*", everywhere), blocks, SortedLists, _nearest_positives(positives),
                       "anchor_id long, found_id long, score long")
    chosen = best_rows(found, ["anchor_id"], positives).groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("found_id", "score")).alias("positives"))
    found = ask_blocks(dealt, asking.join(chosen, "id").select("*", everywhere), blocks, SortedLists,
                       _negatives(negatives, least, most),
                       "anchor_id long, positive_id long, positive_score long, found_id long, score long")
    return best_rows(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))
