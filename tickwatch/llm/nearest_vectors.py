"""Find the nearest vectors by cosine, through a few random projections.

Vectors are scaled to length one, where the nearest by cosine is the nearest by distance, and projected to
``PROJECTIONS`` dimensions with normal (2-stable) weights. A pair's squared distance there, over its real squared distance, then follows
a chi-square distribution. So once the next projected neighbour is farther than ``reach`` times the k-th
real distance found so far, each true neighbour has been verified with a probability of ``CONFIDENCE`` or more.

The projections are indexed by a kd-tree. Its upper levels cut the table into cells, one or a few blocks of
rows each; every block holds the lower levels for its rows. A query first searches the block it lies in. The distance found
there tells which other cells the stopping test leaves to be visited. Within a block, leaves are taken nearest first until the test holds.

The upper levels are fitted on ``SAMPLE`` rows, as they only balance the cells; every row is indexed.

Defined cases: vectors that are null, empty, zero, or hold a null or non-finite component take no part; a vector shorter than
the longest counts as ending in zeros; of rows that repeat a query's id one asks, while all count as candidates
for others; fewer candidates than asked for are returned all; an empty table gives an empty result.
"""

from __future__ import annotations

import math
from copy import copy

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwatch.llm.tables import saved
from tickwatch.llm.vector_blocks import ask_blocks, best_rows, block_count, finite, leading, matrix, once_each, padded
from tickwatch.llm.words import mix

NEIGHBOURS = 5
PROJECTIONS = 8
CONFIDENCE = 0.95
SAMPLE = 20_000
LEAF_ROWS = 512
#: Scores this close may be ties that rounding set apart; they are compared again, exactly.
ROUNDING = 1e-9


def chi_square_quantile(p: float, freedom: int) -> float:
    """The value that a chi-square variable of an even ``freedom`` stays below with probability ``p``."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        x = (low + high) / 2
        above = math.exp(-x / 2) * sum((x / 2) ** i / math.factorial(i) for i in range(freedom // 2))
        low, high = (x, high) if 1 - above < p else (low, x)
    return high


def project(unit: np.ndarray) -> np.ndarray:
    """Projections of unit vectors; the weights depend on the number of dimensions only."""
    return unit @ np.random.default_rng(20140901).standard_normal((unit.shape[1], PROJECTIONS))


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(float)
    # Components are first brought near one, so that squares neither overflow nor vanish.
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Cells:
    """Upper levels of the kd-tree: ``2 ** levels`` cells, each a box of projections."""

    def __init__(self, sample: np.ndarray, levels: int):
        self.levels = levels
        self.axis, self.cut = np.zeros(1 << levels, int), np.zeros(1 << levels)
        self.low = np.full((1 << levels, PROJECTIONS), -np.inf)
        self.high = -self.low
        self._split(sample, 1, 0, self.low[0].copy(), self.high[0].copy())
        self.parts = np.ones(1 << levels, int)
        self.first = np.arange(1 << levels)

    def dealt(self, parts: np.ndarray) -> Cells:
        """The same cells, each dealt over so many blocks."""
        new = copy(self)
        new.parts, new.first = parts, np.cumsum(parts) - parts
        return new

    def _split(self, sample: np.ndarray, node: int, level: int, low: np.ndarray, high: np.ndarray) -> None:
        if level == self.levels:
            self.low[node - (1 << level)], self.high[node - (1 << level)] = low, high
            return
        axis = int(np.argmax(np.ptp(sample, axis=0))) if len(sample) else 0
        cut = float(np.median(sample[:, axis])) if len(sample) else 0.0
        self.axis[node], self.cut[node] = axis, cut
        right = sample[:, axis] >= cut
        below, above = high.copy(), low.copy()
        below[axis] = above[axis] = cut
        self._split(sample[~right], 2 * node, level + 1, low, below)
        self._split(sample[right], 2 * node + 1, level + 1, above, high)

    def blocks(self, points: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The block of each point: one of those of the cell it lies in."""
        node = np.ones(len(points), int)
        for _ in range(self.levels):
            node = 2 * node + (points[np.arange(len(points)), self.axis[node]] >= self.cut[node])
        cell = node - (1 << self.levels)
        return self.first[cell] + (mix(ids.astype(np.uint64)) % self.parts[cell].astype(np.uint64)).astype(int)


def box_distances(points: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every box."""
    total = np.zeros((len(points), len(low)))
    for i in range(points.shape[1]):
        total += np.maximum(np.maximum(low[:, i] - points[:, i, None], points[:, i, None] - high[:, i]), 0) ** 2
    return total


class Leaves:
    """A block's rows in the leaves of a kd-tree over their projections."""

    def __init__(self, table: pa.Table):
        vectors = matrix(table.column("vector"))
        unit = unit_vectors(vectors)
        points, parts, todo = project(unit), [], [np.arange(len(vectors))]
        while todo:
            rows = todo.pop()
            if len(rows) <= LEAF_ROWS:
                parts.append(rows)
                continue
            axis = int(np.argmax(np.ptp(points[rows], axis=0)))
            order = np.argpartition(points[rows, axis], len(rows) // 2)
            todo += [rows[order[:len(rows) // 2]], rows[order[len(rows) // 2:]]]
        order = np.concatenate(parts)
        self.first = np.cumsum([0, *map(len, parts)])
        self.vectors, self.unit, self.ids = vectors[order], unit[order], table.column("id").to_numpy()[order]
        points = points[order]
        self.low, self.high = (f.reduceat(points, self.first[:-1]) for f in (np.minimum, np.maximum))

    def search(self, vectors: np.ndarray, ids: np.ndarray, known: np.ndarray, k: int,
               reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ``k`` nearest rows of each query that are as near as its ``known`` cosine: query, row id, cosine."""
        unit = unit_vectors(vectors)
        gap = box_distances(project(unit), self.low, self.high)
        rank = np.argsort(np.argsort(gap, axis=1, kind="stable"), axis=1)
        top, found, first = np.full((len(ids), k), -np.inf), [], 0
        floor = known - ROUNDING
        while first < gap.shape[1]:  # the nearest leaf, then the next two, four and so on
            last = 2 * first + 1
            for leaf in range(gap.shape[1]):
                left = (rank[:, leaf] >= first) & (rank[:, leaf] < last) & (gap[:, leaf] <= reach * (2 - 2 * floor))
                ask, rows = np.flatnonzero(left), slice(self.first[leaf], self.first[leaf + 1])
                if not len(ask):
                    continue
                cosine = unit[ask] @ self.unit[rows].T
                cosine[ids[ask, None] == self.ids[rows]] = -np.inf
                top[ask] = np.partition(np.concatenate([top[ask], cosine], axis=1), -k, axis=1)[:, -k:]
                floor[ask] = np.maximum(floor[ask], top[ask].min(axis=1) - ROUNDING)
                a, r = np.nonzero((cosine >= floor[ask, None]) & (cosine > -np.inf))
                found.append((ask[a], r + rows.start))
            first = last
        query, row = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, int),) * 2
        exact = cosines(vectors[query], self.vectors[row])
        best = leading(query, exact, self.ids[row], k)
        return query[best], self.ids[row[best]], exact[best]


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each pair of rows, in double precision; equal pairs give equal results."""
    a, b = a.astype(float), b.astype(float)
    return (a * b).sum(axis=1) / (np.sqrt((a * a).sum(axis=1)) * np.sqrt((b * b).sum(axis=1)))


def _answer(k: int, reach: float):
    def answer(leaves: Leaves, batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch.column("id").to_numpy()
        query, row, score = leaves.search(matrix(batch.column("vector")), ids, batch.column("known").to_numpy(), k, reach)
        return pa.RecordBatch.from_arrays([pa.array(ids[query]), pa.array(row), pa.array(score)], ["query_id", "found_id", "score"])
    return answer


def _with_blocks(vectors: DataFrame, cells: Cells) -> DataFrame:
    """Add the ``block`` that every vector lies in."""
    def assign(batches):
        for batch in batches:
            if len(batch):
                block = cells.blocks(project(unit_vectors(matrix(batch.column("vector")))), batch.column("id").to_numpy())
                yield batch.append_column("block", pa.array(block.astype(np.int32)))
    return vectors.mapInArrow(assign, ", ".join(f"`{c}` {t}" for c, t in [*vectors.dtypes, ("block", "int")]))


def _to_others(queries: DataFrame, cells: Cells, reach: float) -> DataFrame:
    """Queries once for every block, but the one they have searched, that the stopping test leaves to be visited."""
    def visit(batches):
        for batch in batches:
            if len(batch):
                known, searched = (batch.column(c).to_numpy() for c in ("known", "block"))
                gap = box_distances(project(unit_vectors(matrix(batch.column("vector")))), cells.low, cells.high)
                query, cell = np.nonzero(gap <= reach * (2 - 2 * (known - ROUNDING))[:, None])
                parts = cells.parts[cell]
                part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
                query, block = np.repeat(query, parts), np.repeat(cells.first[cell], parts) + part
                new = block != searched[query]
                yield batch.drop_columns(["block"]).take(pa.array(query[new])).append_column(
                    "block", pa.array(block[new].astype(np.int32)))
    columns = [(c, t) for c, t in queries.dtypes if c != "block"]
    return queries.mapInArrow(visit, ", ".join(f"`{c}` {t}" for c, t in [*columns, ("block", "int")]))


def nearest_vectors(table: DataFrame, queries: Column, k: int = NEIGHBOURS, confidence: float = CONFIDENCE) -> DataFrame:
    """For each query its ``k`` nearest other rows: ``query_id, rank, found_id, score`` (the cosine).

    ``table`` has ``id`` (long) and ``vector``; the condition ``queries`` picks the rows that ask.
    """
    reach, schema = chi_square_quantile(confidence, PROJECTIONS), "query_id long, found_id long, score double"
    usable = table.select("id", "vector").where(finite("vector") & F.expr("exists(vector, x -> x != 0)"))
    size, dimensions = usable.agg(F.count("*"), F.max(F.size("vector"))).first()
    usable = padded(usable, dimensions or 1)
    sample = usable.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()
    sample = project(unit_vectors(matrix(sample.column("vector")))) if len(sample) else np.zeros((0, PROJECTIONS))
    cells = Cells(sample, math.ceil(math.log2(block_count(size))))
    # Copies of one vector share a cell however fine the cuts are, so crowded cells are dealt over several blocks.
    crowd = 2 * math.ceil(max(size, 1) / len(cells.low))
    counts = {r["block"]: r["count"] for r in _with_blocks(usable, cells).groupBy("block").count().collect()}
    cells = cells.dealt(np.array([max(1, math.ceil(counts.get(i, 0) / crowd)) for i in range(len(cells.low))]))
    blocks = int(cells.parts.sum())

    rows = _with_blocks(usable, cells)
    asking = _with_blocks(once_each(usable.where(queries)), cells).withColumn("known", F.lit(-1.0))
    near = saved(ask_blocks(rows, asking, blocks, Leaves, _answer(k, reach), schema), "near-rows")
    known = near.groupBy(F.col("query_id").alias("id")).agg(F.when(F.count("*") == k, F.min("score")).alias("least"))
    asking = asking.join(known, "id", "left").withColumn("known", F.coalesce("least", "known")).drop("least")
    far = ask_blocks(rows, _to_others(asking, cells, reach), blocks, Leaves, _answer(k, reach), schema)
    return best_rows(near.unionAll(far), ["query_id"], k).select("query_id", "rank", "found_id", "score")
