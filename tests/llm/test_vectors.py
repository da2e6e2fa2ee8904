"""Vector searches against brute force over small made-up tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickwatch.llm.hard_negatives import hard_negatives
from tickwatch.llm.nearest_vectors import chi_square_quantile, nearest_vectors


def vectors(seed, n=700, d=12):
    """Scattered vectors, a tight group, many copies of one, and odd ones: ``(id, vector, label)``."""
    rng = np.random.default_rng(seed)
    rows = rng.standard_normal((n, d)).astype(np.float32)
    rows[: n // 4] = rows[0] + 0.05 * rows[: n // 4]
    rows[n // 4: n // 2] = rows[n // 4]
    table = [(i, [float(x) for x in v], int(rng.integers(4))) for i, v in enumerate(rows)]
    odd = [None, [], [0.0] * d, [1.0, None] * (d // 2), [math.nan] * d, [math.inf] * d, [1.0, 2.0], [-3.0] * d]
    table += [(n + i, v, i % 4) for i, v in enumerate(odd)]
    return table + [(n + 50, [1.0] * d, None)]


def frame(spark, table):
    columns = "id long, vector array<float>, label int, block string, rank int"
    return spark.createDataFrame([(*r, "other", 7) for r in table], columns).repartition(5)


def full(table, d=12):
    """Usable vectors by id, as double precision and of one length."""
    good = {}
    for i, v, _ in table:
        if v and all(x is not None and math.isfinite(x) for x in v):
            good[i] = np.array(v + [0.0] * (d - len(v)))
    return good


@pytest.mark.parametrize("seed", [1, 2])
def test_nearest_vectors_are_nearly_always_found(spark, seed):
    table = vectors(seed)
    good = {i: v for i, v in full(table).items() if v.any()}
    found = {}
    for r in nearest_vectors(frame(spark, table), F.col("id") % 10 == 0).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["found_id"], r["score"])
    assert set(found) == {i for i in good if i % 10 == 0}
    hits = 0
    for i, nearest in found.items():
        score = {j: float(v @ good[i] / np.linalg.norm(v) / np.linalg.norm(good[i])) for j, v in good.items() if j != i}
        best = sorted(score.values(), reverse=True)[:5]
        assert sorted(nearest) == [1, 2, 3, 4, 5]
        pairs = [nearest[r] for r in range(1, 6)]
        assert pairs == sorted(pairs, key=lambda p: (-p[1], p[0]))
        assert all(abs(score[j] - s) < 1e-12 for j, s in pairs)
        hits += sum(s >= best[4] - 1e-12 for _, s in pairs)
    assert hits >= 0.95 * 5 * len(found)


def test_copies_are_ordered_by_id(spark):
    table = [(i, [1.0, 2.0, 3.0], 0) for i in range(40)]
    rows = nearest_vectors(frame(spark, table), F.col("id") == 7, k=4).orderBy("rank").collect()
    assert [r["found_id"] for r in rows] == [0, 1, 2, 3]


def test_few_or_no_vectors(spark):
    table = frame(spark, [(0, [1.0, 0.0], 1), (0, [1.0, 1.0], 1), (1, [0.0, 1.0], 2), (2, None, 1)])
    assert [(r["query_id"], r["found_id"]) for r in nearest_vectors(table, F.lit(True)).collect()].count((0, 1)) == 1
    for search in (nearest_vectors, hard_negatives):
        assert search(table.limit(0), F.lit(True)).count() == 0
        assert search(table.where("id = 2"), F.lit(True)).count() == 0


def test_chi_square_quantile():
    assert chi_square_quantile(0.95, 8) == pytest.approx(15.507, abs=1e-3)
    assert chi_square_quantile(0.5, 2) == pytest.approx(2 * math.log(2))


@pytest.mark.parametrize("seed", [3, 4])
def test_hard_negatives_equal_brute_force(spark, seed):
    table = vectors(seed)
    label = {i: x for i, _, x in table}
    good = {i: np.floor(256 * v).astype(int) for i, v in full(table).items() if label[i] is not None}
    expected = set()
    for a in (i for i in good if i % 20 == 0):
        score = sorted((-int(good[a] @ v), i) for i, v in good.items() if i != a)
        for p, positive in [(-s, i) for s, i in score if label[i] == label[a]][:5]:
            fits = [(-s, i) for s, i in score if label[i] != label[a] and 30 * p <= -100 * s <= 90 * p]
            expected |= {(a, positive, rank, i, p, s) for rank, (s, i) in enumerate(fits[:10], 1)}
    rows = hard_negatives(frame(spark, table), F.col("id") % 20 == 0)
    assert rows.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    found = [tuple(r) for r in rows.collect()]
    assert len(found) == len(expected) and set(found) == expected
