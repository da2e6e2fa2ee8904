import random
import re

import pytest

from tickwatch.llm import contamination
from tickwatch.llm.contamination import benchmark_passages, without_contaminated

from .texts import ODD, prose, table


def words(text):
    low = (text or "").translate({i: i + 32 for i in range(65, 91)})
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)


def expected(text, items, window=13):
    """Every item window looked for at every place."""
    doc, hit, names = words(text), set(), set()
    for name, item in items:
        item = words(item)
        size = min(window, len(item))
        wanted = {tuple(item[i:i + size]) for i in range(len(item) - size + 1)} if item else set()
        for i in range(len(doc) - size + 1):
            if tuple(doc[i:i + size]) in wanted:
                hit |= set(range(i, i + size))
                names.add(name)
    return len(doc), len(hit), names - {None}


@pytest.fixture()
def case(spark):
    rng = random.Random(5)
    items = [(str(i), prose(rng, rng.choice([3, 12, 13, 14, 40]))) for i in range(30)]
    items += [("empty", ""), ("null", None), (None, "some item without any name at all"), items[0], ("short", "Zebra!")]
    texts = [prose(rng, 80) for _ in range(20)] + ODD + ["a zebra", "zebra"]
    for i in range(30):
        piece = items[i][1].replace(" ", " - ").upper() if i % 2 else " ".join(items[i][1].split()[:rng.randint(2, 40)])
        texts.append(prose(rng, rng.choice([0, 5, 300])) + " " + piece + " " + prose(rng, 30))
    texts.append("But some item without any name at all.")
    return table(spark, texts), texts, spark.createDataFrame(items, "item_id string, text string"), items


def test_equals_brute_force(case):
    docs, texts, benchmark, items = case
    for r in benchmark_passages(docs, benchmark).collect():
        names = {p["item"] for p in r["passages"]} - {None}
        assert (r["n_words"], r["n_hit"], names) == expected(texts[r["doc_id"]], items), texts[r["doc_id"]]


def test_passages_point_into_the_original(case):
    docs, texts, benchmark, items = case
    found = 0
    for r in benchmark_passages(docs, benchmark).collect():
        for p in r["passages"]:
            part = words(texts[r["doc_id"]][p["start"]:p["end"]])
            windows = [words(t)[i:i + 13] for n, t in items if n == p["item"] for i in range(max(1, len(words(t)) - 12))]
            assert any(part[:len(w)] == w and part[-len(w):] in windows for w in windows)
            found += 1
    assert found > 10


def test_small_blocks_give_the_same(case, monkeypatch):
    docs, _, benchmark, _ = case
    key = lambda r: (r["doc_id"], r["n_hit"], sorted(map(str, r["passages"])))
    whole = sorted(map(key, benchmark_passages(docs, benchmark).collect()))
    monkeypatch.setattr(contamination, "BLOCK_BYTES", 300)
    assert len(contamination.item_blocks(benchmark)) > 3
    assert sorted(map(key, benchmark_passages(docs, benchmark).collect())) == whole


def test_filter_keeps_clean_rows_unchanged(case):
    docs, texts, benchmark, items = case
    kept = {r["doc_id"]: r["text"] for r in without_contaminated(docs, benchmark).collect()}
    for i, text in enumerate(texts):
        n, hit, _ = expected(text, items)
        assert (i in kept) == (not (hit and 20 * hit >= n))
    assert all(texts[i] == t for i, t in kept.items())


def test_empty_tables(case, spark):
    docs, texts, benchmark, _ = case
    assert benchmark_passages(docs.limit(0), benchmark).count() == 0
    assert {r["n_hit"] for r in benchmark_passages(docs, benchmark.limit(0)).collect()} == {0}
