"""Fill-in-the-middle cuts against a plain version and as exact round trips. All texts are made up."""

import hashlib
import random
import re

import numpy as np
import pytest

from tickwatch.llm import fill_in_middle as fim

from .texts import ODD, prose, table

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plainly(doc_id, text):
    text = text or ""
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return len(units), "plain", None, None, text
    i, j = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(units[:i]), "".join(units[i:j]), "".join(units[j:])
    if h[3] % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_cuts_equal_a_plain_version_and_can_be_undone(spark):
    rng = random.Random(5)
    texts = [prose(rng, rng.choice([1, 2, 9, 300]), 50) for _ in range(150)]
    texts += 8 * (ODD + ["ends in < ", "a <S> marker", "<", "<P", " <S", prose(rng, 40_000), "a " * 70_000, "é\n" * 40_000])
    docs = table(spark, texts).unionByName(table(spark, ["no id here"]).selectExpr("null as doc_id", "text", "lang", "source", "n_chars"))
    rows = fim.fill_in_middle(docs.repartition(4))
    result = rows.select("*", fim.restored(rows.text, rows.form).alias("again")).collect()
    assert len(result) == len(texts) + 1 and {r["form"] for r in result} == {"plain", "psm", "spm"}
    for r in result:
        text = "no id here" if r["doc_id"] is None else texts[r["doc_id"]]
        assert tuple(r)[1:6] == plainly(r["doc_id"], text)
        assert r["again"] == (text or "")
    assert fim.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("share", [0.001, 0.03, 0.5, 0.97, 1.0])
def test_every_container_selects_its_members(share):
    rng = np.random.default_rng(int(1000 * share))
    offsets = np.flatnonzero(rng.random(200_000) < share)
    offsets = np.concatenate([offsets, 500_000 + np.arange(70_000)])
    places = fim.BoundarySet(offsets)
    for k in [0, 1, len(offsets) - 1, *rng.integers(len(offsets), size=300)]:
        assert places.select(int(k)) == offsets[k]


def test_smallest_container_is_chosen():
    scattered = np.arange(0, fim.SPAN, 3)
    assert isinstance(fim.container(scattered), fim.BitmapContainer)
    assert isinstance(fim.container(scattered[:100]), fim.ListContainer)
    assert isinstance(fim.container(np.arange(1000)), fim.RunContainer)
