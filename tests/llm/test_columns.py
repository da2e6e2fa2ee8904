"""Stages that filter or change documents, on tables with columns named like those the stages work with. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F

from tickwatch.llm import contamination, near_duplicates, repeated_passages

from .texts import prose, table

CLASHING = ["_group", "group", "block", "band", "a", "b", "part", "asks", "n", "size", "copy", "class_id", "n_words", "n_hit", "row", "text_", "kept"]


@pytest.mark.parametrize("stage", ["near", "repeats", "benchmark"])
def test_clashing_columns_come_through(spark, stage):
    rng = random.Random(3)
    texts = [prose(rng, 80) for _ in range(6)] + [None, ""]
    docs = table(spark, texts + texts[:2])
    for i, name in enumerate(CLASHING):
        docs = docs.withColumn(name, F.col("doc_id") * 100 + i)
    result = {
        "near": near_duplicates.without_near_duplicates,
        "repeats": repeated_passages.without_repeats,
        "benchmark": lambda d: contamination.without_contaminated(d, spark.createDataFrame([("i", texts[0])], "item_id string, text string")),
    }[stage](docs)
    assert result.columns == docs.columns
    rows = result.collect()
    assert len(rows) == {"near": 8, "repeats": 10, "benchmark": 8}[stage]
    assert all(r[name] == r["doc_id"] * 100 + i for r in rows for i, name in enumerate(CLASHING))
