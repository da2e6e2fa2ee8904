"""Property tests: splitting, decimal text and the keyed-merge laws on generated rows."""

from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import brute
from tickwatch.functions.numbers import decimal_text
from tickwatch.functions.text import split_spaces
from tickwatch.operators.merge import keyed_merge

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(st.text(alphabet="a \t", max_size=6), min_size=1, max_size=30))
def test_split_matches_single_space_semantics(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, value string")
    got = {r["i"]: r["t"] for r in df.select("i", split_spaces(F.col("value")).alias("t")).collect()}
    assert [got[i] for i in range(len(texts))] == [brute.split_spaces(t) for t in texts]


@SETTINGS
@given(st.lists(st.one_of(st.from_regex(r"-?[0-9]{1,6}(\.[0-9]{1,10})?", fullmatch=True),
                          st.sampled_from(["", "N/A", "12,5", " 1", "1.", ".5", "+1", "1e3", None])),
                min_size=1, max_size=20))
def test_decimal_text_is_strict_and_rounds_half_up(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r["i"]: r["d"] for r in df.select("i", decimal_text(F.col("t")).alias("d")).collect()}
    for i, t in enumerate(texts):
        want = brute.threshold(t)
        assert got[i] == want, (t, got[i], want)
        if want is not None:
            assert want == Decimal(t).quantize(Decimal("0.00000001"), rounding=ROUND_HALF_UP)


# Write orders are unique, as broker record identities and edit ids are.
writes = st.lists(st.tuples(st.sampled_from(["k1", "k2", "k3"]), st.integers(0, 500),
                            st.one_of(st.none(), st.integers(-5, 5)), st.one_of(st.none(), st.sampled_from("xyz"))),
                  min_size=1, max_size=40, unique_by=lambda w: w[1])


@SETTINGS
@given(writes, st.integers(1, 7))
def test_keyed_merge_laws(spark, rows, parts):
    schema = "k string, seq int, a int, b string"
    df = spark.createDataFrame(rows, schema)
    merged = keyed_merge(df, ["k"], ["a", "b"], F.col("seq"))
    once = sorted(tuple(r) for r in merged.collect())
    shuffled = keyed_merge(df.union(df).repartition(parts).orderBy(F.rand()), ["k"], ["a", "b"], F.col("seq"))
    assert sorted(tuple(r) for r in shuffled.collect()) == once
    half = len(rows) // 2
    first = keyed_merge(spark.createDataFrame(rows[:half], schema), ["k"], ["a", "b"], F.col("seq"), keep_order=True)
    from tickwatch.operators.merge import remerge
    later = remerge(first, spark.createDataFrame(rows[half:], schema), ["k"], ["a", "b"], F.col("seq"))
    assert sorted(tuple(r) for r in later.select("k", "a", "b").collect()) == once
    frame = pd.DataFrame(rows, columns=["k", "seq", "a", "b"])
    recs = [{k: (None if pd.isna(v) else v) for k, v in r.items()} for r in frame.to_dict("records")]
    want = brute.merge_latest(recs, "k", ["a", "b"], lambda r: r["seq"])
    assert {r[0]: (r[1], r[2]) for r in once} == {k: (v["a"], v["b"]) for k, v in want.items()}
