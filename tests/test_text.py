from collections import Counter

import pandas as pd

import brute
from tickwatch.functions.text import split_spaces
from tickwatch.operators.words import word_count, word_count_lines
from tickwatch.plans import catalog as C
from tickwatch.plans import jobs


def test_split_cases(spark):
    cases = ["a b", " a  b  ", "a\tb", "", " ", "  x", "x y"]
    df = spark.createDataFrame([(c,) for c in cases], "value string")
    got = [r[0] for r in df.select(split_spaces(df.value)).collect()]
    assert got == [brute.split_spaces(c) for c in cases]
    assert got[:5] == [["a", "b"], ["", "a", "", "b"], ["a\tb"], [""], []]


def test_word_count_matches_plain_python(spark, odd):
    lines = pd.read_parquet(f"{odd}/text_lines.parquet")["value"]
    want = Counter(w for line in lines for w in brute.split_spaces(line))
    got = {r["word"]: r["n"] for r in C.word_count(spark, odd).collect()}
    assert got == dict(want)


def test_text_file_round_trip(spark, odd, tmp_dir):
    lines = pd.read_parquet(f"{odd}/text_lines.parquet")["value"].tolist()
    path = tmp_dir + "/lines.txt"
    with open(path, "w", encoding="utf-8", newline="\n") as f:
        for line in lines:
            f.write(line + "\n")
    out = jobs.word_count_file(spark, path, tmp_dir + "/counts")
    want = Counter(w for line in lines for w in brute.split_spaces(line))
    assert Counter(r["value"] for r in out.collect()) == Counter(f"({w},{n})" for w, n in want.items())
    read = spark.read.option("lineSep", "\n").text(path)
    assert Counter(r["value"] for r in read.collect()) == Counter(lines)


def test_sink_lines(spark):
    df = spark.createDataFrame([("a, (b)\t",), ("",), ("a",)], "value string")
    got = sorted(r["value"] for r in word_count_lines(word_count(df)).collect())
    assert got == sorted(["(a,,1)", "((b)\t,1)", "(,1)", "(a,1)"])
