"""Silent instruments against plain Python, in any order and after a stop."""

import os

import pandas as pd
import pytest

import brute
from helpers import assert_same, spark_rows
from tickwatch.schemas import MESSAGE_SCHEMA
from tickwatch.streaming import jobs as J
from tickwatch.streaming.catalog import stream_silent_codes
from tickwatch.streaming.silence import init_silence_tables, read_silences, silence_handler

SILENCES = ["code", "silent_from", "silent_until"]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_silences_equal_brute_force(spark, request, folder):
    data = request.getfixturevalue(folder)
    found = stream_silent_codes(spark, data)
    assert found.columns == SILENCES
    ticks, _ = brute.decode(pd.read_parquet(f"{data}/tick_messages.parquet"))
    assert_same(found, brute.silent(ticks, pd.read_parquet(f"{data}/alert_rules.parquet")), SILENCES)


def test_warnings_come_in_time_and_once(spark, tmp_dir):
    """Made-up feed: B stops at 01:40 while A goes on; C never ticks; a batch is run again and a late tick comes in."""
    rules = os.path.join(tmp_dir, "rules")
    spark.createDataFrame([("A",), ("B",), ("C",), ("C",), (None,)], "code string").write.parquet(rules)
    init_silence_tables(spark, tmp_dir)
    handle = silence_handler(spark, tmp_dir, rules)

    def batch(epoch, *ticks):
        rows = spark.createDataFrame([(f'{{"code":"{code}"}}', "t", 0, n, f"2024-01-02 {at}:00Z") for n, (code, at) in enumerate(ticks)],
                                     "value string, topic string, partition int, offset long, timestamp string")
        rows = rows.selectExpr("cast(null as binary) key", "cast(value as binary) value", "topic", "partition", "offset", "cast(timestamp as timestamp) timestamp")
        handle(J.classified(rows.select(MESSAGE_SCHEMA.names)), epoch)
        done = spark.read.parquet(os.path.join(tmp_dir, "warnings", f"epoch={epoch}"))
        return sorted(tuple(r) for r in done.selectExpr("code", "date_format(to_utc_timestamp(silent_from, current_timezone()), 'HH:mm')").collect())

    assert batch(0, ("A", "01:31"), ("B", "01:40"), ("A", "01:59")) == []
    for _ in range(2):
        assert batch(1, ("A", "02:00")) == [("C", "01:30")]
    assert batch(2, ("A", "02:12")) == [("B", "01:40")]
    assert batch(3, ("A", "02:15"), ("B", "02:05")) == []
    assert batch(4) == []
    assert batch(5, ("A", "05:00")) == [("A", "02:15"), ("B", "02:05")]
    want = pd.DataFrame([(code, pd.Timestamp(f"2024-01-02 {a}").to_pydatetime(), pd.Timestamp(f"2024-01-02 {b}").to_pydatetime()) for code, a, b in [
        ("A", "02:15", "03:30"), ("A", "05:00", "07:00"), ("B", "02:05", "03:30"), ("B", "05:00", "07:00"),
        ("C", "01:30", "03:30"), ("C", "05:00", "07:00")]], columns=SILENCES).astype(object)
    assert_same(read_silences(spark, tmp_dir, rules), want, SILENCES)
    assert sum(spark_rows(spark.read.parquet(os.path.join(tmp_dir, "warnings")), ["code", "silent_from"]).values()) == 4
