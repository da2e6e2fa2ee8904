import re

import pandas as pd
import pytest
from decimal import Decimal

import brute
from helpers import assert_same
from tickwatch.operators import decode as D
from tickwatch.plans import catalog as C
from tickwatch.schemas import MESSAGE_SCHEMA

TICK_COLS = ["topic", "partition", "offset", "code", "time", "close", "pct_change", "turnover_rate", "lots"]


def messages(spark, payloads):
    """Broker records around made-up payloads (bytes or None), one offset each."""
    rows = [(None, None if p is None else bytearray(p if isinstance(p, bytes) else p.encode()), "t", 0, i,
             pd.Timestamp("2024-01-02 09:30:05", tz="UTC").to_pydatetime()) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def decoded(spark, payloads):
    recs = D.classify_records(messages(spark, payloads)).orderBy("offset").collect()
    return [(r["reason"], r["code"], r["close"], r["lots"]) for r in recs]


def test_numbers_quoted_or_bare_give_the_same_tick(spark):
    out = decoded(spark, ['{"code":"000723","time":"09:30:03","close":"10.50","dealnowShou":120}',
                          '{"code":"000723","time":"09:30:03","close":10.50,"dealnowShou":"120"}'])
    assert out[0] == out[1] == (None, "000723", Decimal("10.50000000"), 120)


def test_lenient_syntax_is_accepted(spark):
    out = decoded(spark, ["{'code':'1','close':'2'}", '{code:"1",close:"2"}', '{"code":"1","extra":{"x":1},"close":2}'])
    assert all(r == (None, "1", Decimal("2.00000000"), None) for r in out)


@pytest.mark.parametrize("payload,reason", [
    ('{"Code":"1"}', "missing_code"), ('{}', "missing_code"), ('{"code":""}', "missing_code"),
    ('{"code":null}', "missing_code"), ('{bad', "malformed"), ('null', "malformed"),
    ('[{"code":"1"}]', "malformed"), ('[]', "malformed"), ('', "malformed"), ('   ', "malformed"),
    ('<html>502</html>', "malformed"), ('{"code":"1","close":"1"', "malformed"), (None, "malformed"),
    (b"\x8b\x1f\xff\xfe", "malformed"), ('{"code":"1","close":"abc"}', "bad_number"),
    ('{"code":"1","close":"1,234.50"}', "bad_number"), ('{"code":"1","close":"NaN"}', "bad_number"),
    ('{"code":"1","close":NaN}', "bad_number"), ('{"code":"1","close":"--"}', "bad_number"),
    ('{"code":"1","close":""}', "bad_number"), ('{"code":"1","dealnowShou":"1.5"}', "bad_number"),
    ('{"code":"1","huanshoulv":true}', "bad_number"),
    ('{"code":"1","close":1e13}', "bad_number"), ('{"code":"1","close":"1234567890123.45"}', "bad_number"),
    ('{"code":"1","close":"12345678901234"}', "bad_number"), ('{"code":"1","close":%s}' % ("9" * 30), "bad_number"),
    ('{"code":"1","close":"%s"}' % ("9" * 60), "bad_number"), ('{"code":"1","close":1e99}', "bad_number"),
    ('{"code":"1","close":"5\\n"}', "bad_number"), ('{"code":"1","dealnowShou":"5\\n"}', "bad_number"),
])
def test_reject_reasons(spark, payload, reason):
    assert decoded(spark, [payload])[0][0] == reason


def test_first_object_only_and_exact_long_numbers(spark):
    out = decoded(spark, ['{"code":"1","close":"1"} {"code":"2","close":"2"}',
                          '{"code":"3","close":123456789012.123456785}',
                          '{"code":"4","close":"1.123456785"}', '{"code":720629}'])
    assert out[0] == (None, "1", Decimal("1.00000000"), None)
    assert out[1][2] == Decimal("123456789012.12345679")
    assert out[2][2] == Decimal("1.12345679")
    assert out[3][1] == "720629"


# Made-up ways to write numbers, quoted and bare.
NUMBERS = ["+5", ".5", "5.", "-.5e1", "1e2", "5.0", "5.10", "1.25e1", "1.5e1", "1e-30", "100e-2", "105e-1", "0.0", "0e9", "-0",
           "1e99999999999", "9223372036854775807", "9223372036854775808", "123456789012.000000005", "007", " 5", "5 ", "1e", ".", "+",
           "1.2.3", "0x10", "1_0", "1" + "0" * 40, "0." + "0" * 60 + "1"]


@pytest.mark.parametrize("field", ["close", "dealnowShou", "code", "time"])
def test_every_way_to_write_a_number(spark, field):
    def other(value):
        return '{"memo":"a:1.10,\\"b:2}","x":{"y":3.50},%s:%s,"last":[1.0,2]}' % ("" if field == "code" else '"code":"1",' + f'"{field}"', value)

    bare = [n for n in NUMBERS if re.fullmatch(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?", n)] + ["007", "+5", ".5", "5."]
    payloads = [other(f'"{n}"') for n in NUMBERS] + [other(n) for n in bare] + [other(f" {n} ") for n in bare]
    if field == "code":
        payloads = [p.replace(",:", ',"code":') for p in payloads]
    rows = D.classify_records(messages(spark, payloads)).orderBy("offset").collect()
    for payload, r in zip(payloads, rows):
        reason, tick = brute.decode_text(payload)
        assert r["reason"] == reason, payload
        if tick:
            assert {k: r[k] for k in tick} == tick, payload


def test_split_tokens(spark):
    df = messages(spark, ["a b", " a  b  ", "a\tb", "", " ", None])
    toks = D.message_split(df).orderBy("offset", "pos").collect()
    got = {}
    for r in toks:
        got.setdefault(r["offset"], []).append(r["token"])
    assert got == {0: ["a", "b"], 1: ["", "a", "", "b"], 2: ["a\tb"], 3: [""]}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_decode_matches_plain_python(spark, request, folder):
    data = request.getfixturevalue(folder)
    raw = pd.read_parquet(f"{data}/tick_messages.parquet")
    want_ticks, want_rejects = brute.decode(raw)
    assert_same(C.tick_decode(spark, data), want_ticks, TICK_COLS)
    assert_same(C.tick_rejects(spark, data), want_rejects, ["topic", "partition", "offset", "value", "reason"])


def test_payload_keeps_every_row(spark, odd):
    raw = pd.read_parquet(f"{odd}/tick_messages.parquet")
    out = C.message_payload(spark, odd)
    assert out.count() == len(raw)
    assert out.columns == ["topic", "partition", "offset", "value"]


def test_declared_timestamp_fields(spark):
    import datetime
    df = D.classify_records(messages(spark, ['{"code":"1","datetime":"2025-06-09 09:30:03"}',
                                             '{"code":"1","datetime":"09:30"}', '{"code":"1"}']),
                            timestamp_fields={"datetime": D.JSON_TIMESTAMP_PATTERN})
    got = [r["datetime"] for r in df.orderBy("offset").collect()]
    assert got[0] == datetime.datetime(2025, 6, 9, 9, 30, 3) and got[1] is None and got[2] is None


def test_two_objects_split_or_not(spark):
    payload = '{"code":"1","close":"1"} {"code":"2","close":"2"}'
    msgs = messages(spark, [payload])
    tokens = D.classify_tokens(msgs).orderBy("pos").collect()
    assert [(r["pos"], r["code"], r["reason"]) for r in tokens] == [(0, "1", None), (1, "2", None)]
    whole = D.classify_records(msgs).collect()
    assert [(r["code"], r["reason"]) for r in whole] == [("1", None)]


def test_spaced_payload_fails_when_split(spark):
    # Made-up payload with a space after the colon, as some producers write.
    tokens = D.classify_tokens(messages(spark, ['{"code": "1"}'])).orderBy("pos").collect()
    assert [r["reason"] for r in tokens] == ["malformed", "malformed"]


def test_text_that_holds_no_whole_object_is_malformed(spark):
    # Made-up pieces of payloads, as splitting leaves them.
    pieces = ['{"code":"1","datetime":"2025-06-09', '09:15:06"}', "{", "}", "null", "5", "[1]", '"code":"1"', "}{"]
    found = D.classify_records(messages(spark, [*pieces, '{"code":"1"}'])).orderBy("offset").collect()
    assert [r["reason"] for r in found] == [D.MALFORMED] * len(pieces) + [None]
    assert [r["value"] for r in found][:-1] == pieces


def test_pieces_of_a_payload_stay_in_one_row(spark):
    # Made-up payloads.
    texts = ['{"code": "1", "close": 2}', '{"code":"2"} x  {"code":"3"}', "", "   ", None, "{ }"]
    msgs = messages(spark, texts)
    rows = D.classify_split(msgs)
    assert rows.where("code is null").count() == 5  # one for each text but the null one
    got = {(r["offset"], r["pos"], r["value"], r["code"]) for r in D.token_rows(rows).collect()}
    split = {(r["offset"], r["pos"], r["token"]) for r in D.message_split(msgs).collect()}
    assert {g[:3] for g in got} == split and len(got) == len(split) > 10
    assert sorted(g[1:] for g in got if g[3]) == [(0, '{"code":"2"}', "2"), (3, '{"code":"3"}', "3")]
