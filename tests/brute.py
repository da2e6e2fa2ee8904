"""Plain-Python statements of what the queries compute, for comparison in tests.

Each function works row by row on pandas frames read straight from the
tables, following the documented semantics literally (including a literal
batch-by-batch replay of the alert loop), so it shares no code with the
Spark implementation.
"""

from __future__ import annotations

import json
import re
import struct
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd

Q8 = Decimal("0.00000001")
LIMIT = Decimal("1e12")
WIRE_NUM = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")
PLAIN_NUM = re.compile(r"-?[0-9]+(\.[0-9]+)?")
_decoder = json.JSONDecoder(parse_float=str, parse_int=str)  # digits stay as written


def payload_text(b):
    if b is None:
        return None
    try:
        return bytes(b).decode("utf-8")
    except UnicodeDecodeError:
        return None


def _first_object(s):
    text = s.lstrip()
    for candidate in (text, re.sub(r"([{,]\s*)([A-Za-z_][A-Za-z0-9_]*)\s*:", r'\1"\2":', text.replace("'", '"'))):
        try:
            obj, _ = _decoder.raw_decode(candidate)
            return obj
        except (json.JSONDecodeError, ValueError):
            continue
    return None


def _as_text(v):
    if v is None:
        return None
    return v if isinstance(v, str) else json.dumps(v)


def _number(v):
    """The exact number that a field's text states, or None."""
    return Decimal(v) if isinstance(v, str) and WIRE_NUM.fullmatch(v) else None


def _decimal(v):
    """(ok, value) for a decimal field."""
    if v is None:
        return True, None
    d = _number(v)
    if d is None or (d and d.adjusted() > 30):
        return False, None
    q = d.quantize(Q8, rounding=ROUND_HALF_UP)
    return (True, q) if abs(q) < LIMIT else (False, None)


def _integer(v):
    if v is None:
        return True, None
    d = _number(v)
    if d is None or (d and d.adjusted() > 30) or d != d.to_integral_value() or not -(2 ** 63) <= d < 2 ** 63:
        return False, None
    return True, int(d)


def decode_text(s):
    """(reason, tick dict) for one payload text."""
    if s is None or s.strip() == "":
        return "malformed", None
    obj = _first_object(s)
    if not isinstance(obj, dict):
        return "malformed", None
    code = obj.get("code")
    if code is None or code == "":
        return "missing_code", None
    tick = {"code": _as_text(code), "time": _as_text(obj.get("time"))}
    ok = True
    for wire, col in (("close", "close"), ("zhangdiefudu", "pct_change"), ("huanshoulv", "turnover_rate")):
        good, value = _decimal(obj.get(wire))
        ok &= good
        tick[col] = value
    good, lots = _integer(obj.get("dealnowShou"))
    ok &= good
    tick["lots"] = lots
    if not ok:
        return "bad_number", None
    return None, tick


def decode(messages: pd.DataFrame):
    """(ticks, rejects) frames, one row per distinct record."""
    m = messages.drop_duplicates(["topic", "partition", "offset"])
    ticks, rejects = [], []
    for r in m.itertuples(index=False):
        text = payload_text(r.value)
        reason, tick = decode_text(text)
        ident = {"topic": r.topic, "partition": r.partition, "offset": r.offset}
        if reason:
            rejects.append({**ident, "value": text, "reason": reason})
        else:
            ticks.append({**ident, "ingest_ts": r.timestamp, **tick})
    return pd.DataFrame(ticks), pd.DataFrame(rejects)


def utc(ts):
    return pd.Timestamp(ts).tz_convert("UTC") if pd.Timestamp(ts).tzinfo else pd.Timestamp(ts).tz_localize("UTC")


def trade_key(t):
    return f"{t['code']}_{utc(t['ingest_ts']).strftime('%Y-%m-%d')} {t['time']}"


def arrival_key(t):
    return f"{t['code']}_{utc(t['ingest_ts']).strftime('%Y-%m-%d %H:%M:%S')}"


def batch_of(ts):
    return int(utc(ts).timestamp()) // 3


def threshold(v):
    if v is None or not isinstance(v, str) or not PLAIN_NUM.fullmatch(v):
        return None
    d = Decimal(v).quantize(Q8, rounding=ROUND_HALF_UP)
    return d if abs(d) < LIMIT else None


def rule_index(rows):
    """{code: rule dict} from rule dicts: armed, non-null code, greatest rowkey."""
    best = {}
    for r in rows:
        if r["status"] == "2" and r["code"] is not None:
            if r["code"] not in best or r["rowkey"] > best[r["code"]]["rowkey"]:
                best[r["code"]] = r
    return {c: {**r, **{k: threshold(r[k]) for k in ("price_high", "price_low", "rise_limit", "fall_limit", "turnover_limit")}}
            for c, r in best.items()}


def reason(t, rule):
    def ge(a, b):
        return a is not None and b is not None and a >= b

    def lt(a, b):
        return a is not None and b is not None and a < b
    if ge(t["close"], rule["price_high"]):
        return "price_high"
    if lt(t["close"], rule["price_low"]):
        return "price_low"
    if ge(t["pct_change"], rule["rise_limit"]):
        return "rise"
    if lt(t["pct_change"], rule["fall_limit"]):
        return "fall"
    if ge(t["turnover_rate"], rule["turnover_limit"]):
        return "turnover"
    return None


RULE_FIELDS = ["code", "status", "price_high", "price_low", "rise_limit", "fall_limit", "turnover_limit"]


def records(df):
    return [{k: (None if (v is None or (isinstance(v, float) and pd.isna(v))) else v) for k, v in r.items()}
            for r in df.to_dict("records")]


def replay(ticks: pd.DataFrame, rules: pd.DataFrame, edits: pd.DataFrame):
    """Literal batch-by-batch replay: (fired rows, final rule table dict)."""
    table = {r["rowkey"]: dict(r) for r in records(rules)}
    ed = edits.drop_duplicates(["edit_id"]).sort_values(["edit_ts", "edit_id"])
    ed_rows = []
    for e in records(ed):
        rk = e["rowkey"] if e["rowkey"] is not None else e["code"]
        if rk is None:
            continue
        e["rowkey"] = rk
        e["us"] = int(utc(e["edit_ts"]).value // 1000)
        ed_rows.append(e)
    tk = [dict(t) for t in records(ticks) if t["time"] is not None]
    for t in tk:
        t["batch_id"] = batch_of(t["ingest_ts"])
    by_batch = {}
    for t in tk:
        by_batch.setdefault(t["batch_id"], []).append(t)
    fired = []
    i = 0

    def write(rk, fields):
        row = table.setdefault(rk, {"rowkey": rk, **{f: None for f in RULE_FIELDS}})
        for f, v in fields.items():
            if v is not None:
                row[f] = v

    for n in sorted(by_batch):
        start_us = n * 3 * 1_000_000
        while i < len(ed_rows) and ed_rows[i]["us"] < start_us:
            write(ed_rows[i]["rowkey"], {f: ed_rows[i][f] for f in RULE_FIELDS})
            i += 1
        index = rule_index(table.values())
        hit_codes = set()
        for t in by_batch[n]:
            rule = index.get(t["code"])
            if rule is None:
                continue
            why = reason(t, rule)
            if why:
                fired.append({"topic": t["topic"], "partition": t["partition"], "offset": t["offset"],
                              "rowkey": trade_key(t), "code": t["code"], "close": t["close"], "reason": why,
                              "batch_id": n, "rule": rule})
                hit_codes.add(t["code"])
        for row in table.values():
            if row["code"] in hit_codes and row["status"] == "2":
                row["status"] = "1"
    while i < len(ed_rows):
        write(ed_rows[i]["rowkey"], {f: ed_rows[i][f] for f in RULE_FIELDS})
        i += 1
    return pd.DataFrame(fired), table


def merge_latest(writes, key, fields, order):
    """Keyed merge: per key and field, the latest non-null value by ``order``."""
    out = {}
    for w in sorted(writes, key=order):
        row = out.setdefault(w[key], {key: w[key], **{f: None for f in fields}})
        for f in fields:
            if w[f] is not None:
                row[f] = w[f]
    return out


def split_spaces(s):
    if s is None:
        return []
    parts = s.split(" ")
    while parts and parts[-1] == "" and len(parts) > 0:
        parts.pop()
    if s == "":
        return [""]
    return parts


def rule_refresh(ticks: pd.DataFrame, rules: pd.DataFrame, edits: pd.DataFrame):
    """For each batch with ticks: the indexed rule of each ticking code, edits applied, no disarms."""
    table = {r["rowkey"]: dict(r) for r in records(rules)}
    ed = []
    for e in records(edits.drop_duplicates(["edit_id"]).sort_values(["edit_ts", "edit_id"])):
        rk = e["rowkey"] if e["rowkey"] is not None else e["code"]
        if rk is not None:
            ed.append({**e, "rowkey": rk, "us": int(utc(e["edit_ts"]).value // 1000)})
    codes_by_batch = {}
    for t in records(ticks):
        codes_by_batch.setdefault(batch_of(t["ingest_ts"]), set()).add(t["code"])
    out, i = [], 0
    for n in sorted(codes_by_batch):
        while i < len(ed) and ed[i]["us"] < n * 3 * 1_000_000:
            row = table.setdefault(ed[i]["rowkey"], {"rowkey": ed[i]["rowkey"], **{f: None for f in RULE_FIELDS}})
            for f in RULE_FIELDS:
                if ed[i][f] is not None:
                    row[f] = ed[i][f]
            i += 1
        index = rule_index(table.values())
        for code in codes_by_batch[n]:
            if code in index:
                r = index[code]
                out.append({"batch_id": n, "code": code, "rule_rowkey": r["rowkey"],
                            **{k: r[k] for k in ("price_high", "price_low", "rise_limit", "fall_limit", "turnover_limit")}})
    return pd.DataFrame(out)


def captured(captures: pd.DataFrame):
    """Decoded ticks of a relayed feed under the clock of their receipt, with ``late`` and the payload."""
    raw = captures.drop_duplicates(["topic", "partition", "offset"])
    sent = {(r.topic, r.partition, r.offset): r for r in raw.itertuples()}
    ticks, _ = decode(raw.assign(timestamp=raw["received"]))
    records_of = [sent[t.topic, t.partition, t.offset] for t in ticks.itertuples()]
    return ticks.assign(late=[batch_of(r.timestamp) < batch_of(r.received) for r in records_of])


def store_as_of(ticks: pd.DataFrame, instant=None):
    """The trades table from the writes received by ``instant``, with trade dates."""
    writes = []
    for t in records(ticks):
        if t["lots"] is not None and t["lots"] > 0 and t["time"] is not None and (instant is None or utc(t["ingest_ts"]) <= instant):
            writes.append({**t, "rowkey": trade_key(t), "trade_date": utc(t["ingest_ts"]).date()})
    merged = merge_latest(writes, "rowkey", ["trade_date", "code", "time", "close", "pct_change", "turnover_rate", "lots"],
                          lambda w: (w["topic"], w["partition"], w["offset"]))
    return pd.DataFrame(merged.values())


def single(x: float) -> float:
    """``x`` in single precision, so that the last digits of a computation don't matter."""
    return struct.unpack("f", struct.pack("f", x))[0]


def followup(fired: pd.DataFrame, ticks: pd.DataFrame, minutes=30):
    by_code, out = {}, []
    at = {(t["topic"], t["partition"], t["offset"]): utc(t["ingest_ts"]) for t in records(ticks)}
    for t in records(ticks):
        if t["close"] is not None:
            by_code.setdefault(t["code"], []).append(t)
    for f in records(fired):
        start = at[f["topic"], f["partition"], f["offset"]]
        after = [t for t in by_code.get(f["code"], []) if start < utc(t["ingest_ts"]) <= start + pd.Timedelta(minutes=minutes)]
        last = max(after, key=lambda t: (utc(t["ingest_ts"]), t["topic"], t["partition"], t["offset"]))["close"] if after else None
        move = None if last is None or not f["close"] else single(float((last - f["close"]) / f["close"] * 100))
        out.append({**{c: f[c] for c in ("topic", "partition", "offset", "code", "reason", "close")}, "followers": len(after),
                    "high_after": max((t["close"] for t in after), default=None),
                    "low_after": min((t["close"] for t in after), default=None), "last_after": last, "move_pct": move})
    return pd.DataFrame(out)


def audit(messages: pd.DataFrame):
    ticks, rejects = decode(messages)
    outcome = {(r.topic, r.partition, r.offset): r.reason for r in rejects.itertuples()}
    out = []
    for (topic, partition), rows in messages.groupby(["topic", "partition"]):
        once = rows.drop_duplicates("offset").sort_values("offset")
        seen, resent, counts = set(), 0, dict.fromkeys(["decoded", "malformed", "missing_code", "bad_number"], 0)
        for r in once.itertuples():
            reason, payload = outcome.get((topic, partition, r.offset), "decoded"), r.value and bytes(r.value)
            counts[reason] += 1
            resent += reason == "decoded" and payload in seen
            seen.add(payload)
        first, last = int(once["offset"].min()), int(once["offset"].max())
        out.append({"topic": topic, "partition": partition, "deliveries": len(rows), "records": len(once), "first_offset": first,
                    "last_offset": last, "missing": last - first + 1 - len(once), "resent": resent, **counts})
    return pd.DataFrame(out)


def backtest(ticks: pd.DataFrame, rules: pd.DataFrame):
    tests = [("high_hits", "price_high", "close"), ("low_hits", "price_low", "close"), ("rise_hits", "rise_limit", "pct_change"),
             ("fall_hits", "fall_limit", "pct_change"), ("turnover_hits", "turnover_limit", "turnover_rate")]
    by_code, out = {}, []
    for t in records(ticks):
        if t["time"] is not None:
            by_code.setdefault(t["code"], []).append(t)
    for r in records(rules):
        row = {"rowkey": r["rowkey"], "code": r["code"], "ticks": 0, **{name: 0 for name, *_ in tests}, "hits": 0}
        days, first = set(), None
        for t in by_code.get(r["code"], []) if r["code"] is not None else []:
            row["ticks"] += 1
            passed = []
            for name, limit, value in tests:
                edge, x = threshold(r[limit]), t[value]
                if edge is not None and x is not None and (x < edge if name in ("low_hits", "fall_hits") else x >= edge):
                    passed.append(name)
                    row[name] += 1
            if passed:
                row["hits"] += 1
                days.add(utc(t["ingest_ts"]).date())
                first = min(filter(None, [first, utc(t["ingest_ts"])]))
        out.append({**row, "hit_days": len(days), "first_hit": first and first.tz_localize(None).to_pydatetime()})
    return pd.DataFrame(out).astype({"first_hit": object})


def bars(trades: pd.DataFrame, minutes=30):
    groups, out = {}, []
    for t in records(trades):
        if re.fullmatch(r"([01]\d|2[0-3]):[0-5]\d:[0-5]\d", t["time"], re.ASCII):
            minute = int(t["time"][:2]) * 60 + int(t["time"][3:5])
            groups.setdefault((t["code"], t["trade_date"], minute // minutes * minutes), []).append(t)
    for (code, day, start), rows in groups.items():
        priced = sorted((t for t in rows if t["close"] is not None), key=lambda t: t["time"])
        price, lots = [t["close"] for t in priced], sum(t["lots"] for t in priced)
        out.append({"code": code, "trade_date": day, "bar_start": f"{start // 60:02d}:{start % 60:02d}",
                    "open": price[0] if price else None, "high": max(price, default=None), "low": min(price, default=None),
                    "close": price[-1] if price else None,
                    "vwap": single(float(sum(t["close"] * t["lots"] for t in priced) / lots)) if price else None,
                    "lots": sum(t["lots"] for t in rows), "trades": len(rows)})
    return pd.DataFrame(out)


def corrections(captures: pd.DataFrame, rules: pd.DataFrame, edits: pd.DataFrame):
    """Every alert of a relayed feed with the corrections that came in after it."""
    ticks, out = captured(captures), []
    fired, _ = replay(ticks, rules, edits)
    raw = {(r.topic, r.partition, r.offset): (bytes(r.value), r.timestamp) for r in captures.itertuples() if r.value is not None}
    by_key, by_id = {}, {}
    for t in records(ticks):
        if t["time"] is not None:
            ident = t["topic"], t["partition"], t["offset"]
            by_id[ident] = {**t, "id": ident, "at": utc(t["ingest_ts"]), "sending": raw[ident]}
            by_key.setdefault(trade_key(t), []).append(by_id[ident])
    for f in fired.to_dict("records"):
        own, key = by_id[f["topic"], f["partition"], f["offset"]], by_key[f["rowkey"]]
        later = [t for t in key if t["at"] > own["at"] and not any(u["sending"] == t["sending"] and u["at"] < t["at"] for u in key)]
        last = max(later, key=lambda t: (t["at"], t["id"]), default=None)
        same = last is None or all(last[c] == own[c] for c in ("close", "pct_change", "turnover_rate"))
        verdict = "unchanged" if same else "confirmed" if reason(last, f["rule"]) else "withdrawn"
        out.append({**f, "corrections": len(later), "last_close": last and last["close"], "verdict": verdict})
    return pd.DataFrame(out)


def silent(ticks: pd.DataFrame, rules: pd.DataFrame, minutes=30):
    """Every silence of at least ``minutes`` of a code with a rule, within the trading sessions."""
    at, out = {}, []
    for t in records(ticks):
        ts = utc(t["ingest_ts"])
        for start, end in (("01:30", "03:30"), ("05:00", "07:00")):
            begin, stop = (pd.Timestamp(f"{ts.date()} {x}", tz="UTC") for x in (start, end))
            if begin <= ts < stop:
                at.setdefault((begin, stop), {}).setdefault(t["code"], []).append(ts)
    for code in {r["code"] for r in records(rules)} - {None}:
        for (begin, stop), heard in at.items():
            edges = [begin, *sorted(heard.get(code, [])), stop]
            out += [{"code": code, "silent_from": a.tz_localize(None).to_pydatetime(), "silent_until": b.tz_localize(None).to_pydatetime()}
                    for a, b in zip(edges, edges[1:]) if b - a >= pd.Timedelta(minutes=minutes)]
    return pd.DataFrame(out).astype(object)
