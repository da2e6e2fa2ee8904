"""Every query that has a SQL statement returns the same rows as that statement run by DuckDB."""

import datetime
import os
from collections import Counter
from decimal import Decimal

import duckdb
import pandas as pd
import pytest

from tickwatch.plans import catalog as C
from tickwatch.plans.sql import statements
from tickwatch.streaming import catalog as SC

TABLES = ("tick_messages", "alert_rules", "rule_edits", "text_lines")


def query_function(name):
    for module in (C, SC):
        if hasattr(module, name):
            return getattr(module, name)
    return None


def _value(v):
    if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day).isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, Decimal):
        return float(v)
    if hasattr(v, "item"):
        return _value(v.item())
    return v


def _rows(df, cols):
    return Counter(tuple(_value(r[c]) for c in cols) for r in df.to_dict("records"))


NAMES = [n for n in sorted(statements()) if query_function(n) is not None]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_equals_sql(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(path, t + '.parquet')}')")
    want = con.execute(statements()[name]).df()
    got = query_function(name)(spark, path)
    assert got.columns == list(want.columns)
    cols = list(want.columns)
    pdf = pd.DataFrame(got.collect(), columns=cols) if got.columns else got.toPandas()
    g, w = _rows(pdf, cols), _rows(want, cols)
    assert g == w, f"missing {list((w - g).items())[:3]} extra {list((g - w).items())[:3]}"
