"""Comparison helpers for tests."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if v is pd.NaT or isinstance(v, float) and pd.isna(v):
        return None
    if isinstance(v, Decimal):
        return v.normalize() if v == v else None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def spark_rows(df, cols):
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


def frame_rows(pdf, cols):
    if pdf is None or len(pdf) == 0:
        return Counter()
    return Counter(tuple(_norm(r[c]) for c in cols) for r in pdf.to_dict("records"))


def assert_same(df, pdf, cols):
    got, want = spark_rows(df, cols), frame_rows(pdf, cols)
    missing, extra = want - got, got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
