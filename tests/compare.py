"""Comparison of Spark results with expected rows, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", int((v - dt.datetime(1970, 1, 1)).total_seconds() * 1_000_000))
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, 6))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, (bytes, bytearray, memoryview)):
        return ("bytes", bytes(v))
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df):
    return [tuple(norm(x) for x in r) for r in df.collect()]


def assert_same_rows(got, want, label=""):
    g = Counter(tuple(norm(x) for x in r) for r in got)
    w = Counter(tuple(norm(x) for x in r) for r in want)
    if g != w:
        extra = list((g - w).elements())[:5]
        missing = list((w - g).elements())[:5]
        raise AssertionError(
            f"{label}: {sum(g.values())} rows vs {sum(w.values())} expected\n"
            f"unexpected: {extra}\nmissing: {missing}")
