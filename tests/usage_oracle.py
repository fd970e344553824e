"""A record-at-a-time Python statement of the billing rules.

Slow and obvious on purpose: the tests run it on small tables and compare
the Spark operators with it row by row.
"""

from __future__ import annotations

import calendar
import datetime as dt
import json
import math
import re
from decimal import Decimal, InvalidOperation

_WS = "[ \t\n\x0b\f\r]"
_DECIMAL = re.compile(rf"{_WS}*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+){_WS}*")
_ISO = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})[T ]([0-9]{2}):([0-9]{2}):"
                  r"([0-9]{2})(\.([0-9]+))?(Z|([+-])([0-9]{2}):([0-9]{2}))?")
_BAD = object()


def _reject_constant(name):
    raise ValueError(name)


def _counter(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return _BAD
    if isinstance(v, int):
        w = v
    elif isinstance(v, float):
        if math.isinf(v) or math.isnan(v):
            return _BAD
        w = math.trunc(v)
    elif isinstance(v, str):
        if not _DECIMAL.fullmatch(v):
            return _BAD
        try:
            w = int(Decimal(v.strip(" \t\n\x0b\f\r")))
        except InvalidOperation:
            return _BAD
    else:
        return _BAD
    return w if -2 ** 31 <= w < 2 ** 31 else _BAD


def _event_ms(ts):
    if ts is None:
        return 111
    if not isinstance(ts, str):
        return _BAD
    m = _ISO.fullmatch(ts)
    if not m:
        return _BAD
    y, mo, d, h, mi, s = (int(m.group(i)) for i in range(1, 7))
    try:
        day = dt.date(y, mo, d)
    except ValueError:
        return _BAD
    if h > 23 or mi > 59 or s > 59:
        return _BAD
    frac = int((m.group(8) or "").ljust(3, "0")[:3])
    off = 0
    if m.group(10):
        oh, om = int(m.group(11)), int(m.group(12))
        if oh > 23 or om > 59:
            return _BAD
        off = (oh * 60 + om) * (1 if m.group(10) == "+" else -1)
    days = (day - dt.date(1970, 1, 1)).days
    return days * 86_400_000 + h * 3_600_000 + mi * 60_000 + s * 1000 + frac - off * 60_000


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def classify_record(value: bytes | None):
    """(outcome, fields) of one record; fields only for billed records."""
    if value is None or len(value) == 0:
        return "empty", None
    text = bytes(value).decode("utf-8", errors="replace")
    if "mstag" not in text:
        return "no_marker", None
    try:
        obj = json.loads(text, parse_constant=_reject_constant)
    except (ValueError, RecursionError):
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    if obj.get("mstag") is None:
        return "no_tag", None
    if obj.get("mstag") != "STAT" or obj.get("type") != "PULL":
        return "not_billable", None
    video, audio = _counter(obj.get("video")), _counter(obj.get("audio"))
    if video is _BAD or audio is _BAD:
        return "bad_counter", None
    ms = _event_ms(obj.get("ts"))
    if ms is _BAD:
        return "bad_ts", None
    parts = [_text(obj.get(k)) for k in ("appId", "userId", "roomId", "streamId",
                                         "profile")]
    key = "|".join("null" if p is None else p for p in parts)
    return "billed", dict(app_id=parts[0], user_id=parts[1], room_id=parts[2],
                          stream_id=parts[3], profile=parts[4], video=video,
                          audio=audio, event_ms=ms, usage_key=key,
                          ts_missing=obj.get("ts") is None)


def batch_of(ts: dt.datetime, width_ms: int = 300_000) -> int:
    return arrival_ms(ts) // width_ms


def arrival_ms(ts: dt.datetime) -> int:
    if ts.tzinfo is not None:
        ts = ts.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return calendar.timegm(ts.timetuple()) * 1000 + ts.microsecond // 1000
