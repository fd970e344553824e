"""Field-level rules of a usage record: counters, event time and the key."""

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_SEPARATOR = "|"
"""Separator of the five parts of a usage key."""

MISSING_TS_MILLIS = 111
"""Event time given to a record whose ``ts`` is absent or null."""

# A decimal number as text: optional sign, digits with an optional fraction,
# surrounded by optional white space.
_DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)\s*$"
# ISO-8601 date and time: date, 'T' or one space, time, optional fraction,
# optional 'Z' or +HH:mm / -HH:mm.
_ISO_TS = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?\z"

_INT_MIN = -(2 ** 31)
_INT_MAX = 2 ** 31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _decimal_whole(text: Column) -> Column:
    """Whole part of a decimal number held as text, or null if it is none."""
    # The fraction is cut off as text: a cast to fewer places would round it.
    digits = F.regexp_extract(text, r"^\s*([+-]?\d*)", 1)
    return F.when(text.rlike(_DECIMAL_TEXT), F.when(
        digits.isin("", "+", "-"), F.lit(0).cast("bigint")).otherwise(
        digits.try_cast("decimal(38,0)").try_cast("bigint")))


def counter_whole(kind: Column, value: Column) -> Column:
    """Whole part of a counter held as a variant, or null if unreadable.

    ``kind`` is the variant's type name.  A JSON number, or a JSON string
    holding a decimal number with optional sign and surrounding white space,
    is truncated toward zero (as BIGINT; null beyond its range).  Booleans,
    objects, arrays and other text give null.
    """
    # Nearly all counters are whole numbers, which need no text.
    return (F.when(kind == "BIGINT", F.try_variant_get(value, "$", "bigint"))
            .when(kind.isin("DOUBLE", "FLOAT"),
                  F.try_variant_get(value, "$", "double").try_cast("bigint"))
            .when((kind == "STRING") | kind.startswith("DECIMAL"),
                  _decimal_whole(value.cast("string"))))


def counter_text_whole(text: Column, written: Column) -> Column:
    """``counter_whole`` for a counter held as text.

    ``written`` is the JSON number that ``text`` was printed from, or null if it was a JSON
    string or is printed as it was written.  Only numbers may have an exponent.
    """
    return (F.when(text.rlike(r"^-?\d{1,18}\z"), text.try_cast("bigint"))
            .when(written.rlike("[eE]"), written.try_cast("double").try_cast("bigint"))
            .otherwise(_decimal_whole(F.coalesce(written, text))))


def counter_fits(whole: Column) -> Column:
    """True when a whole counter fits a signed 32-bit integer."""
    return whole.isNotNull() & whole.between(_INT_MIN, _INT_MAX)


def parse_counter(v: Column | str) -> Column:
    """Read a counter held as a variant JSON value.

    Returns ``struct(valid boolean, value int)``.  A missing or JSON-null
    value is valid and null; see ``counter_whole`` for the rest.
    """
    v = _col(v)
    missing = v.isNull() | F.is_variant_null(v)
    whole = counter_whole(F.schema_of_variant(v), v)
    fits = counter_fits(whole)
    return (F.when(missing, F.struct(F.lit(True).alias("valid"),
                                     F.lit(None).cast("int").alias("value")))
            .otherwise(F.struct(fits.alias("valid"),
                                F.when(fits, whole.cast("int")).alias("value"))))


def event_millis_of(ts: Column) -> Column:
    """Epoch milliseconds of an ISO-8601 text, or null if it is not one.

    The accepted form is ``yyyy-MM-dd``, ``T`` or one space, ``HH:mm:ss``,
    an optional fraction (truncated to milliseconds) and an optional ``Z`` or
    ``+HH:mm`` / ``-HH:mm`` offset; no offset means UTC.  The date and time
    must exist.  Once the shape is checked, the fields sit at fixed places.
    """
    shaped = ts.rlike(_ISO_TS)
    seconds = F.unix_seconds(F.concat(F.substring(ts, 1, 19), F.lit("Z")).try_cast("timestamp"))
    frac = F.when(F.substring(ts, 20, 1) == ".", F.rpad(
        F.regexp_extract(ts, r"\.(\d{1,3})", 1), 3, "0").try_cast("int")).otherwise(0)
    zoned = (F.length(ts) >= 25) & F.substring(ts, -6, 1).isin("+", "-")
    oh, om = F.substring(ts, -5, 2).try_cast("int"), F.substring(ts, -2, 2).try_cast("int")
    ahead = F.when(F.substring(ts, -6, 1) == "-", -1).otherwise(1) * (oh * 60 + om) * 60_000
    offset = F.when(~zoned, 0).when((oh < 24) & (om < 60), ahead)
    return F.when(shaped, seconds * 1000 + frac - offset)


def parse_event_millis(ts: Column | str,
                       missing_millis: int | None = MISSING_TS_MILLIS) -> Column:
    """Read ``ts`` text as ``struct(valid boolean, millis bigint)``.

    A null ``ts`` is valid and gets ``missing_millis``; otherwise see
    ``event_millis_of``.
    """
    t = _col(ts)
    millis = event_millis_of(t)
    missing = F.lit(missing_millis).cast("bigint")
    return (F.when(t.isNull(), F.struct(F.lit(True).alias("valid"),
                                        missing.alias("millis")))
            .otherwise(F.struct(millis.isNotNull().alias("valid"),
                                millis.alias("millis"))))


def usage_key(*parts: Column | str, sep: str = KEY_SEPARATOR) -> Column:
    """Join key parts with ``sep``; a null part is written ``null``."""
    return F.concat_ws(sep, *[F.coalesce(_col(p), F.lit("null")) for p in parts])


def key_app(key: Column | str, sep: str = KEY_SEPARATOR) -> Column:
    """Text of a usage key before its first separator."""
    return F.substring_index(_col(key), sep, 1)


def key_profile(key: Column | str, sep: str = KEY_SEPARATOR) -> Column:
    """Text of a usage key after its last separator."""
    return F.substring_index(_col(key), sep, -1)
