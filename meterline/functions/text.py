"""Bytes to text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def decode_text(col: Column | str) -> Column:
    """Decode bytes as UTF-8; each invalid sequence becomes U+FFFD.

    Null stays null and zero bytes give the empty string.  ``decode`` would
    fail the task on bad bytes, so the bytes are reinterpreted and repaired.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.call_function("make_valid_utf8", c.cast("string"))


def is_valid_text(col: Column | str) -> Column:
    """True when the bytes are well-formed UTF-8 (null for null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.call_function("is_valid_utf8", c.cast("string"))
