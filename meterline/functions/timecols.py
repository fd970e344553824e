"""Arrival-time arithmetic for fixed-width batches."""

from pyspark.sql import Column
from pyspark.sql import functions as F

BATCH_MS = 300_000
"""Length of a billing batch: 300 seconds."""


def epoch_millis(ts: Column | str) -> Column:
    """Timestamp to epoch milliseconds, floored."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.unix_millis(c)


def batch_id_of(ts: Column | str, width_ms: int = BATCH_MS) -> Column:
    """floor(epoch ms / width): the fixed-width batch a timestamp falls in."""
    ms = epoch_millis(ts)
    return ((ms - F.pmod(ms, F.lit(width_ms))) / F.lit(width_ms)).cast("bigint")


def batch_end_ts(batch_id: Column | str, width_ms: int = BATCH_MS) -> Column:
    """The timestamp at which a batch ends: (batch_id + 1) * width."""
    c = F.col(batch_id) if isinstance(batch_id, str) else batch_id
    return F.timestamp_millis((c + 1) * F.lit(width_ms))


DAY_MS = 86_400_000
HOUR_MS = 3_600_000


def utc_day_of_millis(ms: Column | str) -> Column:
    """The UTC calendar date of epoch milliseconds, whatever the session
    time zone."""
    c = F.col(ms) if isinstance(ms, str) else ms
    return F.date_from_unix_date(((c - F.pmod(c, F.lit(DAY_MS))) / DAY_MS)
                                 .cast("int"))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp."""
    return utc_day_of_millis(epoch_millis(ts))


def utc_hour(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour."""
    ms = epoch_millis(ts)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(HOUR_MS)))
