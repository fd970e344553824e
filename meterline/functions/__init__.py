"""Column expressions shared by the operators.

Each function takes and returns ``pyspark.sql.Column`` objects built from
Spark's own expressions, so they stay inside whole-stage code generation.
"""

from meterline.functions.text import decode_text, is_valid_text
from meterline.functions.timecols import batch_id_of, batch_end_ts, epoch_millis
from meterline.functions.usage import (
    KEY_SEPARATOR,
    key_app,
    key_profile,
    parse_counter,
    parse_event_millis,
    usage_key,
)

__all__ = [
    "KEY_SEPARATOR",
    "batch_end_ts",
    "batch_id_of",
    "decode_text",
    "epoch_millis",
    "is_valid_text",
    "key_app",
    "key_profile",
    "parse_counter",
    "parse_event_millis",
    "usage_key",
]
