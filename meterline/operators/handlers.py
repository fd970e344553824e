"""User message handlers applied to received records.

A handler turns a record's payload bytes into a value of any type while the
record keeps its metadata.  Where the handler can be written as a Spark
column expression it runs inside the JVM; a Python handler runs in
Arrow batches with ``mapInArrow``, its setup once per task.  A handler that
fails on a record does not fail the batch: the record is kept apart with
its error.
"""

from __future__ import annotations

import hashlib
import hmac
import json
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions import decode_text

META = ("topic", "partition", "offset", "key", "timestamp", "headers", "consumer")


def identity_handler(value: Column) -> Column:
    """The default handler: the payload is the value unchanged."""
    return value


def text_handler(value: Column) -> Column:
    """Payload bytes as UTF-8 text, U+FFFD for invalid sequences."""
    return decode_text(value)


def apply_column_handler(envelopes: DataFrame,
                         handler: Callable[[Column], Column] = identity_handler
                         ) -> DataFrame:
    """Apply a column-expression handler; metadata and row count unchanged."""
    return envelopes.select(*META, handler(F.col("value")).alias("payload"))


def apply_python_handler(envelopes: DataFrame,
                         handler: Callable[[Any, bytes | None], Any],
                         payload_type: str = "string",
                         init: Callable[[], Any] | None = None,
                         keep: tuple[str, ...] = META[:3]) -> DataFrame:
    """Apply a Python handler with per-record error capture.

    ``init`` runs once per task and its result is passed to every call as
    ``handler(context, value)``.  Output: the envelope columns ``keep`` (``META``
    has all), ``status, payload, error``; a result that doesn't fit
    ``payload_type`` is a failure of its record; status is 'ok' (a null result included) or
    'failed' with a null payload and the error message.
    """
    import pyarrow as pa

    from pyspark.sql.pandas.types import to_arrow_type
    from pyspark.sql.types import _parse_datatype_string

    arrow_payload = to_arrow_type(_parse_datatype_string(payload_type))
    out_schema = envelopes.select(*keep).schema
    for name, kind in (("status", "string"), ("payload", payload_type), ("error", "string")):
        out_schema = out_schema.add(name, kind)

    def run(batches):
        context = init() if init is not None else None
        for batch in batches:
            values = batch.column("value").to_pylist()
            status, payload, error = [], [], []
            for v in values:
                try:
                    payload.append(pa.array([handler(context, v)], arrow_payload)[0].as_py())
                    status.append("ok")
                    error.append(None)
                except Exception as exc:
                    payload.append(None)
                    status.append("failed")
                    error.append(f"{type(exc).__name__}: {exc}" or "failed")
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in keep), pa.array(status, pa.string()),
                 pa.array(payload, arrow_payload), pa.array(error, pa.string())],
                names=[*keep, "status", "payload", "error"])

    return envelopes.select(*dict.fromkeys([*keep, "value"])) \
        .mapInArrow(run, out_schema)


def signing_handler(secret: bytes) -> tuple[Callable[[], Any], Callable[[Any, bytes], str]]:
    """Setup and handler that sign a payload's bytes with HMAC-SHA-256."""
    def handle(signer: Any, value: bytes) -> str:
        own = signer.copy()
        own.update(value)
        return own.hexdigest()

    return lambda: hmac.new(secret, digestmod=hashlib.sha256), handle


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def json_member_handler(member: str) -> Callable[[Any, bytes | None], Any]:
    """A handler returning a top-level string member of a JSON object.

    The payload is decoded as UTF-8 (U+FFFD for bad bytes) and must be
    exactly one JSON object, else the handler fails.  An absent or null
    member gives None.
    """
    def handle(_context: Any, value: bytes | None) -> Any:
        text = value.decode("utf-8", errors="replace") if value is not None else ""
        obj = json.loads(text, parse_constant=_no_constant)
        if not isinstance(obj, dict):
            raise ValueError("payload is not a JSON object")
        got = obj.get(member)
        if got is None or isinstance(got, str):
            return got
        return json.dumps(got)
    return handle
