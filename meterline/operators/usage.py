"""Usage records: classification, typed fields, usage keys and rollups.

A landed log record is billed when its value is one JSON object whose
top-level ``mstag`` is exactly ``STAT`` and ``type`` exactly ``PULL`` and
whose counters and event time are readable.  Every other record gets the
first reason that rejects it, so accepted plus rejected rows always equal the
input.  The JSON text is parsed once per record, and only when it contains the
marker, which a cheap substring test decides first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions import (
    KEY_SEPARATOR,
    batch_id_of,
    decode_text,
    epoch_millis,
    key_app,
    key_profile,
    usage_key,
)
from meterline.functions.usage import (
    MISSING_TS_MILLIS,
    counter_fits,
    counter_text_whole,
    event_millis_of,
)

USAGE_SOURCE = ("topic", "partition", "offset", "value", "timestamp")
"""Columns of the log that billing reads.  A stream must be cut down to them before its
micro-batches are taken: what a micro-batch holds is read anew, in full, by each use of it."""

MARKER = "mstag"
"""Substring a usage record must contain before it is parsed."""
BILLABLE_TAG = "STAT"
BILLABLE_TYPE = "PULL"

OUTCOMES = ("billed", "empty", "no_marker", "malformed", "no_tag",
            "not_billable", "bad_counter", "bad_ts")
"""Billing outcomes; all but the first are reasons for rejection, in the
order in which they are tested."""

# Top-level JSON members read from a usage record.  Counters are read as text: as variants they
# would make a record with a repeated name inside one unreadable.
USAGE_JSON_SCHEMA = (
    "mstag string, type string, appId string, userId string, roomId string, "
    "streamId string, profile string, video string, audio string, "
    "ts string, _corrupt_record string")
JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}

# A JSON string literal, with possessive loops so long texts do not recurse.
_JSON_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_JSON_SPACE = " \t\n\r"
# A text with one pair of braces that ends with it.
_ONE_PAIR = r"^[^{}]*+\{[^{}]*+\}[ \t\n\r]*+\z"


def single_object_end(text: Column) -> Column:
    """True when nothing but white space follows the first top-level object.

    ``from_json`` reads the first value of a text and ignores what trails
    it.  With one ``{`` and one ``}`` in the text, ending in ``}`` settles
    it, as one regular expression tells.  Otherwise string literals are removed, the brackets that remain are
    walked, and the nesting depth may return to zero only at the last one.
    """
    tail_ok = F.rtrim(text, F.lit(_JSON_SPACE)).endswith(F.lit("}"))
    brackets = F.regexp_replace(
        F.regexp_replace(text, _JSON_STRING, ""), r"[^\[\]{}]", "")
    chars = F.split(brackets, "")
    n = F.size(chars)

    def step(acc, c):
        depth = acc["d"] + F.when(c.isin("{", "["), 1).otherwise(-1)
        early = acc["early"] | ((depth == 0) & (acc["i"] < n - 1))
        return F.struct(depth.alias("d"), early.alias("early"),
                        (acc["i"] + 1).alias("i"))

    walked = F.aggregate(
        chars,
        F.struct(F.lit(0).alias("d"), F.lit(False).alias("early"),
                 F.lit(0).alias("i")),
        step,
        lambda acc: ~acc["early"])
    # Not "or": both of its sides may be computed ahead for every record.
    return F.when(text.rlike(_ONE_PAIR), True).when(~tail_ok, False).otherwise(walked)


def written_number(value: Column, name: str, text: Column) -> Column:
    """The JSON number that a member read as text was printed from, as it is written.

    The JSON reader prints ``1.50`` as ``1.5``.  A value that looks like a printed fraction is
    looked up in the record again; null if no number of that size stands there: it was a string.
    """
    written = F.regexp_extract_all(
        text, F.lit(rf'"{name}"\s*:\s*(-?\d+(?:\.\d+)?(?:[eE][+-]?\d+)?)\s*[,}}]'), F.lit(1))
    same = F.filter(written, lambda x: x.try_cast("double") == value.try_cast("double"))
    return F.when(value.rlike(r"^-?\d+\.\d+(E-?\d+)?$"), F.get(same, F.size(same) - 1))


def own_text(value: Column, name: str, text: Column) -> Column:
    """A member read as text, with fractional JSON numbers as they are written."""
    return F.coalesce(written_number(value, name, text), value)


def barrier(df: DataFrame, keep: list[str], derived: list[str]) -> DataFrame:
    """Keep ``keep`` as they are and pass ``derived`` through a generator.

    Each derived column ``_name`` comes out as ``name``.  Filters on them
    cannot be pushed below the generator, so the optimizer does not copy the
    expressions that compute them (a JSON parse, say) into every filter and
    projection above.  The kept columns stay prunable.
    """
    packed = F.struct(*[F.col(c).alias(c[1:]) for c in derived])
    return df.select(*keep, F.inline(F.array(packed)))


def annotate_usage(log: DataFrame,
                   missing_ts_millis: int | None = MISSING_TS_MILLIS,
                   sep: str = KEY_SEPARATOR) -> DataFrame:
    """Add ``batch_id``, ``arrival_ms``, ``outcome`` and the typed fields.

    Input is the landed log (``topic, partition, offset, key, value,
    timestamp, headers``).  All input columns are kept; added columns are
    ``batch_id, arrival_ms, outcome, app_id, user_id, room_id, stream_id,
    profile, video, audio, event_ms, ts_missing, usage_key``.  The typed
    fields are null unless the outcome is ``billed``.
    """
    text = F.col("_text")
    staged = log.select(
        "*",
        batch_id_of("timestamp").alias("batch_id"),
        epoch_millis("timestamp").alias("arrival_ms"),
        decode_text("value").alias("_text"))
    parsed = staged.select("*", F.when(
        text.contains(MARKER),
        F.from_json(text, USAGE_JSON_SCHEMA, JSON_OPTIONS)).alias("_j"))
    j = F.col("_j")
    read_ok = j.isNotNull() & j["_corrupt_record"].isNull()
    state = (
        F.when(F.col("value").isNull() | (F.length("value") == 0), "empty")
        .when(~text.contains(MARKER), "no_marker")
        .when(~read_ok | ~single_object_end(text), "malformed")
        .when(j["mstag"].isNull(), "no_tag")
        .when(~F.coalesce((j["mstag"] == BILLABLE_TAG) & (j["type"] == BILLABLE_TYPE),
                          F.lit(False)), "not_billable"))
    # Only records that may be billed have their fields read further, behind a barrier: one
    # method for all of it would be too long for the JVM to compile.
    sorted_out = barrier(
        parsed.select("*", state.alias("__state")).withColumnsRenamed({"_j": "__j", "_text": "__text"}),
        [*log.columns, "batch_id", "arrival_ms"], ["__state", "__j", "__text"])
    video, audio, ts = j["video"], j["audio"], j["ts"]
    open_ = F.col("_state").isNull()
    whole = {c: F.when(open_, counter_text_whole(j[c], written_number(j[c], c, text)))
             for c in ("video", "audio")}
    typed = sorted_out.select(
        "*", whole["video"].alias("_video"), whole["audio"].alias("_audio"),
        F.when(open_ & ts.isNotNull(), event_millis_of(ts)).alias("_ts_ms"))
    video_ok = video.isNull() | counter_fits(F.col("_video"))
    audio_ok = audio.isNull() | counter_fits(F.col("_audio"))
    outcome = (
        F.when(~open_, F.col("_state"))
        .when(~video_ok | ~audio_ok, "bad_counter")
        .when(ts.isNotNull() & F.col("_ts_ms").isNull(), "bad_ts")
        .otherwise("billed"))
    classified = typed.select("*", outcome.alias("outcome"))
    billed = F.col("outcome") == "billed"

    def when_billed(c: Column) -> Column:
        return F.when(billed, c)

    missing = F.lit(missing_ts_millis).cast("bigint")
    out = classified.select(
        "*",
        when_billed(own_text(j["appId"], "appId", text)).alias("_app_id"),
        when_billed(own_text(j["userId"], "userId", text)).alias("_user_id"),
        when_billed(own_text(j["roomId"], "roomId", text)).alias("_room_id"),
        when_billed(own_text(j["streamId"], "streamId", text)).alias("_stream_id"),
        when_billed(own_text(j["profile"], "profile", text)).alias("_profile"),
        when_billed(F.col("_video").cast("int")).alias("_video_value"),
        when_billed(F.col("_audio").cast("int")).alias("_audio_value"),
        when_billed(F.when(ts.isNull(), missing).otherwise(F.col("_ts_ms"))
                    ).alias("_event_ms"),
        when_billed(ts.isNull()).alias("_ts_missing"))
    keyed = out.select("*", F.when(
        billed, usage_key("_app_id", "_user_id", "_room_id", "_stream_id",
                          "_profile", sep=sep)).alias("_usage_key"))
    keyed = keyed.withColumnRenamed("outcome", "_outcome") \
        .withColumnRenamed("_video_value", "_video_v") \
        .withColumnRenamed("_audio_value", "_audio_v")
    result = barrier(
        keyed, [*log.columns, "batch_id", "arrival_ms"],
        ["_outcome", "_app_id", "_user_id", "_room_id", "_stream_id",
         "_profile", "_video_v", "_audio_v", "_event_ms", "_ts_missing",
         "_usage_key"])
    return (result.withColumnRenamed("video_v", "video")
            .withColumnRenamed("audio_v", "audio"))


def classify_usage_records(log: DataFrame) -> DataFrame:
    """One row per log row: ``topic, partition, offset, batch_id, outcome``."""
    return annotate_usage(log).select(
        "topic", "partition", "offset", "batch_id", "outcome")


def parse_usage_records(log: DataFrame,
                        missing_ts_millis: int | None = MISSING_TS_MILLIS,
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """The billed records with their typed fields and usage key.

    ``keep`` names extra columns to carry along (for example ``timestamp``).
    """
    cols = ["topic", "partition", "offset", "batch_id", "app_id", "user_id",
            "room_id", "stream_id", "profile", "video", "audio", "event_ms",
            "usage_key", *keep]
    return (annotate_usage(log, missing_ts_millis)
            .filter(F.col("outcome") == "billed")
            .select(*cols))


def usage_totals(parsed: DataFrame, *group: str | Column,
                 time_col: str = "event_ms") -> DataFrame:
    """Per group: record count, latest and earliest time, counter sums.

    Counts and sums are BIGINT.  Null counters are skipped; a group whose
    counters are all null sums to null.  Partial aggregation runs before the
    shuffle, so a hot key costs one row per map task, not one per record.
    """
    return parsed.groupBy(*group).agg(
        F.count(F.lit(1)).alias("count"),
        F.max(time_col).alias("end_time"),
        F.min(time_col).alias("start_time"),
        F.sum(F.col("video").cast("bigint")).alias("video_count"),
        F.sum(F.col("audio").cast("bigint")).alias("audio_count"))


def usage_rollup(parsed: DataFrame, sep: str = KEY_SEPARATOR) -> DataFrame:
    """Whole-log totals per usage key, with app and profile cut from the key."""
    totals = usage_totals(parsed, "usage_key")
    return totals.select(
        "usage_key",
        key_app("usage_key", sep).alias("app_id"),
        key_profile("usage_key", sep).alias("profile"),
        "count", "end_time", "start_time", "video_count", "audio_count")


BILL_COLUMNS = ("batch_id", "app_id", "room_id", "profile", "count",
                "end_time", "start_time", "video_count", "audio_count",
                "insert_time")


def batch_bills(parsed: DataFrame, sep: str = KEY_SEPARATOR,
                batch_ms: int = 300_000) -> DataFrame:
    """Bill rows: one per arrival batch and usage key.

    ``room_id`` holds the whole usage key; ``insert_time`` is the end of the
    batch, the same for every row of a batch, so reruns give equal rows.
    """
    return bills_from_totals(usage_totals(parsed, "batch_id", "usage_key"),
                             sep, batch_ms)


def bills_from_totals(totals: DataFrame, sep: str = KEY_SEPARATOR,
                      batch_ms: int = 300_000,
                      extra: tuple[str, ...] = ()) -> DataFrame:
    """Shape per-(batch_id, usage_key) totals as bill rows, with the columns
    ``extra`` carried along."""
    return totals.select(
        "batch_id",
        key_app("usage_key", sep).alias("app_id"),
        F.col("usage_key").alias("room_id"),
        key_profile("usage_key", sep).alias("profile"),
        "count", "end_time", "start_time", "video_count", "audio_count",
        F.timestamp_millis((F.col("batch_id") + 1) * batch_ms)
        .alias("insert_time"), *extra)


def rejected_samples(annotated: DataFrame, per_reason: int = 5,
                     salt_buckets: int = 64) -> DataFrame:
    """Up to ``per_reason`` rejected records per arrival batch and reason.

    The sample is the records with the least (topic, partition, offset), so
    it is repeatable.  A batch may hold a great many rejects of one reason,
    so the pick runs in two exact rounds: first within hash buckets of the
    offset, then among the few survivors per (batch, reason).
    """
    from pyspark.sql import Window

    rejected = annotated.filter(F.col("outcome") != "billed").select(
        "batch_id", "outcome", "topic", "partition", "offset",
        decode_text("value").alias("text"))
    order = [F.col("topic"), F.col("partition"), F.col("offset")]
    bucket = F.pmod(F.xxhash64("topic", "partition", "offset"), F.lit(salt_buckets))
    local = (rejected.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(
                 Window.partitionBy("batch_id", "outcome", "_b").orderBy(*order)))
             .filter(F.col("_r") <= per_reason))
    ranked = local.withColumn("sample", F.row_number().over(
        Window.partitionBy("batch_id", "outcome").orderBy(*order)))
    return ranked.filter(F.col("sample") <= per_reason).select(
        "batch_id", "outcome", F.col("sample").cast("int"), "topic",
        "partition", "offset", "text")
