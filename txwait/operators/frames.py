"""JSON-RPC frames of a pending-transaction subscription.

A frame is routed by which top-level keys it has, first match wins:
``error`` (whatever its value), then ``params`` (a notification; its
``params.result`` must be a string, the announced hash), then ``result`` (a
lookup response or the subscription acknowledgement). Anything else is
``other``. Text that is not a JSON object, and notifications whose result is
not a string, are ``malformed``: they would stop a listener, so they are
quarantined with a reason instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txwait.functions import jsonvalue as js
from txwait.functions.timeparts import utc_hour

LOOKUP_DELAY_SECONDS = 30  # each announced hash is looked up once, this long after the announcement
LOOKUP_METHOD = "eth_getTransactionByHash"
JSONRPC_VERSION = "2.0"
REQUEST_ID = 1

KINDS = ("error", "notification", "result", "other", "malformed")


class FrameIngestError(RuntimeError):
    """Raised by strict ingest on the first error or malformed frame."""


def with_frame_variant(frames: DataFrame) -> DataFrame:
    """Frames with the parsed variant in ``_v`` (null for invalid JSON)."""
    return js.parse_once(frames, "frame", "_v")


def frame_kind(v: Column) -> Column:
    """The kind of a parsed frame; see the module docstring for the rules."""
    notif_ok = js.is_string(js.path(v, "$.params.result"))
    return (
        F.when(~js.is_object(v), F.lit("malformed"))
        .when(js.has_key(v, "error"), F.lit("error"))
        .when(js.has_key(v, "params"), F.when(notif_ok, F.lit("notification")).otherwise(F.lit("malformed")))
        .when(js.has_key(v, "result"), F.lit("result"))
        .otherwise(F.lit("other"))
    )


def malformed_reason(v: Column) -> Column:
    """Why a malformed frame is malformed (null for frames that are not)."""
    parsed = v.isNotNull()
    return (
        F.when(~parsed, F.lit("invalid_json"))
        .when(~js.is_object(v), F.lit("not_object"))
        .when(js.has_key(v, "error"), F.lit(None).cast("string"))
        .when(js.has_key(v, "params") & ~js.is_string(js.path(v, "$.params.result")),
              F.lit("notification_result_not_string"))
    )


def classified(frames: DataFrame) -> DataFrame:
    """Frames with ``_v`` (parsed variant) and ``kind``; JSON parsed once."""
    return with_frame_variant(frames).withColumn("kind", frame_kind(F.col("_v")))


def classify_frames(frames: DataFrame) -> DataFrame:
    """frame_no and kind of every frame."""
    return classified(frames).select("frame_no", "kind")


def errors_of(c: DataFrame) -> DataFrame:
    """Error rows of classified frames: frame_no, received_at, integer code, message text."""
    code = js.path(F.col("_v"), "$.error.code")
    return c.filter(F.col("kind") == "error").select(
        "frame_no", "received_at",
        F.when(js.is_integer(code), F.try_variant_get(code, "$", "int")).alias("code"),
        js.as_text(js.path(F.col("_v"), "$.error.message")).alias("message"),
    )


def rpc_errors(frames: DataFrame) -> DataFrame:
    """Error frames with their integer code (null when not an integer) and message text."""
    return errors_of(classified(frames))


def pending_hashes(frames: DataFrame) -> DataFrame:
    """The announced hash of every notification, repeats kept."""
    c = classified(frames).filter(F.col("kind") == "notification")
    return c.select(
        "frame_no", "received_at",
        js.string_or_null(js.path(F.col("_v"), "$.params.subscription")).alias("subscription"),
        js.as_text(js.path(F.col("_v"), "$.params.result")).alias("hash"),
    )


def results_of(c: DataFrame) -> DataFrame:
    """Lookup results of classified frames whose result is an object: frame_no, received_at, result, hash."""
    res = js.field(F.col("_v"), "result")
    return c.filter((F.col("kind") == "result") & js.is_object(res)).select(
        "frame_no", "received_at", js.to_json_text(res).alias("result"),
        js.string_or_null(js.field(res, "hash")).alias("hash"),
    )


def transaction_results(frames: DataFrame) -> DataFrame:
    """Lookup responses whose result is a transaction object, as JSON text, with its hash."""
    return results_of(classified(frames))


def quarantine_of(c: DataFrame) -> DataFrame:
    """Malformed rows of classified frames, unchanged, with the reason."""
    return c.filter(F.col("kind") == "malformed").select(
        "frame_no", "received_at", "frame", malformed_reason(F.col("_v")).alias("reason"))


def malformed_frames(frames: DataFrame) -> DataFrame:
    """Frames a listener would throw on, unchanged, with the reason."""
    return quarantine_of(classified(frames))


def frame_kind_counts(frames: DataFrame) -> DataFrame:
    """Frames per hour of arrival (null hour for unknown arrival) and kind."""
    c = classified(frames)
    return c.groupBy(utc_hour("received_at").alias("hour"), "kind").agg(
        F.count("*").alias("frames"))


def error_codes_summary(frames: DataFrame) -> DataFrame:
    """Error frames per code: count, distinct messages, first and last arrival."""
    return rpc_errors(frames).groupBy("code").agg(
        F.count("*").alias("frames"), F.countDistinct("message").alias("messages"),
        F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"),
    )


def due_time(received_at: Column) -> Column:
    """When the lookup of an announcement is due: exactly 30 seconds later."""
    return received_at + F.expr(f"INTERVAL {LOOKUP_DELAY_SECONDS} SECONDS")


def as_of_time(as_of: dt.datetime | str | None) -> Column:
    """A fixed time, or the query's current time when None."""
    return F.current_timestamp() if as_of is None else F.lit(as_of).cast("timestamp")


def lookups_due(frames: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """Announcements whose 30-second delay has passed at ``as_of`` (now by default)."""
    p = pending_hashes(frames).filter(F.col("received_at").isNotNull())
    return p.select("frame_no", "hash", due_time(F.col("received_at")).alias("due_at")).filter(
        F.col("due_at") <= as_of_time(as_of))


def lookup_request(hash_col: Column) -> Column:
    """The JSON-RPC request that looks a transaction up by hash."""
    return F.to_json(F.struct(
        F.lit(JSONRPC_VERSION).alias("jsonrpc"), F.lit(LOOKUP_METHOD).alias("method"),
        F.array(hash_col).alias("params"), F.lit(REQUEST_ID).alias("id"),
    ))


def lookup_requests(frames: DataFrame, as_of: dt.datetime | str | None = None) -> DataFrame:
    """One lookup request per due announcement."""
    return lookups_due(frames, as_of).select("frame_no", "hash", lookup_request(F.col("hash")).alias("request"))


def published_of(c: DataFrame) -> DataFrame:
    """Records to publish from classified frames: frame_no, key (null), value (the result JSON)."""
    return results_of(c).select("frame_no", F.lit(None).cast("string").alias("key"), F.col("result").alias("value"))


def routed_frames(c: DataFrame) -> DataFrame:
    """Classified frames routed to one output each: 'topic' (a transaction to publish),
    'errors' or 'quarantine'; other frames are dropped.

    One table for all three keeps a streaming ingest to a single exactly-once sink.
    """
    res = js.field(F.col("_v"), "result")
    is_pub = (F.col("kind") == "result") & js.is_object(res)
    output = (F.when(is_pub, F.lit("topic")).when(F.col("kind") == "error", F.lit("errors"))
              .when(F.col("kind") == "malformed", F.lit("quarantine")))
    code = js.path(F.col("_v"), "$.error.code")
    is_err = F.col("kind") == "error"
    return c.select(
        "frame_no", "received_at", output.alias("output"),
        F.lit(None).cast("string").alias("key"),
        F.when(is_pub, js.to_json_text(res)).alias("value"),
        F.when(is_err & js.is_integer(code), F.try_variant_get(code, "$", "int")).alias("code"),
        F.when(is_err, js.as_text(js.path(F.col("_v"), "$.error.message"))).alias("message"),
        F.when(F.col("kind") == "malformed", F.col("frame")).alias("frame"),
        F.when(F.col("kind") == "malformed", malformed_reason(F.col("_v"))).alias("reason"),
    ).filter(F.col("output").isNotNull())


def published_transactions(frames: DataFrame) -> DataFrame:
    """Frames to publish on the transaction topic: key null, value the result object as JSON."""
    return published_of(classified(frames))


def first_blocking_frame(frames: DataFrame):
    """The first (by frame_no) error or malformed frame with its code, or None."""
    c = classified(frames).filter(F.col("kind").isin("error", "malformed"))
    code = js.path(F.col("_v"), "$.error.code")
    rows = c.select(
        "frame_no", "kind", F.when(js.is_integer(code), F.try_variant_get(code, "$", "int")).alias("code"),
    ).orderBy("frame_no").limit(1).collect()
    return rows[0] if rows else None


def strict_published_transactions(frames: DataFrame) -> DataFrame:
    """Publishable frames, failing first if any frame is an error or malformed."""
    bad = first_blocking_frame(frames)
    if bad is not None:
        detail = f" with code {bad['code']}" if bad["kind"] == "error" else ""
        raise FrameIngestError(f"frame {bad['frame_no']} is {bad['kind']}{detail}; nothing was published")
    return published_transactions(frames)
