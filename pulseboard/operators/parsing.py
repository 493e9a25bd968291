"""Event records to typed events, and records that archiving refuses.

A record is accepted when its value is UTF-8 text of exactly one strict JSON
object whose top-level ``timestamp`` is a string naming a real UTC instant in
the strict ISO form (see ``functions.instants``).  Otherwise it is rejected
with reason ``bad_json`` (not UTF-8 text of one JSON object) or
``bad_timestamp``.  Every record is exactly one of the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.envelope import value_text
from pulseboard.functions.instants import parse_instant
from pulseboard.functions.json_doc import allow_repeated_names, member_text, object_of, string_member, wrapped_json

BAD_JSON = "bad_json"
BAD_TIMESTAMP = "bad_timestamp"


def with_document(records: DataFrame, keep: list[str], value_col: str = "value") -> DataFrame:
    """``keep`` columns plus ``value_text`` (null unless UTF-8) and ``doc``, a
    variant holding the value's JSON object (null unless strict JSON object)."""
    texts = allow_repeated_names(records).select(*keep, value_text(value_col).alias("value_text"))
    # The parse gets a projection of its own: it is referenced three times
    # below, so the optimizer keeps it apart and it runs once per record.
    parsed = texts.select(*keep, "value_text", wrapped_json(F.col("value_text")).alias("_wrapped"))
    return parsed.select(*keep, "value_text", object_of(F.col("_wrapped"), F.col("value_text")).alias("doc"))


def parse_records(records: DataFrame, keep: list[str] | None = None, with_text: bool = False) -> DataFrame:
    """Parse each record once.

    Output: ``keep`` columns, then ``reason`` (null when accepted), ``accepted``,
    ``event_time`` (instant cut to milliseconds), ``language``, ``nation`` and
    ``event_type`` (top-level strings kept exactly, null when absent, JSON null
    or not a string).  The four event fields are null for rejected records.
    ``value_text`` is added when ``with_text`` is set.
    """
    keep = list(keep if keep is not None else records.columns)
    docs = with_document(records, keep)
    raw = docs.select(*keep, "value_text", "doc", string_member(F.col("doc"), "timestamp").alias("_ts_text"))
    parsed = raw.select(
        *keep, "value_text", "doc",
        parse_instant(F.col("_ts_text")).alias("_instant"))
    ok = F.col("_instant").isNotNull()
    reason = (F.when(F.col("doc").isNull(), F.lit(BAD_JSON))
               .when(~ok, F.lit(BAD_TIMESTAMP)))
    fields = [
        reason.alias("reason"),
        ok.alias("accepted"),
        F.col("_instant").alias("event_time"),
        F.when(ok, string_member(F.col("doc"), "language")).alias("language"),
        F.when(ok, string_member(F.col("doc"), "nation")).alias("nation"),
        F.when(ok, string_member(F.col("doc"), "type")).alias("event_type"),
    ]
    if with_text:
        fields.append(F.col("value_text"))
    return settle(parsed, keep, fields)


def settle(df: DataFrame, keep: list[str], fields: list) -> DataFrame:
    """Select ``keep`` and ``fields`` through a one-row generator.

    The optimizer pushes filters below projections by inlining the projected
    expressions, which would re-run the JSON parse inside every filter.  A
    filter on a generator's output stays above it, so each parse runs once."""
    return df.select(*keep, F.inline(F.array(F.struct(*fields))))


def accepted_events(records: DataFrame, keep: list[str] | None = None, with_text: bool = False) -> DataFrame:
    """Accepted records only (see ``parse_records``)."""
    return parse_records(records, keep, with_text).where(F.col("accepted")).drop("reason", "accepted")


def rejected_records(records: DataFrame) -> DataFrame:
    """Refused records with their reason: ``topic, partition, offset, key, value,
    timestamp, reason``."""
    keep = ["topic", "partition", "offset", "key", "value", "timestamp"]
    return parse_records(records, keep).where(~F.col("accepted")).select(*keep, "reason")


def timestamp_texts(records: DataFrame, keep: list[str]) -> DataFrame:
    """For records whose value is UTF-8 text of a JSON object: ``raw``, the
    top-level ``timestamp`` member as text (the string itself or the JSON text
    of another value; null when absent or JSON null), and ``instant``, its
    strict parse."""
    docs = with_document(records, keep).where(F.col("doc").isNotNull())
    raw = docs.select(*keep, member_text(F.col("doc"), "timestamp").alias("raw"),
                      string_member(F.col("doc"), "timestamp").alias("_ts_text"))
    return raw.select(*keep, "raw", parse_instant(F.col("_ts_text")).alias("instant"))
