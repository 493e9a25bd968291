"""The keyed event table: rows keyed by ``event_id`` where the latest write
replaces the whole row.

A keyed record is valid when its value is UTF-8 text of one strict JSON object
whose members are only ``event_id``, ``timestamp``, ``language`` and ``nation``
(case-sensitive), ``event_id`` is a JSON integer, and ``timestamp`` is absent,
null or a strict ISO-8601 UTC instant.  Refusals carry the first reason that
applies: ``bad_json``, ``unknown_field``, ``null_key``, ``bad_timestamp``.

The latest version of an ``event_id`` is its record with the greatest offset
(all of an id's records normally share one partition); when an id's records
span partitions, the order is record time, then partition, then offset.

Tables are kept as appended versions and resolved on read with one hash
aggregate per ``event_id`` (``max_by`` over an ordering struct), so applying
new records never rewrites rows that did not change and needs no sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.instants import parse_instant
from pulseboard.functions.json_doc import integer_member, member, object_keys, string_member
from pulseboard.operators.parsing import BAD_JSON, BAD_TIMESTAMP, settle, with_document

KEYED_FIELDS = ("event_id", "timestamp", "language", "nation")
UNKNOWN_FIELD = "unknown_field"
NULL_KEY = "null_key"

ROW_COLUMNS = ["event_id", "timestamp", "language", "nation"]


def conform(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Map keyed JSON rows onto the keyed schema.

    Output: ``keep`` columns, ``reason`` (null when valid) and, for valid rows,
    ``event_id``, ``timestamp`` (cut to milliseconds), ``language`` and ``nation``
    (strings as sent, null when absent or null)."""
    keep = list(keep if keep is not None else ["topic", "partition", "offset", "timestamp"])
    renamed = records.select(*[F.col(c).alias(f"_k_{c}") for c in keep], "value")
    kcols = [f"_k_{c}" for c in keep]
    docs = with_document(renamed, kcols)
    doc = F.col("doc")
    fields = docs.select(
        *kcols, "doc",
        F.size(F.array_except(object_keys(doc), F.array(*[F.lit(f) for f in KEYED_FIELDS]))).alias("_unknown"),
        integer_member(doc, "event_id").alias("_event_id"),
        member(doc, "timestamp").alias("_ts_v"),
        string_member(doc, "timestamp").alias("_ts_text"))
    ts_absent = F.col("_ts_v").isNull() | F.is_variant_null(F.col("_ts_v"))
    staged = fields.select(*kcols, "doc", "_unknown", "_event_id", ts_absent.alias("_ts_absent"),
                           parse_instant(F.col("_ts_text")).alias("_instant"))
    reason = (F.when(F.col("doc").isNull(), F.lit(BAD_JSON))
               .when(F.col("_unknown") > 0, F.lit(UNKNOWN_FIELD))
               .when(F.col("_event_id").isNull(), F.lit(NULL_KEY))
               .when(~F.col("_ts_absent") & F.col("_instant").isNull(), F.lit(BAD_TIMESTAMP)))
    valid = reason.isNull()
    settled = settle(staged, kcols, [
        reason.alias("reason"),
        F.when(valid, F.col("_event_id")).alias("event_id"),
        F.when(valid, F.col("_instant")).alias("event_time"),
        F.when(valid, string_member(F.col("doc"), "language")).alias("language"),
        F.when(valid, string_member(F.col("doc"), "nation")).alias("nation")])
    return settled.select(*[F.col(f"_k_{c}").alias(c) for c in keep], "reason", "event_id", "event_time",
                          "language", "nation")


def valid_versions(records: DataFrame) -> DataFrame:
    """Valid keyed records as versions: ``event_id, timestamp, language, nation,
    partition, offset, record_time``."""
    conformed = conform(records, keep=["partition", "offset", "timestamp"])
    return conformed.where(F.col("reason").isNull()).select(
        "event_id", F.col("event_time").alias("timestamp"), "language", "nation",
        "partition", "offset", F.col("timestamp").alias("record_time"))


def _row_struct() -> F.Column:
    return F.struct(*[F.col(c) for c in ROW_COLUMNS], F.col("written_at"))


def resolve_latest(versions: DataFrame, store: DataFrame | None = None) -> DataFrame:
    """Current rows: per ``event_id`` the latest valid version replaces the whole
    row; ids with no version keep their ``store`` row.  ``written_at`` of a
    replaced row is the record time of the version applied.

    One hash aggregate keyed by ``event_id``; store rows rank below every
    version."""
    recs = versions.select(*ROW_COLUMNS, F.col("record_time").alias("written_at"),
                           F.lit(1).alias("_src"), "partition", "offset", "record_time")
    rows = recs
    if store is not None:
        rows = recs.unionByName(store.select(
            *ROW_COLUMNS, "written_at", F.lit(0).alias("_src"), F.lit(None).cast("int").alias("partition"),
            F.lit(None).cast("long").alias("offset"), F.lit(None).cast("timestamp").alias("record_time")))
    by_offset = F.struct("_src", "offset")
    by_time = F.struct("_src", "record_time", "partition", "offset")
    picked = rows.groupBy("event_id").agg(
        F.min("partition").alias("_p0"), F.max("partition").alias("_p1"),
        F.max_by(_row_struct(), by_offset).alias("_by_offset"),
        F.max_by(_row_struct(), by_time).alias("_by_time"))
    one_partition = F.col("_p0").isNull() | (F.col("_p0") == F.col("_p1"))
    chosen = F.when(one_partition, F.col("_by_offset")).otherwise(F.col("_by_time"))
    return picked.select(chosen.alias("_r")).select("_r.*")


# An id's versions are worked on in pieces of so many offsets, or seconds of record time.
PIECE_OFFSETS = 1_000_000
PIECE_SECONDS = 3600


def in_pieces(versions: DataFrame, piece_offsets: int = PIECE_OFFSETS, piece_seconds: int = PIECE_SECONDS) -> DataFrame:
    """Adds ``_k``, the version order within an event_id, and ``_piece``, a range of it.

    The order is by offset when all of an id's records share one partition, else
    by (record time, partition, offset).  Rows are dealt by id and piece, so an id
    holding a large share of all rows spans many tasks."""
    spans = versions.groupBy("event_id").agg((F.min("partition") != F.max("partition")).alias("_multi"))
    key = F.struct(F.when(F.col("_multi"), F.col("record_time")).alias("t"),
                   F.when(F.col("_multi"), F.col("partition")).alias("p"), F.col("offset").alias("o"))
    piece = F.when(F.col("_multi"), F.floor(F.unix_seconds("record_time") / piece_seconds)).otherwise(
        F.floor(F.col("offset") / piece_offsets))
    # A record without a time comes before all others.
    placed = versions.join(spans, "event_id").select(
        *versions.columns, key.alias("_k"), F.coalesce(piece, F.lit(-(1 << 62))).alias("_piece"))
    return placed.repartition("event_id", "_piece")


def number_versions(versions: DataFrame, **piece_sizes: int) -> DataFrame:
    """Every valid version numbered per ``event_id`` (1, 2, ... in version
    order), with the id's number of versions and the current one marked.

    Versions are numbered within their piece (``in_pieces``), and each piece adds the
    sizes of the id's pieces before it."""
    pieces = in_pieces(versions, **piece_sizes)
    local = pieces.withColumn("_n", F.row_number().over(Window.partitionBy("event_id", "_piece").orderBy("_k")))
    sizes = pieces.groupBy("event_id", "_piece").agg(F.count(F.lit(1)).alias("_size"))
    of_id = Window.partitionBy("event_id")
    earlier = of_id.orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("event_id", "_piece", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"),
                          F.sum("_size").over(of_id).alias("versions"))
    numbered = local.join(before, ["event_id", "_piece"]).withColumn("version", F.col("_before") + F.col("_n"))
    return numbered.select("event_id", "partition", "offset", F.col("version").cast("int").alias("version"),
                           F.col("versions").cast("int").alias("versions"),
                           (F.col("version") == F.col("versions")).alias("is_current"))


def version_intervals(versions: DataFrame, store: DataFrame | None = None, **piece_sizes: int) -> DataFrame:
    """When each row version is current, as ``[valid_from, valid_to)``.

    A version becomes current at its record time once every version ordered
    before it has been written, and stops at the earliest record time of any
    version ordered after it, be it in its own piece (``in_pieces``) or a later one.
    A store row is current from the beginning (null ``valid_from``) until the
    first version of its id is written.  Versions that are never current get an
    empty interval and are dropped."""
    pieces = in_pieces(versions, **piece_sizes)
    after = (Window.partitionBy("event_id", "_piece").orderBy(F.col("_k").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    later = Window.partitionBy("event_id").orderBy(F.col("_piece").desc()).rowsBetween(Window.unboundedPreceding, -1)
    firsts = pieces.groupBy("event_id", "_piece").agg(F.min("record_time").alias("_first"))
    ends = firsts.select("event_id", "_piece", F.min("_first").over(later).alias("_later_to"))
    timed = pieces.withColumn("_local_to", F.min("record_time").over(after)).join(ends, ["event_id", "_piece"]).withColumn(
        "valid_to", F.least("_local_to", "_later_to"))
    spans = timed.select(*ROW_COLUMNS, F.col("record_time").alias("valid_from"), "valid_to")
    live = spans.where(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to")))
    if store is None:
        return live
    first_write = versions.groupBy("event_id").agg(F.min("record_time").alias("valid_to"))
    kept = store.select(*ROW_COLUMNS).join(first_write, "event_id", "left").select(
        *ROW_COLUMNS, F.lit(None).cast("timestamp").alias("valid_from"), "valid_to")
    return live.unionByName(kept)


# An id's versions folded into one row that further versions can be folded into.  Which version is the
# newest depends on whether an id's records span partitions, so both candidates are kept.
_CURRENT = "timestamp: timestamp, language: string, nation: string, written_at: timestamp"
STORED = ("event_id bigint, versions bigint, first_partition int, last_partition int, "
          f"by_offset struct<written: boolean, offset: bigint, {_CURRENT}>, "
          f"by_time struct<written: boolean, record_time: timestamp, partition: int, offset: bigint, {_CURRENT}>")


def _state_columns(written: bool, partition: Column, offset: Column, record_time: Column, written_at: Column) -> list[Column]:
    row = ["timestamp", "language", "nation", written_at.alias("written_at")]
    flag = F.lit(written).alias("written")
    return ["event_id", F.lit(1).cast("bigint").alias("versions"), partition.alias("first_partition"), partition.alias("last_partition"),
            F.struct(flag, offset.alias("offset"), *row).alias("by_offset"),
            F.struct(flag, record_time.alias("record_time"), partition.alias("partition"), offset.alias("offset"), *row).alias("by_time")]


def as_states(versions: DataFrame) -> DataFrame:
    """Each version as a row of ``STORED``; a record landed twice is one version."""
    distinct = versions.select(*ROW_COLUMNS, "partition", "offset", "record_time").distinct()
    return distinct.select(*_state_columns(True, F.col("partition"), F.col("offset"), F.col("record_time"), F.col("record_time")))


def stored_states(store: DataFrame) -> DataFrame:
    """Rows of a store as rows of ``STORED``; they are older than any version."""
    none = F.lit(None)
    return store.select(*_state_columns(False, none.cast("int"), none.cast("bigint"), none.cast("timestamp"), F.col("written_at")))


def fold_states(states: DataFrame) -> DataFrame:
    """One row of ``STORED`` per ``event_id``."""
    return states.groupBy("event_id").agg(
        F.sum("versions").alias("versions"), F.min("first_partition").alias("first_partition"), F.max("last_partition").alias("last_partition"),
        F.max("by_offset").alias("by_offset"), F.max("by_time").alias("by_time"))


def current_rows(states: DataFrame) -> DataFrame:
    """The newest version of each row of ``STORED``, with ``written_at`` and the number of ``versions``."""
    spans = F.coalesce(F.col("first_partition") != F.col("last_partition"), F.lit(False))
    newest = [F.when(spans, F.col(f"by_time.{c}")).otherwise(F.col(f"by_offset.{c}")).alias(c) for c in ("timestamp", "language", "nation", "written_at")]
    return states.select("event_id", *newest, "versions")
