"""Long-running jobs over the event and keyed topics.

Jobs that write batches drop landed copies by the offset ranges they have consumed
(``streaming.consumed``), exactly at any lag.  Running counts and the relay's and audit's file
sinks keep record names as state instead, for the life of the query or, with
``dedupe_within``, bounded by a watermark on record time: records that arrive later than
that behind the newest are then dropped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseboard.functions.instants import utc_date
from pulseboard.functions.envelope import key_id, lenient_text
from pulseboard.functions.json_doc import without_text_members
from pulseboard.operators import keyed as K
from pulseboard.operators import notify as N
from pulseboard.operators import parsing as P
from pulseboard.operators import rankings as R
from pulseboard.sources.files import committed
from pulseboard.sources.sinks import write_batch, write_dated_batch
from pulseboard.sources.topic import RECORD_KEY
from pulseboard.streaming.consumed import each_record_once


def dedupe(records: DataFrame, dedupe_within: str | None = None) -> DataFrame:
    """Drop landed copies of records on a stream."""
    if dedupe_within:
        return records.withWatermark("timestamp", dedupe_within).dropDuplicatesWithinWatermark(RECORD_KEY)
    return records.dropDuplicates(RECORD_KEY)


def _start(writer, available_now: bool, processing_time: str | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def consumed_path(checkpoint: str) -> str:
    """Where a job keeps the offset ranges it has consumed."""
    return f"{checkpoint.rstrip('/')}/consumed"


def relayed(records: DataFrame) -> DataFrame:
    """Relay rows: the source record's name and its key and value, unchanged."""
    return records.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                          "key", "value")


def start_relay(records: DataFrame, checkpoint: str, target_path: str | None = None,
                kafka_servers: str | None = None, target_topic: str | None = None,
                available_now: bool = True, processing_time: str | None = None,
                dedupe_within: str | None = None) -> StreamingQuery:
    """Copy every record, unchecked, to a target topic (Kafka) or folder.  The
    file sink commits each batch once through its own log."""
    rows = relayed(dedupe(observe_batches(records), dedupe_within))
    if target_topic:
        writer = (rows.select("key", "value").writeStream.format("kafka")
                  .option("kafka.bootstrap.servers", kafka_servers).option("topic", target_topic))
    else:
        writer = rows.writeStream.format("parquet").option("path", target_path)
    return _start(writer.option("checkpointLocation", checkpoint), available_now, processing_time)


def audit_rows(records: DataFrame) -> DataFrame:
    """One audit row per record: name, key as id, value as text, record time."""
    return records.select("partition", "offset", key_id("key").alias("key_id"),
                          lenient_text("value").alias("value_text"), F.col("timestamp").alias("record_time"))


def start_audit_log(records: DataFrame, audit_path: str, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None, dedupe_within: str | None = None) -> StreamingQuery:
    """Append an audit row for every ingested record, valid or not."""
    rows = audit_rows(dedupe(observe_batches(records), dedupe_within))
    writer = rows.writeStream.format("parquet").option("path", audit_path).option("checkpointLocation", checkpoint)
    return _start(writer, available_now, processing_time)


def accepted_rows(parsed: DataFrame, day: Column | None = None, extra: list[str] | None = None) -> DataFrame:
    """Rows of the archive from parsed records: ``payload`` is the event's text without the fields that have a
    column of their own.  ``day`` is the UTC date of the event time, if it is known; ``extra`` columns are kept."""
    payload = without_text_members(F.col("value").cast("string"), ["timestamp", "language", "nation"])
    return parsed.where(F.col("accepted")).select(
        *(extra or []), "partition", "offset", F.col("event_time").alias("timestamp"), "language", "nation",
        payload.alias("payload"), (utc_date(F.col("event_time")) if day is None else day).alias("event_date"))


def refused_rows(parsed: DataFrame, day: Column | None = None) -> DataFrame:
    """Rows of the quarantine from parsed records.  ``day`` is the UTC date of the record time, if it is known."""
    return parsed.where(~F.col("accepted")).select(
        "partition", "offset", "key", "value", F.col("timestamp").alias("record_time"), "reason",
        (utc_date(F.col("timestamp")) if day is None else day).alias("record_date"))


def archive_batch(batch: DataFrame, batch_id: int, archive_path: str, quarantine_path: str) -> None:
    """Parse one micro-batch once; accepted events go to the archive (by event
    date), refused records to the quarantine with their reason (by record date).  The parsed
    batch is cached once, holding each value only as bytes."""
    parsed = P.parse_records(batch, keep=["partition", "offset", "key", "value", "timestamp"]).persist()
    try:
        write_dated_batch(accepted_rows(parsed), archive_path, batch_id, "event_date")
        write_dated_batch(refused_rows(parsed), quarantine_path, batch_id, "record_date")
    finally:
        parsed.unpersist()


def start_archive_ingest(records: DataFrame, archive_path: str, quarantine_path: str, checkpoint: str,
                         available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Archive the event topic: accepted events appended by event date, refused
    records quarantined, progress and consumed offset ranges in the checkpoint."""
    work = each_record_once(lambda df, bid: archive_batch(df, bid, archive_path, quarantine_path), consumed_path(checkpoint))
    writer = observe_batches(records).writeStream.option("checkpointLocation", checkpoint).foreachBatch(work)
    return _start(writer, available_now, processing_time)


def keyed_batch(batch: DataFrame, batch_id: int, versions_path: str, quarantine_path: str) -> None:
    """Conform one micro-batch: valid rows become versions of the keyed table,
    refused ones go to the quarantine."""
    conformed = K.conform(batch, keep=["partition", "offset", "timestamp", "value"]).persist()
    try:
        valid = conformed.where(F.col("reason").isNull()).select(
            "event_id", F.col("event_time").alias("timestamp"), "language", "nation", "partition", "offset",
            F.col("timestamp").alias("record_time"))
        write_batch(valid, versions_path, batch_id)
        rejects = conformed.where(F.col("reason").isNotNull()).select(
            "partition", "offset", "value", F.col("timestamp").alias("record_time"), "reason")
        write_batch(rejects, quarantine_path, batch_id)
    finally:
        conformed.unpersist()


def start_keyed_upsert(records: DataFrame, versions_path: str, quarantine_path: str, checkpoint: str,
                       available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Upsert keyed rows by event_id: versions are appended and the current
    table is their latest per id (``read_keyed_table``).  A record landed twice
    is one version."""
    work = each_record_once(lambda df, bid: keyed_batch(df, bid, versions_path, quarantine_path), consumed_path(checkpoint))
    writer = observe_batches(records).writeStream.option("checkpointLocation", checkpoint).foreachBatch(work)
    return _start(writer, available_now, processing_time)


def read_keyed_table(spark, versions_path: str, store: DataFrame | None = None) -> DataFrame:
    """Current rows of a keyed table kept as versions (optionally over a base store)."""
    versions = spark.read.parquet(versions_path)
    return K.resolve_latest(versions, store)


def messages(records: DataFrame, sender: str = N.DEFAULT_SENDER, subject: str = N.DEFAULT_SUBJECT,
             body: str = N.DEFAULT_BODY) -> DataFrame:
    """Notification messages of records: stateless, so it runs on streams as is."""
    listed = N.with_recipients(records, ["partition", "offset", "timestamp"])
    return N.compose(N.fan_out(listed, ["partition", "offset", "timestamp"]), sender, subject, body,
                     extra=["timestamp"])


def notify_batch(batch: DataFrame, batch_id: int, log_path: str,
                 transport_factory: Callable[[], object] | None) -> None:
    """Deliver one micro-batch unless its delivery log already committed; the
    sends happen inside the single write of the log."""
    target = f"{log_path.rstrip('/')}/{'batch_id'}={batch_id}"
    if committed(batch.sparkSession, target):
        return
    N.deliver(batch, transport_factory).write.mode("overwrite").parquet(target)


def start_notifier(records: DataFrame, log_path: str, checkpoint: str,
                   transport_factory: Callable[[], object] | None = None, sender: str = N.DEFAULT_SENDER,
                   subject: str = N.DEFAULT_SUBJECT, body: str = N.DEFAULT_BODY,
                   available_now: bool = True, processing_time: str | None = "2 seconds") -> StreamingQuery:
    """Notify every listed collaborator of each record and log each outcome."""
    work = each_record_once(lambda df, bid: notify_batch(messages(df, sender, subject, body), bid, log_path, transport_factory),
                            consumed_path(checkpoint))
    writer = observe_batches(records).writeStream.option("checkpointLocation", checkpoint).foreachBatch(work)
    return _start(writer, available_now, processing_time)


def running_counts(records: DataFrame, by: list, dedupe_within: str | None = None) -> DataFrame:
    """Accepted events of a record stream counted per ``by`` (running state)."""
    events = P.accepted_events(dedupe(records, dedupe_within), keep=["partition", "offset"])
    return events.groupBy(*by).agg(F.count(F.lit(1)).alias("count"))


def _changelog_batch(df: DataFrame, batch_id: int, path: str) -> None:
    write_batch(df, path, batch_id)


def start_running_counts(counts: DataFrame, changelog_path: str, checkpoint: str, available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Emit each batch's changed counts (update mode) to a change log; the
    current counts are the latest entry per key (``latest_counts``)."""
    writer = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: _changelog_batch(df, bid, changelog_path)))
    return _start(writer, available_now, processing_time)


def latest_counts(spark, changelog_path: str, keys: list[str]) -> DataFrame:
    """Current value per key from a change log of running counts."""
    log = spark.read.parquet(changelog_path)
    latest = log.groupBy(*keys).agg(F.max_by(F.col("count"), F.col("ingest_batch")).alias("count"))
    return latest


BATCH_STATS = "batch_stats"


def observe_batches(records: DataFrame, name: str = BATCH_STATS) -> DataFrame:
    """Count each micro-batch's records and the topic partitions they came
    from, as observed metrics of the query (no extra job)."""
    return records.observe(name, F.count(F.lit(1)).alias("records"),
                           F.size(F.collect_set("partition")).alias("partitions"))


def batch_stats(query: StreamingQuery, name: str = BATCH_STATS) -> list[dict]:
    """``batch_id, records, partitions`` of the query's recent micro-batches."""
    out = []
    for progress in query.recentProgress:
        metrics = (progress.get("observedMetrics") or {}).get(name)
        if metrics is not None:
            out.append({"batch_id": progress["batchId"], "records": metrics["records"],
                        "partitions": metrics["partitions"]})
    return out


def batch_stats_row(batch: DataFrame, batch_id: int, stats_path: str) -> None:
    """Write one row for a micro-batch that holds records."""
    row = batch.agg(F.count(F.lit(1)).alias("records"), F.countDistinct("partition").alias("partitions"))
    write_batch(row.where("records > 0").select(F.lit(batch_id).cast("long").alias("batch_id"), "records", "partitions"),
                stats_path, batch_id)


def start_batch_stats(records: DataFrame, stats_path: str, checkpoint: str, available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Append ``batch_id, records, partitions`` of every micro-batch to a table
    that lasts as long as the job; a batch run again replaces its own row."""
    writer = (records.select("partition").writeStream.option("checkpointLocation", checkpoint)
              .foreachBatch(lambda df, bid: batch_stats_row(df, bid, stats_path)))
    return _start(writer, available_now, processing_time)


def start_live_boards(spark, read_store: Callable[[], DataFrame], board_path: str, checkpoint: str,
                      window=180, k: int = 3, refresh: str = "15 minutes",
                      clock: Callable[[], object] | None = None, ts_col: str = "timestamp",
                      date_col: str | None = "event_date") -> StreamingQuery:
    """Refresh both boards on a clock, reading the store afresh each time.

    A rate source drives the refreshes, so boards keep being published (and age
    and empty out) when no new events arrive; the query keeps no state.  Each
    refresh is written to its own batch folder of the board table."""
    from datetime import datetime, timezone

    now = clock or (lambda: datetime.now(timezone.utc))

    def publish(_ticks: DataFrame, batch_id: int) -> None:
        as_of = R.to_instant(now())
        events = R.recent(read_store(), as_of, window, ts_col=ts_col, date_col=date_col)
        boards = R.boards(events, k).select(
            F.lit(batch_id).cast("long").alias("tick_id"), F.lit(as_of).alias("as_of"), "dimension", "rank", "key",
            "count", R.board_json(F.col("key"), F.col("count")).alias("board_json"))
        write_batch(boards, board_path, batch_id)

    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return (ticks.writeStream.option("checkpointLocation", checkpoint)
            .trigger(processingTime=refresh).foreachBatch(publish).start())


def start_pane_counts(events: DataFrame, changelog_path: str, checkpoint: str, length=180, slide=60,
                      ts_col: str = "timestamp", available_now: bool = True,
                      processing_time: str | None = None) -> StreamingQuery:
    """Keep the counts behind sliding rankings of an event stream (archive rows or
    accepted events with ``ts_col``, ``language``, ``nation``) up to date.

    State holds one count per pane, dimension and value.  Nothing is too late to
    count: ``read_sliding_boards`` ranks the current counts."""
    keys = R.pane_keys(events, length, slide, ts_col=ts_col)
    counts = keys.groupBy("pane_end", "dimension", "key").agg(F.count(F.lit(1)).alias("count"))
    return start_running_counts(counts, changelog_path, checkpoint, available_now, processing_time)


def read_sliding_boards(spark, changelog_path: str, length=180, slide=60, k: int = 3) -> DataFrame:
    """The sliding rankings of all events counted so far by ``start_pane_counts``."""
    return R.boards_of_panes(latest_counts(spark, changelog_path, ["pane_end", "dimension", "key"]), length, slide, k)
