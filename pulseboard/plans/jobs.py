"""Jobs that write: relaying, archiving, auditing, keyed upserts, notifying,
running counts, publishing boards, backfills and restarts from consumer
commits.  Each runs against a fresh folder under the session's checkpoint
root and returns what it wrote."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.instants import utc_date
from pulseboard.operators import keyed as K
from pulseboard.operators import notify as N
from pulseboard.operators import parsing as P
from pulseboard.operators import rankings as R
from pulseboard.plans.archive_rankings import DEFAULT_AS_OF, board_rows
from pulseboard.plans.keyed_tables import KEYED_RECORDS_CTE, distinct_versions, keyed_store
from pulseboard.plans.notifications import RECIPIENTS_CTE, fanned
from pulseboard.plans.topic_reports import EVENT_RECORDS_CTE
from pulseboard.session import new_run_dir
from pulseboard.sources.archive import read_archive, scan_dates
from pulseboard.sources.files import committed, is_folder, path_exists
from pulseboard.sources.keyed_table import compact_keyed_table, start_keyed_table
from pulseboard.sources.sinks import BATCH_COLUMN, append_table, publish_boards, replace_dates, write_batch
from pulseboard.sources.tables import read_table, table_path
from pulseboard.sources.topic import (RECORD_COLUMNS, RECORD_KEY, RECORD_SCHEMA, advance_commits, committed_positions, distinct_records, from_commits,
                                      read_records, read_records_stream)
from pulseboard.streaming import jobs as J
from pulseboard.streaming.consumed import consumed_ranges, each_record_once
from pulseboard.streaming.replay import replay_quarantine

EVENT_TOPIC = "forge.events.raw"
KEYED_TOPIC = "forge.rows.keyed"
ARCHIVED = ("partition int, offset bigint, timestamp timestamp, language string, nation string, payload string, "
            "event_date date, ingest_batch bigint")


def _record_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The records of a topic's table as a stream.  The table is a file, or a folder of files as Spark writes it."""
    path = table_path(data_dir, table)
    if is_folder(spark, path):
        return read_records_stream(spark, path, "*")
    return read_records_stream(spark, data_dir, f"{table}.parquet")


def _event_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _record_stream(spark, data_dir, "topic_records")


def _keyed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _record_stream(spark, data_dir, "keyed_records")


def read_topic(spark: SparkSession, data_dir: str, starting_offsets: str = "earliest") -> DataFrame:
    """Subscribe to the event topic and return its distinct records unchanged.

    ``starting_offsets`` is ``earliest``, ``latest`` (nothing already landed) or
    a JSON object ``{"<partition>": <first offset>}``; partitions it does not
    name are read from their earliest offset."""
    run = new_run_dir(spark, "read_topic")
    stream = _event_stream(spark, data_dir)
    if starting_offsets == "latest":
        # One row per partition: the offset after the last record landed so far.
        landed = spark.read.schema(RECORD_SCHEMA).parquet(table_path(data_dir, "topic_records"))
        ends = landed.groupBy("partition").agg((F.max("offset") + 1).alias("next")).collect()
        starting_offsets = json.dumps({r["partition"]: r["next"] for r in ends})
    if starting_offsets != "earliest":
        starts = {int(p): int(o) for p, o in json.loads(starting_offsets).items()}
        named = F.col("partition").isin(*starts)
        from_start = F.lit(False)
        for part, first in starts.items():
            from_start = from_start | ((F.col("partition") == part) & (F.col("offset") >= first))
        stream = stream.where(~named | from_start)
    q = (J.dedupe(stream).writeStream.format("parquet").option("path", f"{run}/records")
         .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start())
    q.awaitTermination()
    return spark.read.parquet(f"{run}/records").select(*RECORD_COLUMNS)


def relay_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay every event record unchanged to an output folder, and return it."""
    run = new_run_dir(spark, "relay_topic")
    J.start_relay(_event_stream(spark, data_dir), f"{run}/checkpoint", target_path=f"{run}/relayed").awaitTermination()
    return spark.read.parquet(f"{run}/relayed")


def consumed_offset_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the event topic in batches, each record once however late its copy lands, and
    return the offset ranges consumed: gaps between them are lost records."""
    run = new_run_dir(spark, "consumed_offset_ranges")
    work = each_record_once(lambda df, bid: write_batch(J.relayed(df), f"{run}/relayed", bid), f"{run}/consumed")
    (_event_stream(spark, data_dir).writeStream.option("checkpointLocation", f"{run}/checkpoint")
     .trigger(availableNow=True).foreachBatch(work).start().awaitTermination())
    return consumed_ranges(spark, f"{run}/consumed")


def ingest_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the event topic (accepted events by date, refusals quarantined)
    and return the archived rows."""
    run = new_run_dir(spark, "ingest_archive")
    J.start_archive_ingest(_event_stream(spark, data_dir), f"{run}/archive", f"{run}/quarantine",
                           f"{run}/checkpoint").awaitTermination()
    return spark.read.schema(ARCHIVED).parquet(f"{run}/archive").select(
        "partition", "offset", "timestamp", "language", "nation", "payload", "event_date")


def ingest_audit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append an audit row per ingested record and return the audit table."""
    run = new_run_dir(spark, "ingest_audit_log")
    J.start_audit_log(_event_stream(spark, data_dir), f"{run}/audit", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/audit")


def ingest_keyed_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream keyed records into an empty keyed table and return its current rows."""
    run = new_run_dir(spark, "ingest_keyed_upsert")
    J.start_keyed_upsert(_keyed_stream(spark, data_dir), f"{run}/versions", f"{run}/quarantine",
                         f"{run}/checkpoint").awaitTermination()
    return J.read_keyed_table(spark, f"{run}/versions").select(*K.ROW_COLUMNS)


def keyed_table_compaction(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Rewrite a keyed table's appended versions as one current row per event_id.

    ``table`` is the location of a table in the form of ``sources.keyed_table``.  By default a new one
    is begun with the stored rows and brought up to date from the keyed topic first."""
    if table is None:
        run = new_run_dir(spark, "keyed_table_compaction")
        table = f"{run}/table"
        start_keyed_table(read_table(spark, data_dir, "keyed_store"), table)
        J.start_keyed_upsert(_keyed_stream(spark, data_dir), f"{table}/versions", f"{run}/quarantine", f"{run}/checkpoint").awaitTermination()
    return compact_keyed_table(spark, table)


def quarantine_replay(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Archive quarantined events whose producers have repaired them, each once; return those archived in this run.

    ``output`` is the folder of an ``archive`` and its ``quarantine``; by default the event topic is
    archived to a new one first.  Repairs are read from ``record_repairs``."""
    if output is None:
        output = new_run_dir(spark, "quarantine_replay")
        J.start_archive_ingest(_event_stream(spark, data_dir), f"{output}/archive", f"{output}/quarantine", f"{output}/checkpoint").awaitTermination()
    repairs = read_table(spark, data_dir, "record_repairs").where(F.col("topic") == EVENT_TOPIC)
    return replay_quarantine(spark, f"{output}/quarantine", repairs, f"{output}/archive", f"{output}/replays").select(
        "partition", "offset", "repair_id", "timestamp", "language", "nation", "event_date")


def notify_collaborators(spark: SparkSession, data_dir: str, transport_factory=None,
                         sender: str = N.DEFAULT_SENDER) -> DataFrame:
    """Notify every listed collaborator of each event record; return the delivery log."""
    run = new_run_dir(spark, "notify_collaborators")
    J.start_notifier(_event_stream(spark, data_dir), f"{run}/log", f"{run}/checkpoint",
                     transport_factory=transport_factory, sender=sender).awaitTermination()
    return spark.read.parquet(f"{run}/log").select(
        "message_id", "partition", "offset", "position", "sender", "recipient", "subject", "body", "status", "error")


def stream_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running all-time event count per language over the event stream."""
    run = new_run_dir(spark, "stream_language_counts")
    counts = J.running_counts(_event_stream(spark, data_dir), ["language"])
    J.start_running_counts(counts, f"{run}/changes", f"{run}/checkpoint").awaitTermination()
    return J.latest_counts(spark, f"{run}/changes", ["language"])


def stream_tumbling_counts(spark: SparkSession, data_dir: str, length: str = "1 minute") -> DataFrame:
    """Events per minute of event time and language, late events included."""
    run = new_run_dir(spark, "stream_tumbling_counts")
    counts = J.running_counts(_event_stream(spark, data_dir), [F.window("event_time", length), "language"])
    J.start_running_counts(counts, f"{run}/changes", f"{run}/checkpoint").awaitTermination()
    latest = J.latest_counts(spark, f"{run}/changes", ["window", "language"])
    return latest.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                         "language", F.col("count").alias("events"))


def publish_leaderboards(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, window=180, k: int = 3) -> DataFrame:
    """Append one refresh of both boards to a board table and return the table."""
    run = new_run_dir(spark, "publish_leaderboards")
    events = R.recent(read_archive(spark, data_dir), as_of, window, date_col="event_date")
    publish_boards(board_rows(R.boards(events, k), as_of), f"{run}/boards")
    return spark.read.parquet(f"{run}/boards")


def backfill_archive_dates(spark: SparkSession, data_dir: str, first_date="2025-03-10", last_date="2025-03-12",
                           archive_path: str | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Rebuild a range of event dates of the archive that ``ingest_archive`` writes, and
    of record dates of its quarantine, from the topic; return the archive's rows of those dates.

    Every date of the range is replaced, also one left without rows; others are
    untouched, and running it again leaves the same rows.  Records are parsed once."""
    run = new_run_dir(spark, "backfill_archive_dates")
    archive_path, quarantine_path = archive_path or f"{run}/archive", quarantine_path or f"{run}/quarantine"
    parsed = P.parse_records(read_records(spark, table_path(data_dir, "topic_records")),
                             keep=[*RECORD_KEY, "key", "value", "timestamp"])
    day = utc_date(F.when(F.col("accepted"), F.col("event_time")).otherwise(F.col("timestamp")))
    dated = scan_dates(parsed.withColumn("day", day), first_date, last_date, "day")
    distinct_records(dated).write.partitionBy("accepted", "day").parquet(f"{run}/parsed")
    found = spark.read.schema(dated.schema).parquet(f"{run}/parsed")
    # Dates are those of the folders, so each date's job reads only its own.
    replace_dates(J.accepted_rows(found, F.col("day")), archive_path, "event_date", first_date, last_date)
    replace_dates(J.refused_rows(found, F.col("day")), quarantine_path, "record_date", first_date, last_date)
    return scan_dates(spark.read.schema(ARCHIVED).parquet(archive_path), first_date, last_date).select(
        "partition", "offset", "timestamp", "language", "nation", "event_date")


def _now() -> datetime:
    return datetime.now(timezone.utc)


def latest_commits(spark: SparkSession, data_dir: str, output: str) -> DataFrame:
    """The commits that the latest run left under ``output``; before the first run, those of the table ``committed_offsets``."""
    commits = read_table(spark, data_dir, "committed_offsets")
    if not path_exists(spark, f"{output}/committed_offsets"):
        return commits
    written = spark.read.parquet(f"{output}/committed_offsets")
    latest = written.agg(F.max(BATCH_COLUMN)).first()[0]
    return written.where(F.col(BATCH_COLUMN) == latest).select(*commits.columns)


def _unread(spark: SparkSession, data_dir: str, table: str, topic: str, group_id: str, output: str):
    """``(records, positions after them, batch id)`` that a consumer group has to
    read next, or None when it has read everything.

    The batch id is the sum of the group's positions, so it grows with every committed run.
    Where a batch ends is written down before it is worked on: a run that failed before committing is
    repeated with the same records under the same id."""
    commits = latest_commits(spark, data_dir, output)
    schema = commits.schema
    records = from_commits(read_records(spark, table_path(data_dir, table)), commits, group_id, topic)
    if records.isEmpty():
        return None
    batch_id = committed_positions(commits, group_id, topic).agg(F.sum("committed_offset")).first()[0] or 0
    plan = f"{output}/planned_offsets/{BATCH_COLUMN}={batch_id}"
    if not committed(spark, plan):
        after = advance_commits(commits, records.select(*RECORD_KEY), group_id, topic, _now())
        write_batch(after, f"{output}/planned_offsets", batch_id)
    after = spark.read.schema(schema).parquet(plan)
    ends = committed_positions(after, group_id, topic).withColumnRenamed("committed_offset", "end_offset")
    return records.join(ends, "partition").where("offset < end_offset").drop("end_offset"), after, batch_id


def ingest_archive_resume(spark: SparkSession, data_dir: str, group_id: str = "archive-writer",
                          output: str | None = None) -> DataFrame:
    """Resume archiving from the group's committed offsets; write the archive,
    the quarantine and then the new commits under ``output``, where the next run
    finds them; return the rows archived in this run."""
    output = output or new_run_dir(spark, "ingest_archive_resume")
    rows = ["partition", "offset", "timestamp", "language", "nation", "event_date"]
    if (unread := _unread(spark, data_dir, "topic_records", EVENT_TOPIC, group_id, output)) is None:
        return spark.createDataFrame([], ARCHIVED).select(*rows)
    records, after, batch_id = unread
    J.archive_batch(distinct_records(records), batch_id, f"{output}/archive", f"{output}/quarantine")
    write_batch(after, f"{output}/committed_offsets", batch_id)
    return spark.read.schema(ARCHIVED).parquet(f"{output}/archive").where(F.col(BATCH_COLUMN) == batch_id).select(*rows)


def notify_resume(spark: SparkSession, data_dir: str, group_id: str = "notifier", transport_factory=None,
                  output: str | None = None) -> DataFrame:
    """Resume notification from the group's committed offsets; write the
    delivery log and then the new commits under ``output``, where the next run finds
    them; return the messages logged in this run."""
    output = output or new_run_dir(spark, "notify_resume")
    rows = "message_id string, recipient string, status string, error string"
    if (unread := _unread(spark, data_dir, "topic_records", EVENT_TOPIC, group_id, output)) is None:
        return spark.createDataFrame([], rows)
    records, after, batch_id = unread
    listed = distinct_records(N.with_recipients(records, [*RECORD_KEY, "timestamp"]))
    msgs = N.compose(N.fan_out(listed, ["partition", "offset", "timestamp"]), extra=["timestamp"])
    J.notify_batch(msgs, batch_id, f"{output}/log", transport_factory)
    write_batch(after, f"{output}/committed_offsets", batch_id)
    return spark.read.schema(rows).parquet(f"{output}/log/batch_id={batch_id}")


def ingest_keyed_resume(spark: SparkSession, data_dir: str, group_id: str = "keyed-writer",
                        output: str | None = None) -> DataFrame:
    """Resume the keyed writer from its commits: write the new versions, the
    quarantine and then the new commits under ``output``, where the next run finds them;
    return the keyed table brought up to date."""
    output = output or new_run_dir(spark, "ingest_keyed_resume")
    if (unread := _unread(spark, data_dir, "keyed_records", KEYED_TOPIC, group_id, output)) is not None:
        records, after, batch_id = unread
        J.keyed_batch(records, batch_id, f"{output}/versions", f"{output}/quarantine")
        write_batch(after, f"{output}/committed_offsets", batch_id)
    if not path_exists(spark, f"{output}/versions"):
        return keyed_store(spark, data_dir)
    return J.read_keyed_table(spark, f"{output}/versions", keyed_store(spark, data_dir))


def batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and partitions of every micro-batch of the event stream."""
    run = new_run_dir(spark, "batch_stats")
    J.start_batch_stats(_event_stream(spark, data_dir), f"{run}/stats", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/stats").select("batch_id", "records", "partitions")


def deliver_messages(spark: SparkSession, data_dir: str, transport_factory=None, log: str | None = None) -> DataFrame:
    """Send every composed message once and return the delivery log.

    Messages are sent while their log is written, and not again if ``log`` (default: a new
    folder) already has them; reading the result sends nothing."""
    log = log or f"{new_run_dir(spark, 'deliver_messages')}/log"
    J.notify_batch(N.compose(fanned(spark, data_dir, ["timestamp"]), extra=["timestamp"]), 0, log, transport_factory)
    return spark.read.parquet(log).select("message_id", "recipient", "status", "error")


def delivery_failure_summary(spark: SparkSession, data_dir: str, log: str | None = None) -> DataFrame:
    """Messages that could not be delivered, per day of record time and error,
    from a delivery log (default: that of a run through the outbox, which sends no mail)."""
    if log is None:
        log = f"{new_run_dir(spark, 'delivery_failure_summary')}/log"
        deliver_messages(spark, data_dir, log=log)
    failed = spark.read.parquet(log).where(F.col("status") == N.FAILED)
    return failed.groupBy(utc_date(F.col("timestamp")).alias("day"), "error").agg(F.count(F.lit(1)).alias("failures"))


def merge_keyed_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every keyed record to the keyed table; return the merged table as written."""
    return merge_and_write_keyed_store(spark, data_dir, new_run_dir(spark, "merge_keyed_store"))


def merge_and_write_keyed_store(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Apply every keyed record to the keyed table, write the merged table and
    quarantine refused records beside it."""
    records = read_records(spark, table_path(data_dir, "keyed_records"))
    conformed = K.conform(records, keep=[*RECORD_KEY, "timestamp", "value"])
    rejects = distinct_records(conformed.where(F.col("reason").isNotNull()).select(*RECORD_KEY, "value", "reason"))
    append_table(rejects, f"{out_path}/quarantine")
    K.resolve_latest(distinct_versions(records), keyed_store(spark, data_dir)).write.parquet(f"{out_path}/table")
    return spark.read.parquet(f"{out_path}/table")


# What the jobs write, in SQL for DuckDB over the same tables.
ARCHIVED_EVENTS_SQL = "WITH " + EVENT_RECORDS_CTE + r"""
SELECT "partition", "offset", event_time AS "timestamp", language, nation,
       regexp_replace(t, ',\s*"(timestamp|language|nation)":\s*("[^"]*"|null)|"(timestamp|language|nation)":\s*("[^"]*"|null),\s*', '', 'g') AS payload,
       CAST(timezone('UTC', event_time) AS DATE) AS event_date
FROM events WHERE reason IS NULL
"""

# The newest version of an id is that of the greatest offset, or of the latest record if they span partitions.
COMPACTED_KEYED_SQL = "WITH " + KEYED_RECORDS_CTE + """
SELECT event_id, m."timestamp", m.language, m.nation, m.written_at,
       (SELECT count(*) FROM keyed_store s WHERE s.event_id = m.event_id) + (SELECT count(*) FROM numbered n WHERE n.event_id = m.event_id) AS versions
FROM merged m
"""

# Repairs are parsed like records; their number takes the place of the key.
REPAIRS = 'SELECT topic, "partition", "offset", repair_id AS key, value, repaired_at AS "timestamp" FROM record_repairs'
REPLAYED_EVENTS_SQL = f"""
WITH refused AS (WITH {EVENT_RECORDS_CTE} SELECT topic, "partition", "offset" FROM events WHERE reason IS NOT NULL),
repaired AS (WITH {EVENT_RECORDS_CTE.replace("topic_records", f"({REPAIRS})")} SELECT * FROM events WHERE reason IS NULL)
SELECT "partition", "offset", key AS repair_id, event_time AS "timestamp", language, nation,
       CAST(timezone('UTC', event_time) AS DATE) AS event_date
FROM repaired JOIN refused USING (topic, "partition", "offset")
QUALIFY row_number() OVER (PARTITION BY "partition", "offset" ORDER BY key DESC) = 1
"""

RELAYED_RECORDS_SQL = """
SELECT DISTINCT "partition" AS source_partition, "offset" AS source_offset, key, value FROM topic_records
"""

TOPIC_RECORDS_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp", timestamp_type FROM topic_records
"""

RESUMED_ARCHIVE_SQL = "WITH " + EVENT_RECORDS_CTE + """,
commits AS (SELECT "partition", max(committed_offset) AS c FROM committed_offsets
            WHERE group_id = 'archive-writer' AND topic = 'forge.events.raw' GROUP BY ALL)
SELECT e."partition", e."offset", e.event_time AS "timestamp", e.language, e.nation,
       CAST(timezone('UTC', e.event_time) AS DATE) AS event_date
FROM events e LEFT JOIN commits c ON c."partition" = e."partition"
WHERE e.reason IS NULL AND e.topic = 'forge.events.raw' AND (c.c IS NULL OR e."offset" >= c.c)
"""

BACKFILLED_DATES_SQL = "WITH " + EVENT_RECORDS_CTE + """
SELECT "partition", "offset", event_time AS "timestamp", language, nation,
       CAST(timezone('UTC', event_time) AS DATE) AS event_date
FROM events
WHERE reason IS NULL AND CAST(timezone('UTC', event_time) AS DATE) BETWEEN DATE '2025-03-10' AND DATE '2025-03-12'
"""

UPSERTED_KEYED_SQL = "WITH " + KEYED_RECORDS_CTE + """
SELECT event_id, ev_time AS "timestamp", language, nation FROM numbered WHERE version = versions
"""

RESUMED_KEYED_SQL = "WITH " + KEYED_RECORDS_CTE.replace(
    "krecords AS (SELECT DISTINCT topic, \"partition\", \"offset\", key, value, \"timestamp\" FROM keyed_records),",
    """kcommits AS (SELECT "partition", max(committed_offset) AS c FROM committed_offsets
             WHERE group_id = 'keyed-writer' AND topic = 'forge.rows.keyed' GROUP BY ALL),
krecords AS (SELECT DISTINCT r.topic, r."partition", r."offset", r.key, r.value, r."timestamp"
             FROM keyed_records r LEFT JOIN kcommits k ON k."partition" = r."partition"
             WHERE r.topic = 'forge.rows.keyed' AND (k.c IS NULL OR r."offset" >= k.c)),""") + """
SELECT event_id, "timestamp", language, nation, written_at FROM merged
"""

NOTIFIED_MESSAGES_SQL = "WITH " + RECIPIENTS_CTE + """
SELECT message_id, "partition", "offset", position, 'notifications@forge.example' AS sender, recipient,
       'Event notification' AS subject, 'A new event occurred on an account you collaborate on.' AS body,
       CASE WHEN deliverable THEN 'sent' ELSE 'failed' END AS status,
       CASE WHEN NOT deliverable THEN 'invalid_address' END AS error
FROM messages
"""

RESUMED_NOTIFICATIONS_SQL = "WITH " + RECIPIENTS_CTE.replace(
    "records AS (\n  SELECT DISTINCT topic, \"partition\", \"offset\", key, value, \"timestamp\" FROM topic_records),",
    """ncommits AS (SELECT "partition", max(committed_offset) AS c FROM committed_offsets
             WHERE group_id = 'notifier' AND topic = 'forge.events.raw' GROUP BY ALL),
records AS (
  SELECT DISTINCT r.topic, r."partition", r."offset", r.key, r.value, r."timestamp"
  FROM topic_records r LEFT JOIN ncommits n ON n."partition" = r."partition"
  WHERE r.topic = 'forge.events.raw' AND (n.c IS NULL OR r."offset" >= n.c)),""") + """
SELECT message_id, recipient, CASE WHEN deliverable THEN 'sent' ELSE 'failed' END AS status,
       CASE WHEN NOT deliverable THEN 'invalid_address' END AS error
FROM messages
"""

LANGUAGE_COUNTS_SQL = "WITH " + EVENT_RECORDS_CTE + """
SELECT language, count(*) AS count FROM events WHERE reason IS NULL GROUP BY language
"""

MINUTE_LANGUAGE_COUNTS_SQL = "WITH " + EVENT_RECORDS_CTE + """
SELECT time_bucket(INTERVAL 1 MINUTE, event_time) AS window_start,
       time_bucket(INTERVAL 1 MINUTE, event_time) + INTERVAL 1 MINUTE AS window_end, language, count(*) AS events
FROM events WHERE reason IS NULL GROUP BY ALL
"""
