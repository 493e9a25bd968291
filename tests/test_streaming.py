"""Streaming jobs: stream equals batch, and a restart from the checkpoint
neither loses nor repeats records."""

import pyarrow.parquet as pq
from tests.conftest import rows_of
from pyspark.sql import functions as F

from pulseboard.operators import notify as N
from pulseboard.plans import jobs as JB
from pulseboard.plans import keyed_tables as KT
from pulseboard.plans import topic_reports as T
from pulseboard.sources.topic import read_records_stream
from pulseboard.streaming import jobs as J


def split_topic(data_dir, folder, table="topic_records", parts=3):
    """Land a topic table as ``parts`` files, written one at a time by the caller."""
    t = pq.read_table(f"{data_dir}/{table}.parquet")
    n = t.num_rows
    cuts = [i * n // parts for i in range(parts + 1)]
    return [(t.slice(cuts[i], cuts[i + 1] - cuts[i]), f"{folder}/part-{i}.parquet") for i in range(parts)]


def land(piece):
    table, path = piece
    pq.write_table(table, path)


def test_relay_restart_exactly_once(spark, data_dir, scratch_dir):
    src = f"{scratch_dir}/src"
    import os
    os.makedirs(src)
    pieces = split_topic(data_dir, src)
    land(pieces[0])
    land(pieces[1])
    stream = lambda: read_records_stream(spark, src, "part-*.parquet")
    J.start_relay(stream(), f"{scratch_dir}/ck", target_path=f"{scratch_dir}/out").awaitTermination()
    land(pieces[2])
    J.start_relay(stream(), f"{scratch_dir}/ck", target_path=f"{scratch_dir}/out").awaitTermination()
    J.start_relay(stream(), f"{scratch_dir}/ck", target_path=f"{scratch_dir}/out").awaitTermination()
    out = spark.read.parquet(f"{scratch_dir}/out")
    assert out.count() == out.select("source_partition", "source_offset").distinct().count()
    want = T.event_records(spark, data_dir).select(
        F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"), "key", "value").distinct()
    assert rows_of(out) == rows_of(want)


def test_ingest_archive_restart(spark, data_dir, scratch_dir):
    import os
    src = f"{scratch_dir}/src"
    os.makedirs(src)
    pieces = split_topic(data_dir, src)
    land(pieces[0])
    stream = lambda: read_records_stream(spark, src, "part-*.parquet")
    run = lambda: J.start_archive_ingest(stream(), f"{scratch_dir}/archive", f"{scratch_dir}/quarantine",
                                         f"{scratch_dir}/ck").awaitTermination()
    run()
    land(pieces[1])
    land(pieces[2])
    run()
    archive = spark.read.parquet(f"{scratch_dir}/archive")
    parsed = T.parse_events(spark, data_dir)
    accepted = parsed.where("accepted").select("partition", "offset", "timestamp", "language", "nation")
    assert rows_of(archive.select("partition", "offset", "timestamp", "language", "nation")) == rows_of(accepted)
    quarantine = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert rows_of(quarantine.select("partition", "offset", "reason")) == rows_of(
        parsed.where("not accepted").select("partition", "offset", "reason"))
    # event_date partitions are pruned by date filters.
    plan = archive.where(F.col("event_date") == "2025-03-10")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan


def test_rerun_of_a_batch_replaces_its_output(spark, data_dir, scratch_dir):
    records = T.event_records(spark, data_dir).dropDuplicates(["topic", "partition", "offset"])
    for _ in range(2):
        J.archive_batch(records, 7, f"{scratch_dir}/archive", f"{scratch_dir}/quarantine")
    archive = spark.read.parquet(f"{scratch_dir}/archive")
    assert archive.count() == archive.select("partition", "offset").distinct().count()
    assert archive.count() == T.parse_events(spark, data_dir).where("accepted").count()


def test_backfill_replaces_the_dates_of_an_ingested_archive(spark, data_dir, scratch_dir):
    records = T.event_records(spark, data_dir).dropDuplicates(["topic", "partition", "offset"])
    archive, quarantine = f"{scratch_dir}/archive", f"{scratch_dir}/quarantine"
    J.archive_batch(records, 0, archive, quarantine)
    names = ["partition", "offset", "event_date"]
    before = rows_of(spark.read.parquet(archive).select(*names))
    refused = rows_of(spark.read.parquet(quarantine).select("partition", "offset", "reason", "record_date"))
    for _ in range(2):
        JB.backfill_archive_dates(spark, data_dir, archive_path=archive, quarantine_path=quarantine)
        assert rows_of(spark.read.parquet(archive).select(*names)) == before
        assert rows_of(spark.read.parquet(quarantine).select("partition", "offset", "reason", "record_date")) == refused
    # A topic that no longer holds events of one date leaves that date empty and the others as they were.
    import datetime
    gone = datetime.date(2025, 3, 11)
    kept = spark.read.parquet(archive).where(F.col("event_date") != gone).select("partition", "offset")
    records.join(kept, ["partition", "offset"]).select(records.columns).write.parquet(f"{scratch_dir}/topic_records.parquet")
    JB.backfill_archive_dates(spark, scratch_dir, "2025-03-11", "2025-03-11", archive, f"{scratch_dir}/other")
    assert rows_of(spark.read.parquet(archive).select(*names)) == [r for r in before if r[2] != gone]


def test_registered_stream_jobs_equal_batch(spark, data_dir):
    archived = JB.ingest_archive(spark, data_dir).select("partition", "offset", "timestamp", "language", "nation")
    batch = T.parse_events(spark, data_dir).where("accepted").select("partition", "offset", "timestamp", "language", "nation")
    assert rows_of(archived) == rows_of(batch)
    audit = JB.ingest_audit_log(spark, data_dir)
    assert audit.count() == T.event_records(spark, data_dir).select("topic", "partition", "offset").distinct().count()
    upserted = JB.ingest_keyed_upsert(spark, data_dir)
    resolved = KT.K.resolve_latest(KT.distinct_versions(KT.keyed_records(spark, data_dir))).select(*KT.K.ROW_COLUMNS)
    assert rows_of(upserted) == rows_of(resolved)
    log = JB.notify_collaborators(spark, data_dir).select("message_id", "recipient", "status", "error")
    assert rows_of(log) == rows_of(JB.deliver_messages(spark, data_dir))


def test_running_counts_equal_batch(spark, data_dir, scratch_dir):
    import os
    counts = JB.stream_language_counts(spark, data_dir)
    events = T.parse_events(spark, data_dir).where("accepted")
    assert rows_of(counts) == rows_of(events.groupBy("language").agg(F.count(F.lit(1)).alias("count")))
    tumbling = JB.stream_tumbling_counts(spark, data_dir)
    batch = events.groupBy(F.window("timestamp", "1 minute"), "language").agg(F.count(F.lit(1)).alias("events"))
    assert rows_of(tumbling) == rows_of(batch.select(F.col("window.start"), F.col("window.end"), "language", "events"))
    # Restart: counts resume from the checkpoint rather than starting over.
    src = f"{scratch_dir}/src"
    os.makedirs(src)
    pieces = split_topic(data_dir, src)
    stream = lambda: read_records_stream(spark, src, "part-*.parquet")
    for piece in pieces:
        land(piece)
        J.start_running_counts(J.running_counts(stream(), ["language"]), f"{scratch_dir}/changes",
                               f"{scratch_dir}/ck").awaitTermination()
    resumed = J.latest_counts(spark, f"{scratch_dir}/changes", ["language"])
    assert rows_of(resumed) == rows_of(counts)


class RecordingTransport:
    """Appends each sent message id to a file so a test can see repeats."""

    def __init__(self, path):
        self.path = path

    def send(self, message):
        with open(self.path, "a") as f:
            f.write(message["message_id"] + "\n")


def test_logged_batches_are_not_sent_again(spark, data_dir, scratch_dir):
    from functools import partial
    path = f"{scratch_dir}/sent.txt"
    records = T.event_records(spark, data_dir)
    msgs = J.messages(records.where(F.col("partition") == 1).distinct())
    J.notify_batch(msgs, 3, f"{scratch_dir}/log", partial(RecordingTransport, path))
    J.notify_batch(msgs, 3, f"{scratch_dir}/log", partial(RecordingTransport, path))
    sent = open(path).read().split()
    assert len(sent) == len(set(sent))
    valid = msgs.where(N.valid_address(F.col("recipient"))).count()
    assert len(sent) == valid


def test_resume_from_commits(spark, data_dir):
    import pandas as pd
    commits = pd.read_parquet(f"{data_dir}/committed_offsets.parquet")
    mine = commits[(commits.group_id == "archive-writer") & (commits.topic == "forge.events.raw")]
    pos = dict(zip(mine.partition, mine.committed_offset))
    resumed = JB.ingest_archive_resume(spark, data_dir)
    got = {(r.partition, r.offset) for r in resumed.select("partition", "offset").collect()}
    accepted = T.parse_events(spark, data_dir).where("accepted").collect()
    want = {(r.partition, r.offset) for r in accepted if r.partition not in pos or r.offset >= pos[r.partition]}
    assert got == want
    note = commits[(commits.group_id == "notifier")]
    npos = dict(zip(note.partition, note.committed_offset))
    log = JB.notify_resume(spark, data_dir).collect()
    full = JB.deliver_messages(spark, data_dir).collect()
    def consumed(mid):
        p, o, _ = map(int, mid.split("-"))
        return p not in npos or o >= npos[p]
    assert sorted(tuple(r) for r in log) == sorted(tuple(r) for r in full if consumed(r.message_id))


def test_a_second_resume_finds_nothing_new(spark, data_dir, scratch_dir):
    for job, table, group, topic in ((JB.ingest_archive_resume, "topic_records", "archive-writer", JB.EVENT_TOPIC),
                                     (JB.notify_resume, "topic_records", "notifier", JB.EVENT_TOPIC),
                                     (JB.ingest_keyed_resume, "keyed_records", "keyed-writer", JB.KEYED_TOPIC)):
        out = f"{scratch_dir}/{group}"
        first = rows_of(job(spark, data_dir, output=out))
        second = rows_of(job(spark, data_dir, output=out))
        assert first and second == (first if group == "keyed-writer" else [])
        commits = spark.read.parquet(f"{out}/committed_offsets").where((F.col("group_id") == group) & (F.col("topic") == topic))
        ends = spark.read.parquet(f"{data_dir}/{table}.parquet").groupBy("partition").agg((F.max("offset") + 1).alias("end"))
        assert rows_of(commits.select("partition", "committed_offset")) == rows_of(ends)


def test_messages_are_sent_once_however_often_the_log_is_read(spark, data_dir, scratch_dir):
    from functools import partial
    path = f"{scratch_dir}/sent.txt"
    log = JB.deliver_messages(spark, data_dir, partial(RecordingTransport, path), f"{scratch_dir}/log")
    assert log.count() == len(log.collect())
    JB.deliver_messages(spark, data_dir, partial(RecordingTransport, path), f"{scratch_dir}/log")
    assert sorted(open(path).read().split()) == sorted(r.message_id for r in log.where("status = 'sent'").collect())


def test_every_batch_has_its_statistics(spark, data_dir, scratch_dir):
    stats = JB.batch_stats(spark, data_dir).collect()
    assert sum(r.records for r in stats) == spark.read.parquet(f"{data_dir}/topic_records.parquet").count()
    assert all(1 <= r.partitions <= 8 for r in stats)


def test_batch_stats_count_records_and_partitions(spark, data_dir, scratch_dir):
    import os
    src = f"{scratch_dir}/src"
    os.makedirs(src)
    pieces = split_topic(data_dir, src, parts=2)
    for piece in pieces:
        land(piece)
    stream = read_records_stream(spark, src, "part-*.parquet", max_files_per_trigger=1)
    q = J.start_audit_log(stream, f"{scratch_dir}/audit", f"{scratch_dir}/ck")
    q.awaitTermination()
    stats = J.batch_stats(q)
    assert [s["records"] for s in stats] == [p[0].num_rows for p in pieces]
    assert all(1 <= s["partitions"] <= 8 for s in stats)


def test_a_backlog_is_read_in_bounded_batches(spark, small_dir, scratch_dir):
    import os
    src = f"{scratch_dir}/src"
    os.makedirs(src)
    for piece in split_topic(small_dir, src, parts=3):
        land(piece)
    stream = read_records_stream(spark, src, "part-*.parquet", max_batch_bytes=1)
    J.start_batch_stats(stream, f"{scratch_dir}/stats", f"{scratch_dir}/ck").awaitTermination()
    assert spark.read.parquet(f"{scratch_dir}/stats").count() == 3


def test_live_boards_age_and_empty_without_input(spark, scratch_dir):
    # Made-up archive rows and a clock that jumps past them.
    from datetime import datetime, timedelta, timezone
    t0 = datetime(2025, 3, 1, 12, 0, tzinfo=timezone.utc)
    rows = [("a", t0, "Go", "Italy"), ("b", t0 + timedelta(seconds=30), "Go", "Peru"), ("c", t0, None, "Italy")]
    spark.createDataFrame(rows, "doc_id string, timestamp timestamp, language string, nation string") \
        .withColumn("payload", F.lit("{}")).withColumn("event_date", F.to_date("timestamp")) \
        .write.parquet(f"{scratch_dir}/archive")
    instants = iter([t0 + timedelta(seconds=60), t0 + timedelta(seconds=200), t0 + timedelta(hours=1)] +
                    [t0 + timedelta(days=1)] * 100)
    q = J.start_live_boards(spark, lambda: spark.read.parquet(f"{scratch_dir}/archive"), f"{scratch_dir}/boards",
                            f"{scratch_dir}/ck", refresh="1 second", clock=lambda: next(instants))
    import time
    deadline = time.time() + 120
    while len(q.recentProgress) < 4 and time.time() < deadline:
        time.sleep(1)
    q.stop()
    boards = spark.read.parquet(f"{scratch_dir}/boards")
    first = {(r.dimension, r.key): r["count"] for r in boards.where("tick_id = 0").collect()}
    assert first == {("language", "Go"): 2, ("language", None): 1, ("nation", "Italy"): 2, ("nation", "Peru"): 1}
    second = {(r.dimension, r.key): r["count"] for r in boards.where("tick_id = 1").collect()}
    assert second == {("language", "Go"): 1, ("nation", "Peru"): 1}
    assert boards.where("tick_id >= 2").count() == 0


def test_read_topic_from_chosen_offsets(spark, data_dir):
    everything = JB.read_topic(spark, data_dir)
    assert everything.columns == ["topic", "partition", "offset", "key", "value", "timestamp", "timestamp_type"]
    assert JB.read_topic(spark, data_dir, "latest").count() == 0
    later = JB.read_topic(spark, data_dir, '{"0": 100, "1": 5}')
    want = everything.where("(partition = 0 AND offset >= 100) OR (partition = 1 AND offset >= 5) "
                            "OR partition NOT IN (0, 1)")
    assert rows_of(later) == rows_of(want)


def test_ingest_runs_continuously_while_files_land(spark, data_dir, scratch_dir):
    import os
    import time
    src = f"{scratch_dir}/src"
    os.makedirs(src)
    pieces = split_topic(data_dir, src, parts=2)
    land(pieces[0])
    stream = read_records_stream(spark, src, "part-*.parquet")
    q = J.start_archive_ingest(stream, f"{scratch_dir}/archive", f"{scratch_dir}/quarantine", f"{scratch_dir}/ck",
                               available_now=False, processing_time="1 second")
    try:
        def wait_for(batches):
            deadline = time.time() + 180
            while time.time() < deadline:
                done = {p["batchId"] for p in q.recentProgress if p["numInputRows"] > 0}
                if len(done) >= batches:
                    return
                time.sleep(1)
            raise AssertionError("the query made no progress")
        wait_for(1)
        land(pieces[1])
        wait_for(2)
    finally:
        q.stop()
    archive = spark.read.parquet(f"{scratch_dir}/archive")
    accepted = T.parse_events(spark, data_dir).where("accepted").select("partition", "offset")
    assert rows_of(archive.select("partition", "offset")) == rows_of(accepted)


def test_keyed_upsert_and_notifier_restart(spark, data_dir, scratch_dir):
    import os
    for table in ("keyed_records", "topic_records"):
        os.makedirs(f"{scratch_dir}/{table}")
    keyed_pieces = split_topic(data_dir, f"{scratch_dir}/keyed_records", table="keyed_records")
    event_pieces = split_topic(data_dir, f"{scratch_dir}/topic_records")
    for i in range(3):
        land(keyed_pieces[i])
        land(event_pieces[i])
        J.start_keyed_upsert(read_records_stream(spark, f"{scratch_dir}/keyed_records", "part-*.parquet"),
                             f"{scratch_dir}/versions", f"{scratch_dir}/kq", f"{scratch_dir}/kck").awaitTermination()
        J.start_notifier(read_records_stream(spark, f"{scratch_dir}/topic_records", "part-*.parquet"),
                         f"{scratch_dir}/log", f"{scratch_dir}/nck").awaitTermination()
    current = J.read_keyed_table(spark, f"{scratch_dir}/versions").select(*KT.K.ROW_COLUMNS)
    assert rows_of(current) == rows_of(JB.ingest_keyed_upsert(spark, data_dir))
    log = spark.read.parquet(f"{scratch_dir}/log")
    assert log.count() == log.select("message_id").distinct().count()
    assert rows_of(log.select("message_id", "recipient", "status", "error")) == rows_of(JB.deliver_messages(spark, data_dir))


def test_bounded_dedupe_drops_copies_and_keeps_records_in_time(spark, data_dir, scratch_dir):
    # With a watermark bound, state is kept only for that long; landed copies are
    # still dropped, and records arriving within the bound are all kept.
    import os
    src = f"{scratch_dir}/src"
    os.makedirs(src)
    for piece in split_topic(data_dir, src, parts=2):
        land(piece)
    stream = read_records_stream(spark, src, "part-*.parquet", max_files_per_trigger=1)
    J.start_audit_log(stream, f"{scratch_dir}/audit", f"{scratch_dir}/ck", dedupe_within="30 days").awaitTermination()
    audit = spark.read.parquet(f"{scratch_dir}/audit")
    distinct = T.event_records(spark, data_dir).select("topic", "partition", "offset").distinct().count()
    assert audit.count() == audit.select("partition", "offset").distinct().count() == distinct
