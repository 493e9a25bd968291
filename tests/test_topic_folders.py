"""Streaming jobs read a topic's table also where it is a folder of several files.  Events and addresses are made up for the test."""

from datetime import datetime, timezone

import pytest

from pulseboard.plans import jobs as JB
from pulseboard.sources.topic import RECORD_SCHEMA

AT = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)
EVENT = '{"timestamp":"2025-03-01T11:59:00Z","language":"Go","nation":"Peru","mails_group":["a@example.net"]}'
ROW = '{"event_id":%d,"timestamp":"2025-03-01T11:59:00Z","language":"Go","nation":"Peru"}'


@pytest.fixture
def topic_folders(spark, scratch_dir):
    """Six events and a refused record in three files, six keyed rows in three files and a repair."""
    def write(name, topic, values):
        rows = [(topic, 0, n, n.to_bytes(8, "big"), value.encode(), AT, 0) for n, value in enumerate(values)]
        spark.createDataFrame(rows, RECORD_SCHEMA).repartition(3, "offset").write.option("maxRecordsPerFile", 2).parquet(f"{scratch_dir}/{name}.parquet")

    write("topic_records", JB.EVENT_TOPIC, [EVENT] * 6 + ["{"])
    write("keyed_records", JB.KEYED_TOPIC, [ROW % n for n in range(6)])
    spark.createDataFrame([(JB.EVENT_TOPIC, 0, 6, 1, EVENT.encode(), AT)], "topic string, partition int, offset long, repair_id long, value binary, repaired_at timestamp") \
        .write.parquet(f"{scratch_dir}/record_repairs.parquet")
    return scratch_dir


@pytest.mark.parametrize("job,column,total", [
    (JB.batch_stats, "records", 7),
    (JB.ingest_archive, "1", 6),
    (JB.ingest_audit_log, "1", 7),
    (JB.ingest_keyed_upsert, "1", 6),
    (JB.notify_collaborators, "1", 6),
    (JB.quarantine_replay, "1", 1),
    (JB.read_topic, "1", 7),
    (JB.relay_topic, "1", 7),
    (JB.stream_language_counts, "count", 6),
    (JB.stream_tumbling_counts, "events", 6),
], ids=lambda x: getattr(x, "__name__", ""))
def test_all_files_are_read(spark, topic_folders, job, column, total):
    assert job(spark, topic_folders).selectExpr(f"sum({column})").first()[0] == total
