"""All consumer groups brought up to date in one scheduled run."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.plans import jobs as JB
from pulseboard.session import new_run_dir
from pulseboard.sources.tables import read_table
from pulseboard.sources.topic import committed_positions

# What each group reads, and the job that does its work.
GROUPS = {
    "archive-writer": ("topic_records", JB.EVENT_TOPIC, JB.ingest_archive_resume),
    "notifier": ("topic_records", JB.EVENT_TOPIC, JB.notify_resume),
    "keyed-writer": ("keyed_records", JB.KEYED_TOPIC, JB.ingest_keyed_resume),
}


def progress(records: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """Per partition of ``records``, the positions before and after a run and the distinct records between them."""
    start, end = (c.withColumnRenamed("committed_offset", name) for c, name in ((before, "start_offset"), (after, "next_offset")))
    placed = records.select("topic", "partition", "offset").distinct().join(start, "partition", "left").join(end, "partition", "left")
    taken = (F.col("start_offset").isNull() | (F.col("offset") >= F.col("start_offset"))) & (F.col("offset") < F.col("next_offset"))
    return placed.groupBy("topic", "partition", "start_offset", "next_offset").agg(F.count_if(taken).alias("consumed"))


def catch_up_consumers(spark: SparkSession, data_dir: str, output: str | None = None, transport_factory=None) -> DataFrame:
    """Archive, notify and update the keyed table from where each group stopped; return how far each one got.

    ``data_dir`` holds the topics, the keyed table and the first commits.  Each group writes its data, its
    plan and then its commits under ``output/<group>``, where its next run begins.  A group that
    fails keeps the others from nothing: they finish and commit, then the failures are raised together,
    and another run repeats only the failed groups' records."""
    output = output or new_run_dir(spark, "catch_up_consumers")
    reports, failures = [], []
    for group, (table, topic, resume) in GROUPS.items():
        own = f"{output.rstrip('/')}/{group}"
        sends = {"transport_factory": transport_factory} if resume is JB.notify_resume else {}
        before = committed_positions(JB.latest_commits(spark, data_dir, own), group, topic)
        try:
            resume(spark, data_dir, group_id=group, output=own, **sends)
        except Exception as error:
            error.add_note(f"consumer group {group}")
            failures.append(error)
            continue
        after = committed_positions(JB.latest_commits(spark, data_dir, own), group, topic)
        records = read_table(spark, data_dir, table).where(F.col("topic") == topic)
        reports.append(progress(records, before, after).select(
            F.lit(group).alias("group_id"), "topic", "partition", "start_offset", "next_offset", "consumed"))
    if failures:
        raise ExceptionGroup("consumer groups not brought up to date", failures)
    return reduce(DataFrame.unionByName, reports)


# The same result in SQL, for DuckDB over the same tables.
CAUGHT_UP_SQL = """
WITH reads AS (
  SELECT g.group_id, r.* FROM (VALUES ('archive-writer'), ('notifier')) g(group_id), (SELECT DISTINCT topic, "partition", "offset" FROM topic_records) r
  WHERE topic = 'forge.events.raw'
  UNION ALL SELECT DISTINCT 'keyed-writer', topic, "partition", "offset" FROM keyed_records WHERE topic = 'forge.rows.keyed'),
commits AS (SELECT group_id, topic, "partition", max(committed_offset) AS c FROM committed_offsets GROUP BY ALL)
SELECT group_id, topic, "partition", c AS start_offset,
       coalesce(max("offset") FILTER (c IS NULL OR "offset" >= c) + 1, c) AS next_offset, count(*) FILTER (c IS NULL OR "offset" >= c) AS consumed
FROM reads LEFT JOIN commits USING (group_id, topic, "partition") GROUP BY group_id, topic, "partition", c
"""
