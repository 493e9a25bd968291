"""Topic records: reading, de-duplication and consumer positions.

A record is named by ``(topic, partition, offset)``.  Topics landed by an
at-least-once file sink can hold the same record twice, identical in every
column, so every job reads records *distinct by that name*.  De-duplication is
placed after the job has projected the few columns it needs, so the shuffle it
implies moves narrow rows, never whole values, where the job allows it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RECORD_KEY = ["topic", "partition", "offset"]

MAX_BATCH_BYTES = 64 << 30

RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]


def read_records(spark: SparkSession, path: str, spread: bool = True) -> DataFrame:
    """Landed topic records (a batch DataFrame with the standard record schema).

    Parsing JSON dominates the cost of most jobs over records.  A large topic
    yields many more splits than there are cores, but a small one (a few files,
    one row group each) can leave all parsing to one task; with ``spread`` such
    an input is dealt round-robin over the session's default parallelism.
    Inputs with enough splits are left as they are, so nothing is shuffled.  Jobs
    that do not parse values read without ``spread``."""
    records = spark.read.schema(RECORD_SCHEMA).parquet(path)
    if spread:
        try:
            cores = spark.sparkContext.defaultParallelism
            splits = records.rdd.getNumPartitions()
        except Exception:  # sessions without RDD access (Spark Connect) read as is
            return records
        if splits < cores:
            records = records.repartition(2 * cores)
    return records


def read_records_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                        max_files_per_trigger: int | None = None, max_batch_bytes: int = MAX_BATCH_BYTES) -> DataFrame:
    """Landed topic records as a stream: every new file in ``folder`` whose name
    matches ``file_glob`` is read once, tracked by the query's checkpoint.

    A backlog is worked off in batches of about ``max_batch_bytes`` of files, or of
    ``max_files_per_trigger`` files if that is given."""
    limit = ("maxFilesPerTrigger", max_files_per_trigger) if max_files_per_trigger else ("maxBytesPerTrigger", max_batch_bytes)
    return spark.readStream.schema(RECORD_SCHEMA).option("pathGlobFilter", file_glob).option(*limit).parquet(folder)


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest", options: dict | None = None) -> DataFrame:
    """A Kafka topic as a stream with the standard record schema.  Needs the
    Kafka connector on the classpath."""
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .options(**(options or {}))
           .load())
    return raw.select("topic", "partition", "offset", "key", "value", "timestamp",
                      F.col("timestampType").alias("timestamp_type"))


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per record name.

    A landed copy is identical to its original in every column, so on a batch
    the rows (already narrowed to the columns a job needs, all derived from the
    record alone) are de-duplicated whole: a hash aggregate with no buffers and
    a map-side pre-pass.  On a stream, state holds only the record names."""
    if records.isStreaming:
        return records.dropDuplicates(RECORD_KEY)
    return records.distinct()


def committed_positions(commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """``(partition, committed_offset)`` of one consumer group on one topic."""
    return (commits.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
            .groupBy("partition").agg(F.max("committed_offset").alias("committed_offset")))


def from_commits(records: DataFrame, commits: DataFrame, group_id: str, topic: str) -> DataFrame:
    """Records of ``topic`` not yet consumed by ``group_id``: offset at or past the
    group's commit, or every record of a partition the group never committed.

    The commit table has one row per group and partition."""
    positions = committed_positions(commits, group_id, topic)
    on_topic = records.where(F.col("topic") == topic)
    joined = on_topic.join(positions, "partition", "left")
    kept = joined.where(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")))
    return kept.drop("committed_offset")


def advance_commits(commits: DataFrame, consumed: DataFrame, group_id: str, topic: str,
                    committed_at) -> DataFrame:
    """The commit table after ``group_id`` consumed ``consumed``: each partition it
    read moves to one past its highest offset; every other row is unchanged."""
    new_rows = (consumed.groupBy("partition").agg((F.max("offset") + 1).alias("committed_offset"))
                .select(F.lit(group_id).alias("group_id"), F.lit(topic).alias("topic"), "partition",
                        "committed_offset", F.lit(committed_at).cast("timestamp").alias("committed_at")))
    mine = (F.col("group_id") == group_id) & (F.col("topic") == topic)
    kept_mine = (commits.where(mine).join(new_rows.select("partition"), "partition", "left_anti")
                 .select("group_id", "topic", "partition", "committed_offset", "committed_at"))
    others = commits.where(~mine).select("group_id", "topic", "partition", "committed_offset", "committed_at")
    return others.unionByName(kept_mine).unionByName(new_rows)


def kafka_starting_offsets(commits: DataFrame, group_id: str, topic: str) -> str:
    """``startingOffsets`` JSON for a Kafka source resuming a group's commits.
    The commit table holds one row per partition, so collecting it is bounded."""
    rows = committed_positions(commits, group_id, topic).collect()
    return json.dumps({topic: {str(r["partition"]): int(r["committed_offset"]) for r in rows}})
