"""Health reports over topic records: lateness, duplicates, partition load and
consumer lag.  Each works on records already de-duplicated by name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.envelope import key_id


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds (double), exact to the microsecond."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def value_digests(records: DataFrame) -> DataFrame:
    """``topic, partition, offset, timestamp`` and the SHA-256 ``digest`` of each value that is
    not null, so that shuffles move 32 bytes instead of whole values."""
    return records.where(F.col("value").isNotNull()).select(
        "topic", "partition", "offset", "timestamp", F.unhex(F.sha2(F.col("value"), 256)).alias("digest"))


def duplicate_values(digests: DataFrame) -> DataFrame:
    """Values held by two or more distinct records, from their ``value_digests``;
    equal digests stand for equal bytes.

    Output: ``first_partition, first_offset`` (smallest record holding the value),
    ``copies`` and ``span_seconds`` (latest minus earliest record time)."""
    grouped = digests.groupBy("digest").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("partition", "offset")).alias("_first"),
        F.min("timestamp").alias("_t0"), F.max("timestamp").alias("_t1"))
    return grouped.where(F.col("copies") >= 2).select(
        F.col("_first.partition").alias("first_partition"), F.col("_first.offset").alias("first_offset"),
        "copies", seconds_between(F.col("_t1"), F.col("_t0")).alias("span_seconds"))


def partition_load(records: DataFrame) -> DataFrame:
    """Per partition: records, null keys, distinct keys and the share of the most
    frequent key (ties go to the smallest id; keys that are not 8 bytes long
    come after those that are).  Records are first counted per (partition, key), a partial
    aggregate that absorbs a hot key before any shuffle."""
    per_key = records.groupBy("partition", "key").agg(F.count(F.lit(1)).alias("n"))
    ranked = per_key.select(
        "partition", "n", F.col("key").isNull().alias("_null"),
        F.when(F.col("key").isNotNull(),
               F.struct((-F.col("n")).alias("neg_n"), key_id("key").isNull().alias("no_id"),
                        key_id("key").alias("key_id"))).alias("_rank"))
    load = ranked.groupBy("partition").agg(
        F.sum("n").alias("records"),
        F.sum(F.when(F.col("_null"), F.col("n")).otherwise(0)).alias("null_keys"),
        F.count_if(~F.col("_null")).alias("distinct_keys"),
        F.min("_rank").alias("_top"))
    return load.select(
        "partition", F.col("records").cast("long").alias("records"),
        F.col("null_keys").cast("long").alias("null_keys"), F.col("distinct_keys").cast("long").alias("distinct_keys"),
        F.col("_top.key_id").alias("top_key_id"),
        (-F.col("_top.neg_n") / F.col("records")).alias("top_key_share"))


def consumer_lag(commits: DataFrame, records_by_topic: dict[str, DataFrame]) -> DataFrame:
    """Per consumer group and partition of its topic: the commit (null when
    none), the end offset (one past the highest) and the records pending.

    Records are reduced to per-offset rows and joined to the group grid, which
    holds one row per group and partition."""
    offsets = None
    for topic, recs in records_by_topic.items():
        part = recs.select(F.lit(topic).alias("topic"), "partition", "offset").dropDuplicates()
        offsets = part if offsets is None else offsets.unionByName(part)
    groups = commits.select("group_id", "topic").distinct()
    partitions = offsets.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    positions = commits.groupBy("group_id", "topic", "partition").agg(
        F.max("committed_offset").alias("committed_offset"))
    grid = (groups.join(partitions, "topic")
            .join(positions, ["group_id", "topic", "partition"], "left"))
    pending = (offsets.join(grid.select("group_id", "topic", "partition", "committed_offset"),
                            ["topic", "partition"])
               .where(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")))
               .groupBy("group_id", "topic", "partition").agg(F.count(F.lit(1)).alias("pending")))
    return (grid.join(pending, ["group_id", "topic", "partition"], "left")
            .select("group_id", "topic", "partition", "committed_offset", "end_offset",
                    F.coalesce(F.col("pending"), F.lit(0)).cast("long").alias("pending")))
