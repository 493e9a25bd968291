"""Reports over the raw event topic: decoding, parsing, refused records,
lateness, duplicates, partition load, consumer lag, approximate statistics and
rankings computed straight from the topic."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.instants import utc_date, utc_hour
from pulseboard.functions.envelope import key_id, utf8_flag, value_text
from pulseboard.operators import parsing as P
from pulseboard.operators import rankings as R
from pulseboard.operators import topic_stats as S
from pulseboard.sources.tables import read_table, table_path
from pulseboard.sources.topic import RECORD_KEY, distinct_records, read_records

EVENT_TOPIC = "forge.events.raw"
KEYED_TOPIC = "forge.rows.keyed"


def event_records(spark: SparkSession, data_dir: str, spread: bool = True) -> DataFrame:
    return read_records(spark, table_path(data_dir, "topic_records"), spread)


def keyed_records(spark: SparkSession, data_dir: str, spread: bool = True) -> DataFrame:
    return read_records(spark, table_path(data_dir, "keyed_records"), spread)


def decode_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys as 64-bit ids and values as text, for both topics."""
    both = event_records(spark, data_dir).unionByName(keyed_records(spark, data_dir))
    decoded = both.select(*RECORD_KEY, key_id("key").alias("key_id"),
                          utf8_flag("value").alias("valid_utf8"), value_text("value").alias("value_text"))
    return distinct_records(decoded)


def parse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event record, parsed or refused with a reason, in one pass."""
    parsed = P.parse_records(event_records(spark, data_dir), keep=RECORD_KEY)
    return distinct_records(parsed).select(
        "partition", "offset", "accepted", "reason", F.col("event_time").alias("timestamp"),
        "language", "nation", "event_type")


def parse_instants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw ``timestamp`` member of every JSON-object record and its strict parse."""
    texts = P.timestamp_texts(event_records(spark, data_dir), keep=RECORD_KEY)
    return distinct_records(texts).select("partition", "offset", "raw", "instant")


def ingest_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records archiving refuses, with key, value and reason."""
    rejects = P.rejected_records(event_records(spark, data_dir))
    return distinct_records(rejects).select("partition", "offset", "key", "value", "reason")


def reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refused records per hour of record time and reason."""
    parsed = P.parse_records(event_records(spark, data_dir), keep=[*RECORD_KEY, "timestamp"])
    rejects = distinct_records(parsed.where(~F.col("accepted")).select(*RECORD_KEY, "timestamp", "reason"))
    return (rejects.groupBy(utc_hour(F.col("timestamp")).alias("hour"), "reason")
            .agg(F.count(F.lit(1)).alias("rejects")))


def _timed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    events = P.accepted_events(event_records(spark, data_dir), keep=[*RECORD_KEY, "timestamp"])
    return events.select(*RECORD_KEY, F.col("timestamp").alias("record_time"), "event_time")


def late_arrivals(spark: SparkSession, data_dir: str, threshold=60) -> DataFrame:
    """Accepted events that reached the topic more than ``threshold`` seconds
    after their own time."""
    timed = _timed_events(spark, data_dir).withColumn(
        "lateness_seconds", S.seconds_between(F.col("record_time"), F.col("event_time")))
    late = timed.where(F.col("lateness_seconds") > float(R.to_seconds(threshold)))
    return distinct_records(late).select("partition", "offset", "event_time", "record_time", "lateness_seconds")


def future_dated_events(spark: SparkSession, data_dir: str, threshold=60) -> DataFrame:
    """Accepted events dated more than ``threshold`` seconds after they reached the topic."""
    timed = _timed_events(spark, data_dir).withColumn(
        "ahead_seconds", S.seconds_between(F.col("event_time"), F.col("record_time")))
    ahead = timed.where(F.col("ahead_seconds") > float(R.to_seconds(threshold)))
    return distinct_records(ahead).select("partition", "offset", "event_time", "record_time", "ahead_seconds")


def lateness_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per day of record time: accepted events and approximate p50/p90/p99 of
    their lateness in seconds (rank error at most n / accuracy)."""
    timed = distinct_records(_timed_events(spark, data_dir))
    lateness = S.seconds_between(F.col("record_time"), F.col("event_time"))
    q = F.percentile_approx(lateness, [0.5, 0.9, 0.99], accuracy)
    daily = timed.groupBy(utc_date(F.col("record_time")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"), q.alias("_q"))
    return daily.select("day", "events", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                        F.col("_q")[2].alias("p99"))


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values sent more than once, at different offsets."""
    return S.duplicate_values(distinct_records(S.value_digests(event_records(spark, data_dir, spread=False))))


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partition: volume, null keys, distinct keys and the hottest key's share."""
    recs = distinct_records(event_records(spark, data_dir, spread=False).select(*RECORD_KEY, "key"))
    return S.partition_load(recs)


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each group's commits trail the end of each partition of its topic."""
    commits = read_table(spark, data_dir, "committed_offsets")
    events, keyed = (read(spark, data_dir, spread=False) for read in (event_records, keyed_records))
    return S.consumer_lag(commits, {EVENT_TOPIC: events.where(F.col("topic") == EVENT_TOPIC),
                                    KEYED_TOPIC: keyed.where(F.col("topic") == KEYED_TOPIC)})


def approx_top_nations(spark: SparkSession, data_dir: str, support: float = 0.05, tolerance: float = 0.01,
                       tracked: int = 10_000) -> DataFrame:
    """Nations holding at least ``support`` of all events, with estimated counts.

    One pass with a sketch of ``tracked`` nations, however many there are.  Its error is a few
    events in ``tracked``, far below ``tolerance``: every nation at or above ``support`` is
    reported and none below ``support - tolerance``."""
    events = distinct_records(P.accepted_events(event_records(spark, data_dir), keep=RECORD_KEY).select(*RECORD_KEY, "nation"))
    # The sketch passes over nulls, so a nation is marked and null stands for itself as an empty text.
    marked = F.coalesce(F.concat(F.lit("="), "nation"), F.lit(""))
    most = math.ceil(1 / (support - tolerance))  # no more nations can reach the lower bound
    sketch = events.select(marked.alias("marked")).agg(
        F.count(F.lit(1)).alias("events"), F.expr(f"approx_top_k(marked, {most}, {tracked})").alias("top"))
    found = sketch.select("events", F.inline("top"))
    return found.where(F.col("count") >= (support - tolerance / 2) * F.col("events")).select(
        F.when(F.col("item") != "", F.substring("item", 2, 2**31 - 1)).alias("nation"), F.col("count").alias("approx_count"))


def leaderboards_from_topic(spark: SparkSession, data_dir: str, as_of="2025-04-01T00:00:00Z",
                            window=180, k: int = 3) -> DataFrame:
    """Both rankings straight from the topic, parsing on the fly."""
    events = P.accepted_events(event_records(spark, data_dir), keep=RECORD_KEY)
    recent = R.recent(events, as_of, window, ts_col="event_time")
    return R.boards(distinct_records(recent.select(*RECORD_KEY, "language", "nation")), k)


# The same results in SQL, for DuckDB over the same tables.  DuckDB's JSON
# reader is a little more lenient than strict JSON (it takes NaN and trailing
# commas); the statements hold for tables without such values.
EVENT_RECORDS_CTE = r"""
records AS (
  SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM topic_records),
texts AS (SELECT *, try(decode(value)) AS t FROM records),
docs AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN t END END AS j
  FROM texts),
stamped AS (
  SELECT *, CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN j ->> '$.timestamp' END AS ts_text FROM docs),
timed AS (
  SELECT *,
         CASE WHEN regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$')
              THEN (try_strptime(substr(ts_text, 1, 19), '%Y-%m-%dT%H:%M:%S')
                    + to_milliseconds(CAST(rpad(regexp_extract(ts_text, '\.(\d+)Z$', 1), 3, '0') AS INTEGER)))
                   AT TIME ZONE 'UTC'
         END AS event_time
  FROM stamped),
events AS (
  SELECT *,
         CASE WHEN j IS NULL THEN 'bad_json' WHEN event_time IS NULL THEN 'bad_timestamp' END AS reason,
         CASE WHEN event_time IS NOT NULL AND json_type(j, '$.language') = 'VARCHAR' THEN j ->> '$.language' END AS language,
         CASE WHEN event_time IS NOT NULL AND json_type(j, '$.nation') = 'VARCHAR' THEN j ->> '$.nation' END AS nation,
         CASE WHEN event_time IS NOT NULL AND json_type(j, '$.type') = 'VARCHAR' THEN j ->> '$.type' END AS event_type
  FROM timed)
"""

PARSED_EVENTS_SQL = "WITH " + EVENT_RECORDS_CTE + """
SELECT "partition", "offset", reason IS NULL AS accepted, reason, event_time AS "timestamp", language, nation, event_type
FROM events
"""

PARSED_INSTANTS_SQL = "WITH " + EVENT_RECORDS_CTE + """
SELECT "partition", "offset",
       CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN j ->> '$.timestamp'
            WHEN json_type(j, '$.timestamp') <> 'NULL' THEN CAST(j -> '$.timestamp' AS VARCHAR) END AS raw,
       event_time AS instant
FROM events WHERE j IS NOT NULL
"""

REJECTED_RECORDS_SQL = "WITH " + EVENT_RECORDS_CTE + """
SELECT "partition", "offset", key, value, reason FROM events WHERE reason IS NOT NULL
"""

HOURLY_REJECTS_SQL = "WITH " + EVENT_RECORDS_CTE + """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS hour, reason, count(*) AS rejects
FROM events WHERE reason IS NOT NULL GROUP BY 1, 2
"""

LATE_ARRIVALS_SQL = "WITH " + EVENT_RECORDS_CTE + """
SELECT "partition", "offset", event_time, "timestamp" AS record_time,
       (epoch_us("timestamp") - epoch_us(event_time)) / 1e6 AS lateness_seconds
FROM events WHERE reason IS NULL AND (epoch_us("timestamp") - epoch_us(event_time)) / 1e6 > 60
"""

FUTURE_DATED_EVENTS_SQL = "WITH " + EVENT_RECORDS_CTE + """
SELECT "partition", "offset", event_time, "timestamp" AS record_time,
       (epoch_us(event_time) - epoch_us("timestamp")) / 1e6 AS ahead_seconds
FROM events WHERE reason IS NULL AND (epoch_us(event_time) - epoch_us("timestamp")) / 1e6 > 60
"""

TOPIC_LEADERBOARDS_SQL = "WITH " + EVENT_RECORDS_CTE + """,
recent AS (SELECT language, nation FROM events
           WHERE reason IS NULL AND event_time > TIMESTAMPTZ '2025-04-01 00:00:00+00' - INTERVAL 180 SECOND),
keyed AS (SELECT 'language' AS dimension, language AS key FROM recent
          UNION ALL SELECT 'nation', nation FROM recent)
SELECT dimension,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, key ASC NULLS LAST) AS INTEGER) AS rank,
       key, count(*) AS count
FROM keyed GROUP BY dimension, key QUALIFY rank <= 3
"""

DUPLICATE_VALUES_SQL = """
WITH records AS (SELECT DISTINCT topic, "partition", "offset", value, "timestamp" FROM topic_records WHERE value IS NOT NULL)
SELECT min({'p': "partition", 'o': "offset"}).p AS first_partition, min({'p': "partition", 'o': "offset"}).o AS first_offset,
       count(*) AS copies, (epoch_us(max("timestamp")) - epoch_us(min("timestamp"))) / 1e6 AS span_seconds
FROM records GROUP BY value HAVING count(*) >= 2
"""

KEY_ID_SQL = """CASE WHEN octet_length(key) = 8 THEN CAST(
    CASE WHEN CAST('0x' || hex(key) AS UBIGINT) >= 9223372036854775808
         THEN CAST(CAST('0x' || hex(key) AS UBIGINT) AS HUGEINT) - 18446744073709551616
         ELSE CAST(CAST('0x' || hex(key) AS UBIGINT) AS HUGEINT) END AS BIGINT) END"""

PARTITION_LOAD_SQL = """
WITH records AS (SELECT DISTINCT topic, "partition", "offset", key FROM topic_records),
per_key AS (SELECT "partition", key, count(*) AS n FROM records GROUP BY ALL),
ranked AS (SELECT *, """ + KEY_ID_SQL + """ AS key_id FROM per_key),
top AS (SELECT "partition", key_id, n, row_number() OVER (PARTITION BY "partition" ORDER BY n DESC, key_id ASC NULLS LAST) AS r
        FROM ranked WHERE key IS NOT NULL)
SELECT p."partition", sum(p.n) AS records, coalesce(sum(p.n) FILTER (WHERE p.key IS NULL), 0) AS null_keys,
       count(p.key) AS distinct_keys, any_value(t.key_id) AS top_key_id, any_value(t.n) / sum(p.n) AS top_key_share
FROM per_key p LEFT JOIN top t ON t."partition" = p."partition" AND t.r = 1
GROUP BY p."partition"
"""

CONSUMER_LAG_SQL = """
WITH offsets AS (
  SELECT DISTINCT topic, "partition", "offset" FROM topic_records WHERE topic = 'forge.events.raw'
  UNION SELECT DISTINCT topic, "partition", "offset" FROM keyed_records WHERE topic = 'forge.rows.keyed'),
parts AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM offsets GROUP BY ALL),
groups AS (SELECT DISTINCT group_id, topic FROM committed_offsets),
commits AS (SELECT group_id, topic, "partition", max(committed_offset) AS committed_offset FROM committed_offsets GROUP BY ALL),
grid AS (SELECT g.group_id, g.topic, p."partition", c.committed_offset, p.end_offset
         FROM groups g JOIN parts p ON p.topic = g.topic
         LEFT JOIN commits c ON c.group_id = g.group_id AND c.topic = g.topic AND c."partition" = p."partition")
SELECT g.group_id, g.topic, g."partition", g.committed_offset, g.end_offset,
       count(o."offset") FILTER (WHERE g.committed_offset IS NULL OR o."offset" >= g.committed_offset) AS pending
FROM grid g JOIN offsets o ON o.topic = g.topic AND o."partition" = g."partition"
GROUP BY ALL
"""

DECODED_ENVELOPE_SQL = """
WITH records AS (
  SELECT DISTINCT topic, "partition", "offset", key, value FROM topic_records
  UNION SELECT DISTINCT topic, "partition", "offset", key, value FROM keyed_records)
SELECT topic, "partition", "offset", """ + KEY_ID_SQL + """ AS key_id,
       CASE WHEN value IS NOT NULL THEN try(decode(value)) IS NOT NULL END AS valid_utf8,
       try(decode(value)) AS value_text
FROM records
"""
