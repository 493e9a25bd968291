"""The keyed event table: conforming keyed records, refusals, version history,
merging into the current rows and rankings over the current rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators import keyed as K
from pulseboard.operators import rankings as R
from pulseboard.sources.tables import read_table, table_path
from pulseboard.sources.topic import RECORD_KEY, distinct_records, read_records

KEYED_AS_OF = "2025-03-15T00:00:00Z"


def keyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_records(spark, table_path(data_dir, "keyed_records"))


def keyed_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "keyed_store")


def distinct_versions(records: DataFrame) -> DataFrame:
    """Valid versions of distinct keyed records (conformed first, so the
    de-duplicating shuffle moves typed rows only)."""
    conformed = K.conform(records, keep=[*RECORD_KEY, "timestamp"])
    valid = distinct_records(conformed.where(F.col("reason").isNull()))
    return valid.select("event_id", F.col("event_time").alias("timestamp"), "language", "nation",
                        "partition", "offset", F.col("timestamp").alias("record_time"))


def conform_keyed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every keyed record mapped onto the keyed schema or refused with a reason."""
    conformed = K.conform(keyed_records(spark, data_dir), keep=RECORD_KEY)
    return distinct_records(conformed).select(
        "partition", "offset", "reason", "event_id", F.col("event_time").alias("timestamp"), "language", "nation")


def keyed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed records the keyed table refuses, with value and reason."""
    conformed = K.conform(keyed_records(spark, data_dir), keep=[*RECORD_KEY, "value"])
    return distinct_records(conformed.where(F.col("reason").isNotNull())).select(
        "partition", "offset", "value", "reason")


def keyed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid version per event_id, numbered, with the current one marked."""
    return K.number_versions(distinct_versions(keyed_records(spark, data_dir)))


def merge_keyed_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table's current rows after applying every keyed record."""
    versions = distinct_versions(keyed_records(spark, data_dir))
    return K.resolve_latest(versions, keyed_store(spark, data_dir))


def _current_recent(spark: SparkSession, data_dir: str, as_of, window) -> DataFrame:
    # Versions are resolved before the time filter, so a superseded row never counts.
    return R.recent(merge_keyed_store(spark, data_dir), as_of, window)


def top_languages_keyed(spark: SparkSession, data_dir: str, as_of=KEYED_AS_OF, window=180, k: int = 3) -> DataFrame:
    """Most popular languages among the keyed table's current rows newer than the cutoff."""
    return R.ranking(_current_recent(spark, data_dir, as_of, window), "language", k)


def top_nations_keyed(spark: SparkSession, data_dir: str, as_of=KEYED_AS_OF, window=180, k: int = 3) -> DataFrame:
    """Most active nations among the keyed table's current rows newer than the cutoff."""
    return R.ranking(_current_recent(spark, data_dir, as_of, window), "nation", k)


# The same results in SQL, for DuckDB over the same tables.
KEYED_RECORDS_CTE = r"""
krecords AS (SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp" FROM keyed_records),
ktexts AS (SELECT *, try(decode(value)) AS t FROM krecords),
kdocs AS (
  SELECT *, CASE WHEN t IS NOT NULL AND json_valid(t) THEN CASE WHEN json_type(t) = 'OBJECT' THEN t END END AS j
  FROM ktexts),
kfields AS (
  SELECT *,
         CASE WHEN j IS NOT NULL THEN len(list_filter(json_keys(j), lambda k: k NOT IN ('event_id', 'timestamp', 'language', 'nation'))) END AS unknown,
         CASE WHEN json_type(j, '$.event_id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j ->> '$.event_id' AS BIGINT) END AS eid,
         json_type(j, '$.timestamp') AS ts_type,
         CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR' THEN j ->> '$.timestamp' END AS ts_text
  FROM kdocs),
ktimed AS (
  SELECT *,
         CASE WHEN regexp_matches(ts_text, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?Z$')
              THEN (try_strptime(substr(ts_text, 1, 19), '%Y-%m-%dT%H:%M:%S')
                    + to_milliseconds(CAST(rpad(regexp_extract(ts_text, '\.(\d+)Z$', 1), 3, '0') AS INTEGER)))
                   AT TIME ZONE 'UTC'
         END AS instant
  FROM kfields),
conformed AS (
  SELECT *,
         CASE WHEN j IS NULL THEN 'bad_json' WHEN unknown > 0 THEN 'unknown_field' WHEN eid IS NULL THEN 'null_key'
              WHEN ts_type IS NOT NULL AND ts_type <> 'NULL' AND instant IS NULL THEN 'bad_timestamp' END AS reason,
         CASE WHEN json_type(j, '$.language') = 'VARCHAR' THEN j ->> '$.language' END AS lang,
         CASE WHEN json_type(j, '$.nation') = 'VARCHAR' THEN j ->> '$.nation' END AS nat
  FROM ktimed),
kversions AS (
  SELECT eid AS event_id, instant AS ev_time, lang AS language, nat AS nation, "partition", "offset", "timestamp" AS record_time,
         min("partition") OVER (PARTITION BY eid) <> max("partition") OVER (PARTITION BY eid) AS multi
  FROM conformed WHERE reason IS NULL),
numbered AS (
  SELECT *,
         row_number() OVER (PARTITION BY event_id ORDER BY CASE WHEN multi THEN epoch_us(record_time) END,
                                                           CASE WHEN multi THEN "partition" END, "offset") AS version,
         count(*) OVER (PARTITION BY event_id) AS versions
  FROM kversions),
merged AS (
  SELECT event_id, ev_time AS "timestamp", language, nation, record_time AS written_at FROM numbered WHERE version = versions
  UNION ALL
  SELECT s.event_id, s."timestamp", s.language, s.nation, s.written_at FROM keyed_store s
  WHERE NOT EXISTS (SELECT 1 FROM kversions v WHERE v.event_id = s.event_id))
"""

CONFORMED_KEYED_SQL = "WITH " + KEYED_RECORDS_CTE + """
SELECT "partition", "offset", reason,
       CASE WHEN reason IS NULL THEN eid END AS event_id, CASE WHEN reason IS NULL THEN instant END AS "timestamp",
       CASE WHEN reason IS NULL THEN lang END AS language, CASE WHEN reason IS NULL THEN nat END AS nation
FROM conformed
"""

KEYED_REJECTS_SQL = "WITH " + KEYED_RECORDS_CTE + """
SELECT "partition", "offset", value, reason FROM conformed WHERE reason IS NOT NULL
"""

KEYED_VERSIONS_SQL = "WITH " + KEYED_RECORDS_CTE + """
SELECT event_id, "partition", "offset", CAST(version AS INTEGER) AS version, CAST(versions AS INTEGER) AS versions,
       version = versions AS is_current
FROM numbered
"""

MERGED_KEYED_STORE_SQL = "WITH " + KEYED_RECORDS_CTE + """
SELECT event_id, "timestamp", language, nation, written_at FROM merged
"""

KEYED_TOP_LANGUAGES_SQL = "WITH " + KEYED_RECORDS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, language ASC NULLS LAST) AS INTEGER) AS rank,
       language, count(*) AS count
FROM merged WHERE "timestamp" > TIMESTAMPTZ '2025-03-15 00:00:00+00' - INTERVAL 180 SECOND
GROUP BY language QUALIFY rank <= 3
"""

KEYED_TOP_NATIONS_SQL = "WITH " + KEYED_RECORDS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, nation ASC NULLS LAST) AS INTEGER) AS rank,
       nation, count(*) AS count
FROM merged WHERE "timestamp" > TIMESTAMPTZ '2025-03-15 00:00:00+00' - INTERVAL 180 SECOND
GROUP BY nation QUALIFY rank <= 3
"""
