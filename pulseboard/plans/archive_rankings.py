"""Rankings over the event archive: top languages and nations of a trailing
window, both boards of one refresh, published boards, sliding boards and the
top languages of every nation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators import rankings as R
from pulseboard.sources.archive import read_archive

DEFAULT_AS_OF = "2025-03-01T00:00:00Z"


def top_languages(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, window=180, k: int = 3) -> DataFrame:
    """Most popular languages among archived events newer than ``as_of - window``."""
    events = R.recent(read_archive(spark, data_dir), as_of, window, date_col="event_date")
    return R.ranking(events, "language", k)


def top_nations(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, window=180, k: int = 3) -> DataFrame:
    """Most active nations among archived events newer than ``as_of - window``."""
    events = R.recent(read_archive(spark, data_dir), as_of, window, date_col="event_date")
    return R.ranking(events, "nation", k)


def leaderboards(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF, window=180, k: int = 3) -> DataFrame:
    """Both rankings of one refresh from one scan: ``dimension, rank, key, count``."""
    events = R.recent(read_archive(spark, data_dir), as_of, window, date_col="event_date")
    return R.boards(events, k)


def board_rows(boards: DataFrame, as_of) -> DataFrame:
    """Board rows as published: ``as_of`` added and each entry as JSON."""
    return boards.select(
        F.lit(R.to_instant(as_of)).alias("as_of"), "dimension", "rank", "key", "count",
        R.board_json(F.col("key"), F.col("count")).alias("board_json"))


def sliding_leaderboards(spark: SparkSession, data_dir: str, length=180, slide=60, k: int = 3) -> DataFrame:
    """Rankings per sliding event-time window of the whole archive."""
    return R.sliding_boards(read_archive(spark, data_dir), length, slide, k)


def top_languages_per_nation(spark: SparkSession, data_dir: str, as_of=DEFAULT_AS_OF,
                             window=7 * 86400, k: int = 3) -> DataFrame:
    """Each nation's top languages among archived events of a trailing window."""
    events = R.recent(read_archive(spark, data_dir), as_of, window, date_col="event_date")
    counts = R.count_by(events.select("nation", "language"), ["nation", "language"])
    return R.top_k(counts, "language", k, by=["nation"]).select("nation", "rank", "language", "count")


# The same results in SQL, for DuckDB over the same tables.
TOP_LANGUAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, language ASC NULLS LAST) AS INTEGER) AS rank,
       language, count(*) AS count
FROM event_archive
WHERE "timestamp" > TIMESTAMPTZ '2025-03-01 00:00:00+00' - INTERVAL 180 SECOND
GROUP BY language
QUALIFY rank <= 3
"""

TOP_NATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, nation ASC NULLS LAST) AS INTEGER) AS rank,
       nation, count(*) AS count
FROM event_archive
WHERE "timestamp" > TIMESTAMPTZ '2025-03-01 00:00:00+00' - INTERVAL 180 SECOND
GROUP BY nation
QUALIFY rank <= 3
"""

LEADERBOARDS_SQL = """
WITH recent AS (
  SELECT language, nation FROM event_archive
  WHERE "timestamp" > TIMESTAMPTZ '2025-03-01 00:00:00+00' - INTERVAL 180 SECOND),
keyed AS (
  SELECT 'language' AS dimension, language AS key FROM recent
  UNION ALL SELECT 'nation', nation FROM recent)
SELECT dimension,
       CAST(row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, key ASC NULLS LAST) AS INTEGER) AS rank,
       key, count(*) AS count
FROM keyed GROUP BY dimension, key
QUALIFY rank <= 3
"""

PUBLISHED_LEADERBOARDS_SQL = """
WITH recent AS (
  SELECT language, nation FROM event_archive
  WHERE "timestamp" > TIMESTAMPTZ '2025-03-01 00:00:00+00' - INTERVAL 180 SECOND),
keyed AS (
  SELECT 'language' AS dimension, language AS key FROM recent
  UNION ALL SELECT 'nation', nation FROM recent),
ranked AS (
  SELECT dimension,
         CAST(row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, key ASC NULLS LAST) AS INTEGER) AS rank,
         key, count(*) AS count
  FROM keyed GROUP BY dimension, key
  QUALIFY rank <= 3)
SELECT TIMESTAMPTZ '2025-03-01 00:00:00+00' AS as_of, dimension, rank, key, count,
       '{"_id":' || coalesce(to_json(key)::VARCHAR, 'null') || ',"count":' || count || '}' AS board_json
FROM ranked
"""

SLIDING_LEADERBOARDS_SQL = """
WITH base AS (
  SELECT epoch_us("timestamp") AS ts, language, nation FROM event_archive),
ends AS (
  SELECT CAST(ceil(ts / 60000000.0) AS BIGINT) * 60000000 + o * 60000000 AS end_us, language, nation
  FROM base, (SELECT unnest([0, 1, 2]) AS o) offs),
keyed AS (
  SELECT end_us, 'language' AS dimension, language AS key FROM ends
  UNION ALL SELECT end_us, 'nation', nation FROM ends),
ranked AS (
  SELECT end_us, dimension,
         CAST(row_number() OVER (PARTITION BY end_us, dimension ORDER BY count(*) DESC, key ASC NULLS LAST) AS INTEGER) AS rank,
         key, count(*) AS count
  FROM keyed GROUP BY end_us, dimension, key
  QUALIFY rank <= 3)
SELECT to_timestamp((end_us - 180000000) // 1000000) AS window_start, to_timestamp(end_us // 1000000) AS window_end,
       dimension, rank, key, count
FROM ranked
"""

TOP_LANGUAGES_PER_NATION_SQL = """
SELECT nation,
       CAST(row_number() OVER (PARTITION BY nation ORDER BY count(*) DESC, language ASC NULLS LAST) AS INTEGER) AS rank,
       language, count(*) AS count
FROM event_archive
WHERE "timestamp" > TIMESTAMPTZ '2025-03-01 00:00:00+00' - INTERVAL 7 DAY
GROUP BY nation, language
QUALIFY rank <= 3
"""
