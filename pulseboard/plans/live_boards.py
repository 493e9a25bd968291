"""Boards a refresh loop shows: both rankings re-run at every refresh instant
against the store as it stood then, so boards age and empty out without new
input; and the keys entering or leaving them between refreshes.

Instead of re-scanning the store once per refresh, each stored row is turned
into the interval of time in which it counts.  The counts per language and nation
change only where an interval starts or ends, and each refresh reads those of its
instant, all in one job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.operators import keyed as K
from pulseboard.operators import parsing as P
from pulseboard.operators import rankings as R
from pulseboard.operators.intervals import at_instants, counts_over_time
from pulseboard.plans.keyed_tables import KEYED_RECORDS_CTE, distinct_versions, keyed_records, keyed_store
from pulseboard.plans.topic_reports import EVENT_RECORDS_CTE
from pulseboard.session import new_run_dir
from pulseboard.sources.sinks import publish_boards
from pulseboard.sources.tables import read_table, table_path
from pulseboard.sources.topic import RECORD_KEY, distinct_records, read_records

BOARD_COLUMNS = ["tick_id", "as_of", "dimension", "rank", "key", "count"]


def _window_interval(window) -> F.Column:
    return F.expr(f"INTERVAL {int(R.to_seconds(window) * 1_000_000)} MICROSECONDS")


def archived_intervals(records: DataFrame, window) -> DataFrame:
    """Accepted records as ``[record time, event time + window)``: a record is in
    the store once written and counts while its event time is inside the
    trailing window."""
    events = P.accepted_events(records, keep=[*RECORD_KEY, "timestamp"])
    spans = events.select(*RECORD_KEY, F.col("timestamp").alias("_from"),
                          (F.col("event_time") + _window_interval(window)).alias("_to"), "language", "nation")
    return distinct_records(spans.where(F.col("_from") < F.col("_to")))


def keyed_intervals(versions: DataFrame, store: DataFrame, window) -> DataFrame:
    """Current keyed rows as intervals: a version counts while it is current and
    its event time is inside the trailing window; null event times never count."""
    spans = K.version_intervals(versions, store).where(F.col("timestamp").isNotNull())
    end = F.col("timestamp") + _window_interval(window)
    to = F.when(F.col("valid_to").isNull(), end).otherwise(F.least(F.col("valid_to"), end))
    return spans.select(F.col("valid_from").alias("_from"), to.alias("_to"), "language", "nation")


def boards_at_ticks(intervals: DataFrame, ticks: DataFrame, k: int) -> DataFrame:
    """The first ``k`` languages and nations at each refresh of the schedule."""
    keyed = R.dimension_keys(intervals, keep=["_from", "_to"])
    counts = counts_over_time(keyed, ["dimension", "key"], "_from", "_to")
    shown = at_instants(counts, ticks.select("tick_id", "as_of").distinct(), "since", "until")
    return R.top_k(shown, "key", k, by=["tick_id", "dimension"]).select(*BOARD_COLUMNS)


def published(boards: DataFrame, path: str | None) -> DataFrame:
    """Append the boards of a run to the board table at ``path`` (default: a new one); return the table."""
    path = path or f"{new_run_dir(boards.sparkSession, 'live_boards')}/boards"
    publish_boards(boards, path)
    return boards.sparkSession.read.parquet(path)


def archive_boards(spark: SparkSession, data_dir: str, window=180, k: int = 3) -> DataFrame:
    """Both boards at every refresh of the schedule, against the archive as it stood."""
    records = read_records(spark, table_path(data_dir, "topic_records"))
    ticks = read_table(spark, data_dir, "board_ticks")
    return boards_at_ticks(archived_intervals(records, window), ticks, k)


def live_leaderboards(spark: SparkSession, data_dir: str, window=180, k: int = 3, boards: str | None = None) -> DataFrame:
    """Publish both boards of every refresh, against the archive as it stood, to the board table ``boards``; return the table."""
    return published(archive_boards(spark, data_dir, window, k), boards)


def live_leaderboards_keyed(spark: SparkSession, data_dir: str, window=180, k: int = 3, boards: str | None = None) -> DataFrame:
    """Publish both boards of every refresh, against the keyed table as it stood, to the board table ``boards``; return the table."""
    versions = distinct_versions(keyed_records(spark, data_dir))
    intervals = keyed_intervals(versions, keyed_store(spark, data_dir), window)
    return published(boards_at_ticks(intervals, read_table(spark, data_dir, "board_ticks"), k), boards)


def previous_ticks(ticks: DataFrame, ids_per_piece: int = 100_000) -> DataFrame:
    """``tick_id, prev_id`` of every refresh but the first.  Ids are ordered within
    pieces; the first of a piece follows the last of the piece before."""
    ids = ticks.select("tick_id", F.floor(F.col("tick_id") / ids_per_piece).alias("piece")).distinct()
    in_order = Window.orderBy("piece")  # one row per piece
    lasts = ids.groupBy("piece").agg(F.max("tick_id").alias("last")).select("piece", F.lag("last").over(in_order).alias("before"))
    within = F.lag("tick_id").over(Window.partitionBy("piece").orderBy("tick_id"))
    steps = ids.withColumn("within", within).join(lasts, "piece")
    return steps.select("tick_id", F.coalesce("within", "before").alias("prev_id")).where("prev_id IS NOT NULL")


def key_changes(boards: DataFrame, ticks: DataFrame) -> DataFrame:
    """Keys entering (``entered``) or leaving (``left``) each dimension's board
    between a refresh and the one before it (by ``tick_id``); null is a key."""
    steps = previous_ticks(ticks)
    now = boards.join(steps, "tick_id").select("tick_id", "dimension", "key")
    before = boards.select(F.col("tick_id").alias("prev_id"), "dimension", "key").join(steps, "prev_id").select(
        "tick_id", "dimension", "key")
    same = ["tick_id", "dimension"]

    def anti(a: DataFrame, b: DataFrame) -> DataFrame:
        cond = [a[c] == b[c] for c in same] + [a["key"].eqNullSafe(b["key"])]
        return a.join(b, cond, "left_anti")
    entered = anti(now, before).withColumn("change", F.lit("entered"))
    left = anti(before, now).withColumn("change", F.lit("left"))
    return entered.unionByName(left)


def board_changes(spark: SparkSession, data_dir: str, window=180, k: int = 3) -> DataFrame:
    """Languages and nations entering or leaving the live top three between refreshes."""
    ticks = read_table(spark, data_dir, "board_ticks")
    return key_changes(archive_boards(spark, data_dir, window, k), ticks)


# The same results in SQL, for DuckDB over the same tables.
_RANKED_HITS = """
keyed AS (SELECT tick_id, as_of, 'language' AS dimension, language AS key FROM hits
          UNION ALL SELECT tick_id, as_of, 'nation', nation FROM hits),
boards AS (
  SELECT tick_id, as_of, dimension,
         CAST(row_number() OVER (PARTITION BY tick_id, dimension ORDER BY count(*) DESC, key ASC NULLS LAST) AS INTEGER) AS rank,
         key, count(*) AS count
  FROM keyed GROUP BY tick_id, as_of, dimension, key QUALIFY rank <= 3)
"""

LIVE_BOARDS_SQL = "WITH " + EVENT_RECORDS_CTE + """,
hits AS (
  SELECT t.tick_id, t.as_of, e.language, e.nation
  FROM board_ticks t JOIN events e
    ON e.reason IS NULL AND e."timestamp" <= t.as_of AND e.event_time > t.as_of - INTERVAL 180 SECOND),
""" + _RANKED_HITS + """
SELECT tick_id, as_of, dimension, rank, key, count FROM boards
"""

LIVE_KEYED_BOARDS_SQL = "WITH " + KEYED_RECORDS_CTE + """,
spans AS (
  SELECT ev_time AS ts, language, nation, record_time AS valid_from,
         min(record_time) OVER (PARTITION BY event_id
                                ORDER BY CASE WHEN multi THEN epoch_us(record_time) END DESC,
                                         CASE WHEN multi THEN "partition" END DESC, "offset" DESC
                                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS valid_to
  FROM numbered
  UNION ALL
  SELECT s."timestamp", s.language, s.nation, NULL, (SELECT min(v.record_time) FROM kversions v WHERE v.event_id = s.event_id)
  FROM keyed_store s),
hits AS (
  SELECT t.tick_id, t.as_of, s.language, s.nation
  FROM board_ticks t JOIN spans s
    ON (s.valid_from IS NULL OR s.valid_from <= t.as_of) AND (s.valid_to IS NULL OR t.as_of < s.valid_to)
   AND s.ts > t.as_of - INTERVAL 180 SECOND),
""" + _RANKED_HITS + """
SELECT tick_id, as_of, dimension, rank, key, count FROM boards
"""

BOARD_CHANGES_SQL = "WITH " + EVENT_RECORDS_CTE + """,
hits AS (
  SELECT t.tick_id, t.as_of, e.language, e.nation
  FROM board_ticks t JOIN events e
    ON e.reason IS NULL AND e."timestamp" <= t.as_of AND e.event_time > t.as_of - INTERVAL 180 SECOND),
""" + _RANKED_HITS + """,
steps AS (SELECT tick_id, lag(tick_id) OVER (ORDER BY tick_id) AS prev_id FROM board_ticks),
now AS (SELECT b.tick_id, b.dimension, b.key FROM boards b JOIN steps s ON s.tick_id = b.tick_id WHERE s.prev_id IS NOT NULL),
before AS (SELECT s.tick_id, b.dimension, b.key FROM boards b JOIN steps s ON s.prev_id = b.tick_id)
SELECT n.tick_id, n.dimension, n.key, 'entered' AS change FROM now n
WHERE NOT EXISTS (SELECT 1 FROM before o WHERE o.tick_id = n.tick_id AND o.dimension = n.dimension AND o.key IS NOT DISTINCT FROM n.key)
UNION ALL
SELECT o.tick_id, o.dimension, o.key, 'left' FROM before o
WHERE NOT EXISTS (SELECT 1 FROM now n WHERE n.tick_id = o.tick_id AND n.dimension = o.dimension AND n.key IS NOT DISTINCT FROM o.key)
"""
