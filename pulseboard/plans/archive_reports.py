"""Reports over the whole event archive: counts per language, nation, day and
hour, shares, null rates, payload fields, accounts, spelling variants, date
range scans and the rows a ranking sees."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.functions.instants import utc_hour
from pulseboard.operators import archive_stats as A
from pulseboard.operators import rankings as R
from pulseboard.sources.archive import read_archive, scan_dates

HLL_LG_K = 14


def count_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time archived events per exact language value."""
    return R.count_by(read_archive(spark, data_dir).select("language"), ["language"])


def count_by_nation(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time archived events per exact nation value."""
    return R.count_by(read_archive(spark, data_dir).select("nation"), ["nation"])


def daily_language_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived events per day and language."""
    return R.count_by(read_archive(spark, data_dir).select("event_date", "language"),
                      ["event_date", "language"], "events")


def daily_nation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived events per day and nation."""
    return R.count_by(read_archive(spark, data_dir).select("event_date", "nation"),
                      ["event_date", "nation"], "events")


def hourly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived events per UTC hour, with those lacking a language or nation."""
    archive = read_archive(spark, data_dir)
    return archive.groupBy(utc_hour(F.col("timestamp")).alias("hour")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("language").isNull()).alias("null_language"),
        F.count_if(F.col("nation").isNull()).alias("null_nation"))


def language_nation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived events per (language, nation) pair present."""
    return R.count_by(read_archive(spark, data_dir).select("language", "nation"), ["language", "nation"], "events")


def event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archived events per day and event type read from the stored payload."""
    fields = A.payload_fields(read_archive(spark, data_dir).select("event_date", "payload"), ["event_date"])
    return R.count_by(fields.select("event_date", "event_type"), ["event_date", "event_type"], "events")


def daily_language_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's share of the day's archived events."""
    counts = R.count_by(read_archive(spark, data_dir).select("event_date", "language"),
                        ["event_date", "language"], "events")
    day = Window.partitionBy("event_date")
    return (counts.withColumn("day_events", F.sum("events").over(day))
            .withColumn("share", F.col("events") / F.col("day_events")))


def null_dimension_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily share of archived events missing a language or a nation."""
    archive = read_archive(spark, data_dir)
    daily = archive.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("language").isNull()).alias("_nl"),
        F.count_if(F.col("nation").isNull()).alias("_nn"))
    return daily.select("event_date", "events", (F.col("_nl") / F.col("events")).alias("null_language_share"),
                        (F.col("_nn") / F.col("events")).alias("null_nation_share"))


def payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed fields read from each archived document's payload."""
    return A.payload_fields(read_archive(spark, data_dir).select("doc_id", "payload"), ["doc_id"])


def top_accounts(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k most active accounts (``actor.id`` of the payload) and their share
    of all rows having one."""
    actors = payload_fields(spark, data_dir).where(F.col("actor_id").isNotNull()).select("actor_id")
    counts = R.count_by(actors, ["actor_id"], "events")
    total = counts.agg(F.sum("events")).scalar()
    top = R.top_k(counts, "actor_id", k, count_col="events")
    return top.select("rank", "actor_id", "events", (F.col("events") / total).alias("share"))


def approx_distinct_accounts_per_language(spark: SparkSession, data_dir: str, lg_k: int = HLL_LG_K) -> DataFrame:
    """Estimated distinct accounts per exact language, from HLL sketches."""
    fields = A.payload_fields(read_archive(spark, data_dir).select("language", "payload"), ["language"])
    actors = fields.where(F.col("actor_id").isNotNull())
    return actors.groupBy("language").agg(F.hll_sketch_estimate(F.hll_sketch_agg("actor_id", lg_k)).alias("approx_accounts"))


def dimension_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language and nation spellings that differ only by case, width or surrounding spaces."""
    return A.spelling_variants(read_archive(spark, data_dir).select("language", "nation"))


def scan_archive_range(spark: SparkSession, data_dir: str, first_date="2025-02-10", last_date="2025-02-16") -> DataFrame:
    """Archived events of an inclusive date range."""
    return scan_dates(read_archive(spark, data_dir), first_date, last_date)


def recent_events(spark: SparkSession, data_dir: str, as_of="2025-03-01T00:00:00Z", window=180) -> DataFrame:
    """Archived events strictly newer than ``as_of - window``, no upper bound."""
    recent = R.recent(read_archive(spark, data_dir), as_of, window, date_col="event_date")
    return recent.select("doc_id", "timestamp", "language", "nation")


COUNT_BY_LANGUAGE_SQL = "SELECT language, count(*) AS count FROM event_archive GROUP BY language"
COUNT_BY_NATION_SQL = "SELECT nation, count(*) AS count FROM event_archive GROUP BY nation"
DAILY_LANGUAGE_COUNTS_SQL = ("SELECT event_date, language, count(*) AS events FROM event_archive "
                             "GROUP BY event_date, language")
DAILY_NATION_COUNTS_SQL = "SELECT event_date, nation, count(*) AS events FROM event_archive GROUP BY event_date, nation"
HOURLY_EVENT_COUNTS_SQL = """
SELECT timezone('UTC', date_trunc('hour', timezone('UTC', "timestamp"))) AS hour, count(*) AS events,
       count(*) FILTER (WHERE language IS NULL) AS null_language,
       count(*) FILTER (WHERE nation IS NULL) AS null_nation
FROM event_archive GROUP BY 1
"""
LANGUAGE_NATION_MATRIX_SQL = "SELECT language, nation, count(*) AS events FROM event_archive GROUP BY language, nation"
EVENT_TYPE_COUNTS_SQL = """
SELECT event_date,
       CASE WHEN json_type(payload, '$.type') = 'VARCHAR' THEN payload ->> '$.type' END AS event_type,
       count(*) AS events
FROM event_archive GROUP BY 1, 2
"""
DAILY_LANGUAGE_SHARE_SQL = """
SELECT event_date, language, count(*) AS events,
       sum(count(*)) OVER (PARTITION BY event_date) AS day_events,
       count(*) / sum(count(*)) OVER (PARTITION BY event_date) AS share
FROM event_archive GROUP BY event_date, language
"""
NULL_DIMENSION_RATES_SQL = """
SELECT event_date, count(*) AS events,
       count(*) FILTER (WHERE language IS NULL) / count(*) AS null_language_share,
       count(*) FILTER (WHERE nation IS NULL) / count(*) AS null_nation_share
FROM event_archive GROUP BY event_date
"""
PAYLOAD_FIELDS_SQL = """
SELECT doc_id,
       CASE WHEN json_type(payload, '$.type') = 'VARCHAR' THEN payload ->> '$.type' END AS event_type,
       CASE WHEN json_type(payload, '$.actor.id') IN ('BIGINT', 'UBIGINT') THEN CAST(payload ->> '$.actor.id' AS BIGINT) END AS actor_id,
       CASE WHEN json_type(payload, '$.repo.name') = 'VARCHAR' THEN payload ->> '$.repo.name' END AS repo_name,
       CASE WHEN json_type(payload, '$.mails_group') = 'ARRAY' THEN CAST(json_array_length(payload, '$.mails_group') AS INTEGER) END AS recipient_count
FROM event_archive
"""
TOP_ACCOUNTS_SQL = """
WITH actors AS (
  SELECT CAST(payload ->> '$.actor.id' AS BIGINT) AS actor_id FROM event_archive
  WHERE json_type(payload, '$.actor.id') IN ('BIGINT', 'UBIGINT')),
counts AS (SELECT actor_id, count(*) AS events FROM actors GROUP BY actor_id)
SELECT CAST(row_number() OVER (ORDER BY events DESC, actor_id ASC) AS INTEGER) AS rank, actor_id, events,
       events / (SELECT count(*) FROM actors) AS share
FROM counts QUALIFY rank <= 10
"""
SCAN_ARCHIVE_RANGE_SQL = """
SELECT doc_id, "timestamp", language, nation, payload, event_date FROM event_archive
WHERE event_date BETWEEN DATE '2025-02-10' AND DATE '2025-02-16'
"""
RECENT_EVENTS_SQL = """
SELECT doc_id, "timestamp", language, nation FROM event_archive
WHERE "timestamp" > TIMESTAMPTZ '2025-03-01 00:00:00+00' - INTERVAL 180 SECOND
"""


def daily_language_momentum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each language's share of a day's archived events next to its share the
    calendar day before, to spot rising and fading languages.

    ``prev_share`` is 0 when the language had no events the day before and null
    when the archive has no events that day; ``change`` is ``share - prev_share``.
    Everything is computed on per-day aggregates, joined to themselves shifted
    by one day."""
    counts = R.count_by(read_archive(spark, data_dir).select("event_date", "language"),
                        ["event_date", "language"], "events")
    days = counts.groupBy("event_date").agg(F.sum("events").alias("day_events"))
    today = counts.join(days, "event_date")
    before = today.select(F.date_add("event_date", 1).alias("_next_date"), F.col("language").alias("_lang"),
                          (F.col("events") / F.col("day_events")).alias("_prev"))
    prev_days = days.select(F.date_add("event_date", 1).alias("event_date"), F.lit(True).alias("_had_day"))
    same = (F.col("event_date") == F.col("_next_date")) & F.col("language").eqNullSafe(F.col("_lang"))
    joined = today.join(before, same, "left").join(prev_days, "event_date", "left")
    share = F.col("events") / F.col("day_events")
    prev = F.when(F.col("_had_day"), F.coalesce(F.col("_prev"), F.lit(0.0)))
    return joined.select("event_date", "language", "events", "day_events", share.alias("share"),
                         prev.alias("prev_share"), (share - prev).alias("change"))


DAILY_LANGUAGE_MOMENTUM_SQL = """
WITH counts AS (SELECT event_date, language, count(*) AS events FROM event_archive GROUP BY ALL),
days AS (SELECT event_date, sum(events) AS day_events FROM counts GROUP BY ALL),
today AS (SELECT c.*, d.day_events, c.events / d.day_events AS share FROM counts c JOIN days d USING (event_date))
SELECT t.event_date, t.language, t.events, t.day_events, t.share,
       CASE WHEN d.event_date IS NOT NULL THEN coalesce(p.share, 0.0) END AS prev_share,
       t.share - CASE WHEN d.event_date IS NOT NULL THEN coalesce(p.share, 0.0) END AS change
FROM today t
LEFT JOIN today p ON p.event_date = t.event_date - INTERVAL 1 DAY AND p.language IS NOT DISTINCT FROM t.language
LEFT JOIN days d ON d.event_date = t.event_date - INTERVAL 1 DAY
"""
