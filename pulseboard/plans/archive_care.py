"""What the archive holds and how accounts use it, and rewriting it: one spelling per thing, no erased personal data."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.functions.json_walk import values_of, without_elements
from pulseboard.operators.archive_stats import elected_spellings, payload_fields
from pulseboard.session import new_run_dir
from pulseboard.sources.archive import read_archive
from pulseboard.sources.tables import read_table

PROFILE = "path string, type string, documents bigint, occurrences bigint, first_date date, last_date date"
PATHS_AT_MOST = 200_000  # paths a task counts before it hands them on
CHANGES = "doc_id string, action string, recipients array<string>"
RECIPIENTS = T.StructType([T.StructField("payload", T.StringType()), T.StructField("kept", T.ArrayType(T.StringType())), T.StructField("gone", T.IntegerType())])


def archive_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every path and type of value in the stored payloads: documents, occurrences and first and last date.

    The archive is read once; each task counts its own paths before they are summed."""
    schema = pa.schema({"path": pa.string(), "type": pa.string(), "documents": pa.int64(), "occurrences": pa.int64(),
                        "first_date": pa.date32(), "last_date": pa.date32()})

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple[str, str], list] = {}

        def counted() -> pa.RecordBatch:
            columns = zip(*((*key, *figures) for key, figures in found.items()), strict=True) if found else [[]] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        for batch in batches:
            for day, payload in zip(batch["event_date"].to_pylist(), batch["payload"].to_pylist(), strict=True):
                met = set()
                for key in values_of(payload or ""):
                    figures = found.setdefault(key, [0, 0, day, day])
                    figures[1] += 1
                    if key not in met:
                        met.add(key)
                        figures[0] += 1
                        figures[2:] = min(figures[2], day), max(figures[3], day)
            if len(found) > PATHS_AT_MOST:
                yield counted()
                found.clear()
        yield counted()

    parts = read_archive(spark, data_dir).select("event_date", "payload").mapInArrow(profile, PROFILE)
    return parts.groupBy("path", "type").agg(
        F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"),
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"))


def bursts(events: DataFrame, gap_seconds: float, piece_seconds: int = 86400) -> DataFrame:
    """Runs of events of one ``actor_id`` without a pause longer than ``gap_seconds``.

    Runs are found within pieces of time, so one busy account spans many tasks; then runs that
    meet at the borders of pieces are joined.  An account has at most one run per gap and piece border."""
    begins = lambda start, end, order: F.when(
        (F.col(start).cast("double") - F.max(end).over(order.rowsBetween(Window.unboundedPreceding, -1)).cast("double")) <= gap_seconds, 0).otherwise(1)
    piece = F.floor(F.unix_seconds("timestamp") / piece_seconds)
    in_piece = Window.partitionBy("actor_id", "piece").orderBy("timestamp")
    numbered = events.withColumn("piece", piece).withColumn("begins", begins("timestamp", "timestamp", in_piece))
    runs = numbered.withColumn("run", F.sum("begins").over(in_piece)).groupBy("actor_id", "piece", "run").agg(
        F.min("timestamp").alias("start"), F.max("timestamp").alias("end"), F.count(F.lit(1)).alias("events"))
    in_order = Window.partitionBy("actor_id").orderBy("start")
    joined = runs.withColumn("begins", begins("start", "end", in_order)).withColumn("burst", F.sum("begins").over(in_order))
    return joined.groupBy("actor_id", "burst").agg(
        F.min("start").alias("burst_start"), F.max("end").alias("burst_end"), F.sum("events").alias("events")).drop("burst")


def account_sessions(spark: SparkSession, data_dir: str, gap_minutes: float = 30) -> DataFrame:
    """Bursts of activity per account, split where more than ``gap_minutes`` pass without an event."""
    events = payload_fields(read_archive(spark, data_dir), ["timestamp"]).where("actor_id IS NOT NULL").select("actor_id", "timestamp")
    duration = F.round(F.col("burst_end").cast("double") - F.col("burst_start").cast("double"), 3)
    return bursts(events, gap_minutes * 60).withColumn("duration_seconds", duration)


def erase(spark: SparkSession, archive: str, account_ids: list[int], addresses: list[str]) -> DataFrame:
    """Delete the accounts' documents from an archive kept by ``event_date``, and the addresses from all recipient lists.

    Only dates with a match are rewritten.  Returns a row of ``CHANGES`` per document that went or lost
    an address; none of the erased values is kept anywhere.  If a run fails, the next one does the rest."""
    unwanted = {a.strip().lower() for a in addresses}

    @F.pandas_udf(RECIPIENTS)
    def edited(payloads: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without_elements(p, "mails_group", unwanted) for p in payloads], columns=["payload", "kept", "gone"])

    documents = spark.read.parquet(archive)
    actors = payload_fields(documents, documents.columns).select(*documents.columns, "actor_id")
    # Only texts that may hold an address, plainly or in escaped characters, are looked through.
    suspect = F.col("payload").contains("\\u")
    for address in unwanted:
        suspect = suspect | F.lower("payload").contains(address)
    deleted = F.coalesce(F.col("actor_id").isin(account_ids), F.lit(False))
    looked = actors.withColumn("deleted", deleted).withColumn("edit", F.when(~F.col("deleted") & suspect, F.lit(True)).otherwise(False))
    others, suspects = looked.where("NOT edit"), looked.where("edit").withColumn("found", edited("payload"))
    changes = others.where("deleted").select("doc_id", F.lit("deleted").alias("action"), F.lit(None).cast("array<string>").alias("recipients"), "event_date").unionByName(
        suspects.where("found.gone > 0").select("doc_id", F.lit("edited").alias("action"), F.col("found.kept").alias("recipients"), "event_date"))
    report = new_run_dir(spark, "erased")
    changes.write.parquet(report)
    changes = spark.read.parquet(report)
    days = [r.event_date for r in changes.select("event_date").distinct().collect()]  # one row per date
    if days:
        kept = others.where("NOT deleted").select(*documents.columns).unionByName(
            suspects.withColumn("payload", F.col("found.payload")).select(*documents.columns)).where(F.col("event_date").isin(days))
        left = {r.event_date for r in kept.select("event_date").distinct().collect()}
        kept.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(archive)
        for day in set(days) - left:  # a date without documents has nothing that would replace it
            spark.createDataFrame([], documents.drop("event_date").schema).write.mode("overwrite").parquet(f"{archive}/event_date={day}")
    return changes.select("doc_id", "action", "recipients")


def copy_by_date(spark: SparkSession, data_dir: str) -> str:
    """A new copy of the ``event_archive`` table, kept by ``event_date``; returns its folder."""
    archive = new_run_dir(spark, "archive_copy")
    read_table(spark, data_dir, "event_archive").hint("rebalance", "event_date").write.partitionBy("event_date").parquet(archive)
    return archive


def erase_personal_data(spark: SparkSession, data_dir: str, account_ids: list[int] | None = None, addresses: list[str] | None = None,
                        archive: str | None = None) -> DataFrame:
    """Erase accounts and addresses from ``archive``, by default from a copy of the ``event_archive`` table kept by date."""
    return erase(spark, archive or copy_by_date(spark, data_dir), account_ids or [7340021], addresses or ["ops-alerts@example.net"])


def respell(spark: SparkSession, archive: str, replacements: str) -> None:
    """Give each language and nation in an archive kept by ``event_date`` its most frequent spelling.

    The spellings that go are written to the new folder ``replacements`` first.  Only dates that hold
    one are rewritten.  A run that stops halfway has only added rows to the spellings that stay, so
    the next run elects the same ones and does the rest."""
    documents = spark.read.parquet(archive)
    elected_spellings(documents).where("variant != spelling").write.parquet(replacements)
    replaced = spark.read.parquet(replacements)
    found = documents
    for dimension in ("language", "nation"):
        # As a stored table its size is known, so Spark broadcasts it only while it is small.
        known = replaced.where(F.col("dimension") == dimension).select(F.col("variant").alias(dimension), F.col("spelling").alias(f"{dimension}_spelling"))
        found = found.join(known, dimension, "left")
    changed = F.col("language_spelling").isNotNull() | F.col("nation_spelling").isNotNull()
    days = [r.event_date for r in found.where(changed).select("event_date").distinct().collect()]  # one row per date
    if days:
        respelt = found.where(F.col("event_date").isin(days)).withColumns(
            {d: F.coalesce(f"{d}_spelling", d) for d in ("language", "nation")}).select(*documents.columns)
        respelt.hint("rebalance", "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(archive)


def unify_spellings(spark: SparkSession, data_dir: str, archive: str | None = None, replacements: str | None = None) -> DataFrame:
    """Rewrite ``archive`` (default: a copy of the ``event_archive`` table) with one spelling per language and nation; return its documents.

    Spellings that differ only in case, width or surrounding white space are one thing; the most frequent
    one stays.  ``replacements`` is a new folder for the table of ``dimension, variant, spelling, rows``."""
    archive = archive or copy_by_date(spark, data_dir)
    respell(spark, archive, replacements or new_run_dir(spark, "replaced_spellings"))
    return spark.read.parquet(archive).select("doc_id", "language", "nation")


def retention(activity: DataFrame) -> DataFrame:
    """Accounts active again in each week after that of their first event, from rows of ``actor_id, event_date``.

    Weeks begin on Monday.  An account's weeks are bits of a number, 62 weeks in each, so however
    many events it has, it leaves a task as one row for each such span; accounts active in the same weeks are then counted
    together before their bits are told apart."""
    span = 62  # bits of a bigint that leave its sign alone
    week = F.floor((F.unix_date("event_date") + 3) / 7)  # day 0 was a Thursday
    monday = lambda w: F.date_from_unix_date((w * 7 - 3).cast("int"))
    weeks = activity.select("actor_id", F.floor(week / span).alias("era"), F.pmod(week, F.lit(span)).cast("int").alias("bit"))
    active = weeks.groupBy("actor_id", "era").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    lowest = F.bit_count(F.expr("(bits & -bits) - 1"))
    first = F.min(F.col("era") * span + lowest).over(Window.partitionBy("actor_id"))
    alike = active.withColumn("cohort", first).groupBy("cohort", "era", "bits").agg(F.count(F.lit(1)).alias("accounts"))
    told = alike.withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(span - 1)))).where("shiftright(bits, bit) & 1 = 1")
    counts = told.groupBy("cohort", (F.col("era") * span + F.col("bit") - F.col("cohort")).cast("int").alias("weeks_later")).agg(F.sum("accounts").alias("active"))
    # Every account of a cohort is active in its first week.
    size = F.max(F.when(F.col("weeks_later") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return counts.select(monday(F.col("cohort")).alias("cohort_week"), "weeks_later", "active", size.alias("cohort_size"), (F.col("active") / size).alias("share"))


def account_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """By week of first activity, how many accounts are active again in each later week."""
    return retention(payload_fields(read_archive(spark, data_dir), ["event_date"]).where("actor_id IS NOT NULL").select("actor_id", "event_date"))


# The same result in SQL, for DuckDB over the same tables.
ACCOUNT_RETENTION_SQL = """
WITH weeks AS (
  SELECT DISTINCT CAST(payload ->> '$.actor.id' AS BIGINT) AS actor_id, CAST(date_trunc('week', event_date) AS DATE) AS week
  FROM event_archive WHERE json_type(payload, '$.actor.id') IN ('BIGINT', 'UBIGINT')),
cohorts AS (SELECT *, min(week) OVER (PARTITION BY actor_id) AS cohort_week FROM weeks),
sizes AS (SELECT cohort_week, count(DISTINCT actor_id) AS cohort_size FROM cohorts GROUP BY 1)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS weeks_later, count(*) AS active, cohort_size, count(*) / cohort_size AS share
FROM cohorts JOIN sizes USING (cohort_week) GROUP BY cohort_week, week, cohort_size
"""
