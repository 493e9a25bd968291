"""Move quarantined records whose producers have repaired them to the archive.

A replay has three steps, each committed before the next: the plan (which records, with which
repaired values), the archive's rows, and the list of records taken out of the quarantine.  A run
that fails is finished by the next one from its plan, so no event is archived twice or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators.parsing import parse_records
from pulseboard.sources.files import committed, committed_numbers
from pulseboard.sources.sinks import write_dated_batch
from pulseboard.streaming.jobs import accepted_rows

NAME = ["partition", "offset"]
FIRST_BATCH = -2  # replays are batches -2, -3, ... of the archive, apart from ingested and backfilled ones


def read_quarantine(spark: SparkSession, quarantine: str, log: str) -> DataFrame:
    """Records still in quarantine: those refused, without those that finished replays took out."""
    refused = spark.read.parquet(quarantine)
    for number in committed_numbers(spark, f"{log}/taken", "replay-")[-1:]:
        refused = refused.join(spark.read.parquet(f"{log}/taken/replay-{number}"), NAME, "left_anti")
    return refused


def replayable(quarantined: DataFrame, repairs: DataFrame) -> DataFrame:
    """Archive rows, with ``repair_id``, of quarantined records from their newest repair that archiving accepts.

    ``repairs`` has the columns ``partition, offset, repair_id, value`` of the quarantine's topic."""
    wanted = repairs.select(*NAME, "repair_id", "value").join(quarantined.select(*NAME).distinct(), NAME, "left_semi")
    parsed = parse_records(wanted, keep=[*NAME, "repair_id", "value"])
    newest = parsed.where("accepted").groupBy(*NAME).agg(F.max("repair_id").alias("repair_id"))
    return accepted_rows(parsed.join(newest, [*NAME, "repair_id"]), extra=["repair_id"])


def replay_quarantine(spark: SparkSession, quarantine: str, repairs: DataFrame, archive: str, log: str) -> DataFrame:
    """Archive the quarantined records that ``repairs`` make acceptable and take them out of the quarantine.

    Returns the rows archived by this run.  ``log`` is the folder of plans and of the records taken out;
    give each run the same one."""
    done = committed_numbers(spark, f"{log}/taken", "replay-")
    number = done[-1] + 1 if done else 0
    plan = f"{log}/plans/replay-{number}"
    if not committed(spark, plan):
        replayable(read_quarantine(spark, quarantine, log), repairs).write.mode("overwrite").parquet(plan)
    planned = spark.read.parquet(plan)
    if not planned.isEmpty():
        write_dated_batch(planned.drop("repair_id"), archive, FIRST_BATCH - number, "event_date")
        taken = planned.select(*NAME)
        if done:  # each list holds all records taken out so far, so readers need the last one only
            taken = taken.unionByName(spark.read.parquet(f"{log}/taken/replay-{done[-1]}"))
        taken.write.mode("overwrite").parquet(f"{log}/taken/replay-{number}")
    return planned
