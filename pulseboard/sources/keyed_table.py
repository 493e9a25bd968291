"""A keyed table kept as appended versions, with snapshots that take their place.

``<table>/versions`` holds the writes of each batch (``streaming.jobs.start_keyed_upsert``) and
``<table>/snapshots/up-to-<batch>`` one row per ``event_id`` for all batches up to that one.
Readers use the newest finished snapshot and the versions behind it.  A snapshot counts from the
moment Spark marks its folder as finished, so a run that fails leaves readers what they had.
Versions that a snapshot covers are not read again; the storage may expire them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators.keyed import STORED, as_states, current_rows, fold_states, stored_states
from pulseboard.sources.files import committed_numbers, path_exists
from pulseboard.sources.sinks import BATCH_COLUMN

BEFORE_ALL = -1  # the snapshot that a table starts from
PREFIX = "up-to-"


def _snapshot(table: str, batch: int) -> str:
    return f"{table.rstrip('/')}/snapshots/{PREFIX}{batch}"


def start_keyed_table(store: DataFrame, table: str) -> None:
    """Begin a keyed table with the rows of ``store``, each an id's first version."""
    stored_states(store).write.mode("overwrite").parquet(_snapshot(table, BEFORE_ALL))


def _states(spark: SparkSession, table: str) -> tuple[DataFrame, int | None, int | None]:
    """The table's rows with what is needed to apply more versions, the snapshot used and the last batch behind it."""
    snapshots = committed_numbers(spark, f"{table.rstrip('/')}/snapshots", PREFIX)
    newest = snapshots[-1] if snapshots else None
    states = spark.read.schema(STORED).parquet(_snapshot(table, newest)) if snapshots else spark.createDataFrame([], STORED)
    if not path_exists(spark, f"{table}/versions"):
        return states, newest, None
    versions = spark.read.parquet(f"{table}/versions")
    if newest is not None:
        versions = versions.where(F.col(BATCH_COLUMN) > newest)
    last = versions.agg(F.max(BATCH_COLUMN)).first()[0]
    if last is None:
        return states, newest, None
    return fold_states(states.unionByName(as_states(versions.where(F.col(BATCH_COLUMN) <= last)))), newest, last


def read_current_rows(spark: SparkSession, table: str) -> DataFrame:
    """The newest version of each ``event_id``, when it was written and how many versions there were."""
    return current_rows(_states(spark, table)[0])


def compact_keyed_table(spark: SparkSession, table: str) -> DataFrame:
    """Write the current rows as a new snapshot, unless no version has come since the last one; return them."""
    states, _, last = _states(spark, table)
    if last is not None:
        states.write.mode("overwrite").parquet(_snapshot(table, last))
    return read_current_rows(spark, table)
