"""Writers for the tables the jobs maintain.

Micro-batch writers are idempotent: each batch writes into its own
``ingest_batch=<id>`` folder (in tables kept by date, one in each date's folder), so a batch re-run after a failure replaces its
own earlier output and nothing else.  Rows are rebalanced on the partition
columns first: adaptive execution keeps the files per partition few and splits
a partition that holds most of a batch over several tasks.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BATCH_COLUMN = "ingest_batch"
REPLACED = -1  # the batch number of rows that replaced a whole date


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch to ``<path>/ingest_batch=<batch_id>``, replacing any
    earlier attempt of the same batch and nothing else."""
    partition_by = partition_by or []
    (df.hint("rebalance", *partition_by)
       .write.mode("overwrite").partitionBy(*partition_by)
       .parquet(f"{path.rstrip('/')}/{BATCH_COLUMN}={int(batch_id)}"))


def append_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_dated_batch(df: DataFrame, path: str, batch_id: int, date_col: str) -> None:
    """Write one micro-batch to ``<path>/<date_col>=<date>/ingest_batch=<batch_id>``.  The same
    batch run again has the same dates, so it replaces its earlier attempt and nothing else."""
    (df.withColumn(BATCH_COLUMN, F.lit(int(batch_id)).cast("long")).hint("rebalance", date_col)
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(date_col, BATCH_COLUMN).parquet(path))


def replace_dates(df: DataFrame, path: str, date_col: str, first_date: str, last_date: str) -> None:
    """Replace each date from ``first_date`` to ``last_date`` of a table that
    ``write_dated_batch`` writes, also a date that has no rows any more, and nothing else."""
    first, last = date.fromisoformat(first_date), date.fromisoformat(last_date)
    for day in (first + timedelta(days=n) for n in range((last - first).days + 1)):
        rows = df.where(F.col(date_col) == F.lit(day)).drop(date_col)
        (rows.withColumn(BATCH_COLUMN, F.lit(REPLACED).cast("long"))
             .write.mode("overwrite").option("partitionOverwriteMode", "static")
             .partitionBy(BATCH_COLUMN).parquet(f"{path.rstrip('/')}/{date_col}={day}"))


def publish_boards(boards: DataFrame, path: str | None = None) -> None:
    """Append board rows to the published board table, or print them when no
    table is given."""
    if path is None:
        boards.show(truncate=False)
    else:
        boards.write.mode("append").parquet(path)
