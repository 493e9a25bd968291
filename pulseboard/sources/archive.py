"""The event archive: one row per stored event document.

Columns: ``doc_id, timestamp, language, nation, payload, event_date``, where
``event_date`` is the UTC date of ``timestamp``.  Written tables are
partitioned by ``event_date`` so date-bounded reads prune partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.sources.tables import read_table


def read_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "event_archive")


def scan_dates(archive: DataFrame, first_date, last_date, date_col: str = "event_date") -> DataFrame:
    """Rows whose ``date_col`` lies in ``[first_date, last_date]``; on a table
    partitioned by it only those partitions are read."""
    return archive.where(F.col(date_col).between(F.lit(first_date).cast("date"), F.lit(last_date).cast("date")))
