"""Work on each record of a stream once, however late a landed copy of it arrives.

What is kept between batches are the offset ranges consumed so far, in a small table beside the
checkpoint, not the names of all records.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators.offset_ranges import RANGES, add_to_ranges, not_in_ranges
from pulseboard.sources.files import committed
from pulseboard.sources.topic import RECORD_KEY


def _slot(path: str, batch_id: int) -> str:
    # The ranges after a batch replace those of two batches before: a batch that has to
    # run again still finds the ranges it started from.
    return f"{path.rstrip('/')}/slot-{batch_id % 2}"


def consumed_ranges(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The consumed ranges as the last finished batch left them, or the last one ``before`` a batch."""
    found = spark.createDataFrame([], f"{RANGES}, batch_id bigint")
    for slot in (0, 1):
        if committed(spark, _slot(path, slot)):
            found = found.unionByName(spark.read.schema(found.schema).parquet(_slot(path, slot)))
    if before is not None:
        found = found.where(F.col("batch_id") < before)
    latest = found.agg(F.max("batch_id")).first()[0]
    return found.where(F.col("batch_id") == F.lit(latest)).drop("batch_id")


def each_record_once(work: Callable[[DataFrame, int], None], path: str) -> Callable[[DataFrame, int], None]:
    """A function for ``foreachBatch`` that hands ``work`` the records not consumed by earlier batches, without copies.

    ``path`` is the folder of the ranges.  They are written after the work is done; a batch that
    failed in between gets the same records again under the same number, so ``work`` must replace
    what an earlier attempt of the batch wrote."""
    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        names = batch.select(*RECORD_KEY).persist()
        try:
            ranges = consumed_ranges(spark, path, before=batch_id)
            work(not_in_ranges(batch, ranges, names).distinct(), batch_id)
            after = add_to_ranges(ranges, names).withColumn("batch_id", F.lit(batch_id).cast("long"))
            after.coalesce(1).write.mode("overwrite").parquet(_slot(path, batch_id))
        finally:
            names.unpersist()

    return run
