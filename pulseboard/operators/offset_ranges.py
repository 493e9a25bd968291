"""Offsets already consumed, as ranges per partition.

A range is a longest run of consecutive offsets: ``topic, partition, first_offset, last_offset``
(both included) and ``copies``, the rows met beyond the first of each offset.  A partition
read without gaps is one range however long it grows, so the table grows with the gaps only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.sources.topic import RECORD_KEY

RANGES = "topic string, partition int, first_offset bigint, last_offset bigint, copies bigint"
PARTITION = ["topic", "partition"]
PIECE = 1_000_000  # offsets of a partition that are put in order together


def pieces_of(ranges: DataFrame, names: DataFrame, piece: int = PIECE) -> DataFrame:
    """``ranges`` cut at multiples of ``piece``, as far as they lie between the offsets of ``names``."""
    spans = names.groupBy(*PARTITION).agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
    met = ranges.join(spans, PARTITION).where("first_offset <= high AND last_offset >= low")
    first, last = F.greatest("first_offset", "low"), F.least("last_offset", "high")
    return met.select(*PARTITION, "first_offset", "last_offset",
                      F.explode(F.sequence(F.floor(first / piece), F.floor(last / piece))).alias("piece"))


def not_in_ranges(records: DataFrame, ranges: DataFrame, names: DataFrame, piece: int = PIECE) -> DataFrame:
    """The rows of ``records`` whose offset lies in none of the ``ranges``; ``names`` holds the records' names."""
    known = pieces_of(ranges, names, piece).select(
        F.col("topic").alias("_topic"), F.col("partition").alias("_partition"), F.col("piece").alias("_piece"), "first_offset", "last_offset")
    within = ((F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition"))
              & (F.floor(F.col("offset") / piece) == F.col("_piece")) & F.col("offset").between(F.col("first_offset"), F.col("last_offset")))
    return records.join(known, within, "left_anti")


def add_to_ranges(ranges: DataFrame, names: DataFrame, piece: int = PIECE) -> DataFrame:
    """The ranges after the rows of ``names`` (``topic, partition, offset``, copies included) were read too.

    Offsets are put in order in pieces, so a partition that holds most records spans many tasks;
    what is left to merge per partition are ranges."""
    counts = names.groupBy(*RECORD_KEY).agg(F.count(F.lit(1)).alias("rows"))
    fresh = not_in_ranges(counts, ranges, names, piece).select(*RECORD_KEY, F.lit(1).alias("fresh"))
    counted = counts.join(fresh, RECORD_KEY, "left").withColumn("copies", F.col("rows") - F.coalesce("fresh", F.lit(0)))
    in_piece = Window.partitionBy(*PARTITION, F.floor(F.col("offset") / piece)).orderBy("offset")
    runs = counted.withColumn("run", F.col("offset") - F.row_number().over(in_piece)).groupBy(
        *PARTITION, F.floor(F.col("offset") / piece), "run").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.sum("copies").alias("copies"))
    in_order = Window.partitionBy(*PARTITION).orderBy("first_offset", "last_offset")
    reach = F.max("last_offset").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    parts = ranges.unionByName(runs.select(*PARTITION, "first_offset", "last_offset", "copies"))
    begins = parts.withColumn("begins", F.when(F.col("first_offset") <= reach + 1, 0).otherwise(1))
    return begins.withColumn("range", F.sum("begins").over(in_order)).groupBy(*PARTITION, "range").agg(
        F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"),
        F.sum("copies").alias("copies")).drop("range")
