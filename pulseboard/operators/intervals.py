"""Counting rows that hold over a time interval at the instants of a schedule.

A live board refreshed at instant T counts every row whose interval
``[start, end)`` contains T.  Rows are never paired with refreshes: each adds one at
its start and takes one away at its end, these changes are summed per key and
accumulated, and only the resulting counts meet the schedule.  The work follows
rows plus keys x refreshes, however short the time between refreshes is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PIECE_SECONDS = 86400


def _same(keys: list[str]) -> Column:
    """Equality of ``keys`` with their namesakes under a leading underscore; nulls are equal."""
    same = F.lit(True)
    for key in keys:
        same = same & F.col(key).eqNullSafe(F.col(f"_{key}"))
    return same


def counts_over_time(rows: DataFrame, keys: list[str], start_col: str, end_col: str,
                     piece_seconds: int = PIECE_SECONDS) -> DataFrame:
    """``*keys, since, until, count``: how many rows of each key hold from one change
    to the next (counts of zero are left out).

    A null start is open towards the past and a null end open towards the future.  Changes
    are accumulated within pieces of time, and each piece adds the sum of the key's pieces
    before it, so a key holding a large share of all rows spans many tasks."""
    holding = rows.where(F.coalesce(F.col(start_col) < F.col(end_col), F.lit(True)))
    starts = F.struct(F.col(start_col).alias("at"), F.lit(1).alias("by"))
    ends = F.struct(F.col(end_col).alias("at"), F.lit(-1).alias("by"))
    changes = holding.select(*keys, F.inline(F.array(starts, ends))).where("by = 1 OR at IS NOT NULL")
    piece = F.coalesce(F.floor(F.unix_seconds("at") / piece_seconds), F.lit(-(1 << 62)))
    steps = changes.groupBy(*keys, "at", piece.alias("piece")).agg(F.sum("by").alias("by"))
    in_piece = Window.partitionBy(*keys, "piece").orderBy("at")
    local = steps.select(*keys, "piece", "at", F.sum("by").over(in_piece).alias("sum"), F.lead("at").over(in_piece).alias("next"))
    sums = steps.groupBy(*keys, "piece").agg(F.sum("by").alias("by"), F.min("at").alias("first"))
    in_order = Window.partitionBy(*keys).orderBy("piece")
    others = sums.select(
        *[F.col(c).alias(f"_{c}") for c in [*keys, "piece"]], F.lead("first").over(in_order).alias("first_later"),
        F.coalesce(F.sum("by").over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    counts = local.join(others, _same([*keys, "piece"])).select(
        *keys, F.col("at").alias("since"), F.coalesce("next", "first_later").alias("until"),
        (F.col("sum") + F.col("before")).alias("count"))
    return counts.where("count > 0")


def at_instants(rows: DataFrame, instants: DataFrame, start_col: str, end_col: str,
                at_col: str = "as_of", steps_per_bucket: int = 4) -> DataFrame:
    """Each row of ``rows`` with every instant row whose ``at_col`` lies in
    ``[start_col, end_col)``.  A null start is open towards the past and a null
    end open towards the future.

    Both sides are cut into time buckets a few schedule steps wide: a row is
    repeated once per bucket its interval overlaps, an instant falls in exactly one
    bucket, and the join on the bucket is followed by the exact range test."""
    stats = instants.agg(F.min(F.unix_micros(at_col)).alias("lo"), F.max(F.unix_micros(at_col)).alias("hi"),
                         F.count(F.lit(1)).alias("n")).first()
    if stats is None or not stats["n"]:
        nothing = [F.lit(None).cast(f.dataType).alias(f.name) for f in instants.schema.fields]
        return rows.where(F.lit(False)).select(*rows.columns, *nothing)
    lo, hi, n = int(stats["lo"]), int(stats["hi"]), int(stats["n"])
    step = max((hi - lo) // max(n - 1, 1), 1_000_000)
    bucket_us = step * steps_per_bucket
    # Clamp open or far-reaching intervals to the schedule's span before cutting.
    start_us = F.greatest(F.coalesce(F.unix_micros(start_col), F.lit(lo)), F.lit(lo))
    end_us = F.least(F.coalesce(F.unix_micros(end_col), F.lit(hi + 1)), F.lit(hi + 1))
    clipped = rows.withColumn("_s", start_us).withColumn("_e", end_us).where(F.col("_s") < F.col("_e"))
    cut = clipped.withColumn("_bucket", F.explode(F.sequence(
        F.floor((F.col("_s") - lo) / bucket_us).cast("long"),
        F.floor((F.col("_e") - 1 - lo) / bucket_us).cast("long"))))
    marks = instants.withColumn("_at", F.unix_micros(at_col)).withColumn(
        "_bucket", F.floor((F.col("_at") - lo) / bucket_us).cast("long"))
    paired = cut.join(marks, "_bucket").where((F.col("_at") >= F.col("_s")) & (F.col("_at") < F.col("_e")))
    return paired.drop("_bucket", "_s", "_e", "_at")
