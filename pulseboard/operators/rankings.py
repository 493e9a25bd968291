"""Rankings: the most popular languages and most active nations.

A ranking counts rows per exact dimension value (case, spaces and Unicode form
matter; null is one group), orders by count descending and then value ascending
in binary order with null last, and keeps the first k.  Counting is a partial
(map-side) plus final hash aggregate, so a value holding a large share of the
rows costs one row per task before the shuffle.  Top-k per group uses
``row_number() <= k``, which Spark plans as a group limit on both sides of the
exchange.
"""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DIMENSIONS = ("language", "nation")


def to_instant(value) -> datetime:
    """An aware UTC datetime from a datetime or ISO-8601 text."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def to_seconds(window) -> float:
    return window.total_seconds() if isinstance(window, timedelta) else float(window)


def cutoff(as_of, window) -> datetime:
    """``as_of`` minus the window length."""
    return to_instant(as_of) - timedelta(seconds=to_seconds(window))


def recent(events: DataFrame, as_of, window, ts_col: str = "timestamp", date_col: str | None = None) -> DataFrame:
    """Rows strictly newer than ``as_of - window``; no upper bound, so rows dated
    after ``as_of`` are kept.  With ``date_col`` (the UTC date of ``ts_col``) the
    same bound is stated on the date too, so date partitions are pruned."""
    bound = cutoff(as_of, window)
    kept = events.where(F.col(ts_col) > F.lit(bound))
    if date_col:
        kept = kept.where(F.col(date_col) >= F.lit(bound.date()))
    return kept


def count_by(rows: DataFrame, keys: list[str], name: str = "count") -> DataFrame:
    """Rows per exact key combination (nulls form their own group)."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_k(counts: DataFrame, key: str, k: int, by: list[str] | None = None, count_col: str = "count") -> DataFrame:
    """The first ``k`` rows per ``by`` group by count descending, then ``key``
    ascending with null last, numbered by ``rank`` from 1."""
    order = Window.partitionBy(*(by or [])).orderBy(F.col(count_col).desc(), F.col(key).asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def dimension_keys(rows: DataFrame, dimensions=DIMENSIONS, keep: list[str] | None = None) -> DataFrame:
    """One ``(dimension, key)`` row per input row and dimension."""
    pairs = F.explode(F.array(*[
        F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("key")) for d in dimensions]))
    return rows.select(*(keep or []), pairs.alias("_p")).select(*(keep or []), "_p.dimension", "_p.key")


def ranking(events: DataFrame, dimension: str, k: int) -> DataFrame:
    """``rank, <dimension>, count`` over all given rows."""
    ranked = top_k(count_by(events.select(dimension), [dimension]), dimension, k)
    return ranked.select("rank", dimension, "count")


def boards(events: DataFrame, k: int, dimensions=DIMENSIONS, by: list[str] | None = None) -> DataFrame:
    """Both rankings from one scan: ``*by, dimension, rank, key, count``."""
    by = by or []
    keyed = dimension_keys(events, dimensions, keep=by)
    ranked = top_k(count_by(keyed, [*by, "dimension", "key"]), "key", k, by=[*by, "dimension"])
    return ranked.select(*by, "dimension", "rank", "key", "count")


def board_json(key: Column, count: Column) -> Column:
    """``{"_id": key, "count": count}`` as compact JSON; a null key is written
    as ``null`` rather than dropped."""
    return F.to_json(F.struct(key.alias("_id"), count.alias("count")), {"ignoreNullFields": "false"})


def _pane_us(length, slide) -> tuple[int, int, int]:
    length_us, slide_us = (int(round(to_seconds(x) * 1_000_000)) for x in (length, slide))
    return length_us, slide_us, math.gcd(length_us, slide_us)


def pane_keys(events: DataFrame, length, slide, dimensions=DIMENSIONS, ts_col: str = "timestamp") -> DataFrame:
    """``pane_end, dimension, key`` per event and dimension.  Panes are
    ``gcd(length, slide)`` long and closed at their end (microseconds since the
    epoch), so every sliding window is made of whole panes."""
    _, _, pane = _pane_us(length, slide)
    end = F.ceil(F.unix_micros(F.col(ts_col)) / F.lit(pane)).cast("long") * F.lit(pane)
    return dimension_keys(events.select(end.alias("pane_end"), *dimensions), dimensions, keep=["pane_end"])


def boards_of_panes(panes: DataFrame, length, slide, k: int) -> DataFrame:
    """Rankings per sliding window from ``pane_end, dimension, key, count``: each
    pane count is added to the windows that cover it."""
    length_us, slide_us, pane_us = _pane_us(length, slide)
    # Window ends that are multiples of slide with pane_end <= end <= pane_end - pane + length.
    first_end = F.ceil(F.col("pane_end") / F.lit(slide_us)).cast("long") * F.lit(slide_us)
    last_end = F.col("pane_end") - F.lit(pane_us) + F.lit(length_us)
    ends = F.sequence(first_end, last_end, F.lit(slide_us).cast("long"))
    spread = panes.select(F.explode(ends).alias("_end_us"), "dimension", "key", "count")
    windows = spread.groupBy("_end_us", "dimension", "key").agg(F.sum("count").alias("count"))
    ranked = top_k(windows, "key", k, by=["_end_us", "dimension"])
    return ranked.select(
        F.timestamp_micros(F.col("_end_us") - F.lit(length_us)).alias("window_start"),
        F.timestamp_micros(F.col("_end_us")).alias("window_end"),
        "dimension", "rank", "key", F.col("count").cast("long").alias("count"))


def sliding_boards(events: DataFrame, length, slide, k: int, dimensions=DIMENSIONS,
                   ts_col: str = "timestamp") -> DataFrame:
    """Rankings per sliding window in event time.

    Window ends are whole multiples of ``slide`` since the epoch; the window
    ending at E holds rows with ``E - length < ts <= E``.  Rows are counted per
    pane first, which bounds the shuffle by panes x keys rather than rows.
    """
    panes = count_by(pane_keys(events, length, slide, dimensions, ts_col), ["pane_end", "dimension", "key"], "count")
    return boards_of_panes(panes, length, slide, k)
