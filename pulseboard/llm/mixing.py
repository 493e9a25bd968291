"""Mix sources to target weights by entropy balancing."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.llm.files import stored
from pulseboard.sources.tables import read_table

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
PIECE_ROWS = 1_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Columns source, source_size and target for the columns source and size.

    Sources in code point order, null last, take the ``weights`` in turn and share the total size by
    them.  No target exceeds ``MOST_COPIES`` times its source's size; what is over goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(place, F.lit(len(weights))).cast("int") + 1)
    ranked = sources.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * float(MOST_COPIES)).alias("most"))
    # Sources fill up in the order of most / weight.  With those before it full, each source tells at
    # which size per weight the others share the rest; the highest of these levels is the one that holds.
    everything, full = Window.partitionBy(F.lit(1)), Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = full.rowsBetween(Window.unboundedPreceding, -1)
    filled = lambda column: F.coalesce(F.sum(column).over(before), F.lit(0.0))
    level = (F.sum("source_size").over(everything) - filled("most")) / (F.sum("weight").over(everything) - filled("weight"))
    levelled = ranked.withColumn("level", level).withColumn("level", F.max("level").over(everything))
    return levelled.select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def tilted_rates(classes: DataFrame, targets: DataFrame, tolerance: float = 1e-6, max_rounds: int = 60) -> DataFrame:
    """Add ``rate`` and ``target`` to the columns source, size and n (documents of that size).

    Of all rates from 0 to ``MOST_COPIES`` whose expected words equal the target, entropy balancing
    takes those closest to 1 in relative entropy: exp(tilt * size), cut at the limit.  Each source's tilt is
    the root of its dual's slope, found by Newton steps over all sources at once; a step that
    leaves the known bounds of the root is replaced by their middle.
    """
    relative = F.col("size") / F.col("mean")
    sized = classes.where("size > 0").groupBy("source").agg(F.min("size").alias("least"), (F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    growth = F.log(F.col("target") / F.col("source_size")) * F.col("mean") / F.col("least")
    state = targets.where("source_size > 0").join(sized.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        "source", "target", "mean", F.least(growth, F.lit(0.0)).alias("low"),
        F.when(F.col("target") > F.col("source_size"), F.log(F.lit(float(MOST_COPIES))) * F.col("mean") / F.col("least")).otherwise(0.0).alias("high"),
        F.when(F.col("target") >= MOST_COPIES * F.col("source_size"), F.log(F.lit(float(MOST_COPIES))) * F.col("mean") / F.col("least")).otherwise(0.0).alias("tilt"))
    state = stored(state, "tilts")
    free = F.exp(F.col("tilt") * relative)
    rate = F.least(free, F.lit(float(MOST_COPIES)))

    def with_state(state: DataFrame) -> DataFrame:
        return classes.join(state.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")), "left").drop("of")

    for _ in range(max_rounds):
        words = F.col("n") * F.col("size")
        sums = with_state(state).where("size > 0").groupBy("source", "target", "mean", "low", "high", "tilt").agg(
            F.sum(words * rate).alias("taken"), F.sum(F.when(free < MOST_COPIES, words * relative * free).otherwise(0.0)).alias("slope"))
        over = F.col("taken") > F.col("target")
        low, high = F.when(over, F.col("low")).otherwise(F.col("tilt")), F.when(over, F.col("tilt")).otherwise(F.col("high"))
        step = F.col("tilt") - F.try_divide(F.col("taken") - F.col("target"), F.col("slope"))
        near = F.abs(F.col("taken") / F.col("target") - 1) <= tolerance
        moved = sums.select("source", "target", "mean", low.alias("low"), high.alias("high"), "tilt", step.alias("step"), near.alias("near"))
        inside = F.col("step").between(F.col("low"), F.col("high"))
        state = stored(moved.select("source", "target", "mean", "low", "high", F.when(F.col("near"), F.col("tilt")).when(inside, F.col("step")).otherwise(
            (F.col("low") + F.col("high")) / 2).alias("tilt"), "near"), "tilts")
        if state.where("NOT near").isEmpty():
            break
        state = state.drop("near")
    return with_state(state).select("source", "size", "n", F.coalesce(rate, F.lit(1.0)).alias("rate"))


def _round_classes(classes: pd.DataFrame) -> pd.DataFrame:
    """Whole copies for each size of one source: the rate rounded up or down, largest size first.

    The direction is the one that brings the words taken so far closer to the words expected.
    """
    classes = classes.sort_values("size", ascending=False)
    copies, owed = [], 0.0
    for size, n, rate in zip(classes["size"].tolist(), classes["n"].tolist(), classes["rate"].tolist(), strict=True):
        owed += n * rate * size
        low, high = math.floor(n * rate + 1e-9), math.ceil(n * rate - 1e-9)
        taken = min(max(round(owed / size), low), high) if size else low
        owed -= taken * size
        copies.append(taken)
    return classes.assign(copies=np.array(copies, np.int64))[["source", "size", "n", "copies"]]


def mix(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Columns doc_id, source, size (words), source_size, target and copies (0 to ``MOST_COPIES``), a row per document.

    Documents of equal source and size are interchangeable, so rates are found and rounded for
    their counts; a source has fewer distinct sizes than the root of twice its words.  Copies are
    dealt out by a hash of doc_id, so reruns agree.  Empty documents are taken once.
    """
    sizes = stored(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = stored(source_targets(sizes, weights), "targets")
    classes = stored(sizes.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "size-classes")
    rounded = tilted_rates(classes, targets).groupBy("source").applyInPandas(_round_classes, "source string, size bigint, n bigint, copies bigint")
    rounded = rounded.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).select(
        F.col("source").alias("of"), F.col("size").alias("of_size"), "n", "copies", "source_size", "target")
    dealt = sizes.join(rounded, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size")))
    # A class may hold a large share of all rows: it is cut into pieces, which take their part of the
    # class's additional copies, and ranked piece by piece.
    piece = F.pmod(F.xxhash64("doc_id"), F.ceil(F.col("n") / PIECE_ROWS))
    dealt = stored(dealt.select("doc_id", "source", "size", "source_size", "target", "n", "copies", piece.alias("piece")), "classes")
    own = ["source", "size", "piece"]
    pieces = dealt.groupBy(*own).agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("source", "size").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select(F.col("source").alias("of"), F.col("size").alias("of_size"), F.col("piece").alias("of_piece"),
                           F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    ranked = dealt.withColumn("rank", F.row_number().over(Window.partitionBy(*own).orderBy(F.xxhash64("doc_id"), "doc_id"))).join(
        pieces, F.col("source").eqNullSafe(F.col("of")) & (F.col("size") == F.col("of_size")) & (F.col("piece") == F.col("of_piece")))
    additional = F.col("before") + F.col("rank") <= F.col("copies") % F.col("n")
    copies = F.floor(F.col("copies") / F.col("n")) + additional.cast("bigint")
    return ranked.select("doc_id", "source", "size", "source_size", "target", copies.alias("copies"))


def repeat_documents(documents: DataFrame, mixed: DataFrame) -> DataFrame:
    """Each document as many times as :func:`mix` says, with its columns as they are.

    Rows that share a doc_id are told apart by source and size.
    """
    size = word_count(F.col("text"))
    order = lambda source, size: F.row_number().over(Window.partitionBy("doc_id").orderBy(source, size))
    wanted = mixed.select(F.col("doc_id").alias("__of"), order("source", "size").alias("__nth"), F.col("copies").alias("__copies"))
    numbered = documents.withColumn("__own", order("source", size))
    found = numbered.join(wanted, F.col("doc_id").eqNullSafe(F.col("__of")) & (F.col("__own") == F.col("__nth")))
    copies = F.explode(F.array_repeat(F.lit(1), F.col("__copies").cast("int"))).alias("__copy")
    return found.select(*[documents[c] for c in documents.columns], copies).drop("__copy")


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix takes, repeats counted."""
    mixed = mix(read_table(spark, sf_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
