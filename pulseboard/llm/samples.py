"""Labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the fifth of all documents that no classifier learns from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def labelled_sample(documents: DataFrame, label: str, rows_per_label: int) -> DataFrame:
    """About ``rows_per_label`` rows of each label, all if it has fewer, chosen by a hash of doc_id.

    Rows with a null label or id are left out.
    """
    known = documents.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull())
    sizes = known.groupBy(label).agg(F.count(F.lit(1)).alias("__size"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000))
    # A row per label: a classifier holds far more than that for each.
    return known.join(F.broadcast(sizes), label).where(draw < 1_000_000 * rows_per_label / F.col("__size")).select(*documents.columns)
