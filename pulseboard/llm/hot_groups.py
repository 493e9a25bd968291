"""Group facts joined back to rows when one group may hold a large share of all rows.

Every group is cut into up to ``PIECES`` pieces by a hash of a column.  Facts are computed per
piece, then per group, and go back to the pieces, so no task receives a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECES = 256


def _piece(spread_by: str) -> Column:
    return F.pmod(F.xxhash64(spread_by), F.lit(PIECES)).cast("int")


def group_minima(rows: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """A row per non-null ``key``: its smallest ``value`` as ``name``, ``group_rows`` and the ``pieces`` it has."""
    per_piece = rows.where(F.col(key).isNotNull()).groupBy(key, _piece(value).alias("piece")).agg(
        F.min(value).alias("least"), F.count(F.lit(1)).alias("n"))
    return per_piece.groupBy(key).agg(
        F.min("least").alias(name), F.sum("n").alias("group_rows"), F.collect_list("piece").alias("pieces"))


def join_groups(rows: DataFrame, groups: DataFrame, key: str, value: str, name: str, how: str = "left") -> DataFrame:
    """Add ``groups.name`` to the rows of each group; ``groups`` has the columns ``key`` and ``pieces`` too.

    ``value`` is the column that :func:`group_minima` took the pieces from.
    """
    pieces = groups.select(F.col(key).alias("__key"), F.explode("pieces").alias("__piece"), F.col(name).alias("__fact"))
    match = (F.col(key) == F.col("__key")) & (F.col("__own") == F.col("__piece"))
    return (
        rows.withColumn("__own", _piece(value))
        .join(pieces.hint("shuffle_hash"), match, how)
        .select(*[F.col(c) for c in rows.columns], F.col("__fact").alias(name))
    )
