"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.files import stored
from pulseboard.llm.hot_groups import group_minima, join_groups


def _with_least_neighbour(links: DataFrame) -> DataFrame:
    return join_groups(links, group_minima(links, "a", "b", "least"), "a", "b", "least", "inner")


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component (the component's smallest node) for every node of ``links`` (a, b).

    Alternates two steps until nothing changes, which takes about as many rounds as the logarithm
    of the longest path: every node links its larger neighbours to its smallest one, then its
    smaller neighbours and itself.  Links stay as many as they were or become fewer.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = _with_least_neighbour(links.union(links.select("b", "a")))
        larger = both.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        smaller = _with_least_neighbour(larger)
        links = stored(
            smaller.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("x"))
            .select("x.a", "x.b").where("a <> b").distinct(), "links")
