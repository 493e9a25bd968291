"""Exact search for the highest inner products with Fagin's threshold algorithm."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.llm.files import stored
from pulseboard.sources.tables import read_table

BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 4_096


def as_integers(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Columns vec_id and vector: each component x as floor(``scale`` * x).

    Vectors that are null or hold a null or non-finite component are left out, as are null ids.
    Of rows that share a vec_id, the smallest vector counts.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("bigint"))
    return embeddings.where(F.col("vec_id").isNotNull() & usable).groupBy(F.col("vec_id").cast("bigint")).agg(F.min(vector).alias("vector"))


class SortedLists:
    """The vectors of a block with one list of row numbers per dimension, sorted by value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)
        self.values = np.take_along_axis(vectors, self.order.T, axis=0).T

    def top(self, own_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best, ties to the smaller id.

        The lists are read from the end that raises the score, a stretch at a time; vectors met
        are scored in full.  No vector further down can score more than the values reached there
        would together, so the search ends when the k-th best is above that.
        """
        count, falling, rising = len(self.ids), np.flatnonzero(query > 0), np.flatnonzero(query < 0)
        seen, ids, scores, depth, stretch = self.ids == own_id, self.ids[:0], self.ids[:0], 0, 32
        while depth < count:
            end = min(depth + stretch, count)
            # Once most vectors have been met, the others are scored without looking them up.
            met = np.full(count, 2 * np.count_nonzero(seen) > count or not query.any())
            if not met[0]:
                met[self.order[falling, count - end : count - depth]] = True
                met[self.order[rising, depth:end]] = True
            new = np.flatnonzero(met & ~seen)
            seen[new] = True
            # One pass over the whole block is cheaper than picking a large part of its rows.
            found = (self.vectors @ query)[new] if 4 * len(new) > count else self.vectors[new] @ query
            ids, scores = np.concatenate([ids, self.ids[new]]), np.concatenate([scores, found])
            if len(ids) > k:
                good = scores >= np.partition(scores, -k)[-k]
                ids, scores = ids[good], scores[good]
            best = np.lexsort((ids, -scores))[:k]
            ids, scores, depth, stretch = ids[best], scores[best], end, 2 * stretch
            bound = query[falling] @ self.values[falling, count - end] + query[rising] @ self.values[rising, end - 1]
            if seen.all() or len(ids) == k and scores[-1] > bound:
                break
        return ids, scores


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Shorter vectors are filled up with zeros, which add nothing to an inner product."""
    flat, sizes = vectors.combine_chunks().flatten().to_numpy(), np.array(pc.list_value_length(vectors))
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """Columns query_id, rank (from 1), vec_id and score: the ``k`` best inner products of each query.

    Both tables have the columns vec_id and vector (integers).  A query does not match the vector
    of its own id, ties go to the smaller vec_id, and with fewer vectors all are returned.

    Vectors and queries are dealt out to blocks of bounded size; each pair of blocks is searched
    in a task of its own and gives ``k`` rows a query.
    """
    blocks, query_blocks = (max(1, -(-t.count() // size)) for t, size in ((vectors, BLOCK_VECTORS), (queries, BLOCK_QUERIES)))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    own = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    placed = vectors.select("vec_id", "vector", F.lit(False).alias("asks"), own(blocks).alias("block"), every(query_blocks).alias("query_block"))
    asked = queries.select("vec_id", "vector", F.lit(True).alias("asks"), every(blocks).alias("block"), own(query_blocks).alias("query_block"))

    def search(table: pa.Table) -> pa.Table:
        width = max(pc.max(pc.list_value_length(table["vector"])).as_py(), 1)
        asks, ids, matrix = table["asks"].to_numpy(), table["vec_id"].to_numpy(), _matrix(table["vector"], width)
        lists, found = SortedLists(ids[~asks], matrix[~asks]), []
        for query_id, query in zip(ids[asks], matrix[asks], strict=True):
            best, scores = lists.top(query_id, query, k)
            found.append((np.full(len(best), query_id), best, scores))
        columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table(columns, names=["query_id", "vec_id", "score"])

    found = placed.unionByName(asked).groupBy("block", "query_block").applyInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five best matches of every embedding whose id is divisible by 50, among all embeddings."""
    vectors = stored(as_integers(read_table(spark, sf_dir, "embeddings")), "vectors")
    return top_matches(vectors, vectors.where(F.col("vec_id") % 50 == 0))
