"""Shared beginnings of conversations: one node for each distinct sequence of first turns.

Conversations are sequences of turn digests; texts stay where they are.  Prefixes with much below
them are *upper* nodes.  The distinct sequences under each prefix right below those form a shard,
which one task packs into a double-array trie: from the cell of a node, the child for turn ``t``
lies at ``BASE[cell] + t``, where ``CHECK`` names the node as its parent.  The tries give the
figures of their own nodes; what their tops add to the upper nodes, which many shards share, is
summed over all shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pulseboard.llm.files import stored

ROOT = ""  # the prefix of no turns
SHARD_TURNS = 500_000  # a prefix with more turns below it, in more than one sequence, is an upper node
RUN_TURNS = 500_000  # small shards share a trie until it has so many turns
PIECE = 4096  # members of equal conversations are listed by ranges of so many ids
NO_MEMBERS = hashlib.sha256(b"").hexdigest()
FIGURES = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
NODES = ("prefix string, above array<string>, above_bytes array<bigint>, top boolean, conv_id bigint, depth bigint, parent_conv_id bigint, "
         "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string")


def turn_sequences(turns: DataFrame) -> DataFrame:
    """A row per ``conv_id`` with its turns in order as ``keys`` (a digest of role and text) and ``bytes`` (of the text in UTF-8).

    Turns without a number come first, turns of equal number in order of their digests; a null role
    or text is an empty one.  A repeated row is a turn of its own.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.md5(F.concat_ws(":", F.length(role), role, text))
    numbered = F.struct(F.col("turn").isNotNull(), F.col("turn"), key.alias("key"), F.octet_length(text).cast("bigint").alias("bytes"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(numbered)).alias("turns"))
    return ordered.select("conv_id", F.col("turns.key").alias("keys"), F.col("turns.bytes").alias("bytes"))


@F.pandas_udf(T.ArrayType(T.StringType()))
def prefixes(keys: pd.Series) -> pd.Series:
    """Digests that name the first 0, 1, 2, ... turns of a conversation."""
    def chain(turns: np.ndarray) -> list[str]:
        found = [ROOT]
        for turn in turns:
            found.append(hashlib.blake2b((found[-1] + turn).encode(), digest_size=16).hexdigest())
        return found

    return keys.map(chain)


def distinct_sequences(conversations: DataFrame) -> DataFrame:
    """Equal conversations as one row: their number, smallest id and the digest of all their ids in ascending order.

    Ids are joined in pieces first, so the one task that digests the members of a very common
    conversation reads few rows, one after the other.
    """
    pieces = conversations.withColumn("path", prefixes("keys")).groupBy(F.element_at("path", -1).alias("whole"), F.floor(F.col("conv_id") / PIECE).alias("piece")).agg(
        F.any_value("path").alias("path"), F.any_value("keys").alias("keys"), F.any_value("bytes").alias("bytes"), F.count(F.lit(1)).alias("n_convs"),
        F.min("conv_id").alias("conv_id"), F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("members"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, members = None, None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                listed = row.pop("members").encode()
                if held and held["whole"] == row["whole"]:
                    held["n_convs"] += row["n_convs"]
                    members.update(b"," + listed)
                    continue
                if held:
                    done.append(held | {"ends_sha256": members.hexdigest()})
                held, members = row, hashlib.sha256(listed)
            if done:
                yield pa.RecordBatch.from_pylist(done, schema)
        if held:
            yield pa.RecordBatch.from_pylist([held | {"ends_sha256": members.hexdigest()}], schema)

    texts, numbers = pa.list_(pa.string()), pa.list_(pa.int64())
    schema = pa.schema({"whole": pa.string(), "path": texts, "keys": texts, "bytes": numbers, "n_convs": pa.int64(), "conv_id": pa.int64(), "ends_sha256": pa.string()})
    return pieces.repartition("whole").sortWithinPartitions("whole", "piece").drop("piece").mapInArrow(
        digest, "whole string, path array<string>, keys array<string>, bytes array<bigint>, n_convs bigint, conv_id bigint, ends_sha256 string")


class DoubleArray:
    """A trie in two arrays.  Cell 0 is the root; ``base[cell] + turn`` is the cell of a child and ``check`` of it the parent's cell."""

    def __init__(self, turns: int):
        self.turns = turns  # ids of turns are smaller than this
        self.base, self.check = np.zeros(1, np.int64), np.full(1, -2, np.int64)
        self.lowest = 1  # all cells before it are taken

    def _free(self, first: int, count: int) -> np.ndarray:
        """At least ``count`` free cells from ``first`` on; the arrays grow as needed."""
        while np.count_nonzero(self.check[first:] == -1) < count + self.turns:
            more = max(len(self.check), count + self.turns)
            self.base, self.check = np.append(self.base, np.zeros(more, np.int64)), np.append(self.check, np.full(more, -1, np.int64))
        return first + np.flatnonzero(self.check[first:] == -1)

    def add(self, parents: np.ndarray, turns: np.ndarray) -> np.ndarray:
        """Give each parent all of its children, sorted by parent and turn, and return the children's cells."""
        starts = np.flatnonzero(np.diff(parents, prepend=-1))
        sizes = np.diff(starts, append=len(parents))
        for start, size in zip(starts[sizes > 1].tolist(), sizes[sizes > 1].tolist(), strict=True):
            own, at = turns[start : start + size], self.lowest
            while True:  # the first place where all children fit
                places = self._free(at, 1)
                places = places[places < len(self.check) - self.turns][:512]
                fits = (self.check[places[:, None] + (own - own[0])] == -1).all(axis=1)
                if fits.any():
                    break
                at = int(places[-1]) + 1
            self.base[parents[start]] = places[fits.argmax()] - own[0]
            self.check[self.base[parents[start]] + own] = parents[start]
        single = starts[sizes == 1]  # an only child fits anywhere
        places = self._free(self.lowest, len(single))[: len(single)]
        self.base[parents[single]] = places - turns[single]
        self.check[places] = parents[single]
        self.lowest = int(self._free(self.lowest, 1)[0])
        return self.base[parents] + turns


def trie_nodes(sequences: pa.Table) -> pa.RecordBatch:
    """The nodes of whole shards; ``uppers`` of a sequence is the number of its prefixes that are upper nodes."""
    uppers, path = sequences["uppers"].to_numpy(), sequences["path"].combine_chunks()
    start = path.offsets.to_numpy()[:-1].astype(np.int64) + uppers
    length = np.diff(path.offsets.to_numpy()) - uppers
    # The first step into a shard goes by its prefix, the next ones by their turns.
    names = path.values.to_numpy(zero_copy_only=False)
    steps = np.empty(len(names), object)
    turn_at = np.ones(len(names), bool)
    turn_at[path.offsets.to_numpy()[:-1]] = False
    steps[turn_at] = sequences["keys"].combine_chunks().values.to_numpy(zero_copy_only=False)
    size = np.zeros(len(names), np.int64)
    size[turn_at] = sequences["bytes"].combine_chunks().values.to_numpy()
    steps[start] = names[start]
    turns = pa.array(steps, pa.string()).dictionary_encode()
    ids, trie = turns.indices.fill_null(0).to_numpy().astype(np.int64), DoubleArray(len(turns.dictionary))

    cell, levels, met = np.zeros(len(uppers), np.int64), [], []
    for depth in range(int(length.max())):
        inside = np.flatnonzero(length > depth)
        at = start[inside] + depth
        edges, example, edge = np.unique(cell[inside] * trie.turns + ids[at], return_index=True, return_inverse=True)
        cells = trie.add(edges // trie.turns, edges % trie.turns)
        cell[inside] = cells[edge]
        levels.append((cells, at[example], inside[example]))
        met.append((cell[inside], inside))

    n_convs, leaves, children, saved = (np.zeros(len(trie.check), np.int64) for _ in range(4))
    least, ends = np.full(len(trie.check), np.iinfo(np.int64).max), np.full(len(trie.check), NO_MEMBERS, object)
    ends[cell] = sequences["ends_sha256"].to_numpy()
    for cells, inside in met:
        np.add.at(n_convs, cells, sequences["n_convs"].to_numpy()[inside])
        np.minimum.at(least, cells, sequences["conv_id"].to_numpy()[inside])
    for cells, at, _ in reversed(levels):
        leaves[cells] += children[cells] == 0
        saved[cells] += (n_convs[cells] - 1) * size[at]
        for total, part in ((leaves, leaves[cells]), (saved, saved[cells]), (children, 1)):
            np.add.at(total, trie.check[cells], part)

    cells, at, example = (np.concatenate(x) for x in zip(*levels, strict=True))
    top = trie.check[cells] == 0
    depth = at - (start - uppers)[example]
    above = [path[i].as_py()[:k] if t else None for i, k, t in zip(example.tolist(), uppers[example].tolist(), top.tolist(), strict=True)]
    above_bytes = [[0, *sequences["bytes"][i].as_py()][:k] if t else None for i, k, t in zip(example.tolist(), uppers[example].tolist(), top.tolist(), strict=True)]
    parent = pa.array(least[trie.check[cells]], mask=top)
    return pa.RecordBatch.from_pydict({
        "prefix": pa.array(names[at], pa.string()), "above": pa.array(above, pa.list_(pa.string())), "above_bytes": pa.array(above_bytes, pa.list_(pa.int64())), "top": top, "conv_id": least[cells], "depth": depth,
        "parent_conv_id": parent, "n_convs": n_convs[cells], "n_children": children[cells], "n_leaves": leaves[cells],
        "saved_tokens": saved[cells], "ends_sha256": pa.array(ends[cells], pa.string())})


def pack_shards(batches: Iterator[pa.RecordBatch], run_turns: int) -> Iterator[pa.RecordBatch]:
    """Pack sequences, sorted by shard, into tries of whole shards."""
    held, turns = [], 0
    for batch in batches:
        shards, sizes = batch["shard"].to_pylist(), np.diff(batch["path"].offsets.to_numpy()).tolist()
        start = 0
        for i, shard in enumerate(shards):
            before = shards[i - 1] if i else held[-1]["shard"][-1].as_py() if held else shard
            if turns > run_turns and shard != before:
                if i > start:
                    held.append(batch.slice(start, i - start))
                yield trie_nodes(pa.Table.from_batches(held))
                held, turns, start = [], 0, i
            turns += sizes[i]
        held.append(batch.slice(start))
    if held and turns:
        yield trie_nodes(pa.Table.from_batches(held))


def prefix_nodes(conversations: DataFrame, shard_turns: int = SHARD_TURNS, run_turns: int = RUN_TURNS) -> DataFrame:
    """A row of ``FIGURES`` for each distinct sequence of first turns, from the root of no turns on.

    ``conversations`` has a row per ``conv_id`` in the form of :func:`turn_sequences`; ones without
    turns belong to the root.  Members of a node are the conversations that begin with it: their
    number and smallest id, the children, the leaves below, the bytes that all but one member
    repeat, summed over the subtree, and the SHA-256 of the ids of those that end here.  No
    conversations have no nodes.  A task holds whole conversations, as digests.
    """
    sequences = stored(distinct_sequences(conversations), "sequences")
    places = sequences.select("whole", F.size("path").alias("n"), F.posexplode("path").alias("depth", "prefix"))
    upper = places.groupBy("prefix").agg(F.sum(F.col("n") - F.col("depth")).alias("turns"), F.count(F.lit(1)).alias("sequences"))
    upper = stored(upper.where((F.col("prefix") == ROOT) | (F.col("turns") > shard_turns) & (F.col("sequences") > 1)).select("prefix"), "upper")
    uppers = places.join(upper, "prefix").groupBy("whole").agg(F.count(F.lit(1)).cast("int").alias("uppers"))
    placed = sequences.join(uppers, "whole")

    below = placed.where(F.size("path") > F.col("uppers")).withColumn("shard", F.element_at("path", F.col("uppers") + 1)).drop("whole")
    nodes = stored(below.repartition("shard").sortWithinPartitions("shard").mapInArrow(lambda b: pack_shards(b, run_turns), NODES), "nodes")

    # What tops of shards, and conversations that end above all shards, add to each upper node over them.
    tops = nodes.where("top").select("above", "above_bytes", "conv_id", "n_convs", "n_leaves", "saved_tokens", F.lit(1).alias("child"), F.lit(None).cast("string").alias("ends"))
    ending = placed.where(F.size("path") == F.col("uppers")).select(
        F.col("path").alias("above"), F.concat(F.array(F.lit(0).cast("bigint")), "bytes").alias("above_bytes"), "conv_id", "n_convs",
        F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_tokens"), F.lit(0).alias("child"), F.col("ends_sha256").alias("ends"))
    last = F.col("at") == F.size("above") - 1
    parts = tops.unionByName(ending).select("*", F.posexplode("above").alias("at", "prefix"))
    merged = stored(parts.groupBy("prefix").agg(
        F.max("at").cast("bigint").alias("depth"), F.any_value(F.slice("above", 1, F.col("at") + 1)).alias("line"), F.any_value(F.element_at("above_bytes", F.col("at") + 1)).alias("size"),
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"),
        F.sum(F.when(last, F.col("child")).otherwise(0)).alias("n_children"), F.max(F.when(last, F.col("ends"))).alias("ends")), "upper_nodes")
    own = merged.select(F.posexplode("line").alias("at", "prefix"), ((F.col("n_convs") - 1) * F.col("size")).alias("own"), F.col("depth").alias("from"))
    within = own.groupBy("prefix").agg(F.sum("own").alias("own"), F.sum((F.col("from") == F.col("at") + 1).cast("int")).alias("upper_children"))
    parents = merged.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = F.col("n_children") + F.col("upper_children")
    above = merged.join(within, "prefix").withColumn("parent", F.when(F.col("depth") > 0, F.element_at("line", -2))).join(parents, "parent", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", children.alias("n_children"), F.when(children == 0, 1).otherwise(F.col("n_leaves")).alias("n_leaves"),
        (F.col("saved_tokens") + F.col("own")).alias("saved_tokens"), F.coalesce("ends", F.lit(NO_MEMBERS)).alias("ends_sha256"))
    tops = nodes.where("top").drop("parent_conv_id").withColumn("parent", F.element_at("above", -1)).join(parents, "parent")
    return nodes.where("NOT top").select(*FIGURES).unionByName(tops.select(*FIGURES)).unionByName(above.select(*FIGURES))
