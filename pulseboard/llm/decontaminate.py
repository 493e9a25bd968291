"""Find training documents that contain passages of a benchmark, word substitutions included.

Texts are cut into windows of 13 words.  Spaced seeds hash a window by some of its positions
only, so a word replaced at an ignored position leaves the hash as it was.  Windows of documents
and benchmark items that share a hash are compared word by word.  Shorter items are one window.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pulseboard.llm.files import stored
from pulseboard.sources.tables import read_table

WINDOW = 13
# Seed i ignores the positions i + IGNORED (mod 13) of a window.  Differences of these four numbers give
# every remainder once, so any two positions are ignored together by exactly one seed.
IGNORED = (0, 1, 3, 9)
FACTORS = np.array([[xxh64_intdigest(bytes([i])) | 1] for i in range(WINDOW)], np.uint64)
STRETCH = 1 << 13  # windows hashed at a time
FILTER_BITS = range(24, 29)  # a filter has 2^24 to 2^28 bits, 32 MB at most
FILTER_SHIFTS = (0, 18, 36)  # each gives one filter position of a hash
WORDS = re.compile(r"\w+")


def word_hashes(text: str | None) -> np.ndarray:
    words = WORDS.findall((text or "").lower())
    return np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))


def seed_hashes(windows: np.ndarray) -> np.ndarray:
    """A hash of every window for each seed: a row per seed, a column per window.

    Windows of fewer than 13 words have one hash, of all their words.
    """
    terms = windows.T * FACTORS[: windows.shape[1]]
    if len(terms) < WINDOW:
        return terms.sum(axis=0)
    around = np.concatenate([terms, terms])
    return terms.sum(axis=0) - sum(around[i : i + WINDOW] for i in IGNORED)


def seeded_windows(texts: DataFrame, present: np.ndarray | None = None, sizes: list[int] | None = None) -> DataFrame:
    """A row for each seed and window of the columns ``id`` and ``text``.

    Windows have each of the ``sizes``, in words; without them 13, or all words of a shorter text.
    With ``present``, a filter of known hashes, windows whose hash it does not hold are left out.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch["text"]):
                words = word_hashes(text.as_py())
                cuts = [(size, start) for size in sizes or [min(len(words), WINDOW)] if size
                        for start in range(0, len(words) - size + 1, STRETCH)]
                for size, start in cuts:
                    some = np.lib.stride_tricks.sliding_window_view(words[start : start + STRETCH + size - 1], size)
                    seeds = seed_hashes(some).ravel()
                    at = np.arange(len(seeds))
                    for shift in FILTER_SHIFTS if present is not None else ():
                        bits = seeds[at] >> np.uint64(shift) & np.uint64(64 * len(present) - 1)
                        at = at[present[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1) == 1]
                    if len(at):
                        own = at % len(some)
                        yield pa.RecordBatch.from_arrays([
                            batch["id"].take(pa.array(np.full(len(at), row))), pa.array((start + own).astype(np.int32)),
                            pa.array(seeds[at].view(np.int64)), pa.array([w.tobytes() for w in some[own].astype(np.uint32)], pa.binary()),
                        ], names=["id", "position", "seed", "words"])

    return texts.mapInArrow(cut, f"id {texts.schema['id'].dataType.simpleString()}, position int, seed bigint, words binary")


def hash_filter(seeded: DataFrame, hashes: int) -> np.ndarray:
    """A Bloom filter of the column ``seed``, with 32 bits or more for each of the ``hashes`` up to 8 million.

    Beyond that it stays at its greatest size, so more windows pass by chance and are compared in vain."""
    size = 1 << min(max((32 * hashes).bit_length(), FILTER_BITS[0]), FILTER_BITS[-1])
    bits = F.explode(F.array(*[F.shiftrightunsigned("seed", s).bitwiseAND(size - 1) for s in FILTER_SHIFTS]))
    words = seeded.select(bits.alias("bit")).groupBy(F.shiftright("bit", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, CAST(bit & 63 AS INT))")).alias("bits")).toPandas()
    out = np.zeros(size // 64, np.uint64)
    out[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
    return out


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_equal: int = 11) -> DataFrame:
    """Documents that share a window of 13 words with a benchmark item, ``min_equal`` of them equal.

    Words are compared in lower case, without punctuation.  Columns: doc_id, item_ids (sorted),
    leaked_windows, first_word and last_word (positions in the document).  Documents without a
    leak have no row.  Items of fewer than 13 words are found where a document holds all of them in a row.
    No such window is missed if ``min_equal`` is 11 or more; with less, some are.
    Rows that repeat a doc_id, null included, are reported together; it can be of any type.

    Documents are hashed where they are read.  A filter of bounded size holds the benchmark's
    hashes, so only windows that probably match are shuffled.
    """
    items = seeded_windows(benchmark.select(F.col("item_id").cast("bigint").alias("id"), "text"))
    # Items often share their wording; equal windows are searched once.
    items = stored(items.groupBy("seed", F.col("words").alias("item_words")).agg(F.sort_array(F.collect_set("id")).alias("item_ids")), "benchmark_windows")
    sizes = {r.size: r.hashes for r in items.groupBy((F.length("item_words") / 4).cast("int").alias("size")).agg(F.count(F.lit(1)).alias("hashes")).collect()}
    found = seeded_windows(documents.select(F.col("doc_id").alias("id"), "text"), hash_filter(items, sum(sizes.values())), list(sizes) or [WINDOW])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ours, theirs = (np.frombuffer(b"".join(w.ljust(4 * WINDOW, b"\0") for w in batch[c].to_pylist()), np.uint32).reshape(-1, WINDOW)
                            for c in ("words", "item_words"))
            whole = batch["last"].to_numpy() - batch["position"].to_numpy() + 1 < WINDOW
            equal = (ours == theirs).sum(axis=1) >= np.where(whole, WINDOW, min_equal)
            yield batch.select(["id", "position", "last", "item_ids"]).filter(pa.array(equal))

    last = (F.col("position") + F.length("words") / 4 - 1).cast("int").alias("last")
    leaks = found.join(items, "seed").select("id", "position", last, "words", "item_words", "item_ids").mapInArrow(
        verify, f"id {found.schema['id'].dataType.simpleString()}, position int, last int, item_ids array<bigint>")
    windows = leaks.groupBy("id", "position").agg(F.flatten(F.collect_set("item_ids")).alias("item_ids"), F.max("last").alias("last"))
    return windows.groupBy(F.col("id").alias("doc_id")).agg(
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
        F.count(F.lit(1)).alias("leaked_windows"),
        F.min("position").alias("first_word"),
        F.max("last").alias("last_word"),
    )


def leaked_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents that contain passages of the benchmark."""
    return find_leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
