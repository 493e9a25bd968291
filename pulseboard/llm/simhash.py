"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pulseboard.llm.components import connected_components
from pulseboard.llm.files import stored
from pulseboard.llm.hot_groups import group_minima, join_groups
from pulseboard.sources.tables import read_table

SEED = 42
BITS = 64


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The majority of each bit over the XXH64 hashes of all word shingles, repeats included.

    Words are separated by ASCII white space, and A-Z count as a-z.  A text of fewer words is one
    shingle; one without words has the fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(islice(words, i, None) for i in range(size))))
    hashes, count, ones = map(xxh64_intdigest, shingles, repeat(SEED)), len(words) - size + 1, np.zeros(BITS, np.int64)
    for _ in range(0, count, 1 << 16):
        some = np.fromiter(islice(hashes, 1 << 16), "<u8")
        ones += np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """Columns doc_id and fingerprint (a signed 64-bit number) for every row; null texts count as empty."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or b"", shingle_words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(hashed, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, fingerprint bigint")


def _bits(value: Column, start: int, width: int) -> Column:
    return F.shiftrightunsigned(F.shiftleft(value, BITS - start - width), BITS - width)


def similar_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs a < b of the column ``fingerprint`` that differ in at most ``max_bits`` bits.

    Fingerprints form a ring of ``max_bits`` + 1 segments.  For two that are similar, some segment
    starts a chain in which the first n segments together differ in fewer than n bits, for
    every n.  Its first segment is therefore equal and the next differs in at most one bit, so a half of
    that one is equal too: both form the join key.  Longer chains are checked on the pairs that
    meet, and the full distance last.
    """
    count = max_bits + 1
    cuts = [BITS * i // count for i in range(count + 1)]
    segments = [(cuts[i], cuts[i + 1] - cuts[i]) for i in range(count)]
    keys = []
    for i, (start, width) in enumerate(segments):
        after, after_width = segments[(i + 1) % count]
        half = after_width // 2
        for k, (part, part_width) in enumerate([(after, half), (after + half, after_width - half)]):
            own = F.concat_ws(":", F.lit(2 * i + k), _bits(F.col("fingerprint"), start, width), _bits(F.col("fingerprint"), part, part_width))
            keys.append(F.struct(F.xxhash64(own).alias("key"), F.lit(i).alias("first")))
    keyed = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("k")).select("fingerprint", "k.key", "k.first")
    pairs = keyed.select(F.col("fingerprint").alias("a"), "key", "first").join(
        keyed.select(F.col("fingerprint").alias("b"), "key"), "key").where("a < b")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    chains = F.lit(False)
    for i in range(count):
        holds, total = F.col("first") == i, F.lit(0)
        for n in range(1, count + 1):
            total = total + F.bit_count(_bits(differing, *segments[(i + n - 1) % count]))
            holds = holds & (total < n)
        chains = chains | holds
    return pairs.where(chains).where(F.bit_count(differing) <= max_bits).select("a", "b").distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Columns doc_id, fingerprint and component_id for every row of ``documents``.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits, and a component is
    everything that links reach; its id is its smallest doc_id, which can be of any type with an order.  Texts without words have equal
    fingerprints and are linked like any other.  Rows with a null doc_id are linked too, but
    don't name a component; one without any doc_id has a null id.

    Links are sought between distinct fingerprints, so copies add no pairs.
    """
    rows = stored(fingerprints(documents, shingle_words), "fingerprints")
    groups = stored(group_minima(rows, "fingerprint", "doc_id", "first_doc"), "groups")
    components = connected_components(similar_fingerprints(groups.select("fingerprint"), max_bits))
    linked = groups.join(components, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "pieces", "first_doc", F.coalesce("component", "fingerprint").alias("component"))
    named = join_groups(linked, group_minima(linked, "component", "first_doc", "component_id"), "component", "first_doc", "component_id")
    return join_groups(rows, named, "fingerprint", "doc_id", "component_id")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint, in hexadecimal digits, and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, sf_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
