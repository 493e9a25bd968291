"""How two tokenizers cut the same texts: groups of tokens with common ends, and which tokens overlap.

Every text is encoded twice.  A token is an interval of the text's bytes.  Sorted by start, with
the running maximum of the ends, the intervals of both sides fall into groups: a new one begins
where a start reaches that maximum.  Inside the groups, each token is linked with those of the
other side that it overlaps.  How often two ids are linked in the whole corpus shows which tokens
correspond.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pulseboard.llm.bpe import byte_alphabet
from pulseboard.llm.files import stored
from pulseboard.llm.workers import kept_by_workers
from pulseboard.sources.tables import read_table

# The split pattern of byte-level vocabularies without one of their own.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
STRETCH = 1 << 20  # characters of text that are aligned together
ALIGNED = ("doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string, "
           "links array<struct<a: int, b: int, times: int>>")


class Aligner:
    """Encodes texts with a byte-level vocabulary (side A) and a SentencePiece model (side B) and aligns the tokens."""

    def __init__(self, vocabulary: str, model: bytes):
        content = json.loads(vocabulary)
        special = {t["content"] for t in content["added_tokens"]}
        byte_of = {char: byte for byte, char in enumerate(byte_alphabet())}
        ranks = {bytes(map(byte_of.__getitem__, t)): i for t, i in content["model"]["vocab"].items() if t not in special}
        self.encode_a = tiktoken.Encoding("a", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_to_numpy
        self.sizes_a = np.zeros(max(ranks.values()) + 1, np.int64)
        self.sizes_a[list(ranks.values())] = [len(t) for t in ranks]
        library = SentencePieceProcessor(model_proto=model)
        self.encode_b = library.encode
        self.bytes_b = [bytes([int(p[3:5], 16)]) if library.is_byte(i) else p.replace("▁", " ").encode()
                        for i in range(library.vocab_size()) for p in [library.id_to_piece(i)]]
        self.sizes_b = np.array([len(t) for t in self.bytes_b], np.int64)
        self.digits = np.array([f"{i}".encode() for i in range(max(len(self.sizes_a), len(self.sizes_b)))])
        self.digits = self.digits.view(np.uint8).reshape(len(self.digits), -1)

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """The ids of both sides; none if the text is empty or one side doesn't keep all of its bytes."""
        if text:
            whole = f" {text}"
            a, b = self.encode_a(whole, disallowed_special=()), self.encode_b(text, num_threads=1)
            if b"".join(map(self.bytes_b.__getitem__, b)) == whole.encode():
                return a.astype(np.int64), np.array(b, np.int64)
        return np.empty(0, np.int64), np.empty(0, np.int64)

    def align(self, doc_ids: list[int | None], texts: list[str | None]) -> pa.RecordBatch:
        """A row of ``ALIGNED`` per text.  The texts lie one behind the other on one line of bytes."""
        found = [self.tokens(t) for t in texts]
        a, b = (np.concatenate([f[side] for f in found]) for side in (0, 1))
        n_a, n_b = (np.array([len(f[side]) for f in found], np.int64) for side in (0, 1))
        end_a, end_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        start_a, start_b = end_a - self.sizes_a[a], end_b - self.sizes_b[b]

        start, end = np.concatenate([start_a, start_b]), np.concatenate([end_a, end_b])
        order = np.lexsort((end, start))
        reach = np.maximum.accumulate(end[order])
        group = np.empty(len(order), np.int64)
        group[order] = np.cumsum(np.concatenate([[0], start[order][1:] >= reach[:-1]])[: len(order)])
        group_a, group_b = group[: len(a)], group[len(a) :]

        # Each token of A overlaps the tokens of B from the first that ends behind its start to the last that starts before its end.
        first = np.searchsorted(end_b, start_a, side="right")
        overlaps = np.searchsorted(start_b, end_a, side="left") - first
        link_a = np.repeat(np.arange(len(a)), overlaps)
        link_b = np.arange(len(link_a)) + np.repeat(first - (np.cumsum(overlaps) - overlaps), overlaps)
        document = np.repeat(np.arange(len(texts)), n_a)
        codes, times = np.unique((document[link_a] * len(self.sizes_a) + a[link_a]) * len(self.sizes_b) + b[link_b], return_counts=True)
        code_document, pair = np.divmod(codes, len(self.sizes_a) * len(self.sizes_b))
        pairs = pa.StructArray.from_arrays([pa.array((pair // len(self.sizes_b)).astype(np.int32)), pa.array((pair % len(self.sizes_b)).astype(np.int32)),
                                            pa.array(times.astype(np.int32))], ["a", "b", "times"])
        bounds = np.searchsorted(code_document, np.arange(len(texts) + 1)).astype(np.int32)

        n_links = np.bincount(document, overlaps, len(texts)).astype(np.int64)
        n_groups = np.bincount(document, np.diff(group_a, prepend=-1), len(texts)).astype(np.int64)
        return pa.RecordBatch.from_arrays(
            [pa.array(doc_ids, pa.int64()), *map(pa.array, (n_a, n_b, n_groups, n_links)), pa.array(self._listed(a, b, group_a, group_b, n_a + n_b), pa.string()),
             pa.ListArray.from_arrays(pa.array(bounds), pairs)],
            names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "links"])

    def _listed(self, a: np.ndarray, b: np.ndarray, group_a: np.ndarray, group_b: np.ndarray, sizes: np.ndarray) -> Iterator[str]:
        """The groups of each text, such as ``17,4|9;5|2,8``: ids of A, a bar, ids of B, a semicolon between groups."""
        width = self.digits.shape[1]
        marks = np.zeros((len(a) + len(b), width + 1), np.uint8)
        # A group's tokens of A come behind all tokens of the groups before, its tokens of B behind those of A.
        for ids, own, other, side, last in ((a, group_a, group_b, "left", "|"), (b, group_b, group_a, "right", ";")):
            place = np.arange(len(ids)) + np.searchsorted(other, own, side=side)
            marks[place, :width] = self.digits[ids]
            marks[place, width] = np.where(np.diff(own, append=-1) == 0, ord(","), ord(last))
        ends = np.concatenate([[0], np.cumsum(np.count_nonzero(marks, axis=1))])[np.concatenate([[0], np.cumsum(sizes)])]
        text = marks[marks > 0].tobytes().decode()
        return (text[low : max(low, high - 1)] for low, high in zip(ends[:-1].tolist(), ends[1:].tolist(), strict=True))


def align_tokens(documents: DataFrame, vocabulary_file: str, model_file: str) -> DataFrame:
    """Align the tokens of both tokenizers in every whole text; a row of ``ALIGNED`` per document.

    ``groups`` lists the ids of each group, ``links`` how often two ids overlap in the text.  Texts
    that are null or empty, or whose bytes a tokenizer changes, have no tokens.  A task holds about
    ``STRETCH`` characters of text at a time, or one longer text.
    """
    aligner = kept_by_workers(documents.sparkSession, Aligner, Path(vocabulary_file).read_text(encoding="utf-8"), Path(model_file).read_bytes())

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, size = [], [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(doc_id.as_py())
                texts.append(text.as_py())
                size += len(texts[-1] or "")
                if size > STRETCH:
                    yield aligner().align(ids, texts)
                    ids, texts, size = [], [], 0
            if ids:
                yield aligner().align(ids, texts)

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(align, ALIGNED)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How many links of the corpus hold the ids ``a`` and ``b``, and whether no other ``a`` is linked with ``b`` more often."""
    counts = aligned.select(F.inline("links")).groupBy("a", "b").agg(F.sum("times").alias("count"))
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b")))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add to each row of ``aligned`` its number of links with the ``best`` id for their ``b`` (``n_best``) and the sum of its links' counts.

    ``row`` tells the rows apart.  ``counts`` should be a stored table: Spark then knows its size
    and sends it to all tasks if it is small.
    """
    links = aligned.select("row", F.inline("links"))
    scores = links.join(counts, ["a", "b"]).groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    return aligned.join(scores, "row", "left").fillna(0, ["n_best", "count_sum"])


def aligned_documents(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment figures of every document, byte-level vocabulary against SentencePiece model.

    ``groups_sha256`` is the digest of ``groups``, and empty for documents without tokens.
    ``tokenizers`` is the folder of vocabulary files (default: ``TOKENIZER_DIR``).
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    found = align_tokens(read_table(spark, sf_dir, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(found.select(F.monotonically_increasing_id().alias("row"), "*", digest.alias("groups_sha256")).drop("groups"), "aligned")
    return score_links(aligned, stored(link_counts(aligned), "link_counts")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
