"""Token counts of whole documents, from the piece counts of their distinct pre-tokens."""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from pulseboard.sources.tables import read_table

# A word with the spaces before it, spaces at the end of a line, or a line end.  The vocabulary
# has no piece that joins a space or a line end to a character before it, so pre-tokens are
# encoded independently of each other.
PRE_TOKENS = re.compile(r" *[^ \n]+| +|\n")
SPACE_MARK = "▁"  # stands for a space inside the vocabulary
KNOWN_AT_MOST = 500_000  # pre-tokens whose counts a task keeps at a time


class PieceCounter:
    """Counts the pieces of texts and remembers those of the pre-tokens seen."""

    def __init__(self, model: bytes):
        self.encode = SentencePieceProcessor(model_proto=model).encode
        self.pieces: dict[str, int] = {}

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        # The library puts one space before a text.
        frequencies = Counter(PRE_TOKENS.findall(" " + text.replace(SPACE_MARK, " ")))
        if new := [p for p in frequencies if p not in self.pieces]:
            if len(self.pieces) > KNOWN_AT_MOST:
                self.pieces.clear()
                new = list(frequencies)
            # A line end first keeps the library's own space apart: two pieces more for each.
            ids = self.encode(["\n" + p for p in new], num_threads=1)
            self.pieces.update(zip(new, (len(x) - 2 for x in ids), strict=True))
        pieces = self.pieces
        return sum(n * pieces[p] for p, n in frequencies.items())


def token_count(text: Column, model_file: str) -> Column:
    """The number of tokens the SentencePiece model gives a text, without begin and end tokens.

    Null and empty texts have none.  The model file is read here and sent along with the tasks.
    Each task counts the pieces of a distinct pre-token once and joins them to the pre-token
    frequencies of its documents, so neither texts nor pre-tokens are shuffled.
    """
    model = Path(model_file).read_bytes()

    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(model)
        for texts in batches:
            yield pd.Series([counter.count(t) for t in texts], dtype="int64")

    return count(text)


def count_tokens(documents: DataFrame, model_file: str, limit: int = 4096) -> DataFrame:
    """Columns doc_id, n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens), a row per document."""
    counted = documents.select("doc_id", F.octet_length(F.coalesce("text", F.lit(""))).cast("bigint").alias("n_bytes"),
                               token_count(F.col("text"), model_file).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts of every document; ``tokenizers`` is the folder of vocabulary files (default: ``TOKENIZER_DIR``)."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, sf_dir, "documents"), f"{folder}/piece_bpe_32k.model")
