"""Byte-pair encoding of whole texts from fragments between certain cuts, and decoding.

Two neighbouring bytes that stand side by side in no token of the vocabulary are never merged, so
a cut between them is certain.  White space is in no token: texts fall into words.  Inside words,
the cuts leave fragments that are encoded independently; the ids of a text are those of its
fragments, one after the other.  Words and fragments recur, so most of them are encoded once.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from pulseboard.llm.workers import kept_by_workers
from pulseboard.sources.tables import read_table

KNOWN_AT_MOST = 500_000  # recent words, and as many older ones, whose ids are kept
LONG_WORD = 200  # characters from which on a word's ids are not kept
STRETCH = 1 << 21  # characters of text whose new words are encoded together
ROWS_AT_ONCE = 1_000  # documents whose ids and decoded texts a task holds
CUT, WORD_END = "\x01", "\x00"  # marks that byte-level text doesn't hold


def byte_alphabet() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: its own if it is visible, else one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(others)) for b in range(256)]


def side_by_side(tokens: Iterable[str]) -> np.ndarray:
    """A table that is true for the pairs of byte-level characters found next to each other in any token."""
    joined = np.zeros((512, 512), bool)
    for token in tokens:
        codes = np.frombuffer(token.encode("utf-16-le"), "<u2")
        joined[codes[:-1], codes[1:]] = True
    return joined


class FragmentEncoder:
    """Encodes as the tokenizers library does with the same file, without special tokens of its own.

    It takes files of byte-level vocabularies that mark word ends and drop white space.  Special
    tokens' strings inside texts give their ids, as they do in the library.
    """

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the other cores have tasks of their own
        content = json.loads(tokenizer)
        model, split = content["model"], content["pre_tokenizer"]["pretokenizers"][0]
        if not model["end_of_word_suffix"] or split["behavior"] != "Removed" or not split["invert"]:
            raise ValueError("the vocabulary doesn't mark word ends or keeps white space")
        self.whole = Tokenizer.from_str(tokenizer)
        self.last = self.whole.model  # fragments at the end of a word
        inner = model | {"end_of_word_suffix": None}
        self.inner = Tokenizer.from_str(json.dumps(content | {"model": inner, "added_tokens": []})).model
        self.joined = side_by_side(t.removesuffix(model["end_of_word_suffix"]) for t in model["vocab"])
        self.words_of = regex.compile(split["pattern"]["Regex"]).findall
        self.special = [t["content"] for t in content["added_tokens"]]
        self.alphabet = dict(enumerate(byte_alphabet()))
        self.seen: set[str] = set()  # characters, of which some split or lower-case otherwise here than in the library
        self.split_apart: set[str] = set()
        self.lower_apart: set[str] = set()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text (null: none) as little-endian unsigned 32-bit integers."""
        held, size = [], 0
        for text in texts:
            held.append(self._words(text or ""))
            size += len(text or "")
            if size > STRETCH:
                yield from self._encode(held)
                held, size = [], 0
        yield from self._encode(held)

    def _encode(self, texts: list[str]) -> Iterator[bytes]:
        """Look up each distinct word once and put the ids together by the words' numbers."""
        words = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
        numbered = words.flatten().dictionary_encode()
        ids = pa.array(self._ids(numbered.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(numbered.indices)
        _, ends, content = ids.buffers()
        if content is None:
            yield from [b""] * len(texts)
            return
        places = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()].tolist()
        content = memoryview(content)
        for start, end in pairwise(places):
            yield bytes(content[start:end])

    def _ids(self, distinct: list[str]) -> list[bytes]:
        """The ids of distinct words; new ones are learned."""
        if len(self.known) > KNOWN_AT_MOST:
            self.known, self.older = {}, self.known
        new = self._unknown(set(distinct))
        odd = [w for w in new if w.startswith(WORD_END)]
        words = [w for w in new if not w.startswith(WORD_END)]
        parts = list(map(self.words_of, words))
        self._learn(self._unknown(set().union(*parts)))
        self.known.update((word, b"".join(map(self.known.__getitem__, p))) for word, p in zip(words, parts, strict=True) if len(p) != 1 or p[0] != word)
        self.known.update((w, _packed(self.whole.encode(w[1:], add_special_tokens=False).ids)) for w in odd)
        found = list(map(self.known.__getitem__, distinct))
        long = [w for w in new if len(w) > LONG_WORD]
        for word in {w for w in chain(long, *map(self.words_of, long)) if len(w) > LONG_WORD}:
            self.known.pop(word, None)
        return found

    def _unknown(self, words: set[str]) -> list[str]:
        """Those of the words that were not met lately."""
        new = words.difference(self.known)
        back = [w for w in new if w in self.older]
        self.known.update(zip(back, map(self.older.__getitem__, back), strict=True))
        return list(new.difference(back))

    def _words(self, text: str) -> str:
        """A text in lower case with spaces between its stretches; odd ones, for the library to encode, begin with a mark."""
        chars = set(text)
        for char in chars.difference(self.seen):
            self._classify(char)
        if chars.isdisjoint(self.split_apart) and not any(s in text for s in self.special):
            plain = chars.isdisjoint(self.lower_apart) and is_normalized("NFC", text)
            return (text.lower() if plain else self.whole.normalizer.normalize_str(text)).replace("\n", " ")
        stretches = text.replace("\n", " ").split(" ")
        if len(stretches) == 1:
            return WORD_END + text
        return " ".join(map(self._words, stretches))

    def _classify(self, char: str) -> None:
        """The library may know another version of Unicode: find out whether it treats a character alike."""
        self.seen.add(char)
        probe = f"a{char}!"
        found = [(m.start(), m.end()) for m in self.words_of.__self__.finditer(probe)]
        if char == WORD_END or found != [span for _, span in self.whole.pre_tokenizer.pre_tokenize_str(probe)]:
            self.split_apart.add(char)
        if char == "Σ" or not char.isspace() and char.lower() != self.whole.normalizer.normalize_str(char):
            self.lower_apart.add(char)  # the lower case of a sigma depends on what follows

    def _learn(self, words: list[str]) -> None:
        """Cut new words where no token joins two bytes, and encode the fragments."""
        if not words:
            return
        text = WORD_END.join([w if w.isascii() and w.isprintable() else w.encode().decode("latin-1").translate(self.alphabet) for w in words])
        codes = np.frombuffer(text.encode("utf-16-le"), "<u2")
        cuts = ~self.joined[codes[:-1], codes[1:]] & (codes[:-1] > 0) & (codes[1:] > 0)
        marked = CUT.join([text[a:b] for a, b in pairwise([0, *(np.flatnonzero(cuts) + 1).tolist(), len(text)])])
        for word, fragments in zip(words, marked.split(WORD_END), strict=True):
            *inner, last = fragments.split(CUT)
            self.known[word] = _packed([t.id for f in inner for t in self.inner.tokenize(f)] + [t.id for t in self.last.tokenize(last)])


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class Decoder:
    """Turns ids back into text as the tokenizers library does with the same file, special tokens included."""

    def __init__(self, tokenizer: str):
        self.whole = Tokenizer.from_str(tokenizer)
        self.names = [self.whole.id_to_token(i) for i in range(self.whole.get_vocab_size())]

    def decode(self, ids: bytes) -> str:
        numbers = np.frombuffer(ids, "<u4").tolist()
        if self.whole.decoder is not None:
            return self.whole.decode(numbers, skip_special_tokens=False)
        return " ".join(map(self.names.__getitem__, numbers))  # the library's way for files without a decoder


def encoded(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """The ids of a text as binary: little-endian unsigned 32-bit integers, none for a null or empty text."""
    encoder = kept_by_workers(spark, FragmentEncoder, Path(tokenizer_file).read_text(encoding="utf-8"))

    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series(list(encoder().encode(texts)), dtype=object)

    return encode(text)


def decoded(spark: SparkSession, ids: Column, tokenizer_file: str) -> Column:
    """The text that ids in the form of :func:`encoded` stand for; null for null."""
    decoder = kept_by_workers(spark, Decoder, Path(tokenizer_file).read_text(encoding="utf-8"))

    @F.pandas_udf("string")
    def decode(ids: pd.Series) -> pd.Series:
        return pd.Series([None if i is None else decoder().decode(i) for i in ids], dtype=object)

    return decode(ids)


def round_trip(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Each document's ``doc_id``, its ``ids`` in the form of :func:`encoded`, and the ``text`` decoded from them.

    Texts are encoded once and rows leave a few at a time, so a task never holds a whole batch of texts, ids and decoded texts."""
    content = Path(tokenizer_file).read_text(encoding="utf-8")
    encoder, decoder = (kept_by_workers(documents.sparkSession, c, content) for c in (FragmentEncoder, Decoder))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                ids = list(encoder().encode(text.as_py() for text in rows["text"]))
                yield pa.RecordBatch.from_pydict({"doc_id": rows["doc_id"], "ids": pa.array(ids, pa.binary()),
                                                  "text": pa.array(map(decoder().decode, ids), pa.string())})

    schema = T.StructType([documents.schema["doc_id"], T.StructField("ids", T.BinaryType()), T.StructField("text", T.StringType())])
    return documents.select("doc_id", "text").mapInArrow(convert, schema)


def round_trip_digests(spark: SparkSession, sf_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's number of tokens and the SHA-256 digests of its ids and of the text decoded from them.

    ``tokenizers`` is the folder of vocabulary files (default: ``TOKENIZER_DIR``).  A row per row
    of ``documents``, also where ids repeat or are null.
    """
    file = f"{tokenizers or os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    found = round_trip(read_table(spark, sf_dir, "documents"), file)
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
