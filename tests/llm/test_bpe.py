"""Fragment-wise encoding and decoding against the tokenizers library on whole texts."""

import hashlib
import os
import random
import struct

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulseboard.llm.bpe import FragmentEncoder, decoded, encoded, round_trip_digests, side_by_side

FILE = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
TEXTS = [None, "", " ", "It's  2024's end!?\n\n", "<|endoftext|>x<|startoftext|>y <|endoftext", "fqzqjxk qz", "é é ΟΔΟΣ Σς İ ſ ß", "中文字 \U00010940 ՘ 😀",
         "a\x00b\x01c\x1cd\x85e　f​g", "word " * 60_000, "fq" * 20_000, "!" * 5_000]
PIECES = ["'s", "'re", "<|endoftext|>", "fq", "zqj", " ", "\n", "\x00", "\x01", "é", "é", "中", "՘", "Σ", "12", "!?", "\x1c", "　", "😀", "Q", "_", "\U00010940"]


def ids_of(packed: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(packed) // 4}I", packed))


def test_fragments_give_the_ids_of_whole_texts():
    text, library = open(FILE, encoding="utf-8").read(), Tokenizer.from_file(FILE)
    draw = random.Random(7)
    texts = ["".join(draw.choices(PIECES, k=draw.randint(0, 12))) for _ in range(5_000)] + TEXTS
    encoder = FragmentEncoder(text)
    for _ in range(2):  # the second time from what it has learned
        assert [ids_of(i) for i in encoder.encode(texts)] == [library.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_cuts_are_where_no_token_joins_two_characters():
    joined = side_by_side(["abc", "b", "ca"])
    assert {(chr(a), chr(b)) for a, b in zip(*joined.nonzero(), strict=True)} == {("a", "b"), ("b", "c"), ("c", "a")}


def test_other_kinds_of_vocabulary_are_refused():
    text = open(FILE, encoding="utf-8").read().replace('"end_of_word_suffix":"</w>"', '"end_of_word_suffix":null').replace('"end_of_word_suffix": "</w>"', '"end_of_word_suffix": null')
    with pytest.raises(ValueError):
        FragmentEncoder(text)


def test_columns_keep_rows_and_clashing_names(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], None), (None, "no id", None)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, ids string")
    with_ids = documents.withColumn("found", encoded(spark, F.col("text"), FILE)).withColumn("back", decoded(spark, F.col("found"), FILE))
    library = Tokenizer.from_file(FILE)
    found = with_ids.collect()
    assert len(found) == len(rows)
    for row in found:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert (ids_of(row.found), row.back) == (ids, library.decode(ids, skip_special_tokens=False))
    assert with_ids.limit(0).collect() == []


def test_round_trip_encodes_each_text_once(spark, scratch_dir):
    spark.createDataFrame([(n, t) for n, t in enumerate(TEXTS)] + [(None, "no id")], "doc_id bigint, text string").write.parquet(f"{scratch_dir}/documents.parquet")
    found = round_trip_digests(spark, scratch_dir)
    assert "decode(encode(" not in found._jdf.queryExecution().executedPlan().toString()
    rows, library, digest = found.collect(), Tokenizer.from_file(FILE), lambda b: hashlib.sha256(b).hexdigest()
    assert len(rows) == len(TEXTS) + 1
    for row in rows:
        ids = library.encode("no id" if row.doc_id is None else TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row[1:] == (len(ids), digest(struct.pack(f"<{len(ids)}I", *ids)), digest(library.decode(ids, skip_special_tokens=False).encode()))
