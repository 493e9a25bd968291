"""Token counts and token files against the tokenizer libraries themselves."""

import os
import zlib

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pulseboard.llm.token_counts import count_tokens
from pulseboard.llm.token_store import read_tokens, write_tokens

TEXTS = [None, "", " ", "  a  b ", "\n\n x\n", "▁a ▁▁", "tab\tand\u00a0nbsp \u2028 line", "<s> </s><|endoftext|> x", "Ünïcode ﬁ e\u0301 \u0301x 中文字 😀",
         "a\x00b\x1cc", "it's 2024's   end...", "word " * 70_000, "x" * 5_000, "ΟΔΟΣ Σ"]
COLUMNS = "doc_id bigint, text string, n_tokens string, start string"


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(TEXTS)], COLUMNS)


def test_counts_equal_the_library(documents):
    model = f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    encode = SentencePieceProcessor(model_file=model).encode
    found = count_tokens(documents, model).orderBy("doc_id").collect()
    assert [r.n_tokens for r in found] == [len(encode(t or "")) for t in TEXTS]
    assert [r.n_bytes for r in found] == [len((t or "").encode()) for t in TEXTS]
    assert [r.doc_id for r in found if r.over_limit] == [11]
    assert count_tokens(documents.limit(0), model).collect() == []


def test_files_return_what_was_encoded(spark, documents, scratch_dir):
    vocabulary = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"
    rows = documents.union(spark.createDataFrame([(3, TEXTS[3], None, None), (None, "no id", None, None)], COLUMNS))
    write_tokens(rows, f"{scratch_dir}/tokens", vocabulary)
    found = read_tokens(spark, f"{scratch_dir}/tokens").orderBy("start").collect()
    tokenizer, start = Tokenizer.from_file(vocabulary), 0
    expected = [(None, "no id"), *enumerate(TEXTS)]
    expected.insert(5, expected[4])
    assert len(found) == len(expected)
    for row, (doc_id, text) in zip(found, expected, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (row.doc_id, row.start, row.n_tokens, row.ids) == (doc_id, start, len(ids), ids)
        assert row.ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    some = read_tokens(spark, f"{scratch_dir}/tokens", wanted={12, 1}).orderBy("start").collect()
    assert some == [r for r in found if r.doc_id in (1, 12)]


def test_no_documents_make_no_tokens(spark, documents, scratch_dir):
    write_tokens(documents.limit(0), f"{scratch_dir}/none", f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
    assert read_tokens(spark, f"{scratch_dir}/none").collect() == []
