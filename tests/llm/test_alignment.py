"""Token alignment against a plain comparison of all pairs of tokens."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pulseboard.llm.alignment import align_tokens, link_counts, score_links
from pulseboard.llm.bpe import byte_alphabet

FOLDER = os.environ["TOKENIZER_DIR"]
VOCABULARY, MODEL = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
TEXTS = [None, "", " ", "Understanding tokenizers, isn't it?", "  two  spaces\n\nand lines \n", "▁ is changed", "<|endoftext|> </s><s> plain", "Ünïcode e\u0301 中文字 😀 \U00010940",
         "a\x00b\x01c\x85d", "same words same words", "same words same words", "long " * 3_000, "x" * 4_000, "ՙՠ՘ ԯ ꟎ ꟏", "12345 000 1.5e-3"]


def intervals(parts: list[bytes]) -> list[tuple[int, int]]:
    ends = [sum(map(len, parts[: i + 1])) for i in range(len(parts))]
    return [(e - len(p), e) for e, p in zip(ends, parts, strict=True)]


@pytest.fixture(scope="module")
def expected():
    """Ids, groups and links of each text, by comparing every token of one side with every token of the other near it."""
    byte_of = {c: b for b, c in enumerate(byte_alphabet())}
    first, second = Tokenizer.from_file(VOCABULARY), SentencePieceProcessor(model_file=MODEL)
    first.encode_special_tokens = True
    rows = []
    for text in TEXTS:
        a, b = first.encode(f" {text or ''}", add_special_tokens=False).ids, second.encode(text or "")
        bytes_a = [bytes(byte_of[c] for c in first.id_to_token(i)) for i in a]
        bytes_b = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i in b for p in [second.id_to_piece(i)]]
        if not text or b"".join(bytes_b) != f" {text}".encode() or b"".join(bytes_a) != f" {text}".encode():
            rows.append(([], [], "", []))
            continue
        spans_a, spans_b = intervals(bytes_a), intervals(bytes_b)
        common = sorted({e for _, e in spans_a} & {e for _, e in spans_b})
        groups, i, j = [], 0, 0
        for end in common:
            left, right = [], []
            while i < len(a) and spans_a[i][1] <= end:
                left.append(i)
                i += 1
            while j < len(b) and spans_b[j][1] <= end:
                right.append(j)
                j += 1
            groups.append((left, right))
        links = [(a[x], b[y]) for left, right in groups for x in left for y in right
                 if spans_a[x][0] < spans_b[y][1] and spans_b[y][0] < spans_a[x][1]]
        listed = ";".join(",".join(str(a[x]) for x in left) + "|" + ",".join(str(b[y]) for y in right) for left, right in groups)
        rows.append((a, b, listed, links))
    return rows


def test_groups_and_links_equal_a_plain_comparison(spark, expected):
    documents = spark.createDataFrame([(i % 13, i, t, "clash") for i, t in enumerate(TEXTS)], "doc_id bigint, row bigint, text string, links string")
    aligned = align_tokens(documents.coalesce(1), VOCABULARY, MODEL).collect()
    assert len(aligned) == len(TEXTS)
    assert [r.doc_id for r in aligned] == [i % 13 for i in range(len(TEXTS))]
    for row, (a, b, listed, links) in zip(aligned, expected, strict=True):
        assert (row.n_a, row.n_b, row.groups, row.n_links) == (len(a), len(b), listed, len(links))
        assert row.n_groups == (listed.count(";") + 1 if listed else 0)
        assert {(x.a, x.b): x.times for x in row.links} == Counter(links)
    assert sum(not r.n_a for r in aligned) < len(TEXTS) - 8


def test_counts_are_those_of_the_whole_corpus(spark, expected):
    documents = spark.createDataFrame([(None, t) for t in TEXTS], "doc_id bigint, text string")
    aligned = align_tokens(documents.coalesce(1), VOCABULARY, MODEL).withColumn("row", F.monotonically_increasing_id())
    found = {r.row: r for r in score_links(aligned, link_counts(aligned)).collect()}
    counts = Counter(link for *_, links in expected for link in links)
    best = {b: max(n for (_, y), n in counts.items() if y == b) for _, b in counts}
    for i, (*_, links) in enumerate(expected):
        assert found[i].count_sum == sum(counts[x] for x in links)
        assert found[i].n_best == sum(counts[x] == best[x[1]] for x in links)


def test_no_documents_have_no_rows(spark):
    assert align_tokens(spark.createDataFrame([], "doc_id bigint, text string"), VOCABULARY, MODEL).collect() == []
