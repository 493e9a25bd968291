"""Top-k search and source mixing against brute force on small tables made up for the tests."""

import math
import random

import pytest

from pulseboard.llm import nearest
from pulseboard.llm.mixing import mix, repeat_documents


def test_top_matches_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_VECTORS", 64)
    monkeypatch.setattr(nearest, "BLOCK_QUERIES", 7)
    draw = random.Random(3)
    rows = [(i, [draw.choice((-1.0, -0.25, 0.0, 0.5, draw.gauss(0, 1))) for _ in range(6)]) for i in range(300)]
    rows += [(i, [0.5] * 6) for i in range(300, 340)] + [(400, None), (401, [1.0, None]), (402, [math.nan] * 6), (403, [math.inf] * 6), (None, [9.0] * 6),
             (404, []), (405, [0.0] * 6), (7, rows[7][1])]
    embeddings = spark.createDataFrame([(*r, "clash") for r in rows], "vec_id bigint, embedding array<double>, score string")
    vectors = nearest.as_integers(embeddings)
    found = {tuple(r) for r in nearest.top_matches(vectors, vectors.where("vec_id % 10 = 0 OR vec_id > 400")).collect()}
    whole = {i: [math.floor(256 * x) for x in v] for i, v in rows if i is not None and i not in (400, 401, 402, 403)}
    expected = set()
    for i in (i for i in whole if i % 10 == 0 or i > 400):
        scores = sorted((-sum(a * b for a, b in zip(whole[i], v, strict=False)), j) for j, v in whole.items() if j != i)
        expected |= {(i, rank, j, -s) for rank, (s, j) in enumerate(scores[:5], 1)}
    assert found == expected
    assert nearest.top_matches(vectors.limit(0), vectors.limit(0)).collect() == []


@pytest.fixture(scope="module")
def documents(spark):
    draw = random.Random(4)
    rows = [(i, "w " * int(draw.paretovariate(1) * 20), "abcd"[i % 11 % 4]) for i in range(1500)]
    rows += [(2000 + i, "same size " * 10, None) for i in range(1200)] + [(5000, None, "a"), (5001, "", "z"), (None, "no id", "b"), (3, rows[3][1], rows[3][2])]
    return spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, source string, copies int")


def test_sources_reach_their_targets(documents):
    found = mix(documents).collect()
    assert len(found) == documents.count()
    size = {s: sum(r.size for r in found if r.source == s) for s in {r.source for r in found}}
    order = sorted((s for s in size if s), key=str) + [None]
    weights, target = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}, {}
    while free := [s for s in order if s not in target]:
        level = (sum(size.values()) - sum(target.values())) / sum(weights[s] for s in free)
        full = [s for s in free if level * weights[s] > 3 * size[s]]
        target |= {s: 3 * size[s] for s in full} if full else {s: level * weights[s] for s in free}
    for s in order:
        own = [r for r in found if r.source == s]
        assert own[0].target == pytest.approx(target[s])
        assert abs(sum(r.copies * r.size for r in own) - target[s]) <= 0.01 * target[s] + 1
    assert {r.copies for r in found} <= {0, 1, 2, 3}
    assert sorted(map(str, mix(documents).collect())) == sorted(map(str, found))


def test_documents_are_repeated(spark, documents):
    mixed = mix(documents)
    repeated = repeat_documents(documents, mixed)
    assert repeated.columns == documents.columns
    assert repeated.count() == mixed.groupBy().sum("copies").first()[0]
    assert mix(documents.limit(0)).collect() == []
