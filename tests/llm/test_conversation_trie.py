"""Conversation nodes against a plain dictionary of all prefixes.  The chat turns are made up for the test."""

import hashlib
import random

import numpy as np
import pytest

from pulseboard.llm.conversation_trie import FIGURES, DoubleArray, prefix_nodes, turn_sequences

SCHEMA = "conv_id bigint, turn bigint, role string, text string, keys string"


def plain_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends = {}, {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
        ends.setdefault(tuple(turns), []).append(conv)
    below = {p: [q for q in members if q[: len(p)] == p] for p in members}
    parents = {p[:-1] for p in members if p}
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), sum(len(q) == len(p) + 1 for q in below[p]), sum(q not in parents for q in below[p]),
                   sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below[p] if q), hashlib.sha256(",".join(map(str, sorted(ends.get(p, [])))).encode()).hexdigest())
                  for p, m in members.items())


def made_up(seed: int, count: int) -> dict[int, list[tuple[str, str]]]:
    draw = random.Random(seed)
    found = {}
    for i in range(count):
        start = draw.choice([[("user", "hi"), ("assistant", "héllo")] * 3, [("user", "hi")], []])
        found[i * 1500 + 7] = start + [(draw.choice(["user", ""]), draw.choice("abcé") * draw.randint(0, 2)) for _ in range(draw.randint(0, 4))]
    return found


@pytest.mark.parametrize("shard_turns, run_turns", [(10, 20), (60, 1), (500_000, 500_000)])
def test_nodes_equal_those_of_a_dictionary(spark, shard_turns, run_turns):
    conversations = made_up(3, 120)
    rows = [(c, [str(hash(t)) for t in turns], [len(t[1].encode()) for t in turns]) for c, turns in conversations.items()]
    nodes = prefix_nodes(spark.createDataFrame(rows, "conv_id bigint, keys array<string>, bytes array<bigint>"), shard_turns, run_turns)
    assert nodes.columns == FIGURES
    assert sorted(tuple(-1 if x is None else x for x in r) for r in nodes.collect()) == plain_nodes(conversations)


def test_turns_are_put_in_order(spark):
    rows = [(1, 2, "user", "c", "clash"), (1, None, None, "a", None), (1, 1, "user", None, None), (2, None, "", "a", None), (2, 5, "user", "", None), (2, 6, "user", "c", None),
            (3, 1, "user", "c", None), (3, 1, "user", "c", None)]
    found = {r.conv_id: r for r in turn_sequences(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found[1].keys == found[2].keys and found[1].bytes == [1, 0, 1]
    assert found[3].keys == [found[1].keys[2]] * 2


def test_few_or_no_conversations(spark):
    schema = "conv_id bigint, keys array<string>, bytes array<bigint>"
    assert prefix_nodes(turn_sequences(spark.createDataFrame([], SCHEMA))).collect() == []
    empty = hashlib.sha256(b"4,9").hexdigest()
    assert [tuple(r) for r in prefix_nodes(spark.createDataFrame([(9, [], []), (4, [], [])], schema)).collect()] == [(4, 0, None, 2, 0, 1, 0, empty)]
    long = spark.createDataFrame([(1, ["x"] * 3_000, [1] * 3_000), (2, ["x"] * 3_000 + ["y"], [1] * 3_001)], schema)
    assert prefix_nodes(long).count() == 3_002


def test_children_lie_where_base_and_check_say():
    draw = np.random.default_rng(5)
    trie, parents = DoubleArray(40), np.array([0])
    for _ in range(6):
        edges = np.unique(np.repeat(parents, 3) * 40 + draw.integers(0, 40, 3 * len(parents)))
        cells = trie.add(edges // 40, edges % 40)
        assert (trie.check[trie.base[edges // 40] + edges % 40] == edges // 40).all()
        assert len(set(cells.tolist())) == len(cells)
        parents = cells
