"""The conversation trie against one built turn by turn. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from vigil.llm import prefix_trie as trie

TURNS = "conv_id long, turn int, role string, text string, depth string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[:depth - 1])].add(tuple(turns[:depth]))

    def below(node):
        yield node
        for child in children[node]:
            yield from below(child)

    out = []
    for node, convs in list(members.items()):
        subtree = list(below(node))
        ends = sorted(c for c in convs if len(conversations[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children[node]),
                    sum(not children[n] for n in subtree), sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n),
                    hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return out


def made_up(seed: int, count: int) -> dict[int, list[tuple[str, str]]]:
    draw = random.Random(seed)
    turn = lambda: (draw.choice(["user", "assistant"]), draw.choice(["", "hi", "é漢😀", "a longer text"]))
    shared = [turn() for _ in range(60)]
    found = {draw.randint(-1000, 200_000): [turn() for _ in range(draw.randint(0, 5))] for _ in range(count)}
    found |= {500_000 + k: shared[:draw.choice([3, 59, 60])] for k in range(count // 3)}
    return found


@pytest.mark.parametrize("bits", [1, 3, 14])
def test_equals_the_trie_built_turn_by_turn(spark, monkeypatch, bits):
    monkeypatch.setattr(trie, "CHUNK_BITS", bits)
    conversations = made_up(bits, 300)
    rows = [(c, k or None, *turn, "x") for c, turns in conversations.items() for k, turn in enumerate(turns)]
    rows = [(c, k, role, text or None, x) for c, k, role, text, x in rows] + [(None, 1, "user", "no conversation", "x")]
    listed = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    found = trie.prefix_trie(spark.createDataFrame(rows, TURNS).repartition(7), listed).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected(conversations)))


def test_ties_repeats_and_no_conversations(spark):
    rows = [(1, 0, "user", "a", ""), (1, 0, "user", "a", ""), (1, 0, "assistant", "b", ""), (2, 0, "assistant", "b", "")]
    turns = spark.createDataFrame(rows, TURNS)
    found = sorted(tuple(r)[:7] for r in trie.prefix_trie(turns).collect())
    assert found == [(1, 0, None, 2, 1, 1, 1), (1, 1, 1, 2, 1, 1, 1), (1, 2, 1, 1, 1, 1, 0), (1, 3, 1, 1, 0, 1, 0)]
    assert trie.prefix_trie(turns.where(F.lit(False))).collect() == []
