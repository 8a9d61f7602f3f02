"""The trie of conversation beginnings against a brute-force version, on turns made up for the test."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from panelcast.llm.prefix_trie import prefix_trie

TURNS = "conv_id bigint, turn int, role string, text string, path string"


def brute_force(talks: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for conv, turns in talks.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(talks[c]) == len(node))
        out.add(
            (
                min(convs),
                len(node),
                min(members[node[:-1]]) if node else None,
                len(convs),
                sum(len(n) == len(node) + 1 for n in below),
                sum(not any(m != n and m[: len(n)] == n for m in below) for n in below),
                sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
                hashlib.sha256(ends.encode()).hexdigest(),
            )
        )
    return out


@pytest.fixture(scope="module")
def talks() -> dict[int, list[tuple[str, str]]]:
    draw = random.Random(6)
    turn = lambda: (draw.choice(["user", "assistant", ""]), draw.choice(["", "hi", "hé", "ok then"]))
    found = {c: [("user", "hello")] * (c % 3 > 0) + [turn() for _ in range(draw.randint(0, 4))] for c in range(150)}
    # A large group of equal conversations, one inside another, a long one and one without turns.
    found |= {c: [("user", "hello"), ("assistant", "copy")] for c in range(200, 320)}
    return found | {400: [("user", "hello"), ("assistant", "copy"), ("user", "x")], 401: [turn() for _ in range(200)], 402: [], -7: [("user", "a")]}


@pytest.mark.parametrize("shards", [1, 4, 23])
def test_every_node_has_its_statistics(spark, talks, shards):
    rows = [(c, n if n else None, role or None, text or None, "clash") for c, turns in talks.items() for n, (role, text) in enumerate(turns)]
    random.Random(shards).shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "nobody's", "clash")], TURNS).repartition(5)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", shards)
    try:
        found = [tuple(r) for r in prefix_trie(turns, spark.createDataFrame([(c,) for c in talks], "conv_id bigint")).collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    expected = brute_force(talks)
    assert set(found) == expected and len(found) == len({(tuple(t[:d])) for t in talks.values() for d in range(len(t) + 1)})


def test_repeated_turns_and_no_conversations(spark):
    # Both conversations hold the same turn twice under one number.
    turns = spark.createDataFrame([(c, 1, "user", t, None) for c in (1, 2) for t in ("b", "a", "a")], TURNS)
    rows = prefix_trie(turns.orderBy(F.rand(3))).collect()
    assert sorted((r.depth, r.n_convs) for r in rows) == [(0, 2), (1, 2), (2, 2), (3, 2)]
    assert prefix_trie(turns.limit(0)).count() == 0
