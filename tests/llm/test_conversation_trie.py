"""The trie of conversation beginnings, and the running sums below it, against brute force."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import numpy as np

from tessella.llm.conversation_trie import prefix_trie
from tessella.operators.running import SUM_RANGE, running_sums

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth int, a string"  # also names the job uses


def nodes_of(conversations: dict[int, tuple]) -> set[tuple]:
    """All nodes by plain loops; a conversation is its tuple of (role, text)."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    out = set()
    for node, convs in members.items():
        below = [n for n in members if n[: len(node)] == node]
        children = [n for n in below if len(n) == len(node) + 1]
        leaves = [n for n in below if not any(m[: len(n)] == n and m != n for m in members)]
        saved = sum((len(members[n]) - 1) * len(n[-1][1].split()) for n in below if n)
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.add((min(convs), len(node), parent, len(convs), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return out


def test_trie_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    says = [(r, t) for r in ("user", "") for t in ("", "yes", "yes no", "über 漢字\tno \n a")]  # turns made up for the test
    convs = {c: tuple(says[i] for i in rng.integers(0, rng.integers(2, 8), rng.integers(1, 6))) for c in range(80)}
    convs |= {c: convs[3] for c in range(100, 140)} | {200: tuple(says[i % 8] for i in range(300)), 201: tuple(says[i % 8] for i in range(299))}
    rows = [(c, i if i else None, r or None, t or None, 1, "x") for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 1, "x")], SCHEMA).repartition(7)
    ids = spark.createDataFrame([(c,) for c in [*convs, 3, 300, 301]], "conv_id bigint")
    assert {tuple(r) for r in prefix_trie(turns, ids).collect()} == nodes_of(convs | {300: (), 301: ()})
    got = prefix_trie(turns).collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == nodes_of(convs)


def test_trie_of_no_conversations_is_empty(spark):
    assert prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0


def test_running_sums_of_groups_over_many_partitions(spark):
    rng = np.random.default_rng(2)
    rows = [(int(k), int(i), int(v)) for i, (k, v) in enumerate(zip(rng.choice([1, 5, 5, 5, 5, 9, 12], 500), rng.integers(0, SUM_RANGE, 500)))]
    frame = spark.createDataFrame(rows, "k bigint, i bigint, v bigint").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = running_sums(frame, "k", ["i"], ("v",)).select("k", "i", "position", "v_sum", "last").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    expected, seen, last = set(), defaultdict(lambda: (0, 0)), {k: i for k, i, _ in rows}
    for k, i, v in rows:
        n, total = seen[k]
        seen[k] = (n + 1, (total + v) % SUM_RANGE)
        expected.add((k, i, *seen[k], last[k] == i))
    assert set(map(tuple, got)) == expected
