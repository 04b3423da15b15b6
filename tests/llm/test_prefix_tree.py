"""The prefix tree against one built turn by turn.  All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from coinfold.llm import prefix_tree as tree

TURNS = "turn int, conv_id long, role string, text string, key string"


def brute_tree(rows: list[tuple], ids: set[int]) -> set[tuple]:
    turns = defaultdict(list)
    for turn, conv, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    told = {c: [t[2:] for t in sorted(turns[c])] for c in ids | set(turns)}
    members = defaultdict(list)
    for conv in sorted(told):
        for depth in range(len(told[conv]) + 1):
            members[tuple(told[conv][:depth])].append(conv)
    out = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        leaves = [n for n in below if not any(len(m) == len(n) + 1 and m[:-1] == n for m in below)]
        ends = ",".join(str(c) for c in own if len(told[c]) == len(node))
        out.add((own[0], len(node), members[node[:-1]][0] if node else None, len(own),
                 sum(len(n) == len(node) + 1 for n in below), len(leaves),
                 sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n), hashlib.sha256(ends.encode()).hexdigest()))
    return out


def conversations() -> list[tuple]:
    pick = random.Random(1)
    rows = [(t, c, pick.choice(["user", None]), pick.choice(["a", "é🙂", "", None, "long text"]), "x")
            for c in range(40) for t in range(pick.randint(1, 5))]
    rows += [(t, 90 + c, "user", "again", "x") for c in range(12) for t in range(15 + c // 6)]
    # Ties, a repeated row, turns without a number, a role and text that run together, and no conversation.
    rows += [(1, 50, "b", "a", ""), (1, 50, "a", "b", ""), (None, 50, "u", "z", ""), (1, 50, "a", "b", ""),
             (1, 51, "ab", "c", ""), (1, 52, "a", "bc", ""), (1, None, "a", "b", ""), (7, -3, "user", "again", "")]
    return rows


@pytest.mark.parametrize("task_nodes", [4, 20_000])
def test_prefix_tree_equals_brute_force(spark, monkeypatch, task_nodes):
    monkeypatch.setattr(tree, "TURN_BLOCK", 4)
    monkeypatch.setattr(tree, "ID_BLOCK", 5)
    rows = conversations()
    ids = spark.createDataFrame([(3,), (70,), (71,), (None,), (71,)], "conv_id long")
    found = tree.prefix_tree(spark.createDataFrame(rows, TURNS), ids, task_nodes).collect()
    expected = brute_tree(rows, {70, 71})
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_an_empty_table_has_no_node(spark):
    assert tree.prefix_tree(spark.createDataFrame([], TURNS)).count() == 0


def test_subtree_sums_of_chains_and_stars():
    pick = random.Random(2)
    for parent in ([-1, *range(999)], [-1] + [0] * 999, [-1, -1, *[pick.randrange(k) for k in range(2, 1000)]]):
        values = np.array([[pick.randrange(2**40), 1] for _ in parent])
        expected = values.copy()
        for node in range(999, 0, -1):
            if parent[node] >= 0:
                expected[parent[node]] += expected[node]
        assert (tree.subtree_sums(np.array(parent), expected[:, 1], values) == expected).all()
