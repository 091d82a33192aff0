"""The prefix trie against one built turn by turn. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from tallyhouse.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, shard string, node string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Every node's row, from the members of every opening."""
    members: dict[tuple, list[int]] = {}
    for conv, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    children: dict[tuple, list[tuple]] = {node: [] for node in members}
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    rows = []
    for node, convs in members.items():
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(node))
        parent = members[node[:-1]][0] if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((convs[0], len(node), parent, len(convs), len(children[node]), leaves[node], saved[node], digest))
    return sorted(rows, key=str)


def built(spark, conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    rows = [(c, i, role, text, "a", "b", "c") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted((tuple(r) for r in trie.prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()), key=str)


@pytest.fixture()
def many_shards(spark):
    """Small shards, so that openings go on from one to the next."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def random_conversations(seed: int) -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(seed)
    texts = ["", "one", "two  words", "a\tb\nc d", "ünï cödé", "x" * 5_000]
    found = {}
    for c in range(-3, 120):
        length = rng.choice([0, 1, 2, 3, 5, 8])
        found[c] = [(rng.choice(["user", "user", "assistant"]), rng.choice(texts[: 1 + i % 6 + 1])) for i in range(length)]
    found |= {500 + i: found[7] for i in range(60)}  # a group of equal conversations, over several shards
    found |= {700 + i: [("user", "hello there"), ("assistant", str(i))] for i in range(60)}  # a very common opening
    found[900] = [("user", f"turn {i}") for i in range(150)]  # longer than one matrix
    found[901] = found[900][:100]
    found[902] = [*found[900][:64], ("user", "other end")]
    found[903] = found[900]
    return found


@pytest.mark.parametrize("seed", [1, 2])
def test_trie_equals_one_built_turn_by_turn(spark, many_shards, seed):
    conversations = random_conversations(seed)
    assert built(spark, conversations) == brute_force(conversations)


def test_conversations_without_turns_and_without_any(spark):
    assert built(spark, {1: [], 5: []}) == brute_force({1: [], 5: []})
    assert built(spark, {4: [("", "")]}) == brute_force({4: [("", "")]})
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).collect() == []


def test_null_fields_and_repeated_rows(spark):
    """A NULL turn comes first, NULL texts are empty, a repeated row is a repeated turn, and rows need an id."""
    rows = [(1, 2, "user", "b"), (1, None, None, None), (2, 1, "", ""), (2, 2, "user", "b"), (2, 2, "user", "b"), (None, 1, "user", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    want = brute_force({1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b"), ("user", "b")]})
    assert sorted((tuple(r) for r in trie.prefix_trie(turns).collect()), key=str) == want


def test_rows_are_ordered_and_compared_across_matrices():
    rng = np.random.default_rng(3)
    rows = [rng.integers(0, 2, n) for n in rng.integers(0, 80, 300)]
    rows += [np.concatenate([np.zeros(n, int), rng.integers(0, 2, 5)]) for n in range(90)]
    lengths = np.array([len(r) for r in rows])
    order, shared = trie.sorted_rows(np.concatenate(rows), np.cumsum(lengths) - lengths, lengths, np.arange(len(rows)))
    want = sorted(range(len(rows)), key=lambda i: (rows[i].tolist(), i))
    assert order.tolist() == want
    for i in range(1, len(rows)):
        a, b = rows[want[i - 1]].tolist(), rows[want[i]].tolist()
        assert shared[i] == next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
