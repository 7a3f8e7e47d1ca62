"""The tree of conversations against one built from all prefixes. The chat turns are made up for these tests."""

import hashlib
import random
from collections import defaultdict

import pytest

from ticklake.llm import prefix_trie


def by_hand(conversations):
    """Every node, from ``{conv_id: [(role, text), ...]}``."""
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    below = defaultdict(lambda: [0, 0, 0])  # children, leaves, savings
    for node in sorted(members, key=len, reverse=True):
        own = below[node]
        own[1] += own[0] == 0
        own[2] += (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        if node:
            up = below[node[:-1]]
            up[0], up[1], up[2] = up[0] + 1, up[1] + own[1], up[2] + own[2]
    for node, ids in members.items():
        ends = ",".join(str(c) for c in sorted(ids) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        yield (min(ids), len(node), parent, len(ids), *below[node], hashlib.sha256(ends.encode()).hexdigest())


def ordered(rows):
    return sorted(map(str, map(tuple, rows)))


@pytest.fixture(scope="module")
def made_up():
    rng = random.Random(4)
    turns = [("user", "Hi"), ("bot", "Hello there"), ("user", ""), ("", "Hi"), ("user", "日本"), ("us", "erHi")]
    found = {c: [rng.choice(turns) for _ in range(rng.randrange(6))] for c in range(0, 900, 3)}
    found |= {c: [turns[0], turns[1]] for c in range(10_000, 22_000, 7)}  # one large group of copies
    found[-5] = [turns[0]] * 150
    return found


@pytest.mark.parametrize("per_shard", [200_000, 400, 3])
def test_same_nodes_as_all_prefixes(spark, monkeypatch, made_up, per_shard):
    monkeypatch.setattr(prefix_trie, "TURNS_PER_SHARD", per_shard * 10)
    rows = [(c, i if i else None, r or None, t or None, "clash") for c, turns in made_up.items() for i, (r, t) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, path string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in made_up] + [(None,), (0,)], "conv_id long")
    assert ordered(prefix_trie.prefix_trie(turns, ids).collect()) == ordered(by_hand(made_up))


def test_repeated_rows_are_further_turns(spark):
    turns = spark.createDataFrame([(1, 0, "user", "Hi")] * 2, "conv_id long, turn long, role string, text string")
    assert ordered(prefix_trie.prefix_trie(turns).collect()) == ordered(by_hand({1: [("user", "Hi")] * 2}))


def test_empty_table(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert prefix_trie.prefix_trie(turns, turns).count() == 0


def test_medians_first():
    assert [*prefix_trie.medians_first(7)] == [3, 1, 5, 0, 2, 4, 6]
