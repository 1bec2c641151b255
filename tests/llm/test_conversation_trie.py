"""The trie against one made of Python dictionaries, on conversations made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from mensa.llm.conversation_trie import conversation_trie


def conversations(seed: int) -> dict[int, list[tuple[str, str]]]:
    draw = random.Random(seed)
    made = {0: [], 1: [("user", "")], 2: [("", "user")]}
    for i in range(3, 150):
        start = list(made[draw.randrange(i)]) if i % 3 else [("user", "hello there")]
        made[i] = start[: draw.randint(0, 6)] + [(draw.choice(["user", "model"]), draw.choice(["ä", "b", "cc"])) for _ in range(draw.randint(0, 3))]
    made |= {i: [("user", "the same"), ("model", "each time")] for i in range(200, 260)}
    return made


def plain(made):
    members = defaultdict(list)
    for i, turns in made.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(i)
    children = Counter(key[:-1] for key in members if key)
    totals = defaultdict(lambda: [0, 0])
    for key in sorted(members, key=len, reverse=True):
        totals[key][0] = totals[key][0] or 1
        totals[key][1] += (len(members[key]) - 1) * len(key[-1][1].encode()) if key else 0
        if key:
            totals[key[:-1]][0] += totals[key][0]
            totals[key[:-1]][1] += totals[key][1]
    nodes = Counter(
        (len(k), min(m), min(members[k[:-1]]) if k else None, len(m), children[k], *totals[k]) for k, m in members.items()
    )
    return nodes, sorted((len(k), sorted(i for i in m if len(made[i]) == len(k))) for k, m in members.items() if any(len(made[i]) == len(k) for i in m))


@pytest.mark.parametrize("most_sequences", [1, 7, 1000])
def test_matches_a_trie_of_dictionaries(spark, most_sequences):
    made = conversations(4)
    rows = [(i, turn if turn else None, role or None, text or None, 1) for i, turns in made.items() for turn, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "without a conversation", 1)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node int").repartition(3)
    trie = conversation_trie(turns, spark.createDataFrame([(i,) for i in made], "conv_id long"), most_sequences)
    nodes, ends = plain(made)
    columns = ["depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes"]
    assert Counter(map(tuple, trie.nodes.select(columns).collect())) == nodes
    found = defaultdict(list)
    depth = {r.node: r.depth for r in trie.nodes.collect()}
    for r in trie.ends.collect():
        found[r.node].append(r.conv_id)
    assert sorted((depth[node], sorted(ids)) for node, ids in found.items()) == ends


def test_no_conversations(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_trie(none).nodes.count() == 0
    only = conversation_trie(none, spark.createDataFrame([(3,), (1,)], "conv_id long")).nodes.collect()
    assert [(r.depth, r.conv_id, r.n_convs, r.n_leaves, r.saved_bytes) for r in only] == [(0, 1, 2, 1, 0)]


def test_repeated_rows_are_repeated_turns(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a"), (2, 1, "user", "a")]
    trie = conversation_trie(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    assert sorted((r.depth, r.n_convs) for r in trie.nodes.collect()) == [(0, 2), (1, 2), (2, 2)]
