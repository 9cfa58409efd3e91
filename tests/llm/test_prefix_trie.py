import hashlib
import random
from collections import defaultdict

import pytest

from authlens.llm.prefix_trie import Node, Share, insert, shared_prefixes


def by_hand(conversations):
    """Every beginning of every conversation, looked at one by one."""
    members, children = defaultdict(list), defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for start in members:
        if start:
            children[start[:-1]].append(start)
    rows, leaves, saved = [], {}, {}
    for start in sorted(members, key=len, reverse=True):
        leaves[start] = sum(leaves[c] for c in children[start]) or 1
        own = (len(members[start]) - 1) * len(start[-1][1].encode()) if start else 0
        saved[start] = own + sum(saved[c] for c in children[start])
        ends = ",".join(map(str, sorted(c for c in members[start] if len(conversations[c]) == len(start))))
        rows.append((
            min(members[start]), len(start), min(members[start[:-1]]) if start else None, len(members[start]),
            len(children[start]), leaves[start], saved[start], hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(rows, key=str)


def tables(spark, conversations):
    rows = [(c, i, role, text, "x") for c, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    return (spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, key string"),
            spark.createDataFrame([(c,) for c in conversations], "conv_id long"))


# Made up: few different turns, so that beginnings are shared; one long conversation; one
# conversation that a third of all are copies of.
PICK = random.Random(3)
CASES = {
    "mixed": {i: [(PICK.choice("ua"), PICK.choice(["x", "yy", "ß"])) for _ in range(PICK.choice([0, 1, 2, 3, 9]))] for i in range(300)},
    "long": {1: [("u", str(i)) for i in range(1500)], 2: [("u", "0")], 3: []},
    "copies": {i: [("u", str(i % 200 if i % 3 else 1))] for i in range(600)},
}


@pytest.mark.parametrize("case", CASES)
@pytest.mark.parametrize("per_range", [100_000, 60])
def test_prefixes_equal_a_plain_count(spark, case, per_range):
    turns, ids = tables(spark, CASES[case])
    found = shared_prefixes(turns, ids, turns_per_range=per_range)
    assert sorted(map(tuple, found.collect()), key=str) == by_hand(CASES[case])


def test_nulls_repeated_turns_and_empty_tables(spark):
    rows = [(1, None, None, None), (1, 0, "u", "a"), (1, 0, "u", "a"), (2, 5, "", ""), (None, 0, "u", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    expected = by_hand({1: [("", ""), ("u", "a"), ("u", "a")], 2: [("", "")]})
    assert sorted(map(tuple, shared_prefixes(turns).collect()), key=str) == expected
    assert shared_prefixes(turns.limit(0)).count() == 0


def test_tree_nodes_grow_and_find_every_key():
    root, keys = Node(b""), [bytes([a, b]) for a in range(256) for b in range(a % 60)]
    for key in keys:
        insert(root, key, Share(key, 1, 0))
    sizes = {len(list(child.children)): child.children.size for child in root.children if len(child.path) == 1}
    assert root.children.size == 256 and sizes[4] == 4 and sizes[5] == 16 and sizes[17] == 48 and sizes[49] == 256
    for key in keys:
        node, at = root, 0
        while at < 2:
            node = node.children.get(key[at])
            at += len(node.path)
        assert node.value.members == 1
