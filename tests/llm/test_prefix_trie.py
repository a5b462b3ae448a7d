import hashlib
import random
from collections import defaultdict

import pytest

from tessera.llm.prefix_trie import RadixNode, conversation_tree, insert

TURNS = "conv_id long, turn long, role string, text string"


def brute_force(conversations):
    """All nodes, from every beginning of every conversation."""
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    below = {}
    for node in sorted(members, key=len, reverse=True):
        leaves = sum(below[c][0] for c in children[node]) or 1
        saved = (len(members[node]) - 1) * len(node[-1][1]) if node else 0
        below[node] = leaves, saved + sum(below[c][1] for c in children[node])
    return sorted(
        (
            min(convs),
            len(node),
            min(members[node[:-1]]) if node else -1,
            len(convs),
            len(children[node]),
            *below[node],
            hashlib.sha256(",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node)).encode()).hexdigest(),
        )
        for node, convs in members.items()
    )


def found(tree):
    return sorted(tuple(-1 if v is None else v for v in row) for row in tree.collect())


@pytest.mark.parametrize("tree_keys", [2, 9, 2000])
def test_tree_equals_brute_force(spark, tree_keys):
    rng = random.Random(5)
    conversations = {7: [("user", "hi")] * 30, 8: [("user", "hi")] * 31, 9: [("user", ""), ("", "user")]}
    for conv in range(-5, 150):  # made-up chats: few different turns, so that many begin alike
        conversations.setdefault(
            conv, [(rng.choice(["user", "bot"]), rng.choice(["a", "bé", "ccc"])) for _ in range(rng.randrange(1, 5))]
        )
    rows = [(c, i, *turn) for c, turns in conversations.items() for i, turn in enumerate(turns)]
    rng.shuffle(rows)
    assert found(conversation_tree(spark.createDataFrame(rows, TURNS), tree_keys=tree_keys)) == brute_force(conversations)


def test_nulls_turnless_conversations_and_other_columns(spark):
    rows = [(1, 2, "bot", None), (1, None, None, "hey"), (2, 0, "", "hey"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame(rows, TURNS).selectExpr("*", "1 as depth", "2 as _key")
    ids = spark.createDataFrame([(2,), (3,), (None,)], "conv_id long")
    expected = brute_force({1: [("", "hey"), ("bot", "")], 2: [("", "hey")], 3: []})
    assert found(conversation_tree(turns, ids)) == expected
    assert conversation_tree(turns.limit(0)).count() == 0


def test_radix_nodes_grow_through_all_layouts():
    root = RadixNode(b"", -1, 0)
    keys = [bytes([a, b]) + b"long tail" for a in range(256) for b in (0, a)][1:]
    for i, key in enumerate(dict.fromkeys(keys)):
        insert(root, key, i)
    for i, key in enumerate(dict.fromkeys(keys)):
        node, at = root, 0
        while at < len(key):
            node = node.find(key[at])
            assert node.key[: node.end] == key[: node.end]
            at = node.end
        assert node.value == i
    assert root.index is None and root.find(3).find(0) is not None
