"""The conversation tree against a brute-force one; all chat turns are made up for the tests."""

import hashlib
import random
from collections import defaultdict

from tallyshop.llm.conversation_tree import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth int, node string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, children, leaves, saved, out = defaultdict(list), defaultdict(set), defaultdict(int), defaultdict(int), []
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1].encode()) if node else 0
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(conversations[c]) == len(node))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(own), len(node), parent, len(own), len(children[node]), leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


def tree_of(spark, conversations):
    turns = [(c, i, role, text, 1, "x") for c, own in conversations.items() for i, (role, text) in enumerate(own)]
    random.Random(1).shuffle(turns)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(map(tuple, conversation_tree(spark.createDataFrame(turns, SCHEMA), ids).collect()), key=str)


def test_trees_match_brute_force(spark):
    rng = random.Random(5)
    conversations = {c: [(rng.choice(["user", "bot"]), rng.choice(["", "hé", "well then"])) for _ in range(rng.randint(0, 5))] for c in rng.sample(range(-50, 200_000), 400)}
    conversations |= {300_000 + c: [("user", "hello"), ("bot", "hi there")] for c in range(500)}
    conversations |= {-1: [("user", "hello")] * 700, -2: []}
    assert tree_of(spark, conversations) == expected(conversations)


def test_null_and_repeated_turns(spark):
    turns = [(1, 2, "user", "b", 1, "x"), (1, None, None, None, 1, "x"), (2, 1, "", "", 1, "x"), (2, 5, "user", "b", 1, "x"), (2, 5, "user", "b", 1, "x"), (None, 1, "user", "b", 1, "x")]
    ids = spark.createDataFrame([(1,), (None,)], "conv_id long")
    got = sorted(map(tuple, conversation_tree(spark.createDataFrame(turns, SCHEMA), ids).collect()), key=str)
    assert got == expected({1: [("", ""), ("user", "b")], 2: [("", ""), ("user", "b"), ("user", "b")]})


def test_no_conversations_give_no_tree(spark):
    assert tree_of(spark, {}) == []
