"""The tree of shared openings against one built in memory. All chat turns are made up for the tests."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from tickframe.llm import prefix_tree

TURNS = "conv_id long, turn long, role string, text string, block long, place long"


def plain_tree(conversations):
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    children, leaves, saved = Counter(n[:-1] for n in members if n), Counter(), Counter()
    for node, ids in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not children[node]
            saved[node[:depth]] += (len(ids) - 1) * len(node[-1][1].encode()) if node else 0
    return sorted(
        (
            min(ids), len(node), min(members[node[:-1]]) if node else -1, len(ids), children[node], leaves[node], saved[node],
            hashlib.sha256(",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node)).encode()).hexdigest(),
        )
        for node, ids in members.items()
    )


def tree(spark, conversations, **options):
    rows = [(c, k, *turn, 7, 7) for c, turns in conversations.items() for k, turn in enumerate(turns)]
    random.Random(1).shuffle(rows)
    found = prefix_tree.conversation_tree(spark.createDataFrame(rows, TURNS), spark.createDataFrame([(c,) for c in conversations], "conv_id long"), **options)
    return sorted(tuple(-1 if x is None else x for x in row) for row in found.collect())


@pytest.mark.parametrize("width", [3, 8])
def test_equals_a_tree_in_memory(spark, monkeypatch, width):
    monkeypatch.setattr(prefix_tree, "SLICE_TURNS", 5)
    monkeypatch.setattr(prefix_tree, "JOINED_IDS", 2)
    draw = random.Random(4)
    conversations = {c: [(draw.choice("ua"), draw.choice(["x", "yé", ""])) for _ in range(draw.choice([0, 1, 3, 9, 14]))] for c in range(40)}
    conversations |= {50 + k: [("u", "long")] * n for k, n in enumerate((20, 20, 20, 11, 20))} | {60: [("u", "long")] * 19 + [("a", "end")]}
    assert tree(spark, conversations, width=width) == plain_tree(conversations)


def test_nulls_ties_and_empty_tables(spark):
    rows = [(1, None, "u", "first", 0, 0), (1, 0, None, None, 0, 0), (1, 0, None, None, 0, 0), (2, 5, "u", "first", 0, 0), (2, 6, "", "", 0, 0), (None, 1, "u", "no id", 0, 0)]
    found = prefix_tree.conversation_tree(spark.createDataFrame(rows, TURNS)).collect()
    expected = plain_tree({1: [("u", "first"), ("", ""), ("", "")], 2: [("u", "first"), ("", "")]})
    assert sorted(tuple(-1 if x is None else x for x in row) for row in found) == expected
    assert prefix_tree.conversation_tree(spark.createDataFrame([], TURNS)).count() == 0
