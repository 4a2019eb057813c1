"""The tree of common beginnings against one built turn by turn."""

import random
from collections import defaultdict

import pytest

from paystar.llm import prefix_tree as module
from paystar.llm.prefix_tree import prefix_tree


@pytest.fixture(autouse=True)
def eight_ranges(spark):
    """Keeps Spark from joining the small ranges, so that nodes lie on their borders."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def plain_tree(conversations):
    """Nodes as prefix_tree gives them, from {conv_id: [(role, text), ...]}."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    below = defaultdict(list)
    for path in members:
        for depth in range(len(path) + 1):
            below[path[:depth]].append(path)
    children = defaultdict(int)
    for path in members:
        children[path[:-1]] += bool(path)
    words = lambda path: len(path[-1][1].encode().split()) if path else 0
    return sorted((min(own), len(path), min(members[path[:-1]]) if path else None, len(own), children[path],
                   sum(not children[p] for p in below[path]), sum((len(members[p]) - 1) * words(p) for p in below[path]),
                   sorted(c for c in own if len(conversations[c]) == len(path))) for path, own in members.items())


def found_tree(spark, conversations):
    rows = [(conv, i, role, text, 0) for conv, turns in conversations.items() for i, (role, text) in enumerate(turns)]
    draw = random.Random(1)
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, depth int")
    return sorted(tuple(r) for r in prefix_tree(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long")).collect())


@pytest.mark.parametrize("block, longest, kinds", [(32, 6, 2), (2, 9, 2), (2, 5, 30), (3, 4, 1)])
def test_equals_plain_tree(spark, monkeypatch, block, longest, kinds):
    # Invented turns of few kinds, so that many conversations begin alike or are equal.
    monkeypatch.setattr(module, "BLOCK", block)
    draw = random.Random(longest)
    turn = lambda: (draw.choice(["user", "assistant"]), " ".join("word" for _ in range(draw.randrange(kinds + 1))))
    conversations = {draw.randrange(10_000): [turn() for _ in range(draw.randrange(longest + 1))] for _ in range(150)}
    assert found_tree(spark, conversations) == plain_tree(conversations)


def test_copies_long_and_empty_conversations(spark):
    # Invented: three hundred equal conversations, a very long one, and some without turns.
    conversations = {i: [("user", "Same start"), ("assistant", "same answer")] for i in range(300)}
    conversations |= {900: [("user", "Same start")] + [("assistant", f"{i}") for i in range(700)], 901: [], 902: []}
    assert found_tree(spark, conversations) == plain_tree(conversations)
    assert found_tree(spark, {5: [], 3: []}) == [(3, 0, None, 2, 0, 1, 0, [3, 5])]
    empty = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_tree(empty).collect() == []


def test_nulls_and_repeated_rows(spark):
    rows = [(1, None, None, "a"), (1, 1, "", None), (1, 1, "", None), (2, 0, "", "a"), (2, 3, "", "")]
    found = prefix_tree(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).orderBy("depth")
    assert [(r.depth, r.n_convs, r.ends) for r in found.collect()] == [(0, 2, []), (1, 2, []), (2, 2, [2]), (3, 1, [1])]
