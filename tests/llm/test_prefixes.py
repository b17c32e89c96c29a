"""The conversation trie against a dictionary of all beginnings. All chat turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from emporium.llm import prefixes
from emporium.llm.prefixes import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string, part string"


def by_brute_force(conversations: dict[int, tuple]) -> list[tuple]:
    members = defaultdict(list)
    for key in sorted(conversations):
        for depth in range(len(conversations[key]) + 1):
            members[conversations[key][:depth]].append(key)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for path in members:
        if path:
            children[path[:-1]] += 1
    for path, own in members.items():
        words = len(re.findall(r"[^\x20\x09-\x0D]+", path[-1][1])) if path else 0
        for depth in range(len(path) + 1):
            saved[path[:depth]] += (len(own) - 1) * words
            leaves[path[:depth]] += path not in children
    return [(own[0], len(path), members[path[:-1]][0] if path else None, len(own),
             children.get(path, 0), leaves[path], saved[path], hashlib.sha256(",".join(
                 str(key) for key in own if conversations[key] == path).encode()).hexdigest())
            for path, own in members.items()]


@pytest.mark.parametrize("block_turns", [1 << 19, 40])
def test_nodes_match_a_dictionary_of_beginnings(spark, monkeypatch, block_turns):
    monkeypatch.setattr(prefixes, "BLOCK_TURNS", block_turns)
    monkeypatch.setattr(prefixes, "LISTED", 7)
    rng = random.Random(2)
    texts = ["hello there", "", "one two\tthree", "ok", "a b c d e"]
    conversations = {key: tuple((rng.choice(["user", "bot"]), rng.choice(texts))
                                for _ in range(rng.randint(0, 5))) for key in range(-20, 300)}
    # A third of all are equal, and one is very long.
    conversations |= {key: conversations[1] for key in range(300, 460)}
    conversations[500] = conversations[1] + tuple(("user", f"turn {at}") for at in range(600))
    rows = [(key, at if at else None, role or None, text or None, "x")
            for key, turns in conversations.items() for at, (role, text) in enumerate(turns)]
    rows += [(None, 1, "user", "of no conversation", "x")]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA)
    members = spark.createDataFrame([(key,) for key in [*conversations, None, 1]], "id long")
    found = [tuple(row) for row in prefix_trie(
        turns, "conv_id", "turn", "role", "text", members).collect()]
    assert sorted(found, key=str) == sorted(by_brute_force(conversations), key=str)


def test_no_conversations(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(none, "conv_id", "turn", "role", "text").collect() == []


def test_equal_turn_numbers_give_the_same_trie_on_every_run(spark):
    rows = [(1, 1, "user", "a", ""), (1, 1, "user", "b", ""), (1, None, "user", "c", ""),
            (2, 1, "user", "b", ""), (2, 1, "user", "a", ""), (2, None, "user", "c", "")]
    found = prefix_trie(spark.createDataFrame(rows, SCHEMA), "conv_id", "turn", "role",
                        "text").collect()
    assert sorted((row["depth"], row["n_convs"]) for row in found) == [
        (0, 2), (1, 2), (2, 2), (3, 2)]
