"""The prefix tree against one built from plain dictionaries, whatever the blocks and partitions."""

import hashlib
import random

import pytest

from opsflow.llm.prefix_tree import DoubleArray, ordered_turns, prefix_tree

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def plain_tree(conversations):
    """All nodes by counting the members of every beginning."""
    members, ends = {}, {}
    for conversation, turns in conversations:
        path = tuple((r or "", t or "") for r, t in turns or [])
        for depth in range(len(path) + 1):
            members.setdefault(path[:depth], []).append(conversation)
        ends.setdefault(path, []).append(conversation)
    nodes = set()
    for path, ids in members.items():
        below = [p for p in members if p[:len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:len(p)] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        end = ",".join(map(str, sorted(ends.get(path, []))))
        nodes.add((min(ids), len(path), min(members[path[:-1]]) if path else None, len(ids), len(children), len(leaves), saved,
                   hashlib.sha256(end.encode()).hexdigest()))
    return nodes


def test_double_array_holds_just_its_paths():
    chance = random.Random(5)
    paths = sorted([chance.randrange(1, 40) for _ in range(chance.randrange(7))] for _ in range(400))
    trie = DoubleArray.pack(paths)
    nodes = {tuple(p[:d]) for p in paths for d in range(len(p) + 1)}
    assert len(trie.made) == len(set(trie.made)) == len(nodes)
    assert len({trie.walk(list(n))[-1] for n in nodes}) == len(nodes)
    for path in paths:
        assert len(trie.walk(path)) == len(path) + 1
        for number in range(1, 45):
            assert (len(trie.walk([*path, number])) == len(path) + 2) == ((*path, number) in nodes)


@pytest.mark.parametrize("block_turns", [1, 7, 50_000])
def test_equals_plain_tree(spark, block_turns):
    chance = random.Random(block_turns)
    made = [("user", "é"), ("user", ""), ("assistant", "yes"), ("", "userx"), (None, None), ("user", "x" * 9)]
    rows = [(i, [made[min(int(chance.expovariate(0.7)), 5)] for _ in range(chance.randrange(5))]) for i in range(150)]
    rows += [(i, [made[0], made[2]]) for i in range(1000, 1120)]  # one conversation that many repeat
    rows += [(2000, None), (2001, []), (3, [made[5]]), (2002, [made[3]] * 300)]
    table = spark.createDataFrame([(*r, "x") for r in rows] + [(None, [made[0]], "x")], SCHEMA).repartition(6)
    found = prefix_tree(table, block_turns).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_tree(rows)


def test_no_conversations(spark):
    assert prefix_tree(spark.createDataFrame([], SCHEMA)).count() == 0


def test_turns_are_ordered(spark):
    rows = [(1, 2, "b", "2"), (1, None, "a", "0"), (1, 1, None, None), (1, 2, "a", "3"), (2, 1, "a", "x")]
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in ordered_turns(
        spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert found == {1: [("a", "0"), ("", ""), ("a", "3"), ("b", "2")], 2: [("a", "x")]}
