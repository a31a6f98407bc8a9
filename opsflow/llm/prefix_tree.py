"""Prefix tree of conversations: which beginnings they share, and how much text is saved by keeping each once.

A turn is known by a hash of its role and text, a conversation by its turns' hashes one after the other. Spark
sorts all conversations by these, so those with a common beginning stand together, and a beginning that very many
share is still dealt out evenly. Each task packs its stretch, block by block, into a double array: the node that
follows node ``s`` by turn number ``c`` lies in cell ``base[s] + c``, and ``check`` of that cell names ``s``.
Only beginnings that reach across the border of two blocks are in both; their numbers are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from os.path import commonprefix

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.session import materialize

#: Bytes of a turn's hash.
WIDTH = 16
#: A block ends when its conversations have this many turns together (an empty conversation counts as one).
BLOCK_TURNS = 50_000

BLOCKS = "task int, block int, before int, after int, conv_ids array<long>, paths array<binary>, sizes array<array<long>>"
#: ``key`` and ``parent_key`` are set where the node, or its parent, may be in other blocks too.
NODES = ("task int, block int, key binary, parent_key binary, conv_id long, depth long, parent_conv_id long, n_convs long, "
         "n_children long, n_leaves long, saved_tokens long, ends string, ends_sha256 string")
TREE = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _shared_turns(one: bytes, other: bytes) -> int:
    """With how many equal turns two paths begin."""
    return len(commonprefix([one, other])) // WIDTH


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _cut_blocks(batches: Iterator[pa.RecordBatch], block_turns: int) -> Iterator[pa.RecordBatch]:
    """Blocks of sorted conversations, each with the turns that its border conversations share with those beyond.

    What lies beyond the task's own first and last block is not known here, so ``before`` or ``after`` is null.
    """
    task = TaskContext.get().partitionId()
    schema = pa.schema([("task", pa.int32()), ("block", pa.int32()), ("before", pa.int32()), ("after", pa.int32()),
                        ("conv_ids", pa.list_(pa.int64())), ("paths", pa.list_(pa.binary())), ("sizes", pa.list_(pa.list_(pa.int64())))])
    rows: list[tuple[int, bytes, list[int]]] = []
    block, before, turns = 0, None, 0

    def written(after: int | None) -> pa.RecordBatch:
        conv_ids, paths, sizes = zip(*rows, strict=True)
        return pa.RecordBatch.from_pylist([{"task": task, "block": block, "before": before, "after": after,
                                            "conv_ids": conv_ids, "paths": paths, "sizes": sizes}], schema)

    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "sizes")), strict=True):
            if turns >= block_turns:
                after = _shared_turns(rows[-1][1], row[1])
                yield written(after)
                rows, turns, before, block = [], 0, after, block + 1
            rows.append(row)
            turns += max(len(row[2]), 1)
    if rows:
        yield written(None)


@dataclass
class DoubleArray:
    """A trie over sequences of turn numbers from 1. ``made`` lists its cells, each after its parent's; 0 is the root."""

    base: list[int] = field(default_factory=lambda: [0])
    check: list[int] = field(default_factory=lambda: [0])
    made: list[int] = field(default_factory=lambda: [0])

    def _place(self, numbers: list[int], free: int) -> int:
        """A base from which all ``numbers`` lead to free cells, the first of them at ``free`` or later."""
        while True:
            while free < len(self.check) and self.check[free] >= 0:
                free += 1
            start = free - numbers[0]
            if all(start + n >= len(self.check) or self.check[start + n] < 0 for n in numbers):
                return start
            free += 1

    @classmethod
    def pack(cls, paths: list[list[int]]) -> DoubleArray:
        """The trie of ``paths``, which are sorted so that equal beginnings stand together, shorter ones first."""
        trie, free = cls(), 1
        waiting = [(0, 0, 0, len(paths))]
        while waiting:
            cell, depth, low, high = waiting.pop()
            while low < high and len(paths[low]) == depth:
                low += 1
            starts = [i for i in range(low, high) if i == low or paths[i][depth] != paths[i - 1][depth]]
            if not starts:
                continue
            numbers = sorted(paths[i][depth] for i in starts)
            while free < len(trie.check) and trie.check[free] >= 0:
                free += 1
            start = trie._place(numbers, free)
            grown = start + numbers[-1] + 1 - len(trie.check)
            trie.base += [0] * grown
            trie.check += [-1] * grown
            trie.base[cell] = start
            for first, end in zip(starts, starts[1:] + [high], strict=True):
                child = start + paths[first][depth]
                trie.check[child] = cell
                trie.made.append(child)
                waiting.append((child, depth + 1, first, end))
        return trie

    def walk(self, path: list[int]) -> list[int]:
        """The cells from the root along ``path``, as far as it is in the trie."""
        cells = [0]
        for number in path:
            cell = self.base[cells[-1]] + number
            if not 0 < cell < len(self.check) or self.check[cell] != cells[-1]:
                break
            cells.append(cell)
        return cells


def _nodes_of_block(block: dict, before: int, after: int) -> list[dict]:
    """The nodes of one block, with its share of their numbers.

    ``before`` and ``after`` say how many turns its first and last conversation share with the blocks beyond (-1:
    nothing is beyond, so even the root is in this block only). A node counts once for its parents: as a new node
    in the first block that holds it, as a leaf in the last one.
    """
    numbers: dict[bytes, int] = {}
    paths = [[numbers.setdefault(path[i:i + WIDTH], len(numbers) + 1) for i in range(0, len(path), WIDTH)] for path in block["paths"]]
    trie = DoubleArray.pack(paths)
    nodes: dict[int, dict] = {}
    for conversation, path, sizes in zip(block["conv_ids"], paths, block["sizes"], strict=True):
        cells = trie.walk(path)
        for depth, cell in enumerate(cells):
            node = nodes.get(cell)
            if node is None:
                node = nodes[cell] = {"conv_id": conversation, "depth": depth, "n_convs": 0, "n_children": 0, "n_leaves": 0,
                                      "saved_tokens": 0, "size": sizes[depth - 1] if depth else 0, "ends": [], "old": False, "goes_on": False}
            node["n_convs"] += 1
            node["conv_id"] = min(node["conv_id"], conversation)
        nodes[cells[-1]]["ends"].append(conversation)
    for path, hashes, shared, mark in ((paths[0], block["paths"][0], before, "old"), (paths[-1], block["paths"][-1], after, "goes_on")):
        for depth, cell in enumerate(trie.walk(path)[:shared + 1]):
            nodes[cell][mark] = True
            nodes[cell]["key"] = hashlib.sha256(hashes[:depth * WIDTH]).digest()
    inner = set(trie.check[cell] for cell in trie.made[1:])
    for cell in reversed(trie.made):
        node = nodes[cell]
        node["saved_tokens"] += (node["n_convs"] - (not node["old"])) * node["size"]
        node["n_leaves"] += cell not in inner and not node["goes_on"]
        node["ends"] = ",".join(map(str, sorted(node["ends"])))
        if "key" not in node:
            node["ends_sha256"], node["ends"] = _sha256(node["ends"]), None
        if cell:
            parent = nodes[trie.check[cell]]
            node["parent_conv_id"], node["parent_key"] = parent["conv_id"], parent.get("key")
            parent["n_children"] += not node["old"]
            parent["n_leaves"] += node["n_leaves"]
            parent["saved_tokens"] += node["saved_tokens"]
    return [nodes[cell] for cell in trie.made]


def _node_schema() -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in NODES.split(", "))])


def _nodes(batches: Iterator[pa.RecordBatch], borders: dict[int, tuple[int, int]]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(batch.num_rows):
            block = batch.slice(i, 1).to_pylist()[0]
            before, after = borders[block["task"]]
            found = _nodes_of_block(block, before if block["before"] is None else block["before"],
                                    after if block["after"] is None else block["after"])
            place = {"task": block["task"], "block": block["block"]}
            yield pa.RecordBatch.from_pylist([node | place for node in found], _node_schema())


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each key: the parts of a node stand together, in order of their blocks, so their ``ends`` are sorted."""
    current, digest, empty = None, hashlib.sha256(), True
    for batch in batches:
        done = []
        for part in batch.to_pylist():
            if current is None or part["key"] != current["key"]:
                if current:
                    done.append(current | {"ends": None, "ends_sha256": digest.hexdigest()})
                current, digest, empty = part, hashlib.sha256(), True
            else:
                for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    current[name] += part[name]
                current["conv_id"] = min(current["conv_id"], part["conv_id"])
            if part["ends"]:
                digest.update(("" if empty else ",").encode() + part["ends"].encode())
                empty = False
        yield pa.RecordBatch.from_pylist(done, _node_schema())
    if current:
        yield pa.RecordBatch.from_pylist([current | {"ends": None, "ends_sha256": digest.hexdigest()}], _node_schema())


def _borders(blocks: DataFrame) -> dict[int, tuple[int, int]]:
    """For each task, the turns that its first and last conversation share with those of the tasks beside it.

    The driver gets two conversations' hashes for each task, whatever the number of conversations.
    """
    first = blocks.where("before is null").select("task", F.element_at("paths", 1).alias("path"))
    last = blocks.where("after is null").select("task", F.element_at("paths", -1).alias("path"))
    firsts, lasts = ({r.task: bytes(r.path) for r in side.collect()} for side in (first, last))
    tasks = sorted(firsts)
    shared = [-1, *(_shared_turns(lasts[a], firsts[b]) for a, b in zip(tasks, tasks[1:], strict=False)), -1]
    return {task: (shared[i], shared[i + 1]) for i, task in enumerate(tasks)}


def ordered_turns(turns: DataFrame) -> DataFrame:
    """One row for each conversation of ``turns`` (conv_id, turn, role, text): conv_id and ``turns``, its roles and texts.

    They stand in order of ``turn``, null first, equal ones in order of role and text. Null roles and texts are empty.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return turns.groupBy("conv_id").agg(F.transform(
        F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def prefix_tree(conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """The nodes of the prefix tree of ``conversations`` (conv_id, and ``turns``: array of role and text).

    A node at depth d stands for d turns with which at least one conversation starts; the root, at depth 0, for
    none. Returns for each: conv_id (the smallest of those conversations, its members), depth, parent_conv_id
    (null for the root), n_convs (members), n_children, n_leaves (nodes without children in its subtree, which
    includes itself), saved_tokens (bytes of text that the subtree holds once instead of in every member) and
    ends_sha256 (of the ids of members that end here, ascending, joined by commas).

    Null roles, texts and turns are empty; conversations without turns are members of the root only; repeated ids
    count as often as they stand there, rows without an id are left out; without any conversation there is no node.
    """
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    hashed = F.transform(turns, lambda t: F.sha2(F.concat(F.length(role(t)).cast("string"), F.lit(" "), role(t), text(t)), 256).substr(1, 2 * WIDTH))
    paths = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.unhex(F.array_join(hashed, "")).alias("path"),
        F.transform(turns, lambda t: F.octet_length(text(t)).cast("long")).alias("sizes"))
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    blocks = materialize(ordered.mapInArrow(lambda batches: _cut_blocks(batches, block_turns), BLOCKS), "prefix-blocks")
    borders = _borders(blocks)
    nodes = materialize(blocks.mapInArrow(lambda batches: _nodes(batches, borders), NODES), "prefix-nodes")

    parts = nodes.where("key is not null")
    merged = materialize(parts.repartition("key").sortWithinPartitions("key", "task", "block").mapInArrow(_add_up, NODES), "prefix-shared")
    smallest = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    # Very many nodes can hang under one shared node, but not many in one block, so they meet it block by block.
    in_blocks = parts.select("task", "block", F.col("key").alias("parent_key")).join(smallest, "parent_key")
    own = nodes.where("key is null")
    below = own.where("parent_key is not null").drop("parent_conv_id").join(in_blocks, ["task", "block", "parent_key"])
    top = merged.drop("parent_conv_id").join(smallest, "parent_key", "left")
    return own.where("parent_key is null").select(TREE).unionByName(below.select(TREE)).unionByName(top.select(TREE))
