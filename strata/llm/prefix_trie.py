"""Shared beginnings of conversations, as a trie of turns.

Conversations that begin alike can be encoded once up to where they part.  Each
is written as the digests of its turns in a row; sorting by these brings shared
beginnings together, and Spark deals the sorted rows to tasks by range.  A task
cuts its range into shards of bounded size.  In each it numbers the distinct
turns, builds a ternary search tree over the numbers, and adds up members,
leaves and savings from the leaves to the root.  Only the nodes on a shard's
first and last path may go on in its neighbours.  These are merged afterwards by
one pass over the shards' border paths, which remembers a single path at a time.

Equal conversations may fall into any number of shards and tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.materialize import store

DIGEST = 16
SHARD_TURNS = 1 << 18
SHARD_COPIES = 1 << 14
SUMS = ("conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "words")
NODE = pa.schema([*[(c, pa.int64()) for c in ("conv_id", "depth", "parent_conv_id", *SUMS[1:5])],
                  ("ends_sha256", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary())])
BORDER = pa.struct([("path", pa.binary()), ("first_id", pa.int64()), ("from_depth", pa.int64()),
                    ("sums", pa.list_(pa.struct([*[(c, pa.int64()) for c in SUMS], ("ids", pa.string())])))])
NODE_DDL = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
            "saved_tokens long, ends_sha256 string, key binary, parent_key binary")
BORDER_DDL = ("border struct<path: binary, first_id: long, from_depth: long, sums: array<struct<conv_id: long, "
              "n_convs: long, n_children: long, n_leaves: long, saved_tokens: long, words: long, ids: string>>>")
NOBODY = hashlib.sha256(b"").hexdigest()


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per ``conv_id`` of a table of turns: ``turns``, an array of (role, text) by ``turn``.

    A null turn comes first, ties go by role and text, and a null role or text is empty.
    """
    said = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", *said))).alias("_turns"))
            .select("conv_id", F.expr("transform(_turns, t -> struct(t.role AS role, t.text AS text))").alias("turns")))


class Nodes:
    """Sums per node; a node's own savings are its further members times its words."""

    def __init__(self):
        self.first: list[int | None] = []
        self.members: list[int] = []
        self.children: list[int] = []
        self.leaves: list[int] = []
        self.saved: list[int] = []
        self.words: list[int] = []

    def append(self, words: int) -> int:
        for column, value in ((self.first, None), (self.members, 0), (self.children, 0), (self.leaves, 0),
                              (self.saved, 0), (self.words, words)):
            column.append(value)
        return len(self.first) - 1

    def join(self, node: int, first: int | None, members: int) -> None:
        """Count members; the smallest id leads, no id comes last."""
        self.members[node] += members
        known = self.first[node]
        self.first[node] = first if known is None else known if first is None else min(first, known)

    def close(self, node: int) -> None:
        """Complete a node to which all its children have been added."""
        self.saved[node] += (self.members[node] - 1) * self.words[node]
        self.leaves[node] = self.leaves[node] or 1

    def add_child(self, parent: int, node: int) -> None:
        self.children[parent] += 1
        self.leaves[parent] += self.leaves[node]
        self.saved[parent] += self.saved[node]

    def sums(self, node: int) -> tuple:
        return (self.first[node], self.members[node], self.children[node], self.leaves[node], self.saved[node])


class TurnTree(Nodes):
    """A ternary search tree over sequences of turn numbers; node 0 is where all begin.

    ``less`` and ``more`` lead to turns that may stand in a node's place, ``below`` to those that follow it.
    """

    def __init__(self):
        super().__init__()
        self.turn: list[int] = []
        self.less: list[int] = []
        self.more: list[int] = []
        self.below: list[int] = []
        self.new_node(-1, 0)

    def new_node(self, turn: int, words: int) -> int:
        for column, value in ((self.turn, turn), (self.less, 0), (self.more, 0), (self.below, 0)):
            column.append(value)
        return self.append(words)

    def insert(self, turns: list[int], words: list[int]) -> list[int]:
        """Add a sequence; return its nodes, the first of all included."""
        path = [0]
        for turn, size in zip(turns, words):
            links, at = self.below, path[-1]
            while (node := links[at]) and self.turn[node] != turn:
                links, at = (self.less if turn < self.turn[node] else self.more), node
            if not node:
                node = links[at] = self.new_node(turn, size)
            path.append(node)
        return path

    def parents_first(self) -> list[tuple[int, int]]:
        """Every node with its parent."""
        visited, waiting = [], [(0, 0)]
        while waiting:
            node, parent = waiting.pop()
            visited.append((node, parent))
            waiting += [(n, parent) for n in (self.less[node], self.more[node]) if n]
            if self.below[node]:
                waiting.append((self.below[node], node))
        return visited


def median_first(n: int) -> Iterator[int]:
    """0 to n - 1, the middle of each range before its halves, which keeps a search tree balanced."""
    ranges = [(0, n)]
    while ranges:
        low, high = ranges.pop()
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(middle + 1, high), (low, middle)]


def split_path(path: bytes) -> list[bytes]:
    return [path[i:i + DIGEST] for i in range(0, len(path), DIGEST)]


def path_keys(turns: list[bytes]) -> list[bytes]:
    """A key for each beginning of a path, from the empty one on."""
    running = hashlib.md5(usedforsecurity=False)
    keys = [running.digest()]
    for turn in turns:
        running.update(turn)
        keys.append(running.digest())
    return keys


def joined(ids: list[int]) -> str:
    return ",".join(map(str, ids))


def search_shard(shard: list[tuple[bytes, list[int], list[int | None]]]) -> Iterator[dict]:
    """Complete nodes and border paths of a shard: sorted distinct paths, the words of their turns, their members."""
    paths = [split_path(path) for path, _, _ in shard]
    number = {turn: i for i, turn in enumerate(sorted({turn for path in paths for turn in path}))}
    tree, ends, border = TurnTree(), {}, {}
    outer = {}
    for i in median_first(len(shard)):
        nodes = tree.insert([number[t] for t in paths[i]], shard[i][1])
        ids = [c for c in shard[i][2] if c is not None]
        ends[nodes[-1]] = ids
        tree.join(nodes[-1], min(ids, default=None), len(shard[i][2]))
        if i in (0, len(shard) - 1):
            outer[i] = nodes
            border.update(zip(nodes, path_keys(paths[i])))
    for node, parent in reversed(tree.parents_first()):
        if node:
            tree.join(parent, tree.first[node], tree.members[node])
        if node not in border:
            tree.close(node)
            tree.add_child(parent, node)
    for i, nodes in sorted(outer.items()):
        known = len(set(nodes) & set(outer[0])) if i else 0
        sums = [dict(zip(SUMS, (*tree.sums(n), tree.words[n])), ids=joined(ends.get(n, []))) for n in nodes[known:]]
        yield {"border": {"path": shard[i][0], "first_id": shard[i][2][0], "from_depth": known, "sums": sums}}
    depth = {}
    for node, parent in tree.parents_first():
        depth[node] = depth.get(parent, -1) + 1
        if node not in border:
            first, members, children, leaves, saved = tree.sums(node)
            ended = ends.get(node)
            yield {"conv_id": first, "depth": depth[node], "n_convs": members, "n_children": children,
                   "n_leaves": leaves, "saved_tokens": saved, "parent_key": border.get(parent),
                   "parent_conv_id": None if parent in border else tree.first[parent],
                   "ends_sha256": hashlib.sha256(joined(ended).encode()).hexdigest() if ended else NOBODY}


def cut_shards(batches: Iterator[pa.RecordBatch], most_turns: int, most_copies: int) -> Iterator[list]:
    """Sorted conversations in shards of bounded size; copies of one may go on in the next shard."""
    shard, turns = [], 0
    for batch in batches:
        for path, words, conv_id in zip(*(batch.column(c).to_pylist() for c in ("path", "words", "conv_id"))):
            if shard and shard[-1][0] == path and len(shard[-1][2]) < most_copies:
                shard[-1][2].append(conv_id)
                continue
            if shard and (shard[-1][0] == path or turns >= most_turns):
                yield shard
                shard, turns = [], 0
            shard.append((path, words, [conv_id]))
            turns += len(words) + 1
    if shard:
        yield shard


class BorderPath(Nodes):
    """The path that the merging pass is on; closes nodes once no later path can reach them."""

    def __init__(self):
        super().__init__()
        self.turns: list[bytes] = []
        self.keys: list[bytes] = []
        self.ends: list = []

    def leave(self, depth: int) -> Iterator[dict]:
        """Close the nodes deeper than ``depth``."""
        while len(self.keys) > depth + 1:
            node = len(self.keys) - 1
            self.close(node)
            if node:
                self.add_child(node - 1, node)
            first, members, children, leaves, saved = self.sums(node)
            yield {"conv_id": first, "depth": node, "n_convs": members, "n_children": children, "n_leaves": leaves,
                   "saved_tokens": saved, "ends_sha256": self.ends[-1].hexdigest() if self.ends[-1] else NOBODY,
                   "key": self.keys[-1], "parent_key": self.keys[-2] if node else None}
            for column in (self.first, self.members, self.children, self.leaves, self.saved, self.words,
                           self.keys, self.ends):
                column.pop()
        del self.turns[max(depth, 0):]

    def enter(self, row: dict) -> Iterator[dict]:
        turns = split_path(row["path"])
        shared = next((i for i, (a, b) in enumerate(zip(turns, self.turns)) if a != b), min(len(turns), len(self.turns)))
        yield from self.leave(shared)
        self.keys += path_keys(turns)[len(self.keys):]
        self.ends += [None] * (len(self.keys) - len(self.ends))
        self.turns = turns
        for depth, sums in enumerate(row["sums"], row["from_depth"]):
            node = depth if depth < len(self.first) else self.append(sums["words"])
            self.join(node, sums["conv_id"], sums["n_convs"])
            self.children[node] += sums["n_children"]
            self.leaves[node] += sums["n_leaves"]
            self.saved[node] += sums["saved_tokens"]
            if sums["ids"]:
                if self.ends[node]:
                    self.ends[node].update(b",")
                else:
                    self.ends[node] = hashlib.sha256()
                self.ends[node].update(sums["ids"].encode())


def _as_batches(rows: Iterator[dict], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def prefix_trie(conversations: DataFrame, shard_turns: int = SHARD_TURNS,
                shard_copies: int = SHARD_COPIES) -> DataFrame:
    """Every distinct beginning of the conversations, from the empty one on.

    ``conversations`` has one row per conversation: ``conv_id`` (an integer) and
    ``turns``, an array of (role, text).  A node is the first ``depth`` turns of
    ``conv_id``, its smallest member; members are all conversations that begin so.
    ``parent_conv_id`` is the parent's smallest member, null at the root.
    ``n_children`` counts the nodes one turn longer, ``n_leaves`` those below it (or
    itself) that nothing follows.  ``saved_tokens`` are the words, parted by ASCII white
    space, that need not be encoded again below the node and in its own last turn.
    ``ends_sha256`` is the SHA-256 of the ids, comma-joined in ascending order, of the
    members that end at the node.

    A conversation without turns (or null turns) is a member of the root alone.  One
    with a null ``conv_id`` counts as a member but is never named.  Repeated rows count
    each time.  An empty table has no nodes; other columns are not read.

    A shard takes about ``shard_turns`` turns and at most ``shard_copies`` members per
    conversation; both bound a task's memory and change no result.
    """
    digests = F.transform("turns", lambda t: F.md5(F.concat(F.length(t.role).cast("string"), F.lit(":"), t.role, t.text)))
    words = F.transform("turns", lambda t: F.regexp_count(t.text, F.lit(r"[^ \x09-\x0D]+")))
    paths = store(conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.unhex(F.array_join(digests, "")), F.lit(b"")).alias("path"),
        F.coalesce(words, F.array().cast("array<int>")).alias("words")))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards = cut_shards(batches, shard_turns, shard_copies)
        yield from _as_batches((row for shard in shards for row in search_shard(shard)), NODE.append(pa.field("border", BORDER)))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def nodes() -> Iterator[dict]:
            path = BorderPath()
            for batch in batches:
                for row in batch.to_pylist():
                    yield from path.enter(row)
            yield from path.leave(-1)
        yield from _as_batches(nodes(), NODE)

    found = store(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
                  .mapInArrow(search, f"{NODE_DDL}, {BORDER_DDL}"))
    border = found.where("border IS NOT NULL").select("border.*")
    merged = store(border.repartition(1).sortWithinPartitions("path", "first_id").mapInArrow(merge, NODE_DDL))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    nodes = found.where("border IS NULL").drop("border").unionByName(merged)
    return nodes.join(parents, "parent_key", "left").select(
        "conv_id", "depth", F.coalesce("parent_conv_id", "_parent").alias("parent_conv_id"), "n_convs", "n_children",
        "n_leaves", "saved_tokens", "ends_sha256")
