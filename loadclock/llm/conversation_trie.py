"""The trie of conversation beginnings, for training on shared turns only once.

A node is a distinct sequence of first turns; its members are the conversations
that begin with it.  Conversations are sorted by their turns, so that those which
share a beginning stand together, and neighbours are linked with the number of turns
they have in common.  Following the links from the deepest to the shallowest,
union-find merges neighbouring groups, and every merge is the node where they part.

Each partition of the sorted conversations builds its own forest.  Only nodes on the
way to its first or last conversation can go on in a neighbouring partition; they are
contracted to what is known of them and merged with their neighbours', ``FAN_IN``
partitions at a time, until one root is left.  A partition passes on no more than two
such ways, however many conversations it has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadclock.sources.staging import materialize, temporary

#: Partitions whose open nodes one task merges.
FAN_IN = 32
#: Ids of equal conversations that are listed in one row.
ID_RANGE = 4096

_NODE = {
    "conv_id": "long", "depth": "long", "parent_conv_id": "long", "n_convs": "long", "n_children": "long",
    "n_leaves": "long", "saved_tokens": "long", "ends_sha256": "string",
}
#: Keys tie finished nodes to parents that were finished later; ``path`` marks open nodes.
_SCHEMA = ", ".join(f"{c} {t}" for c, t in _NODE.items()) + ", key long, parent_key long, path array<long>, words array<long>, part int"
_TYPES = {"long": pa.int64(), "string": pa.string()}
_NO_ENDS = hashlib.sha256(b"").hexdigest()


@dataclass
class _Group:
    """A node in the making, and what hangs on it already."""

    item: int
    depth: int
    first: int
    last: int
    n: int = 0
    least: int | None = None
    children: int = 0
    leaves: int = 0
    saved: int = 0
    ends: str | None = None
    finished: list[int] = field(default_factory=list)

    def take(self, n: int, least: int | None, children: int, leaves: int, saved: int) -> None:
        self.n += n
        if least is not None and (self.least is None or least < self.least):
            self.least = least
        self.children += children
        self.leaves += leaves
        self.saved += saved


def _common_turns(paths: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many turns each path shares with the next one."""
    size = np.diff(ends)
    most = np.minimum(size[:-1], size[1:])
    begin = np.cumsum(most) - most
    pair = np.repeat(np.arange(len(most)), most)
    number = np.arange(len(pair)) - begin[pair]
    differ = np.flatnonzero(paths[ends[pair] + number] != paths[ends[pair + 1] + number])
    common = most.copy()
    np.minimum.at(common, pair[differ], number[differ])
    return common


class _Forest:
    """The nodes of neighbouring conversations, finished and open ones."""

    def __init__(self, items: list[tuple], last: bool, keyed: bool):
        self.paths = np.frombuffer(b"".join(i[0] for i in items), np.int64)
        self.words = np.frombuffer(b"".join(i[1] for i in items), np.int64)
        self.ends = np.append(0, np.cumsum([len(i[0]) // 8 for i in items]))
        self.running = np.append(0, np.cumsum(self.words))
        self.end, self.last, self.keyed = len(items) - 1, last, keyed
        # Finished stretches of nodes with the same members: item, top, bottom, group, parent's id, parent's key.
        self.stretches: list[list] = []
        self.open: list[_Group] = []
        self.groups = [
            _Group(i, int(self.ends[i + 1] - self.ends[i]), i, i, *item[2:]) for i, item in enumerate(items)
        ]
        self._merge()

    def _key(self, group: _Group) -> int:
        start = self.ends[group.item]
        held = self.paths[start : start + group.depth].tobytes()
        return int.from_bytes(hashlib.blake2b(held, digest_size=8).digest(), "little", signed=True)

    def _close(self, group: _Group, depth: int, parent: _Group | None) -> None:
        """Finish the nodes of ``group`` below ``depth``, or leave its node open."""
        if not self.last and (group.first == 0 or group.last == self.end):
            if group.n:
                self.open.append(group)
            if group.finished:
                key = self._key(group)
                for stretch in group.finished:
                    self.stretches[stretch][5] = key
            return
        for stretch in group.finished:
            self.stretches[stretch][4] = group.least
        group.leaves = group.leaves or 1
        self.stretches.append([group.item, group.depth, depth, group, None, None])
        if parent is not None:
            start = self.ends[group.item]
            again = int(self.running[start + group.depth] - self.running[start + depth])
            parent.take(group.n, group.least, 1, group.leaves, group.saved + (group.n - 1) * again)
            parent.finished.append(len(self.stretches) - 1)

    def _merge(self) -> None:
        common = _common_turns(self.paths, self.ends)
        above = list(range(len(self.groups)))

        def find(i: int) -> int:
            while above[i] != i:
                above[i] = i = above[above[i]]
            return i

        for link in np.argsort(-common, kind="stable").tolist():
            x, y, depth = find(link), find(link + 1), int(common[link])
            a, b = self.groups[x], self.groups[y]
            node = a if a.depth == depth else b if b.depth == depth else _Group(a.item, depth, a.first, b.last)
            for group in (a, b):
                if group is node:
                    continue
                if group.depth > depth:
                    self._close(group, depth, node)
                else:
                    node.take(group.n, group.least, group.children, group.leaves, group.saved)
                    node.ends = node.ends or group.ends
                    node.finished += group.finished
            node.first, node.last = a.first, b.last
            above[y] = x
            self.groups[x] = node
        self._close(self.groups[find(0)], -1, None)

    def rows(self, part: int) -> pa.RecordBatch:
        """Finished nodes, one row each, then the open ones."""
        item, top, bottom, group, parent, parent_key = (list(c) for c in zip(*self.stretches)) if self.stretches else [[]] * 6
        top, count = np.array(top, np.int64), np.array(top, np.int64) - np.array(bottom, np.int64)
        stretch = np.repeat(np.arange(len(top)), count)
        number = np.arange(len(stretch)) - np.repeat(np.cumsum(count) - count, count)
        n, least, children, leaves, saved = (
            np.array([getattr(g, c) for g in group], np.int64)[stretch] for c in ("n", "least", "children", "leaves", "saved")
        )
        depth, lowest = top[stretch] - number, number == count[stretch] - 1
        start = self.ends[np.array(item, np.int64)][stretch]
        saved += (n - 1) * (self.running[start + top[stretch]] - self.running[start + np.maximum(depth - 1, 0)])
        ends = np.full(len(stretch), _NO_ENDS, object)
        ends[number == 0] = [g.ends or _NO_ENDS for g in group]
        parents = least.astype(object)
        parents[lowest] = np.array(parent, object)
        parent_keys = np.full(len(stretch), None, object)
        parent_keys[lowest] = np.array(parent_key, object)
        keys = np.full(len(stretch), None, object)
        if self.keyed:
            keys[number == 0] = [self._key(g) for g in group]
        done, left = len(stretch), len(self.open)
        opened = [[getattr(g, c) for g in self.open] for c in ("least", "depth", "n", "children", "leaves", "saved", "ends")]
        columns = [
            [*least.tolist(), *opened[0]], [*depth.tolist(), *opened[1]], [*parents, *[None] * left], [*n.tolist(), *opened[2]],
            [*np.where(number == 0, children, 1).tolist(), *opened[3]], [*leaves.tolist(), *opened[4]],
            [*saved.tolist(), *opened[5]], [*ends, *opened[6]],
        ]
        slices = [slice(self.ends[g.item], self.ends[g.item] + g.depth) for g in self.open]
        arrays = [pa.array(c, _TYPES[t]) for c, t in zip(columns, _NODE.values())] + [
            pa.array([*keys, *[None] * left], pa.int64()),
            pa.array([*parent_keys, *[None] * left], pa.int64()),
            pa.array([None] * done + [self.paths[s] for s in slices], pa.list_(pa.int64())),
            pa.array([None] * done + [self.words[s] for s in slices], pa.list_(pa.int64())),
            pa.array([part] * (done + left), pa.int32()),
        ]
        return pa.RecordBatch.from_arrays(arrays, [*_NODE, "key", "parent_key", "path", "words", "part"])


def _lists(column: pa.ListArray) -> list[bytes]:
    ends, values = column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False).astype(np.int64)
    return [values[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:])]


def _sorted_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The forest of one partition of (path, words, n, least, ids), sorted by path."""
    items: list[tuple] = []
    listed = None
    for batch in batches:
        for path, words, n, least, ids in zip(*map(_lists, batch.columns[:2]), *(c.to_pylist() for c in batch.columns[2:])):
            if items and items[-1][0] == path:
                listed.update(f",{ids}".encode())
                last = items.pop()
                n, least = n + last[2], min(least, last[3])
            else:
                listed = hashlib.sha256(ids.encode())
            items.append((path, words, n, least, 0, 0, 0, listed.hexdigest()))
    if items:
        yield _Forest(items, last=False, keyed=False).rows(TaskContext.get().partitionId())


def _merged_forests(table: pa.Table) -> pa.Table:
    """The forest of open nodes from neighbouring partitions; ``last`` marks the last."""
    table = table.combine_chunks()
    last = table["last"][0].as_py()
    part = table["part"][0].as_py() // FAN_IN
    paths, words = (_lists(table[c].chunk(0)) for c in ("path", "words"))
    rest = (table[c].to_pylist() for c in ("n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens", "ends_sha256"))
    merged: dict[bytes, _Group] = {}
    for path, own_words, n, least, children, leaves, saved, ends in zip(paths, words, *rest):
        node = merged.setdefault(path, _Group(0, 0, 0, 0))
        node.take(n, least, children, leaves, saved)
        node.ends, node.item = node.ends or ends, own_words
    items = [
        (path, node.item, node.n, node.least, node.children, node.leaves, node.saved, node.ends)
        for path, node in sorted(merged.items(), key=lambda i: np.frombuffer(i[0], np.int64).tolist())
    ]
    return pa.Table.from_batches([_Forest(items, last, keyed=True).rows(part)])


def _paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(path, words, n, least, ids): equal conversations by ranges of their ids."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", F.xxhash64(role, text).alias("code"), F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words")).alias("entry"),
    )
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.union(ids.select("conv_id", F.lit(None).cast(rows.schema["entry"].dataType)))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("turns"))
    equal = whole.groupBy(
        F.col("turns.code").alias("path"), F.col("turns.words").alias("words"), F.floor(F.col("conv_id") / ID_RANGE).alias("range")
    ).agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    return equal.select(
        "path", "words", F.size("ids").cast("long").alias("n"), F.col("ids")[0].alias("least"),
        F.array_join(F.col("ids").cast("array<string>"), ",").alias("ids"), "range",
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns in ``turns``.

    ``turns`` needs whole-number ``conv_id``, and ``turn``, ``role`` and ``text``;
    other columns are ignored.  Turns are taken in the order of ``turn``, NULL first,
    equal numbers by their hash; a null role or text is empty.  ``conversations``
    may list ids in ``conv_id`` that count as well, even without turns.  Rows without
    a ``conv_id`` are left out, and no conversations give no rows.

    Returns per node: ``conv_id``, its smallest member; ``depth``, its number of
    turns; ``parent_conv_id``, its parent's smallest member (NULL for the root);
    ``n_convs``, its members; ``n_children``; ``n_leaves``, the childless nodes at or
    below it; ``saved_tokens``, the words at or below it that members repeat; and
    ``ends_sha256``, the digest of the sorted ids that end there.  Turns are compared
    by a 64-bit hash of role and text.  One conversation's turns pass through one task,
    as two numbers each.
    """
    with temporary(turns.sparkSession):
        paths = materialize(_paths(turns, conversations), "conversation-paths")
        ordered = paths.repartitionByRange("path").sortWithinPartitions("path", "range").drop("range")
        grown = materialize(ordered.mapInArrow(_sorted_conversations, _SCHEMA), "conversation-forests")
        done = [grown.where("path is null")]
        parts = grown.agg(F.max("part")).first()[0]
        last = parts is None
        while not last:
            parts //= FAN_IN
            last = parts == 0
            near = grown.where("path is not null").withColumn("last", F.lit(last)).groupBy(F.floor(F.col("part") / FAN_IN))
            grown = materialize(near.applyInArrow(_merged_forests, _SCHEMA), "conversation-forests")
            done.append(grown.where("path is null"))
        nodes = reduce(DataFrame.union, done)
        late = reduce(DataFrame.union, done[1:] or done).where("key is not null")
        late = late.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("found"))
        parted = nodes.where("parent_key is not null").join(late, "parent_key", "left").withColumn("parent_conv_id", F.col("found"))
        return materialize(
            nodes.where("parent_key is null").select(*_NODE).union(parted.select(*_NODE)), "conversation-trie", result=True
        )
