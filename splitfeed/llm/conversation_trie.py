"""A trie of conversations: which of them begin alike, for how long, and what sharing would save.

Every task inserts its conversations into a z-fast trie, where only branches and ends are nodes. A node
is found by the hash of one prefix, its handle, whose length is the number with the most trailing zero
bits on the node's edge. A binary search over those lengths therefore finds where a conversation leaves the trie in few
look-ups. The tries of all tasks then unfold into one row per turn and merge by the prefix they stand for.

Only digests of turns are gathered per conversation, in segments of bounded length: a segment is
inserted below the node that the earlier ones lead to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .components import stored

#: Turns in a segment.
SEGMENT = 1024
#: Prefixes that a task holds before it passes its trie on and begins another.
HELD = 1_000_000
#: Bytes of listed ids that are hashed at a time.
LISTED = 1 << 16
ROOT = bytes(16)


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id, place, role, text`` with turns numbered from 0 by turn (null first), role and text.

    Null roles and texts are empty. Turns without a conversation id are left out. Turns are dealt out by
    their order, not by conversation, so one conversation may hold most of them.
    """
    turns = conversations.filter("conv_id is not null").select(
        "conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    ranged = stored(turns.repartitionByRange("conv_id", "turn", "role", "text").withColumn("part", F.spark_partition_id()))
    sizes = ranged.groupBy("conv_id", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("conv_id").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # Each part can go on with only one conversation of an earlier part.
    later = sizes.withColumn("before", F.sum("n").over(before)).filter("before > 0").drop("n")
    place = F.row_number().over(Window.partitionBy("conv_id", "part").orderBy(F.asc_nulls_first("turn"), "role", "text")) - 1
    return ranged.withColumn("place", place).join(F.broadcast(later), ["conv_id", "part"], "left").select(
        "conv_id", (F.col("place") + F.coalesce("before", F.lit(0))).alias("place"), "role", "text")


def fattest(low: int, high: int) -> int:
    """The number above ``low`` and up to ``high`` with the most trailing zero bits."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class _Node:
    """The edge from depth ``low`` to ``high`` of a path, and what is counted for those who end here or below."""

    __slots__ = ("parent", "low", "high", "path", "children", "n", "first", "skipped", "leaves")

    def __init__(self, parent, low, high, path):
        self.parent, self.low, self.high, self.path, self.children = parent, low, high, path, {}
        self.n, self.first, self.skipped, self.leaves = 0, None, 0, 0

    def add(self, n: int, first: tuple, skipped: int, leaves: int) -> None:
        self.n, self.skipped, self.leaves = self.n + n, self.skipped + skipped, self.leaves + leaves
        self.first = first if self.first is None else min(self.first, first)


class ZFastTrie:
    """A compacted trie of paths. ``path[0][i]`` names the prefix of length i, ``path[1][i]`` is its size in bytes."""

    def __init__(self, depth: int, path: tuple):
        self.depth, self.root, self.handles = depth, _Node(None, 0, 0, path), {}

    def _exit(self, names: list) -> _Node:
        """The deepest node whose handle the path shares, found by a binary search over lengths."""
        node, low, high = self.root, 0, len(names) - 1
        while low < high:
            length = fattest(low, high)
            hit = self.handles.get(names[length])
            if hit is None:
                high = length - 1
            elif hit.high < len(names) and names[hit.high] == hit.path[0][hit.high]:
                node, low = hit, hit.high
            else:
                return hit
        return node

    def _hang(self, node: _Node) -> None:
        node.parent.children[node.path[0][node.low + 1]] = node
        self.handles[node.path[0][fattest(node.low, node.high)]] = node

    def _insert(self, node: _Node, path: tuple) -> _Node:
        """The node where the path ends, made if need be; ``node`` is where it left the trie before this batch."""
        names, end = path[0], len(path[0]) - 1
        while node.parent and not (end > node.low and names[node.low + 1] == node.path[0][node.low + 1]):
            node = node.parent
        while True:
            shared, stop = node.low, min(end, node.high)
            while shared < stop:
                middle = (shared + stop + 1) // 2
                shared, stop = (middle, stop) if names[middle] == node.path[0][middle] else (shared, middle - 1)
            if shared < node.high:  # the path ends or branches off on this edge
                upper = _Node(node.parent, node.low, shared, node.path)
                del self.handles[node.path[0][fattest(node.low, node.high)]]
                node.parent, node.low = upper, shared
                self._hang(upper)
                self._hang(node)
                node = upper
            if end == node.high:
                return node
            below = node.children.get(names[node.high + 1])
            if below is None:
                leaf = _Node(node, node.high, end, path)
                self._hang(leaf)
                return leaf
            node = below

    def insert(self, batch: list[tuple]) -> None:
        """Insert paths with their counts: first find where each leaves the trie, then add them node by node."""
        leaving: dict = {}
        for path, counts in batch:
            leaving.setdefault(self._exit(path[0]), []).append((path, counts))
        for node, paths in leaving.items():
            for path, counts in paths:
                self._insert(node, path).add(*counts)

    def unfold(self) -> Iterator[tuple]:
        """A row for every prefix on every edge, with the counts of all paths through it."""
        nodes = [self.root]
        for node in nodes:
            nodes.extend(node.children.values())
        for node in reversed(nodes):
            if node.parent and node.n:
                node.parent.add(node.n, node.first, node.skipped, node.leaves)
            names, sizes = node.path
            for i in range(node.low + 1, node.high + 1):
                yield (names[i], names[i - 1], self.depth + i, sizes[i] - sizes[i - 1], sizes[i], node.n, *node.first, node.skipped, node.leaves)
        if not self.depth:
            yield ROOT, None, 0, 0, 0, self.root.n, *self.root.first, self.root.skipped, self.root.leaves


_NODE = ("node binary, parent binary, depth long, bytes long, path_bytes long, n long, owner long, "
         "owner_skips long, owner_top long, above long, skipped long, leaves long")
_ARROW = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.int64()) for c in _NODE.split(", ")])


def _name_prefixes(segment: dict) -> tuple[list, list]:
    """Names and sizes of all prefixes of a segment. A full segment is named like the start of the next."""
    start, turns = segment["start"], segment["turns"]
    names, sizes = [start], [segment["before"]]
    for turn in turns:
        names.append(hashlib.md5(names[-1] + turn["digest"]).digest())
        sizes.append(sizes[-1] + turn["bytes"])
    if segment["full"]:
        names[-1] = _next_start(start, hashlib.md5(b"".join(t["digest"] for t in turns)).digest())
    return names, sizes


def _next_start(start: bytes, segment: bytes) -> bytes:
    return hashlib.md5(b"next" + start + segment).digest()


def _in_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 10_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of ``_NODE`` from segments, and how much each holds for the conversation that owns it."""

    def rows() -> Iterator[tuple]:
        tries, held = {}, 0
        for batch in batches:
            new: dict = {}
            for s in batch.to_pylist():
                path = _name_prefixes(s)
                first = (s["conv_id"], s["skipped"], s["top"], s["above"])
                new.setdefault((s["start"], s["depth"]), []).append((path, (1, first, s["skipped"], s["leaf"])))
                held += len(path[0])
            for start, paths in new.items():
                if start not in tries:
                    tries[start] = ZFastTrie(start[1], ([start[0]], [paths[0][0][1][0]]))
                tries[start].insert(paths)
            if held > HELD:
                yield from (row for trie in tries.values() for row in trie.unfold())
                tries, held = {}, 0
        yield from (row for trie in tries.values() for row in trie.unfold())

    yield from _in_batches(rows(), _ARROW)


def _merged(segments: DataFrame) -> DataFrame:
    """The nodes of all tasks' tries, merged by the prefix that they stand for."""
    same = ("parent", "depth", "bytes", "path_bytes")
    owner = F.min(F.struct("owner", "owner_skips", "owner_top", "above", *same)).alias("o")
    return segments.mapInArrow(_tries, _NODE).groupBy("node").agg(
        owner, *(F.sum(c).alias(c) for c in ("n", "skipped", "leaves"))).select("node", "o.*", "n", "skipped", "leaves")


def _segments(turns: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """``conv_id, depth, start, before, full, last, turns``: where in the trie each segment begins, and its digests."""
    digest = F.unhex(F.md5(F.concat(F.octet_length("role").cast("string"), F.lit(" "), F.col("role"), F.col("text"))))
    segments = stored(turns.select("conv_id", "place", digest.alias("digest"), F.octet_length("text").cast("long").alias("bytes"))
                      .groupBy("conv_id", F.floor(F.col("place") / size).alias("segment"))
                      .agg(F.array_sort(F.collect_list(F.struct("place", "digest", "bytes"))).alias("turns")))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(s["conv_id"], s["segment"], hashlib.md5(b"".join(t["digest"] for t in s["turns"])).digest(),
                     sum(t["bytes"] for t in s["turns"])) for s in batch.to_pylist()]
            yield from _in_batches(rows, pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("digest", pa.binary()), ("bytes", pa.int64())]))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            for conversation in (row for batch in batches for row in batch.to_pylist()):
                start, before = ROOT, 0
                for s in conversation["parts"]:
                    yield conversation["conv_id"], s["segment"], start, before, s is conversation["parts"][-1]
                    start, before = _next_start(start, s["digest"]), before + s["bytes"]
        yield from _in_batches(rows(), pa.schema([("conv_id", pa.int64()), ("segment", pa.int64()), ("start", pa.binary()), ("before", pa.int64()), ("last", pa.bool_())]))

    long = segments.filter("segment > 0").select("conv_id").distinct()
    parts = segments.join(long, "conv_id", "left_semi").mapInArrow(digests, "conv_id long, segment long, digest binary, bytes long")
    starts = (parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("segment", "digest", "bytes"))).alias("parts"))
              .mapInArrow(chain, "conv_id long, segment long, start binary, before long, last boolean"))
    silent = ids.join(segments.select("conv_id"), "conv_id", "left_anti").select("conv_id", F.lit(0).cast("long").alias("segment"), F.array().alias("turns"))
    return segments.unionByName(silent).join(starts, ["conv_id", "segment"], "left").select(
        "conv_id", (F.col("segment") * size).alias("depth"), (F.size("turns") == size).alias("full"), F.coalesce("start", F.lit(ROOT)).alias("start"), F.coalesce("before", F.lit(0)).alias("before"),
        F.coalesce("last", F.lit(True)).alias("last"), "turns")


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The prefix that is each whole conversation, and its size."""
    for batch in batches:
        rows = []
        for s in batch.to_pylist():
            names, sizes = _name_prefixes(s)
            rows.append((names[-1], s["conv_id"], sizes[-1]))
        yield from _in_batches(rows, pa.schema([("node", pa.binary()), ("conv_id", pa.int64()), ("bytes", pa.int64())]))


def _listed_hash(ends: DataFrame) -> DataFrame:
    """``node, ends_sha256``: the hash of the ascending ids, joined by commas, that end at each node.

    Ids are listed in pieces by tasks that each take a range of them; only pieces meet in one task per node.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            part, number, node, listed, size = TaskContext.get().partitionId(), 0, None, [], 0
            for batch in batches:
                for at, conversation in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                    if listed and (at != node or size > LISTED):
                        yield node, part, number, ",".join(listed)
                        listed, size, number = [], 0, number + 1
                    node = at
                    listed.append(str(conversation))
                    size += len(listed[-1])
            if listed:
                yield node, part, number, ",".join(listed)
        yield from _in_batches(rows(), pa.schema([("node", pa.binary()), ("part", pa.int64()), ("number", pa.int64()), ("ids", pa.string())]), 500)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> Iterator[tuple]:
            node = state = None
            for row in (row for batch in batches for row in batch.to_pylist()):
                if row["node"] != node:
                    if state:
                        yield node, state.hexdigest()
                    node, state = row["node"], hashlib.sha256(row["ids"].encode())
                else:
                    state.update(b"," + row["ids"].encode())
            if state:
                yield node, state.hexdigest()
        yield from _in_batches(rows(), pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))

    listed = (ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
              .mapInArrow(pieces, "node binary, part long, number long, ids string"))
    return (listed.repartition("node").sortWithinPartitions("node", "part", "number")
            .mapInArrow(digest, "node binary, ends_sha256 string"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None, segment: int = SEGMENT) -> DataFrame:
    """One row per distinct beginning of a conversation, from none of its turns to all.

    ``turns`` has ``conv_id, turn, role, text``; turns are alike if role and text are. ``conversations`` may name further
    ``conv_id`` that have no turns. Columns: ``conv_id``, the smallest id that begins so; ``depth``;
    ``parent_conv_id``, that of the beginning one turn shorter; ``n_convs`` and ``n_children``; ``n_leaves`` and
    ``saved_bytes`` of the whole subtree, where a turn's text is saved for all conversations but one; and ``ends_sha256``,
    the hash of the comma-joined ids of those that end here.

    Turns go by number, null first, then role and text; repeated rows are turns of their own; null roles and texts are
    empty; rows without a conversation id are left out; no conversations give no rows; other columns are not read.
    """
    placed = number_turns(turns)
    ids = (turns if conversations is None else conversations).select("conv_id").filter("conv_id is not null").distinct()
    segments = stored(_segments(placed, ids, segment))
    none = [F.lit(0).cast("long").alias(c) for c in ("skipped", "leaf", "top", "above")]
    nodes = stored(_merged(segments.select("*", *none)))
    ends = stored(segments.filter("last").mapInArrow(_ends, "node binary, conv_id long, bytes long"))
    children = stored(nodes.filter("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children")))

    # A conversation owns the beginnings for which it is the smallest: all from some depth on, or none. What
    # a subtree saves and its leaves are then sums over the conversations in it.
    owned = nodes.join(children, "node", "left").groupBy("owner").agg(
        F.min(F.struct("depth", (F.col("path_bytes") - F.col("bytes")).alias("skipped"), "parent")).alias("top"),
        F.max(F.struct("depth", F.col("n_children").isNull().cast("long").alias("leaf"))).alias("end"))
    above = nodes.select(F.col("node").alias("parent"), F.col("owner").alias("above"))
    owners = owned.select(F.col("owner").alias("conv_id"), "top.depth", "top.skipped", "top.parent", "end.leaf").join(above, "parent", "left")
    shares = ends.join(owners, "conv_id", "left").select(
        "conv_id", F.coalesce("skipped", "bytes").alias("skipped"), F.coalesce("leaf", F.lit(0)).alias("leaf"),
        F.coalesce("depth", F.lit(-1)).alias("top"), F.coalesce("above", F.lit(-1)).alias("above"))
    summed = _merged(segments.join(shares, "conv_id"))
    saved = F.col("skipped") - F.col("owner_skips") - (F.col("n") - 1) * (F.col("path_bytes") - F.col("bytes"))
    parent = F.when(F.col("depth") == 0, None).when(F.col("depth") == F.col("owner_top"), F.col("above")).otherwise(F.col("owner"))
    return summed.join(children, "node", "left").join(_listed_hash(ends), "node", "left").select(
        F.col("owner").alias("conv_id"), "depth", parent.alias("parent_conv_id"), F.col("n").alias("n_convs"),
        F.coalesce("n_children", F.lit(0)).alias("n_children"), F.col("leaves").alias("n_leaves"), saved.alias("saved_bytes"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
