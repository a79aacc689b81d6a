"""The trie of conversations that begin alike, and what sharing their beginnings saves.

A node is a distinct sequence of first turns.  Every prefix of a conversation has a
128-bit key, the combined hashes of its turns and their places, so tries built apart
agree on their nodes:

1. Each task inserts its conversations, batch after batch, into a Z-fast trie.  It
   keeps only nodes where conversations part or end, hashed at their handle: the depth
   on the way from their parent that the highest power of two divides.  A binary
   search over such depths finds where a conversation leaves the trie.
2. The edges are expanded to one row per prefix, and the tasks' rows are summed by key.

The first pass gives every node its smallest conversation, its owner.  The part of a
conversation that it does not own is what it shares with smaller ids.  Everything else
about a subtree is a sum over its conversations, which a second pass collects.

Long conversations are cut into segments of ``SEGMENT`` turns, so that no row, group or
task holds a whole one.  Turns without a conversation id are left out.  Turns with equal
numbers are ordered by a hash of role and text.  A null role or text counts as empty.
"""

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plover.llm.ordered import in_chunks
from plover.session import cut_lineage

SEGMENT = 1024
HELD = 1 << 20  # prefixes that a task's trie holds before it is written out
_COLUMNS = ["x", "y", "up_x", "up_y", "depth", "before", "n_convs", "shared", "leaf", "owner"]
_NODES = ("x long, y long, up_x long, up_y long, depth long, before long, n_convs long, shared long, leaf long, "
          "owner struct<conv_id: long, shared: long, exit_depth: long, exit_owner: long>")


def fattest(a: int, b: int) -> int:
    """The number in ``(a, b]`` that the highest power of two divides."""
    return b & (-1 << ((a ^ b).bit_length() - 1))


class ZFastTrie:
    """Paths are lists of prefix keys; paths with the same first key share a root.

    Node ``i`` ends at ``depth[i]`` of ``paths[i]``, and its edge begins below ``start[i]``.
    """

    def __init__(self):
        self.paths, self.start, self.depth, self.up, self.ends = [], [], [], [], []
        self._roots, self._handles, self._edges = {}, {}, {}

    def _index(self, i: int) -> None:
        path, start, depth = self.paths[i], self.start[i], self.depth[i]
        self._handles[path[fattest(start, depth)]] = self._edges[path[start + 1]] = i

    def _add(self, path, start: int, depth: int, up: int | None) -> int:
        for column, value in zip((self.paths, self.start, self.depth, self.up, self.ends), (path, start, depth, up, []), strict=True):
            column.append(value)
        i = len(self.paths) - 1
        if up is None:
            self._roots[path[0]] = i
        else:
            self._index(i)
        return i

    def exit(self, path) -> tuple[int, int | None]:
        """The deepest node that lies on the path, and the edge below it on which the path goes on."""
        node, a, b = self._roots[path[0]], 0, len(path) - 1
        while a < b:
            middle = fattest(a, b)
            found = self._handles.get(path[middle])
            if found is None:
                b = middle - 1
            elif self.depth[found] < len(path) and path[self.depth[found]] == self.paths[found][self.depth[found]]:
                node, a = found, self.depth[found]
            else:
                return self.up[found], found
        return node, self._edges.get(path[a + 1]) if a < len(path) - 1 else None

    def insert(self, path, value) -> None:
        if path[0] not in self._roots:
            self._add(path, 0, 0, None)
        node, edge = self.exit(path)
        if edge is not None:
            other, low, high = self.paths[edge], self.start[edge] + 1, min(len(path) - 1, self.depth[edge])
            while low < high:
                middle = (low + high + 1) // 2
                low, high = (middle, high) if path[middle] == other[middle] else (low, middle - 1)
            node = self._add(other, self.start[edge], low, node)
            self.start[edge], self.up[edge] = low, node
            self._index(edge)
        if self.depth[node] < len(path) - 1:
            node = self._add(path, self.depth[node], len(path) - 1, node)
        self.ends[node].append(value)


class _Path(list):
    """The prefix keys of a segment, from none of its turns to all, with the place and the characters before each."""

    def __init__(self, segment):
        x, y = (np.bitwise_xor.accumulate(np.array([start, *steps], np.int64)).tolist() for start, steps in
                ((segment.x0, segment.xs), (segment.y0, segment.ys)))
        super().__init__(zip(x, y, strict=True))
        self.first, self.chars = segment.first, np.cumsum([segment.chars0, *segment.sizes]).tolist()


def _expanded(trie: ZFastTrie) -> pd.DataFrame:
    """One row per prefix in the trie, with the sums over the segments that pass it."""
    sums = [[len(ends), sum(s for s, _, _ in ends), sum(leaf for _, leaf, _ in ends),
             min((owner for _, _, owner in ends), key=_id, default=None)] for ends in trie.ends]
    rows = []
    for i in sorted(range(len(sums)), key=trie.depth.__getitem__, reverse=True):
        path, up = trie.paths[i], trie.up[i]
        if up is not None:
            above = sums[up]
            above[:] = *(a + b for a, b in zip(above[:3], sums[i][:3], strict=True)), min(filter(None, (above[3], sums[i][3])), key=_id)
        elif path.first == 0:
            rows.append((*path[0], *path[0], 0, 0, *sums[i]))
        rows += [(*path[d], *path[d - 1], path.first + d, path.chars[d - 1], *sums[i])
                 for d in range(trie.start[i] + 1, trie.depth[i] + 1)]
    return pd.DataFrame(rows, columns=_COLUMNS)


def _id(owner: dict) -> int:
    return owner["conv_id"]


def _nodes(batches):
    trie, held = ZFastTrie(), 0
    for batch in batches:
        for segment in batch.itertuples(index=False):
            path = _Path(segment)
            trie.insert(path, (segment.shared, segment.leaf, segment.owner))
            held += len(path)
            if held > HELD:
                yield _expanded(trie)
                trie, held = ZFastTrie(), 0
    yield _expanded(trie)


def _summed(segments: DataFrame) -> DataFrame:
    """Every node with the sums over the conversations below it; ``segments`` bring their conversation's values."""
    same = [F.any_value(c).alias(c) for c in ("up_x", "up_y", "depth", "before")]
    return segments.mapInPandas(_nodes, _NODES).groupBy("x", "y").agg(
        *same, *[F.sum(c).alias(c) for c in ("n_convs", "shared", "leaf")], F.min("owner").alias("owner"))


def _numbered(turns: DataFrame) -> DataFrame:
    """Hashed turns with their ``place`` in the conversation, from 0."""
    order = ["turn", "x", "y"]
    rows = in_chunks(turns.select(
        "conv_id", "turn", F.length("text").alias("size"), F.xxhash64("role", "text").alias("x"),
        F.xxhash64(F.lit(1), "text", "role").alias("y")), "conv_id", *order)
    earlier = Window.partitionBy("conv_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = rows.groupBy("conv_id", "chunk").agg(F.count("*").alias("n")).withColumn("before", F.sum("n").over(earlier))
    return rows.join(chunks.where("before is not null").drop("n"), ["conv_id", "chunk"], "left").withColumn(
        "place", F.row_number().over(Window.partitionBy("conv_id", "chunk").orderBy(*order)) - 1 + F.coalesce("before", F.lit(0)))


def _segments(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and started ``SEGMENT`` turns, at least one, with the prefix key where it begins."""
    step = F.struct("place", F.xxhash64("x", "y", "place").alias("x"), F.xxhash64("place", "y", "x").alias("y"), "size")
    found = (_numbered(turns).select("conv_id", step.alias("step")).groupBy("conv_id", F.floor(F.col("step.place") / SEGMENT).alias("segment"))
             .agg(F.sort_array(F.collect_list("step")).alias("steps"), F.bit_xor("step.x").alias("x"), F.bit_xor("step.y").alias("y"),
                  F.sum("step.size").alias("chars")))
    every = conversations.select(F.lit(0).cast("long").alias("segment"), F.col("conv_id").cast("long")).where("conv_id is not null").distinct()
    earlier = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    return every.join(found, ["conv_id", "segment"], "full").select(
        "conv_id", (F.col("segment") * SEGMENT).alias("first"),
        *[F.coalesce(f"steps.{c}", F.array().cast("array<long>")).alias(f"{c}s") for c in ("x", "y")],
        F.coalesce("steps.size", F.array().cast("array<int>")).alias("sizes"),
        F.coalesce(F.bit_xor("x").over(earlier), none).alias("x0"), F.coalesce(F.bit_xor("y").over(earlier), none).alias("y0"),
        F.coalesce(F.sum("chars").over(earlier), none).alias("chars0"),
        *[F.coalesce(c, none).alias(c) for c in ("x", "y", "chars")])


def _ends_sha256(batches):
    """Hash each node's ids, which come sorted in blocks that may span batches."""
    node, digest = None, None
    for batch in batches:
        rows = []
        for x, y, ids in zip(batch["x"], batch["y"], batch["ids"], strict=True):
            if (x, y) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                rows.append((*node, digest.hexdigest()))
            node, digest = (x, y), hashlib.sha256(ids.encode())
        yield pd.DataFrame(rows, columns=["x", "y", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["x", "y", "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns of ``turns`` (``conv_id, turn, role, text``), the empty one included.

    ``conversations`` (``conv_id``) may name further ones that have no turns.  Without any conversation there is no row.

    conv_id: the smallest conversation that begins so; with ``depth``, the number of turns, it names the node.
    parent_conv_id: the same for the sequence without its last turn, null for the empty one.
    n_convs, n_children, n_leaves: conversations that begin so, next turns, and sequences from here that nothing continues.
    saved_tokens: characters that need no second copy from the node's last turn on if shared turns are kept once.
    ends_sha256: SHA-256 of the ids of the conversations that end here, ascending and separated by commas.
    """
    filled = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "turn", *[
        F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    segments = cut_lineage(_segments(filled, turns if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))))
    unknown = F.lit(None).cast("long")
    first_pass = segments.withColumns({"shared": F.lit(0), "leaf": F.lit(0), "owner": F.struct(
        "conv_id", *[unknown.alias(c) for c in ("shared", "exit_depth", "exit_owner")])})
    nodes = cut_lineage(_summed(first_pass).withColumn("owner", F.col("owner.conv_id")))

    convs = segments.groupBy("conv_id").agg(
        F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"), F.sum("chars").alias("chars"), F.sum(F.size("xs")).alias("turns"))
    ends = convs.groupBy("x", "y").agg(F.count("*").alias("n_ends"), F.min("conv_id").alias("first_end"))
    leaves = nodes.join(ends.where("n_ends > 0"), ["x", "y"]).where("n_convs = n_ends").select(
        F.col("first_end").alias("conv_id"), F.lit(1).alias("leaf"))
    owned = nodes.groupBy(F.col("owner").alias("conv_id")).agg(F.min(F.struct("depth", "before", "up_x", "up_y")).alias("own"))
    leaving = convs.join(owned, "conv_id", "left").join(leaves, "conv_id", "left").select(
        "conv_id", F.coalesce("leaf", F.lit(0)).alias("leaf"), F.coalesce("own.before", "chars").alias("shared"),
        F.coalesce(F.col("own.depth") - 1, "turns").alias("exit_depth"), (F.col("own").isNotNull() & (F.col("own.depth") > 0)).alias("parts"),
        F.when(F.col("own").isNull(), F.col("x")).otherwise(F.col("own.up_x")).alias("x"),
        F.when(F.col("own").isNull(), F.col("y")).otherwise(F.col("own.up_y")).alias("y"))
    values = cut_lineage(leaving.join(nodes.select("x", "y", F.col("owner").alias("exit_owner")), ["x", "y"], "left"))

    second_pass = segments.join(values.select(
        "conv_id", "shared", "leaf", F.struct("conv_id", "shared", "exit_depth", "exit_owner").alias("owner")), "conv_id")
    parted = values.where("parts").groupBy("x", "y").agg(F.count("*").alias("n_parted"))
    blocks = convs.groupBy("x", "y", F.floor(F.col("conv_id") / 1000).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    hashes = blocks.repartition("x", "y").sortWithinPartitions("x", "y", "block").select("x", "y", "ids").mapInPandas(
        _ends_sha256, "x long, y long, ends_sha256 string")
    owner = F.col("owner")
    goes_on = F.coalesce(owner["conv_id"] != F.col("first_end"), F.lit(True)).cast("long")
    return _summed(second_pass).join(parted, ["x", "y"], "left").join(ends, ["x", "y"], "left").join(hashes, ["x", "y"], "left").select(
        owner["conv_id"].alias("conv_id"), "depth",
        F.when(F.col("depth") > 0, F.when(owner["exit_depth"] == F.col("depth") - 1, owner["exit_owner"]).otherwise(owner["conv_id"]))
        .alias("parent_conv_id"),
        "n_convs", (F.coalesce("n_parted", F.lit(0)) + goes_on).alias("n_children"), F.col("leaf").alias("n_leaves"),
        (F.col("shared") - owner["shared"] - (F.col("n_convs") - 1) * F.col("before")).alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
