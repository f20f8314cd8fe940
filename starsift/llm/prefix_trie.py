"""A trie of conversations: which openings they share, and what storing each opening once would save.

Conversations become paths of turn digests.  Equal paths are counted first, then all paths are sorted and cut into shards, so
that each shard holds a contiguous part of the trie whatever opening is common.  A shard numbers its turns densely and packs
its part into a double array: the child of a node by turn ``t`` lies at ``base[node] + t``, where ``check`` names the node.  Only the nodes on a shard's
first and last path can also lie in other shards; their aggregates are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.llm.tables import in_batches, keep, rows_in

DIGEST = 16
#: Turns packed into one double array; a partition with more holds several shards.
SHARD_TURNS = 1 << 17
#: Places tried at once for the children of a node.
WINDOW = 1024

NODES = pa.schema([("node", pa.string()), ("parent", pa.string()), ("opening", pa.string()), ("depth", pa.int64()), ("conv_id", pa.int64()),
                   ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
                   ("size", pa.int64()), ("saved_bytes", pa.int64()), ("shared", pa.bool_())])
ENDS = pa.schema([("node", pa.string()), ("ends_sha256", pa.string())])
ROOT = hashlib.md5(b"").hexdigest()


class DoubleArray:
    """A trie over sequences of positive numbers, packed into ``base`` and ``check``; its root is node 0."""

    def __init__(self, paths: list[list[int]]):
        """``paths`` are distinct, and those that share a beginning lie together."""
        self.base, self.check = np.zeros(WINDOW, np.int64), np.full(WINDOW, -1, np.int64)
        self.check[0] = 0
        self.nodes, self.free = [0], 1
        parts = [(0, 0, len(paths), 0)]
        for node, first, last, depth in parts:  # grows while it is read: parents before children
            if len(paths[first]) == depth:
                first += 1
            starts = [n for n in range(first, last) if n == first or paths[n][depth] != paths[n - 1][depth]]
            if not starts:
                continue
            turns = np.array([paths[n][depth] for n in starts])
            self.base[node] = self.fit(np.sort(turns))
            places = (self.base[node] + turns).tolist()
            self.check[places] = node
            self.nodes += places
            parts += [(place, a, b, depth + 1) for place, a, b in zip(places, starts, [*starts[1:], last])]

    def fit(self, turns: np.ndarray) -> int:
        """The first base that puts all ``turns`` on free places."""
        while self.free < len(self.check) and self.check[self.free] >= 0:
            self.free += 1
        at = self.free
        while True:
            reach = at + WINDOW + int(turns[-1] - turns[0])
            if reach >= len(self.check):
                more = max(reach + 1 - len(self.check), len(self.check))
                self.base = np.append(self.base, np.zeros(more, np.int64))
                self.check = np.append(self.check, np.full(more, -1, np.int64))
            places = at + np.flatnonzero(self.check[at:at + WINDOW] < 0)
            for turn in turns[1:]:
                if not len(places):
                    break
                places = places[self.check[places + (turn - turns[0])] < 0]
            if len(places):
                return int(places[0] - turns[0])
            at += WINDOW

    def walk(self, path: list[int]) -> Iterator[int]:
        """The nodes along ``path``, from the root's child on, as far as the trie has them."""
        node = 0
        for turn in path:
            place = int(self.base[node]) + turn
            if not 0 < place < len(self.check) or self.check[place] != node:
                return
            yield (node := place)


def shard_nodes(rows: list[tuple[bytes, list[int], int, int]]) -> Iterator[tuple]:
    """The nodes of one shard: sorted rows of path, bytes of each turn, conversations with that path and the least of their ids.

    A node that other shards may hold too is ``shared``: its numbers cover this shard's conversations, without shared nodes below it.
    """
    numbers: dict[bytes, int] = {}
    paths = [[numbers.setdefault(path[at:at + DIGEST], len(numbers) + 1) for at in range(0, len(path), DIGEST)] for path, *_ in rows]
    trie = DoubleArray(paths)
    names, openings, about = {0: ROOT}, {}, {0: (0, 0)}
    members, least = dict.fromkeys(trie.nodes, 0), {}
    for (path, sizes, n_convs, conv_id), turns in zip(rows, paths):
        digest, top = hashlib.md5(), None
        for depth, node in enumerate(trie.walk(turns)):
            digest.update(path[depth * DIGEST:(depth + 1) * DIGEST])
            if node not in names:
                names[node], about[node] = digest.copy().hexdigest(), (depth + 1, sizes[depth])
                openings[node] = names[node] if top is None else top
            top = openings[node]
            members[node] += n_convs
            least[node] = min(conv_id, least.get(node, conv_id))
    shared = {0, *trie.walk(paths[0]), *trie.walk(paths[-1])}
    children, leaves, saved = (dict.fromkeys(trie.nodes, 0) for _ in range(3))
    for node in reversed(trie.nodes[1:]):
        parent, (depth, size) = int(trie.check[node]), about[node]
        if node not in shared:
            saved[node] += (members[node] - 1) * size
            leaves[node] = leaves[node] or 1
            children[parent] += 1
            leaves[parent] += leaves[node]
            saved[parent] += saved[node]
        yield (names[node], names[parent], openings[node], depth, least[node], None if parent in shared else least[parent], members[node],
               children[node], leaves[node], size, saved[node], node in shared)


def merge_shared(parts: pd.DataFrame) -> pd.DataFrame:
    """Complete nodes from the parts that shards hold of them; ``parts`` has all shared nodes below one opening turn."""
    merged = parts.groupby("node", as_index=False).agg({
        "parent": "first", "opening": "first", "depth": "first", "conv_id": "min", "parent_conv_id": "first", "n_convs": "sum", "n_children": "sum",
        "n_leaves": "sum", "size": "first", "saved_bytes": "sum", "shared": "first"}).sort_values("depth", ascending=False)
    nodes = {row["node"]: row for row in merged.to_dict("records")}
    for row in nodes.values():
        row["saved_bytes"] += (row["n_convs"] - 1) * row["size"]
        row["n_leaves"] = row["n_leaves"] or 1
        if parent := nodes.get(row["parent"]):
            row["parent_conv_id"] = parent["conv_id"]
            parent["n_children"] += 1
            parent["n_leaves"] += row["n_leaves"]
            parent["saved_bytes"] += row["saved_bytes"]
    found = pd.DataFrame(nodes.values(), columns=NODES.names)
    return found.astype({"parent_conv_id": "Int64"})


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """conv_id, path (a digest of 16 bytes per turn, in order) and sizes (bytes of each text) of every conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct(F.col("turn").cast("long").alias("turn"), role.alias("role"), F.md5(F.concat(F.md5(role), text)).alias("digest"),
                    F.octet_length(text).cast("long").alias("size"))
    found = turns.select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("turn"))
    if conversations is not None:
        found = found.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.lit(None).alias("turn")))
    return found.filter("conv_id IS NOT NULL").groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns")) \
        .select("conv_id", F.unhex(F.array_join("turns.digest", "")).alias("path"), F.col("turns.size").alias("sizes"))


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of all conversations, and the node where each conversation ends.

    ``turns`` has conv_id, turn, role and text (other columns are ignored); turns are taken by number, those without one first, and equal
    numbers by role and a digest of the text.  ``conversations`` (conv_id) may name conversations without turns, which end at the root.

    Nodes: ``node`` and ``parent`` (digests of the paths), ``depth``, ``conv_id`` and ``parent_conv_id`` (the least conversation through the node and
    through its parent), ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes below or at it) and ``saved_bytes``, what storing each shared
    text once saves at and below it.  Ends: ``conv_id``, ``node``.

    A null role or text is empty.  Turns without a conv_id are left out.  Repeated rows are turns of their own.  Without conversations
    there are no nodes.  A task holds the digests of one shard, whose size is fixed but for its longest conversation.
    """
    paths = keep(conversation_paths(turns, conversations), "conversation-paths")
    distinct = keep(paths.groupBy("path").agg(F.first("sizes").alias("sizes"), F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")), "distinct-paths")

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        rows, held = [], 0
        for row in rows_in(batches):
            rows.append(row)
            held += len(row[1])
            if held >= SHARD_TURNS:
                yield from shard_nodes(rows)
                rows, held = [], 0
        if rows:
            yield from shard_nodes(rows)

    parts = keep(distinct.filter(F.octet_length("path") > 0).repartitionByRange("path").sortWithinPartitions("path")
                 .mapInArrow(lambda batches: in_batches(shards(batches), NODES), from_arrow_schema(NODES)), "trie-parts")
    merged = keep(parts.filter("shared").groupBy("opening").applyInPandas(merge_shared, from_arrow_schema(NODES)), "trie-shared")
    above = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    whole = parts.filter("NOT shared").join(above, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")) \
        .select(*NODES.names).unionByName(merged)
    tops = whole.filter("depth = 1").agg(F.count(F.lit(1)).alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("saved_bytes"))
    root = distinct.agg(F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")).filter("n_convs > 0").crossJoin(tops).select(
        F.lit(ROOT).alias("node"), F.lit(None).cast("string").alias("parent"), F.lit(0).cast("long").alias("depth"), "conv_id",
        F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", "n_children", F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
        F.coalesce("saved_bytes", F.lit(0)).alias("saved_bytes"))
    first = distinct.agg(F.min("conv_id").alias("first"))
    nodes = whole.crossJoin(first).withColumn("parent_conv_id", F.when(F.col("depth") == 1, F.col("first")).otherwise(F.col("parent_conv_id"))) \
        .select(*root.columns).unionByName(root)
    return nodes, paths.select("conv_id", F.md5("path").alias("node"))


def digest_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids of the conversations that end at each node, ascending and joined by commas.

    Ids are joined in runs of up to 1,024 first; the runs of a node then stream through the digest in order.
    """
    runs = ends.groupBy("node", F.shiftright("conv_id", 10).alias("run")).agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digests(batches):
        for node, found in groupby(rows_in(batches), key=lambda row: row[0]):
            digest, between = hashlib.sha256(), ""
            for _, ids in found:
                digest.update(f"{between}{ids}".encode())
                between = ","
            yield node, digest.hexdigest()

    return runs.repartition("node").sortWithinPartitions("node", "run").select("node", "ids") \
        .mapInArrow(lambda batches: in_batches(digests(batches), ENDS), from_arrow_schema(ENDS))


def describe_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``build_trie`` with a digest of the conversations that end there."""
    nodes, ends = build_trie(turns, conversations)
    return nodes.join(digest_ends(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
