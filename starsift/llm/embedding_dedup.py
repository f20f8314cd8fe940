"""Near-duplicate embeddings by hierarchical navigable small-world graphs.

Distinct vectors are dealt over shards and each shard builds one graph.  Every vector then searches its own
shard and those after it, so two shards meet once.  The beam is widened until an audit against brute force
finds no missed link; a query whose beam is full of links is compared with the whole shard.  Found pairs are
verified in double precision, counted and united where they are found; only counts and connecting links leave a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.components import connected_components
from starsift.llm.tables import keep, read
from starsift.llm.vectors import cosines, distinct_vectors, matrix, unit

THRESHOLD = 0.9
LINKS = 16
BEAM = 32
#: Vectors in one graph, on average.
SHARD_ROWS = 50_000
LEAST_SHARDS = 8
AUDIT_ROWS = 1024
BATCH = 512
#: Beam places or cosines, queries times width, held at once.
HELD = 1 << 22
#: Far above the rounding errors of cosines in single precision.
ROUNDING = 5e-6
SEED = 42


class Graph:
    """A layered graph over unit vectors; ``layers[l]`` holds each node's neighbours on layer l, -1 for none."""

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray] | None = None, start: int = 0, links: int = LINKS):
        self.vectors, self.start = np.ascontiguousarray(vectors, np.float32), start
        self.layers = layers if layers is not None else self._build(links)

    def _build(self, links: int) -> list[np.ndarray]:
        """Build from the sparsest layer down; nodes are inserted in growing batches that also see each other."""
        n = len(self.vectors)
        level = (-np.log(1 - np.random.default_rng(SEED).random(n)) / np.log(links)).astype(int)
        order = np.argsort(-level, kind="stable")
        self.start, self.layers = int(order[0]), []
        for layer in range(level.max(), -1, -1):
            width = links * 2 if layer == 0 else links
            near = np.full((n, width), -1, np.int32)
            members = order[:int((level >= layer).sum())]
            self.layers.insert(0, near)
            at = 1
            while at < len(members):
                batch = members[at:at + min(at, BATCH)]
                query = self.vectors[batch]
                found, score = self._beam(near, query, self._descend(query), 2 * links)
                among = query @ query.T
                np.fill_diagonal(among, -np.inf)
                most = min(links, len(batch) - 1)
                if most > 0:
                    own = np.argpartition(-among, most - 1, axis=1)[:, :most]
                    found, score = np.hstack([found, batch[own]]), np.hstack([score, np.take_along_axis(among, own, 1)])
                near[batch] = self._choose(found, score, width)
                self._link_back(near, batch, width)
                at += len(batch)
        return self.layers

    def _choose(self, found: np.ndarray, score: np.ndarray, width: int) -> np.ndarray:
        """Up to ``width`` candidates per row: first those closer to the node than to any chosen one, then the nearest others.

        The first kind keeps groups of near copies connected with the rest of the graph.
        """
        order = np.argsort(-score, axis=1, kind="stable")[:, :3 * width]
        found, score = np.take_along_axis(found, order, 1), np.take_along_axis(score, order, 1)
        points = self.vectors[found]
        among = points @ points.transpose(0, 2, 1)
        chosen, covered = np.zeros(found.shape, bool), np.full(found.shape, -np.inf, np.float32)
        for c in range(found.shape[1]):
            chosen[:, c] = (score[:, c] > covered[:, c]) & (chosen.sum(axis=1) < width // 2) & (score[:, c] > -np.inf)
            covered = np.where(chosen[:, c, None], np.maximum(covered, among[:, c]), covered)
        order = np.argsort(~chosen, axis=1, kind="stable")[:, :width]
        kept = np.where(np.take_along_axis(score, order, 1) > -np.inf, np.take_along_axis(found, order, 1), -1)
        return np.pad(kept, ((0, 0), (0, width - kept.shape[1])), constant_values=-1)

    def _link_back(self, near: np.ndarray, batch: np.ndarray, width: int) -> None:
        """Offer the new nodes to the neighbours they chose, which keep their best."""
        source, target = np.repeat(batch, width), near[batch].ravel()
        source, target = source[target >= 0], target[target >= 0]
        score = (self.vectors[source] * self.vectors[target]).sum(axis=1)
        order = np.lexsort((-score, target))
        source, target = source[order], target[order]
        nodes, first, place = np.unique(target, return_index=True, return_inverse=True)
        rank = np.arange(len(target)) - first[place]
        offered = np.full((len(nodes), width), -1)
        offered[place[rank < width], rank[rank < width]] = source[rank < width]
        for at in range(0, len(nodes), BATCH):
            node = nodes[at:at + BATCH]
            found = np.sort(np.hstack([near[node], offered[at:at + BATCH]]), axis=1)
            score = np.einsum("qd,qmd->qm", self.vectors[node], self.vectors[found])
            score[(found < 0) | np.pad(found[:, 1:] == found[:, :-1], ((0, 0), (1, 0)))] = -np.inf
            near[node] = self._choose(found, score, width)

    def _descend(self, query: np.ndarray) -> np.ndarray:
        """The node nearest to each query on the layers above the lowest, as the entry to that one."""
        entry = np.full(len(query), self.start)
        for near in self.layers[:0:-1]:
            entry = self._beam(near, query, entry, 4)[0][:, 0]
        return entry

    def _beam(self, near: np.ndarray, query: np.ndarray, entry: np.ndarray, beam: int, step: int = 4) -> tuple[np.ndarray, np.ndarray]:
        """Best ``beam`` nodes per query on one layer, best first; all queries advance together, ``step`` nodes at a time."""
        count = len(query)
        ids, score = np.zeros((count, beam), np.int64), np.full((count, beam), -np.inf, np.float32)
        ids[:, 0], score[:, 0] = entry, (query * self.vectors[entry]).sum(axis=1)
        todo, seen = score > -np.inf, np.zeros((count, len(self.vectors)), bool)
        seen[np.arange(count), entry] = True
        live = np.arange(count)
        while len(live):
            ahead = np.where(todo[live], score[live], -np.inf)
            picked = np.argpartition(-ahead, step - 1, axis=1)[:, :step] if beam > step else np.tile(np.arange(beam), (len(live), 1))
            valid = np.take_along_axis(ahead, picked, 1) > -np.inf
            todo[live[:, None], picked] = False
            new = np.where(valid[:, :, None], near[np.take_along_axis(ids[live], picked, 1)], -1).reshape(len(live), -1)
            new.sort(axis=1)
            fresh = (new >= 0) & ~seen[live[:, None], new]
            fresh[:, 1:] &= new[:, 1:] != new[:, :-1]
            row, column = np.nonzero(fresh)
            node = new[row, column]
            seen[live[row], node] = True
            more = np.full(new.shape, -np.inf, np.float32)
            more[row, column] = np.einsum("ij,ij->i", query[live[row]], self.vectors[node])
            every = np.hstack([score[live], more])
            best = np.argpartition(-every, beam - 1, axis=1)[:, :beam]
            ids[live] = np.take_along_axis(np.hstack([ids[live], new]), best, 1)
            score[live] = np.take_along_axis(every, best, 1)
            todo[live] = np.take_along_axis(np.hstack([todo[live], fresh]), best, 1)
            live = live[todo[live].any(axis=1)]
        order = np.argsort(-score, axis=1, kind="stable")
        return np.take_along_axis(ids, order, 1), np.take_along_axis(score, order, 1)

    def within(self, query: np.ndarray, least: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, node) of at least cosine ``least``, in parts.

        A query whose beam is full of them may have more, and is compared with all vectors.  That costs less than
        wider beams, which visit the same dense surroundings again and again.
        """
        dense = [np.arange(len(query))]
        if beam < len(self.vectors):
            dense, size = [], max(1, min(BATCH, HELD // beam))
            for at in range(0, len(query), size):
                part = query[at:at + size]
                ids, score = self._beam(self.layers[0], part, self._descend(part), beam)
                full = score[:, -1] >= least
                row, column = np.nonzero((score >= least) & ~full[:, None])
                yield at + row, ids[row, column]
                dense.append(at + np.flatnonzero(full))
        rest, size = np.concatenate([np.zeros(0, int), *dense]), max(1, HELD // len(self.vectors))
        for at in range(0, len(rest), size):
            row, node = np.nonzero(query[rest[at:at + size]] @ self.vectors.T >= least)
            yield rest[at + row], node


def audited_beam(graph: Graph, query: np.ndarray, least: float, beam: int = BEAM) -> int:
    """``beam``, doubled until a sample of queries misses no node that brute force finds."""
    sample = query[np.unique(np.linspace(0, len(query) - 1, AUDIT_ROWS).astype(int))]
    truth = np.concatenate([(part @ graph.vectors.T >= least + ROUNDING).sum(axis=1) for part in np.array_split(sample, -(-len(sample) // BATCH))])
    while beam < len(graph.vectors):
        found = sum(np.bincount(row, minlength=len(sample)) for row, _ in graph.within(sample, least, beam))
        if (found >= truth).all():
            break
        beam *= 2
    return beam


def unite(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` (each member's smallest fellow) after merging the groups that the pairs (a, b) connect."""
    while (apart := group[a] != group[b]).any():
        a, b = a[apart], b[apart]
        np.minimum.at(group, np.maximum(group[a], group[b]), np.minimum(group[a], group[b]))
        while ((further := group[group]) != group).any():
            group = further
    return group


def link_vectors(distinct: DataFrame, threshold: float = THRESHOLD, shard_rows: int = SHARD_ROWS, beam: int = BEAM) -> DataFrame:
    """Links between vectors with a cosine of at least ``threshold``, from rows ``node``, ``embedding``, ``copies``.

    Returns rows ``node``, ``fellow``, ``others``.  The links (node, fellow) connect what similar pairs connect, and
    ``others`` sums up to the copies of all vectors similar to the node.  A search returns at most one row for each
    vector it meets, so a large group of near copies is never written out as pairs.
    """
    total = distinct.count()
    shards = max(LEAST_SHARDS, -(-total // shard_rows))
    dealt = distinct.select("node", "embedding", "copies", F.pmod(F.xxhash64("node"), F.lit(shards)).cast("int").alias("shard"))

    def build(table: pa.Table) -> pa.Table:
        graph = Graph(unit(matrix(table["embedding"])))
        links = np.hstack(graph.layers)
        layers = pa.ListArray.from_arrays(np.arange(len(links) + 1, dtype=np.int32) * links.shape[1], links.ravel())
        return pa.table([*table.select(["shard", "node", "embedding", "copies"]).columns, pa.array(np.arange(table.num_rows), pa.int32()),
                         pa.array([graph.start] * table.num_rows, pa.int32()), layers], names=["shard", "node", "embedding", "copies", "place", "start", "layers"])

    graphs = keep(dealt.groupBy("shard").applyInArrow(
        build, "shard int, node long, embedding array<double>, copies long, place int, start int, layers array<int>"), "graphs")
    numbers = lambda first, last: F.explode(F.sequence(first, last))
    asked = dealt.select(F.col("node").alias("asker"), F.col("embedding").alias("query"), F.col("copies").alias("weight"), F.col("shard").alias("block"),
                         numbers("shard", F.lit(shards - 1)).alias("shard"))

    def search(key: tuple[pa.Scalar, ...], left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table([np.zeros(0, np.int64)] * 3, names=["node", "fellow", "others"])
        left = left.sort_by("place")
        node, vectors, copies, query = left["node"].to_numpy(), matrix(left["embedding"]), left["copies"].to_numpy(), matrix(right["query"])
        links = left["layers"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
        layers = [np.ascontiguousarray(x) for x in np.split(links, range(2 * LINKS, links.shape[1], LINKS), axis=1)]  # the lowest has twice as many
        weight, apart = right["weight"].to_numpy(), key[0] != key[1]
        graph, asked = Graph(unit(vectors), layers, left["start"][0].as_py()), unit(query).astype(np.float32)
        ids, least = np.concatenate([node, right["asker"].to_numpy()]), threshold - 2 * ROUNDING
        group, others = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        for rows, found in graph.within(asked, least, audited_beam(graph, asked, least, beam)):
            for at in range(0, len(rows), 65536):
                row, near = rows[at:at + 65536], found[at:at + 65536]
                similar = (cosines(query[row], vectors[near]) >= threshold) & (ids[len(node) + row] != node[near])
                row, near = row[similar], near[similar]
                np.add.at(others, len(node) + row, copies[near])
                if apart:  # these nodes don't search the shard of their askers
                    np.add.at(others, near, weight[row])
                group = unite(group, len(node) + row, near)
        linked = (ids != ids[group]) | (others > 0)
        return pa.table([ids[linked], ids[group][linked], others[linked]], names=["node", "fellow", "others"])

    replicated = graphs.withColumn("block", numbers(F.lit(0), "shard"))
    return replicated.groupBy("shard", "block").cogroup(asked.groupBy("shard", "block")).applyInArrow(search, "node long, fellow long, others long")


def group_similar_vectors(vectors: DataFrame, threshold: float = THRESHOLD, **options) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, embedding): ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows within ``threshold``, ``component_id`` is the smallest vec_id reachable over links,
    and ``kept`` marks the row that stands for its component.  Identical vectors are compared once and
    counted as often as they occur.  Vectors without a direction (null, all zeros, or with a null or
    non-finite component) link with nothing.  An empty table gives no rows.
    """
    rows = keep(vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")), "vectors")
    distinct = keep(distinct_vectors(rows, "vec_id").withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    links = keep(link_vectors(distinct, threshold, **options), "vector-links")
    counted = links.groupBy("node").agg(F.sum("others").alias("others"))
    nodes = (distinct.join(counted, "node", "left").join(connected_components(links.select(F.col("node").alias("a"), F.col("fellow").alias("b"))), "node", "left")
             .select("embedding", "first", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("root", "node").alias("root")))
    roots = nodes.groupBy("root").agg(F.min("first").alias("component_id"))
    found = nodes.join(roots, "root").select("embedding", "n_links", "component_id")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(found, "embedding", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                                                        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embedding vectors."""
    return group_similar_vectors(read(spark, folder, "embeddings", "vec_id", "embedding"))
