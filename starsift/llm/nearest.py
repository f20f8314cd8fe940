"""Approximate nearest neighbours by an inverted multi-index.

The two halves of every vector are quantised separately, so ``2 k`` centroids address ``k * k`` cells.  A query
visits centroid pairs in the order of their summed distance, taken from a heap, until the visited cells
hold enough entries; entries of visited cells are ranked by their exact cosine.  How many entries are
enough is set by an audit against brute force on a sample.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.llm.tables import keep, read
from starsift.llm.vectors import cosines, matrix, unit, usable

#: Centroids per half: at least so many, and more on large tables, so that a cell holds about CELL_ROWS entries.
CENTROIDS, CELL_ROWS = 32, 64
#: Sampled vectors that each centroid needs.
POINTS = 64
#: Vectors that the centroids and the audit are drawn from; the index itself holds every row.
SAMPLE = 20_000
AUDIT_QUERIES = 500
TARGET_RECALL = 0.97
#: Entries and queries that meet in one task at most, on average.
PART_ROWS = 50_000
SEED = 42


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances up to a constant per point."""
    return (centroids * centroids).sum(axis=1) - 2 * points @ centroids.T


def k_means(points: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    centroids = points[np.random.default_rng(SEED).choice(len(points), min(k, len(points)), replace=False)]
    for _ in range(rounds):
        nearest = squared_distances(points, centroids).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.zeros_like(centroids)
        np.add.at(sums, nearest, points)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


class MultiIndex:
    """Centroids of both halves, entries per cell, and the share of entries that a query visits."""

    def __init__(self, left: np.ndarray, right: np.ndarray):
        self.left, self.right = left, right
        self.sizes, self.share = np.zeros((len(left), len(right)), np.int64), 1.0

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = vectors.shape[1] // 2
        return squared_distances(vectors[:, :half], self.left), squared_distances(vectors[:, half:], self.right)

    def cells(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left, right = self.distances(vectors)
        return left.argmin(axis=1), right.argmin(axis=1)

    def visit(self, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
        """Cells by rising sum of the distances to their two centroids."""
        rows, columns = np.argsort(left), np.argsort(right)
        heap, reached = [(left[rows[0]] + right[columns[0]], 0, 0)], np.zeros(len(rows), np.int64)
        while heap:
            _, i, j = heapq.heappop(heap)
            yield int(rows[i]), int(columns[j])
            reached[i] = j + 1
            if j + 1 < len(columns) and (i == 0 or reached[i - 1] > j + 1):
                heapq.heappush(heap, (left[rows[i]] + right[columns[j + 1]], i, j + 1))
            if i + 1 < len(rows) and reached[i + 1] == j:
                heapq.heappush(heap, (left[rows[i + 1]] + right[columns[j]], i + 1, j))

    def visited(self, vectors: np.ndarray) -> np.ndarray:
        """For each vector, the cells it visits, as a boolean cube."""
        wanted, out = self.share * self.sizes.sum(), np.zeros((len(vectors), *self.sizes.shape), bool)
        for own, left, right in zip(out, *self.distances(vectors)):
            held = 0
            for cell in self.visit(left, right):
                own[cell] = True
                held += self.sizes[cell]
                if held >= wanted:
                    break
        return out


def centroids_for(rows: int, sample: int = SAMPLE) -> int:
    """Centroids per half for an index of ``rows`` entries."""
    return max(CENTROIDS, min(int((rows / CELL_ROWS) ** 0.5), sample // POINTS))


def fit_index(sample: np.ndarray, neighbours: int, centroids: int = CENTROIDS, recall: float = TARGET_RECALL) -> MultiIndex:
    """Centroids from unit vectors, and the share of entries to visit for ``recall`` of the true neighbours in the sample.

    The audited queries are drawn from the whole sample, whose order may follow the vectors.
    """
    half = sample.shape[1] // 2
    index = MultiIndex(k_means(sample[:, :half], centroids), k_means(sample[:, half:], centroids))
    row, column = index.cells(sample)
    np.add.at(index.sizes, (row, column), 1)
    needed = []
    for query in np.random.default_rng(SEED).permutation(len(sample))[:AUDIT_QUERIES]:
        near = np.argsort(-(sample @ sample[query]), kind="stable")
        near = near[near != query][:neighbours]
        held, after = 0, {}
        for cell in index.visit(*(d[0] for d in index.distances(sample[query:query + 1]))):
            held += index.sizes[cell]
            after[cell] = held
        needed += [after[row[n], column[n]] for n in near]
    if needed:
        index.share = float(np.quantile(needed, recall, method="higher")) / len(sample)
    return index


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, neighbours: int = 5, centroids: int | None = None, recall: float = TARGET_RECALL,
                       sample: int = SAMPLE, part_rows: int = PART_ROWS) -> DataFrame:
    """For each row of ``queries``, its nearest rows of ``vectors`` (both vec_id, embedding) by cosine.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``; equal scores rank by smaller vec_id, and a row is
    never its own neighbour.  Vectors without a direction take no part.  Fewer candidates than
    ``neighbours`` are all returned.  Of rows with the same vec_id, the one with the greatest vector counts.
    ``centroids`` follows the number of rows unless it is given.

    Of identical vectors, only the ``neighbours + 1`` with the smallest ids can be among the nearest, so the
    index holds no more of them and a very common vector fills no task.
    """

    def one_per_id(rows: DataFrame) -> DataFrame:
        rows = rows.filter(usable() & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
        return rows.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))

    usable_rows = one_per_id(vectors)
    for salt in (F.pmod(F.xxhash64("vec_id"), F.lit(64)), F.lit(0)):
        copies = Window.partitionBy("embedding", "salt").orderBy("vec_id")
        usable_rows = usable_rows.withColumn("salt", salt).withColumn("copy", F.row_number().over(copies)).filter(F.col("copy") <= neighbours + 1)
    entries = keep(usable_rows.select("vec_id", "embedding"), "vectors")
    total = entries.count()
    empty = entries.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    if not total:
        return empty
    drawn = entries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(total)) < sample).select("embedding").toArrow().column(0)
    index = fit_index(unit(matrix(drawn if len(drawn) else entries.select("embedding").limit(sample).toArrow().column(0))), neighbours,
                      centroids or centroids_for(total, sample), recall)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, column = index.cells(unit(matrix(batch.column(1)))) if batch.num_rows else ([], [])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(row, pa.int32()), pa.array(column, pa.int32())], names=["vec_id", "embedding", "i", "j"])

    placed = keep(entries.mapInArrow(place, "vec_id long, embedding array<double>, i int, j int"), "index")
    index.sizes[:] = 0
    for cell in placed.groupBy("i", "j").count().collect():  # one number per cell
        index.sizes[cell.i, cell.j] = cell["count"]

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                seen = index.visited(unit(matrix(part.column(1))))
                query, i = np.nonzero(seen.any(axis=2))
                cells = pa.array([np.flatnonzero(x) for x in seen[query, i]], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(query)), part.column(1).take(pa.array(query)), pa.array(i, pa.int32()), cells],
                                                 names=["query_id", "query", "i", "cells"])

    asked = one_per_id(queries)
    blocks = max(1, -(-asked.count() // part_rows))
    routed = asked.mapInArrow(route, "query_id long, query array<double>, i int, cells array<int>")
    # Rows of cells with many entries are split; each part meets every block of queries that visit the row.
    split = F.create_map(*[F.lit(int(x)) for i, n in enumerate(index.sizes.sum(axis=1)) for x in (i, max(1, -(-n // part_rows)))])
    numbers = lambda n: F.explode(F.sequence(F.lit(0), n.cast("int") - 1))
    routed = routed.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")).withColumn("part", numbers(split[F.col("i")]))
    placed = placed.withColumn("part", F.pmod(F.xxhash64("vec_id"), split[F.col("i")]).cast("int")).withColumn("block", numbers(F.lit(blocks)))

    def rank(_, left: pa.Table, right: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if left.num_rows and right.num_rows:
            ids, entry, column = left["vec_id"].to_numpy(), matrix(left["embedding"]), left["j"].to_numpy()
            normal = unit(entry)
            for at in range(0, right.num_rows, 256):
                part = right.slice(at, 256)
                query_ids, query = part["query_id"].to_numpy(), matrix(part["query"])
                open_cells = np.zeros((len(query), index.sizes.shape[1]), bool)
                open_cells[np.repeat(np.arange(len(query)), [len(x) for x in part["cells"]]), part["cells"].combine_chunks().flatten().to_numpy()] = True
                score = np.where(open_cells[:, column] & (ids != query_ids[:, None]), unit(query) @ normal.T, -np.inf)
                least = np.partition(score, -neighbours, axis=1)[:, -neighbours] if score.shape[1] > neighbours else np.full(len(score), -2.0)
                q, e = np.nonzero(score >= np.maximum(least, -2.0)[:, None] - 1e-9)
                exact = cosines(query[q], entry[e])
                order = np.lexsort((ids[e], -exact, q))
                q, e, exact = q[order], e[order], exact[order]
                best = np.arange(len(q)) - np.searchsorted(q, q) < neighbours
                found.append((query_ids[q[best]], ids[e[best]], exact[best]))
        return pa.table([np.concatenate(x) for x in zip(*found)], names=["query_id", "vec_id", "score"])

    keys = ("i", "part", "block")
    near = placed.groupBy(*keys).cogroup(routed.groupBy(*keys)).applyInArrow(rank, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= neighbours).select("query_id", "rank", "vec_id", "score")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all others."""
    vectors = read(spark, folder, "embeddings", "vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0))
