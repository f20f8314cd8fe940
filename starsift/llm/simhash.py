"""Near-duplicate documents by SimHash fingerprints and their bit distance.

Fingerprints that differ in at most ``radius`` of 64 bits agree on at least two of ``radius + 2`` bit
blocks, so every pair within the radius meets in the bucket of some pair of blocks.  Within a bucket,
fingerprints are stored as vertical bit planes: one machine word holds the same bit of 64 fingerprints,
carry-save counters add up 64 distances at a time, and a block is given up once all of them exceed the
radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.components import connected_components
from starsift.llm.tables import keep, read

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
#: Fingerprints compared in one task; larger buckets are split into a grid of such cells.
CELL = 32768
QUERIES = 256
#: Bucket entries that one task compares, on average.
TASK = 1 << 17
ONES = np.uint64(0xFFFFFFFFFFFFFFFF)


def fingerprint(text: str, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of a text: bit i is set if it is set in over half the shingles' XXH64 values."""
    from xxhash import xxh64_digest

    words = text.encode("utf-8", "surrogatepass").lower().split()  # bytes: only A-Z change, only ASCII white space cuts
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - words_per_shingle + 1)
    starts, ends = starts[:n], ends[-n:]
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        hashes = b"".join([xxh64_digest(joined[s:e], SEED) for s, e in zip(starts[at:at + (1 << 16)].tolist(), ends[at:at + (1 << 16)].tolist())])
        counts += np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > n).tobytes(), "big", signed=True)


def with_fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (long) of every row of ``docs``; a null text has none of its words, so fingerprint 0."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py() or "", words_per_shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(compute, "doc_id long, fingerprint long")


def bit_planes(values: np.ndarray) -> np.ndarray:
    """Bit planes of unsigned 64-bit values: row i holds bit i of value 64 w + j at bit j (from the left) of word w."""
    bits = np.zeros((64, -(-len(values) // 64) * 64), np.uint8)
    bits[:, :len(values)] = np.unpackbits(values.astype(">u8").view(np.uint8)).reshape(-1, 64).T
    return np.packbits(bits, axis=1).view(">u8").astype(np.uint64)


def within(planes: np.ndarray, queries: np.ndarray, radius: int) -> np.ndarray:
    """For each query, words whose set bits mark the values at most ``radius`` bits away.

    Counters start at such a value that their carry out is the first distance beyond the radius.
    """
    digits = max(1, radius.bit_length())
    flip = np.where(np.unpackbits(queries.astype(">u8").view(np.uint8)).reshape(-1, 64).T, ONES, np.uint64(0))
    shape = (len(queries), planes.shape[1])
    count = [np.full(shape, ONES if (2 ** digits - 1 - radius) >> d & 1 else np.uint64(0)) for d in range(digits)]
    beyond = np.zeros(shape, np.uint64)
    for i in range(64):
        carry = planes[i] ^ flip[i][:, None]
        for d in range(digits):
            count[d], carry = count[d] ^ carry, count[d] & carry
        beyond |= carry
        if i % 8 == 7 and (beyond == ONES).all():
            break
    return ~beyond


def near_groups(values: np.ndarray, radius: int) -> np.ndarray:
    """For each of the distinct unsigned ``values``, the position of the first value it is linked to directly or through others.

    Grows one group at a time: each value is compared once, and a group of near copies is never expanded
    into its pairs.
    """
    planes, root = bit_planes(values), np.full(len(values), -1)
    for seed in range(len(values)):
        if root[seed] >= 0:
            continue
        root[seed], ahead = seed, [seed]
        while ahead:
            now, ahead = ahead[:QUERIES], ahead[QUERIES:]
            near = np.bitwise_or.reduce(within(planes, values[now], radius), axis=0)
            near = np.flatnonzero(np.unpackbits(near.astype(">u8").view(np.uint8))[:len(values)])
            new = near[root[near] < 0]
            root[new] = seed
            ahead += new.tolist()
    return root


def link_fingerprints(distinct: DataFrame, radius: int = RADIUS, cell: int = CELL) -> DataFrame:
    """Links (a, b) that connect all values of ``distinct`` (fingerprint) within ``radius`` bits of each other.

    Returns links to one member of each group found in a bucket, not all pairs.  A bucket of more than
    ``cell`` values is dealt over a grid whose cells together hold every pair.
    """
    blocks = np.array_split(np.arange(64), radius + 2)
    masks = [int(np.bitwise_or.reduce(np.uint64(1) << np.concatenate(pair).astype(np.uint64)).astype(np.int64)) for pair in combinations(blocks, 2)]
    keys = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])
    placed = distinct.select("fingerprint", F.explode(keys).alias("key")).select("fingerprint", "key.*")
    large = placed.groupBy("mask", "bits").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > cell)
    grid = F.coalesce(F.ceil(F.col("n") / cell), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), F.col("grid")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("grid") - 1), lambda j: F.struct(F.least("own", j).alias("i"), F.greatest("own", j).alias("j")))
    buckets = (placed.join(large, ["mask", "bits"], "left").withColumn("grid", grid).withColumn("own", own)
               .select("fingerprint", "mask", "bits", F.explode(cells).alias("cell"))
               .groupBy("mask", "bits", "cell").agg(F.array_sort(F.collect_list("fingerprint")).alias("values"))
               .filter(F.size("values") > 1).select("values").distinct())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.zeros((0, 2), np.int64)]
            for row in batch.column(0):
                values = row.values.to_numpy()
                root = near_groups(values.view(np.uint64), radius)
                linked = root != np.arange(len(root))
                links.append(np.column_stack([values[linked], values[root[linked]]]))
            a, b = np.concatenate(links).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    # Buckets are small in bytes but not in work, so their number of tasks follows from the entries.
    tasks = 1 + distinct.count() * len(masks) // TASK
    return buckets.repartition(tasks).mapInArrow(compare, "a long, b long")


def group_near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its fingerprint (long) and ``component_id``.

    Documents are linked if their fingerprints differ in at most ``radius`` bits; ``component_id`` is the
    smallest doc_id reachable over links, the document's own included.  Texts without words have
    fingerprint 0 and link like any other.  Shorter texts than a shingle are hashed whole.  Repeated rows
    are each returned; null ids are passed over for ``component_id``.  An empty table gives no rows.
    """
    prints = keep(with_fingerprints(docs, words_per_shingle), "fingerprints")
    distinct = keep(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(link_fingerprints(distinct.select("fingerprint"), radius))
    rooted = (distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
              .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(rooted.join(smallest, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, with fingerprints as 16 hexadecimal digits."""
    found = group_near_duplicates(read(spark, folder, "documents", "doc_id", "text"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
