"""Packing documents into training sequences of a fixed token capacity.

Every document is tokenised once, closed with an end token and cut into pieces.  Runs of whole capacity
become sequences of their own.  The remaining pieces are spread over windows by multiway
Karmarkar-Karp differencing: partial partitions with opposing imbalances are merged until one near-equal
partition is left, and one more window is opened whenever the fullest would exceed the capacity.

Packing happens where the text is read, in groups of about a million tokens, so nothing is shuffled, a
task holds one group at a time, and a lost task repeats only its own input.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.tables import read

CAPACITY = 2048
END_TOKEN = 1
GROUP_TOKENS = 1 << 20
MAX_PIECE = 512
RANKS_FILE = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}
# How the byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("ids", pa.binary())])
PIECES_DDL = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def load_tokenizer(path: str):
    """A byte-level BPE encoder from a file of base64 tokens and their ranks."""
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=SPECIAL)


def spread_evenly(lengths: np.ndarray, windows: int) -> np.ndarray:
    """Assign items to ``windows`` with near-equal sums; returns item numbers, one row per window, -1 for none.

    Sorted items are dealt in blocks of one per window, as largest-first differencing would; then the two
    partial partitions with the widest spread are merged, the fullest window of one with the emptiest of
    the other, until one is left.
    """
    order = np.argsort(-lengths, kind="stable")
    blocks = max(1, -(-len(order) // windows))
    items = np.full(blocks * windows, -1)
    items[:len(order)] = order
    sums = np.where(items >= 0, lengths[items] if len(lengths) else 0, 0).reshape(blocks, windows)
    heap = [(-int(s.max() - s.min()), n, s, m[:, None]) for n, (s, m) in enumerate(zip(sums, items.reshape(blocks, windows)))]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, n, s1, m1 = heapq.heappop(heap)
        _, _, s2, m2 = heapq.heappop(heap)
        down, up = np.argsort(-s1, kind="stable"), np.argsort(s2, kind="stable")
        s = s1[down] + s2[up]
        heapq.heappush(heap, (-int(s.max() - s.min()), n, s, np.hstack([m1[down], m2[up]])))
    return heap[0][3]


def fill_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Fewest near-equal windows that hold all items within ``capacity``."""
    windows = max(1, -(-int(lengths.sum()) // capacity))
    while True:
        rows = spread_evenly(lengths, windows)
        if np.where(rows >= 0, lengths[rows], 0).sum(axis=1).max() <= capacity:
            return rows
        windows += 1


def _pack_group(docs: list[tuple[int | None, np.ndarray]], capacity: int, max_piece: int,
                first: int) -> tuple[pa.RecordBatch, int]:
    """Pieces of one group of tokenised documents, with sequence ids from ``first``, and the next free id."""
    doc, start, length = [], [], []
    for n, (_, ids) in enumerate(docs):
        whole = len(ids) - len(ids) % capacity
        cuts = [*range(0, whole, capacity), *range(whole, len(ids), max_piece), len(ids)]
        doc += [n] * (len(cuts) - 1)
        start += cuts[:-1]
        length += np.diff(cuts).tolist()
    doc, start, length = np.array(doc), np.array(start), np.array(length)
    full, loose = np.flatnonzero(length == capacity), np.flatnonzero(length < capacity)
    order, sequence, offset = [full], [first + np.arange(len(full))], [np.zeros(len(full), np.int64)]
    first += len(full)
    if len(loose):
        rows = fill_windows(length[loose], capacity)
        used = rows >= 0
        sizes = np.where(used, length[loose][rows], 0)
        order.append(loose[rows[used]])
        sequence.append((first + np.arange(len(rows)))[:, None].repeat(rows.shape[1], 1)[used])
        offset.append((np.cumsum(sizes, axis=1) - sizes)[used])
        first += len(rows)
    order = np.concatenate(order)
    pieces = [docs[d][1][s:s + n].astype("<u4").tobytes() for d, s, n in zip(doc[order], start[order], length[order])]
    return pa.RecordBatch.from_arrays([
        pa.array([docs[d][0] for d in doc[order]], pa.int64()), pa.array(start[order]), pa.array(length[order]),
        pa.array([len(docs[d][1]) for d in doc[order]], pa.int64()), pa.array(np.concatenate(sequence)),
        pa.array(np.concatenate(offset)), pa.array(pieces, pa.binary())], schema=PIECES), first


def pack_sequences(docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end_token: int = END_TOKEN,
                   group_tokens: int = GROUP_TOKENS, max_piece: int = MAX_PIECE) -> DataFrame:
    """Pack ``docs`` (doc_id, text; other columns are ignored) into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of its document before it), ``length``,
    ``doc_tokens`` (with the end token), ``sequence_id``, ``offset`` in the sequence, and ``ids``, the token
    ids as little-endian 32-bit integers.  ``tokenizer`` is a rank file, by default the 50k byte-level
    vocabulary in ``TOKENIZER_DIR``.

    A null or empty text is a document of the end token alone.  Repeated rows are packed as often as they
    occur.  An empty table gives no rows.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_tokenizer(path)
        sequence, group, held = TaskContext.get().partitionId() << 40, [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode_to_numpy(text.as_py() or "", allowed_special="all")
                group.append((doc_id, np.append(ids, np.uint32(end_token))))
                held += len(ids) + 1
                if held >= group_tokens:
                    packed, sequence = _pack_group(group, capacity, max_piece, sequence)
                    yield packed
                    group, held = [], 0
        if group:
            yield _pack_group(group, capacity, max_piece, sequence)[0]

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES_DDL)


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Packing plan of all documents, with a CRC-32 of each piece's token ids to verify written sequences."""
    return describe_pieces(pack_sequences(read(spark, folder, "documents", "doc_id", "text")))


def describe_pieces(pieces: DataFrame) -> DataFrame:
    """Packed pieces with the checksum of their ids in place of the ids."""
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
