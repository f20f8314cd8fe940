"""Exact removal of long byte strings that occur more than once in a corpus, by suffix sorting.

A suffix array of a whole corpus takes many times its size, so only text that can repeat is sorted, and of
texts that are the same throughout only one.  Every
window of ``WINDOW`` bytes is assigned to an anchor within it that its content alone determines; windows that
are equal have equal anchors.  Text around anchors that occur once is set aside.  The rest is dealt by
anchor over tasks, each of which sorts the suffixes that start its windows, one bucket at a time, and marks
neighbours that share a whole window.  Long ties are resolved by ranks computed beforehand for a periodic
sample of positions.  As equal windows are laid out at the same place in the period, a single residue is a
sufficient cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.tables import keep, read

WINDOW = 200
ANCHOR = 64  # bytes that identify an anchor
PERIOD = 32  # distance of sampled positions
SEGMENT = 1 << 22  # window starts handled at once; positions must fit 24 bits
BLOCK = 8 << 20  # bytes sorted at once
ROW = 200  # bytes that a piece counts for besides its text
#: Pieces of text compared in one task; an anchor with more is dealt over a grid of such cells.
CELL = 16384
FILTER_WORDS = 1 << 21
MOST_BROADCAST = 100_000
MIX = np.uint64(0x9E3779B97F4A7C15)


def words_at(data: np.ndarray, order: str = "<") -> np.ndarray:
    """The eight bytes from each position of ``data`` as one number, without copying."""
    return np.ndarray((len(data) - 7,), order + "u8", data, 0, (1,))


def anchored_pieces(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pieces of ``data`` that cover its windows: key of the anchor, its position, first window and number of windows.

    The anchor of a window is the position with the least hash of eight bytes, the first of equals.
    """
    found = [np.zeros((0, 4), np.int64)]
    for at in range(0, len(data) - WINDOW + 1, SEGMENT):
        part = data[at:at + SEGMENT + WINDOW - 1]
        windows, reach, places = len(part) - WINDOW + 1, WINDOW - ANCHOR + 1, len(part) - ANCHOR + 1
        value = words_at(part)[:places] * MIX
        value = ((value ^ (value >> np.uint64(32))) * MIX >> np.uint64(24) << np.uint64(24)) | np.arange(places, dtype=np.uint64)
        blocks = np.full(-(-places // reach) * reach, np.iinfo(np.uint64).max, np.uint64)
        blocks[:places] = value
        blocks = blocks.reshape(-1, reach)
        ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:windows]
        behind = np.minimum.accumulate(blocks, axis=1).ravel()[reach - 1:reach - 1 + windows]
        anchor = (np.minimum(ahead, behind) & np.uint64(0xFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchor, prepend=-1))
        anchor, count = anchor[first], np.diff(first, append=windows)
        words, key = words_at(part), np.zeros(len(first), np.uint64)
        for i in range(0, ANCHOR, 8):
            key = (key ^ words[anchor + i]) * MIX
            key ^= key >> np.uint64(29)
        found.append(np.column_stack([key.view(np.int64), anchor + at, first + at, count]))
    return tuple(np.concatenate(found).T)


def repeated_windows(texts: list[bytes], leads: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
    """For each piece of text, which of its windows also occur in another piece.

    ``leads`` are the anchors' places in their texts, ``counts`` the windows in each.  Anchors are laid out at
    multiples of ``PERIOD``, so equal windows lie at the same residue.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    room = (sizes // PERIOD + 2) * PERIOD
    starts = np.cumsum(room) - room + (-leads) % PERIOD
    data = np.zeros(int(room.sum()) + 10 * PERIOD, np.uint8)
    for start, text in zip(starts.tolist(), texts):
        data[start:start + len(text)] = np.frombuffer(text, np.uint8)
    big, small = words_at(data, ">"), words_at(data)

    # Ranks of the sampled positions by their first 32 bytes, then by twice as many until they exceed a window.
    sample = np.arange(0, len(data) - PERIOD + 1, PERIOD)
    rank = np.zeros(len(sample), np.int64)
    for i in range(0, PERIOD, 8):
        word = np.unique(big[sample + i], return_inverse=True)[1]
        rank = np.unique(rank * len(sample) + word, return_inverse=True)[1]
    step = 1
    while step * PERIOD < WINDOW:
        later = np.concatenate([rank[step:], np.zeros(step, np.int64)])
        rank = np.unique(rank * len(sample) + later, return_inverse=True)[1]
        step *= 2

    offsets = np.cumsum(counts) - counts
    position = np.repeat(starts - offsets, counts) + np.arange(int(counts.sum()))
    repeated, residue = np.zeros(len(position), bool), position % PERIOD
    order = np.argsort(residue, kind="stable")
    for bucket in np.split(order, np.searchsorted(residue[order], np.arange(1, PERIOD))):
        at = position[bucket]
        keys = [rank[-(-at // PERIOD)], *(big[at + i].astype(np.uint64) for i in range(PERIOD - 8, -8, -8))]
        by = np.lexsort(keys)
        at, bucket = at[by], bucket[by]
        same = np.arange(len(at) - 1) if len(at) > 1 else np.zeros(0, np.int64)
        for i in range(0, WINDOW, 8):
            same = same[small[at[same] + i] == small[at[same + 1] + i]]
        repeated[bucket[same]] = repeated[bucket[same + 1]] = True
    return np.split(repeated, offsets[1:])


def runs(marks: np.ndarray) -> list[tuple[int, int]]:
    """Start and length of each run of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marks, [False]]).astype(np.int8)))
    return [(int(a), int(b - a)) for a, b in edges.reshape(-1, 2)]


def repeated_ranges(texts: DataFrame, cell: int = CELL) -> DataFrame:
    """Ranges of window starts whose windows occur elsewhere, from rows ``k1``, ``k2`` (identity of a text) and ``text``."""

    def as_bytes(text: pa.Scalar) -> np.ndarray:
        return np.frombuffer((text.as_py() or "").encode("utf-8", "surrogatepass"), np.uint8)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [anchored_pieces(data)[0] for data in map(as_bytes, batch.column(0)) if len(data) >= WINDOW]
            key, n = np.unique(np.concatenate(keys or [np.zeros(0, np.int64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(n)], names=["anchor", "n"])

    anchors = texts.select("text").mapInArrow(count, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).filter("n > 1")
    anchors = keep(anchors, "anchors")
    # A filter of fixed size tells which anchors may repeat; a false hit costs time, not correctness.
    place = F.shiftrightunsigned("anchor", 43)
    hits = anchors.groupBy(place.alias("word")).agg(F.bit_or(F.expr("shiftleft(1L, cast(shiftrightunsigned(anchor, 37) & 63 as int))")).alias("bits")).toArrow()
    filter_words = np.zeros(FILTER_WORDS, np.uint64)
    filter_words[hits["word"].to_numpy()] = hits["bits"].to_numpy().view(np.uint64)
    shared = texts.sparkSession.sparkContext.broadcast(filter_words)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pieces at anchors that may repeat.  Of equal pieces in a batch only the first keeps its text: all are known to repeat."""
        for batch in batches:
            rows, seen, held = [], {}, 0
            for k1, k2, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                data = as_bytes(text)
                if len(data) < WINDOW:
                    continue
                key, anchor, first, windows = anchored_pieces(data)
                high = key.view(np.uint64)
                may = np.flatnonzero(shared.value[(high >> np.uint64(43)).astype(np.int64)] >> (high >> np.uint64(37) & np.uint64(63)) & np.uint64(1))
                raw = data.tobytes()
                for a, p, s, n in zip(key[may].tolist(), anchor[may].tolist(), first[may].tolist(), windows[may].tolist()):
                    piece = raw[s:s + n + WINDOW - 1]
                    earlier = seen.setdefault(piece, len(rows))
                    if earlier < len(rows):
                        rows[earlier][6] = True
                        rows.append([a, k1, k2, s, n, p - s, True, None])
                    else:
                        held += len(piece)
                        rows.append([a, k1, k2, s, n, p - s, False, piece])
                    held += ROW
                if held > BLOCK:
                    yield pieces(rows)
                    rows, seen, held = [], {}, 0
            if rows:
                yield pieces(rows)

    def pieces(rows: list[list]) -> pa.RecordBatch:
        types = (pa.int64(),) * 4 + (pa.int32(),) * 2 + (pa.bool_(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=["anchor", "k1", "k2", "start", "n", "lead", "known", "piece"])

    cuts = texts.select("k1", "k2", "text").mapInArrow(cut, "anchor long, k1 long, k2 long, start long, n int, lead int, known boolean, piece binary")
    large = anchors.filter(F.col("n") > cell).withColumn("grid", F.ceil(F.col("n") / cell).cast("int")).select("anchor", "grid")
    if large.count() <= MOST_BROADCAST:  # else the pieces are shuffled to them
        large = F.broadcast(large)
    own = F.pmod(F.xxhash64("k1", "start"), F.col("grid")).cast("int")
    cells = F.transform(F.when(F.col("piece").isNotNull(), F.sequence(F.lit(0), F.col("grid") - 1)).otherwise(F.array("own")),
                        lambda j: F.struct(F.least("own", j).alias("i"), F.greatest("own", j).alias("j")))
    dealt = (cuts.join(large, "anchor", "left").withColumn("grid", F.coalesce("grid", F.lit(1))).withColumn("own", own)
             .withColumn("cell", F.explode(cells)).select("anchor", "cell.i", "cell.j", "k1", "k2", "start", "n", "lead", "known", "piece"))

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Whole cells at a time until their text fills a block, which never holds two cells of one anchor."""
        held, size, last = [], 0, (None,)
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if row[:3] != last and (size > BLOCK or row[0] == last[0]):
                    yield marked(held)
                    held, size = [], 0
                held.append(row[:1] + row[3:])
                size, last = size + ROW + len(row[-1] or b""), row[:3]
        if held:
            yield marked(held)

    def marked(rows: list[tuple]) -> pa.RecordBatch:
        """Repeated ranges of a block: whole pieces that occur twice, and windows shared by different pieces of an anchor."""
        first: dict[bytes, int] = {}
        known, differ = [row[6] for row in rows], {}
        for i, (anchor, *_, piece) in enumerate(rows):
            if piece is not None:
                earlier = first.setdefault(piece, i)
                if earlier < i:
                    known[i] = known[earlier] = True
                else:
                    differ[anchor] = differ.get(anchor, 0) + 1
        ranges = [(k1, k2, start, n) for (_, k1, k2, start, n, *_), all_of_it in zip(rows, known) if all_of_it]
        compared = [i for i in first.values() if differ[rows[i][0]] > 1]
        if compared:
            found = repeated_windows([rows[i][7] for i in compared], np.array([rows[i][5] for i in compared]), np.array([rows[i][4] for i in compared]))
            ranges += [(*rows[i][1:3], rows[i][3] + a, n) for i, marks in zip(compared, found) if not known[i] for a, n in runs(marks)]
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*ranges) if ranges else [()] * 4)], names=["k1", "k2", "start", "n"])

    return (dealt.repartition("anchor", "i", "j").sortWithinPartitions("anchor", "i", "j")
            .mapInArrow(sort, "k1 long, k2 long, start long, n long"))


def one_of_each(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row of each text in ``texts`` (k1, k2, text) that can hold a window, and the ranges of those that occur more than once, which are whole.

    Only texts that repeat are shuffled, at most one copy from each task.
    """
    long = texts.withColumn("n", F.octet_length("text") - (WINDOW - 1)).filter("n > 0")
    repeated = keep(long.groupBy("k1", "k2").agg(F.count(F.lit(1)).alias("copies"), F.max("n").cast("long").alias("n")).filter("copies > 1")
                    .select("k1", "k2", F.lit(0).cast("long").alias("start"), "n"), "repeated-texts")
    known = repeated.select("k1", "k2")
    if known.count() <= MOST_BROADCAST:  # else the texts are shuffled to them
        known = F.broadcast(known)
    long = long.select("k1", "k2", "text")
    copies = keep(long.join(known, ["k1", "k2"], "left_semi").groupBy("k1", "k2").agg(F.first("text").alias("text")), "copied-texts")
    return long.join(known, ["k1", "k2"], "left_anti").unionByName(copies), repeated


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Take every byte out of ``docs`` (doc_id, text) that a ``WINDOW``-byte string occurring elsewhere covers.

    Returns per row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and ``kept``, the remaining bytes.  Strings are
    judged on the input, in the same document too, and never reach over its end.  A null text is empty; texts
    shorter than a window lose nothing; repeated rows of at least a window are removed whole.
    """
    keyed = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).withColumns({"k1": F.xxhash64("text"), "k2": F.xxhash64(F.lit(1), "text")})
    texts, whole = one_of_each(keyed.select("k1", "k2", "text"))
    ranges = repeated_ranges(texts).unionByName(whole).groupBy("k1", "k2").agg(F.collect_set(F.struct("start", "n")).alias("ranges"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1), batch.column(2)):
                raw, spans = (text.as_py() or "").encode("utf-8", "surrogatepass"), []
                for start, n in sorted((r["start"], r["n"]) for r in found.as_py() or []):
                    end = start + n + WINDOW - 1
                    if spans and start <= spans[-1][1]:
                        spans[-1][1] = max(end, spans[-1][1])
                    else:
                        spans.append([start, end])
                cuts = [0, *(x for span in spans for x in span), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(cuts[::2], cuts[1::2]))
                rows.append((len(raw), len(raw) - len(kept), len(spans), kept))
            types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 4, types)]],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return (keyed.join(ranges, ["k1", "k2"], "left").select("doc_id", "text", "ranges")
            .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"))


def repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated 200-byte strings takes from each document, with a checksum of what is left."""
    return remove_repeats(read(spark, folder, "documents", "doc_id", "text")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
