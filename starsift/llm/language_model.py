"""Scoring texts with a log-bilinear neural language model and a smoothed unigram baseline.

The model predicts each token from the two before it: first its class, then the word within the class.
Frequent words have vectors of their own; how many grows with the training text, as does the number of
tokens drawn for training.  Other words share a vector by their last byte and are told apart by their smoothed
frequency, so every word, seen or not, has a normalised probability.  The network is trained in numpy with
noise-contrastive estimation.

Frequent words' counts travel with the code; all others are joined, so no table of all words is held in one
place.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.language_id import held_out
from starsift.llm.tables import keep, read

#: Words whose counts are sent to every task, at least.
FREQUENT = 50_000
#: Words with vectors of their own, and tokens drawn for training: for the square root of all training tokens, and at least.
WORDS_BY_ROOT, LEAST_WORDS = 4, 100
DRAWS_BY_ROOT, LEAST_DRAWS = 1000, 1 << 20
ENDINGS = 32
END = b""  # no word is empty
SMOOTHING = 0.5
DIMENSIONS, CLASS_NOISE, WORD_NOISE, BATCH = 32, 32, 4, 4096
#: Draws that the driver holds at once, and tokens scored at once.
DECK, CHUNK = 1 << 16, 1 << 16
BLOCK = 512  # rows of scores that fit a processor's cache
FLUSH = 400_000
SEED = 42


def words_of(text: str | None) -> list[bytes]:
    """Words with A-Z in lower case, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def count_tokens(texts: DataFrame) -> DataFrame:
    """``token`` (UTF-8) and ``n`` over all rows of ``texts`` (text), one end of text each; counted in tasks before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        out = lambda: pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], names=["token", "n"])
        for batch in batches:
            for text in batch.column(0):
                counts.update(words_of(text.as_py()))
                if len(counts) > FLUSH:
                    yield out()
                    counts = Counter()
            counts[END] += batch.num_rows
        yield out()

    return texts.select(F.col("text").cast("string")).mapInArrow(count, "token binary, n long").groupBy("token").agg(F.sum("n").alias("n")).filter("n > 0")


class Vocabulary:
    """Counts and units of the frequent words.

    Unit 0 is the end of a text; the first ``own`` words have a unit each; others share one by their last byte.
    """

    def __init__(self, tokens: list[bytes], counts: np.ndarray, own: int):
        self.place = {token: i for i, token in enumerate(tokens)}
        self.counts = np.asarray(counts, np.float64)
        words = [t for t in tokens if t != END][:own]
        self.own = len(words)
        units = {END: 0} | {t: i for i, t in enumerate(words, 1)}
        self.units = np.array([units[t] if t in units else self.ending(t) for t in tokens], np.int32)

    def __len__(self) -> int:
        return 1 + self.own + ENDINGS

    def ending(self, token: bytes) -> int:
        return 1 + self.own + token[-1] % ENDINGS

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
        """Places (-1 for other words) and units of a text's tokens, and the other words."""
        words, find = [*words_of(text), END], self.place.get
        places = np.array([find(w, -1) for w in words], np.int64)
        units = self.units[places] if len(self.units) else np.zeros(len(places), np.int32)
        unknown = np.flatnonzero(places < 0)
        others = [words[i] for i in unknown.tolist()]
        units[unknown] = [self.ending(w) if w else 0 for w in others]
        return places, units, others


def trigrams(units: np.ndarray) -> np.ndarray:
    """Each token's unit after those of the two tokens before it; texts begin after an end."""
    padded = np.concatenate([np.zeros(2, np.int32), units])
    return np.column_stack([padded[:-2], padded[1:-1], padded[2:]])


def draw_trigrams(texts: DataFrame, vocabulary: Vocabulary, total: int, draws: int) -> Iterator[np.ndarray]:
    """About ``draws`` trigrams from all ``total`` tokens of ``texts``, in decks that each mix all texts.

    What is drawn from a text depends on the text alone, so the layout doesn't matter.
    """
    decks, shared = -(-draws // DECK), texts.sparkSession.sparkContext.broadcast(vocabulary)

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def dealt() -> pa.RecordBatch:
            rows, deck = np.concatenate([r for r, _ in drawn]), np.concatenate([d for _, d in drawn])
            order = np.argsort(deck, kind="stable")
            found, first = np.unique(deck[order], return_index=True)
            parts = [x.tobytes() for x in np.split(rows[order], first[1:])] if len(found) else []
            return pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(parts, pa.binary())], names=["deck", "draws"])

        known, drawn, held = shared.value, [], 0
        for batch in batches:
            for text in batch.column(0):
                text = text.as_py()
                rng = np.random.default_rng([SEED, zlib.crc32((text or "").encode("utf-8", "surrogatepass"))])
                rows = trigrams(known.encode(text)[1])
                # In parts, as a small corpus is drawn from many times.
                for part in np.array_split(rows, -(-len(rows) * draws // (total * FLUSH)) or 1):
                    part = np.repeat(part, rng.poisson(draws / total, len(part)), axis=0)
                    drawn.append((part, rng.integers(decks, size=len(part))))
                    held += len(part)
                    if held > FLUSH:
                        yield dealt()
                        drawn, held = [], 0
        if drawn:
            yield dealt()

    pieces = texts.select(F.col("text").cast("string")).mapInArrow(draw, "deck int, draws binary")
    for row in pieces.groupBy("deck").agg(F.collect_list("draws").alias("draws")).orderBy("deck").toLocalIterator():
        deck = np.frombuffer(b"".join(row.draws), np.int32).reshape(-1, 3)
        yield np.random.default_rng([SEED, row.deck]).permutation(deck[np.lexsort(deck.T)])


class LogBilinear:
    """Probabilities of a unit after two others, as those of its class and of the unit within the class.

    The context vector is the sum of the two units' vectors, each through the matrix of its position; its
    product with the vector of a class or unit, and a bias, give the score.  Classes are runs of units of equal
    length, about as many as each has units.
    """

    def __init__(self, frequency: np.ndarray):
        rng, units = np.random.default_rng(SEED), len(frequency)
        self.size = int(np.ceil(units ** 0.5))
        self.classes = -(-units // self.size)
        padded = np.zeros(self.classes * self.size)
        padded[:units] = frequency / frequency.sum()
        self.of_class = padded.reshape(self.classes, self.size).sum(axis=1)
        self.within = padded / np.repeat(self.of_class, self.size)
        self.reach = np.concatenate([[0], np.cumsum(padded)])
        normal = lambda *shape: rng.normal(0, 0.1, shape).astype(np.float32)
        with np.errstate(divide="ignore"):  # the last class may have empty places
            biases = np.log(self.of_class).astype(np.float32), np.log(self.within).astype(np.float32)
        # Vectors as context, of classes and of units as targets; a matrix per position; biases of classes and units.
        self.weights = [normal(units, DIMENSIONS), normal(self.classes, DIMENSIONS), normal(len(padded), DIMENSIONS),
                        np.stack([np.eye(DIMENSIONS, dtype=np.float32)] * 2), *biases]
        self.power = [np.full_like(w, 0.1) for w in self.weights]

    def _descend(self, i: int, rows: np.ndarray, gradient: np.ndarray, rate: float) -> None:
        """Adagrad on the given rows of a weight; gradients of equal rows are summed."""
        order = np.argsort(rows, kind="stable")
        first = np.flatnonzero(np.diff(rows[order], prepend=-1))
        rows, gradient = rows[order[first]], np.add.reduceat(gradient[order], first, axis=0)
        self.power[i][rows] += gradient ** 2
        self.weights[i][rows] -= rate * gradient / np.sqrt(self.power[i][rows])

    def learn(self, drawn: np.ndarray, rate: float) -> None:
        """One step of noise-contrastive estimation: tell classes from noise by frequency, and units from others of their class."""
        context, of_class, of_unit, matrices, class_bias, unit_bias = self.weights
        rng, before, unit = np.random.default_rng([SEED, *drawn[0].tolist()]), drawn[:, :2].T, drawn[:, 2]
        own = unit // self.size
        hidden = sum(context[b] @ m for b, m in zip(before, matrices))
        even = lambda score: (1 / (1 + np.exp(-np.clip(score, -30, 30)))).astype(np.float32)
        noise = rng.choice(self.classes, CLASS_NOISE, p=self.of_class)
        up = even((hidden * of_class[own]).sum(axis=1) + class_bias[own] - np.log(CLASS_NOISE * self.of_class[own])) - 1
        down = even(hidden @ of_class[noise].T + class_bias[noise] - np.log(CLASS_NOISE * self.of_class[noise]))
        back = up[:, None] * of_class[own] + down @ of_class[noise]
        low, high = self.reach[own * self.size], self.reach[(own + 1) * self.size]
        other = np.searchsorted(self.reach, low + rng.random((WORD_NOISE, len(unit))) * (high - low), side="right") - 1
        tried = np.vstack([unit, np.clip(other, own * self.size, np.minimum((own + 1) * self.size, len(context)) - 1)])
        vectors = of_unit[tried]
        error = even(np.einsum("kbd,bd->kb", vectors, hidden) + unit_bias[tried] - np.log(WORD_NOISE * self.within[tried]))
        error[0] -= 1
        back += np.einsum("kb,kbd->bd", error, vectors)
        gradients = [context[b].T @ back for b in before]
        self._descend(0, before.ravel(), np.concatenate([back @ m.T for m in matrices]), rate)
        self._descend(1, np.concatenate([own, noise]), np.concatenate([up[:, None] * hidden, down.T @ hidden]), rate)
        self._descend(2, tried.ravel(), (error[:, :, None] * hidden).reshape(-1, DIMENSIONS), rate)
        self._descend(3, np.arange(2), np.stack(gradients), rate / 10)
        self._descend(4, np.concatenate([own, noise]), np.concatenate([up, down.sum(axis=0)]), rate / 10)
        self._descend(5, tried.ravel(), error.ravel(), rate / 10)

    def finish(self) -> LogBilinear:
        """Keep only what scoring needs."""
        context, of_class, of_unit, matrices, class_bias, unit_bias = self.weights
        # A constant in the context vector stands for the biases.
        self.before = [np.column_stack([context @ m, np.full(len(context), 0.5, np.float32)]) for m in matrices]
        joined = lambda vectors, bias: np.column_stack([vectors, np.maximum(bias, -1000)])
        self.of_class = joined(of_class, class_bias).T.copy()
        self.of_unit = joined(of_unit, unit_bias).reshape(self.classes, self.size, -1).transpose(0, 2, 1).copy()
        del self.weights, self.power, self.within, self.reach
        return self

    def log10(self, rows: np.ndarray) -> np.ndarray:
        """Log10-probability of the last unit in each row after the two before it."""

        def chosen(hidden: np.ndarray, vectors: np.ndarray, at: np.ndarray) -> np.ndarray:
            score = hidden @ vectors
            np.minimum(score, 80, out=score)  # so that the sum stays finite
            own = score[np.arange(len(at)), at]
            return own - np.log(np.exp(score, out=score) @ np.ones(score.shape[1], np.float32))

        own, place = np.divmod(rows[:, 2], self.size)
        order = np.argsort(own.astype(np.int16) if self.classes < 1 << 15 else own, kind="stable")
        own, place = own[order], place[order]
        hidden = self.before[0][rows[order, 0]] + self.before[1][rows[order, 1]]
        found = np.concatenate([np.zeros(0, np.float32), *(chosen(hidden[at:at + BLOCK], self.of_class, own[at:at + BLOCK]) for at in range(0, len(own), BLOCK))])
        edges = np.searchsorted(own, np.arange(self.classes + 1))
        for c in np.flatnonzero(np.diff(edges)):
            for at in range(edges[c], edges[c + 1], BLOCK):
                part = slice(at, min(at + BLOCK, edges[c + 1]))
                found[part] += chosen(hidden[part], self.of_unit[c], place[part])
        out = np.empty(len(found))
        out[order] = found / np.log(10)
        return out


def train_log_bilinear(decks: Iterable[np.ndarray], frequency: np.ndarray, draws: int) -> LogBilinear:
    """A model of units with the given frequencies, from about ``draws`` trigrams in ``decks``."""
    model, seen = LogBilinear(frequency), 0
    for deck in decks:
        for at in range(0, len(deck), BATCH):
            model.learn(deck[at:at + BATCH], 0.1 * max(0.02, min(1, 2 * (1 - seen / draws))))
            seen += BATCH
    return model.finish()


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text and others) with a model of all texts in ``training`` (text).

    Adds ``n_tokens`` (words and one end), ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` (log10-probability
    under smoothed token frequencies) and ``score`` (under the model) in place of ``text`` and of columns of these names.  A null or empty text is an
    end alone.  Repeated rows are scored alike, up to rounding.  With no training text, every token is unseen.
    """
    spark = docs.sparkSession
    counts = keep(count_tokens(training), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    own = max(LEAST_WORDS, round(WORDS_BY_ROOT * total ** 0.5))
    top = counts.orderBy(F.desc("n"), "token").limit(max(FREQUENT, own + 1)).toArrow()
    vocabulary = Vocabulary(top["token"].to_pylist(), top["n"].to_numpy(), own)

    # Mass of each shared unit: its words' smoothed counts and one share for all unseen words.
    last = F.conv(F.substring(F.hex("token"), -2, 2), 16, 10).cast("int")
    mass = np.full(ENDINGS, SMOOTHING)
    for row in counts.filter(F.length("token") > 0).groupBy((last % ENDINGS).alias("ending")).agg(F.sum(F.col("n") + SMOOTHING).alias("mass")).collect():  # one row per ending
        mass[row.ending] += row.mass
    frequency = np.ones(len(vocabulary))
    for token, place in vocabulary.place.items():
        unit = vocabulary.units[place]
        if unit <= vocabulary.own:
            frequency[unit] += vocabulary.counts[place]
            if token != END:
                mass[token[-1] % ENDINGS] -= vocabulary.counts[place] + SMOOTHING
    frequency[1 + vocabulary.own:] += mass
    draws = max(LEAST_DRAWS, round(DRAWS_BY_ROOT * total ** 0.5))
    network = train_log_bilinear(draw_trigrams(training, vocabulary, total, draws) if total else [], frequency, draws)
    log_mass, log_counts = np.concatenate([np.zeros(1 + vocabulary.own), np.log10(mass)]), np.log10(vocabulary.counts + SMOOTHING)
    state = spark.sparkContext.broadcast((vocabulary, network, log_mass, log_counts))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, network, log_mass, log_counts = state.value
        for batch in batches:
            rows, model, waiting, held = [], [], [], 0
            for text in batch.column(1):
                places, units, others = vocabulary.encode(text.as_py())
                known, alike = places >= 0, units > vocabulary.own
                frequent = log_counts[places[known]]
                rest = Counter(others)
                rows.append((len(places), int(known.sum()), frequent.sum(), frequent[alike[known]].sum() - log_mass[units].sum(), list(rest), list(rest.values())))
                waiting.append(trigrams(units))
                held += len(units)
                if held > CHUNK or len(rows) == batch.num_rows:
                    together, starts = np.concatenate(waiting), np.cumsum([0, *map(len, waiting[:-1])])
                    model.append(np.add.reduceat(np.concatenate([network.log10(together[at:at + CHUNK]) for at in range(0, held, CHUNK)]), starts))
                    waiting, held = [], 0
            columns = [list(c) for c in zip(*rows)] or [[]] * 6
            columns[3] = np.concatenate([np.zeros(0), *model]) + np.array(columns[3], np.float64)
            types = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c, t) for c, t in zip(columns, types)]],
                                             names=["row", "n_tokens", "known", "frequent", "model", "tokens", "times"])

    # The written copy fixes the row numbers; it holds the other words instead of the texts.
    columns = [c for c in docs.columns if c not in ("text", "n_tokens", "n_known", "train_tokens", "base_score", "score")]
    numbered = docs.select(F.struct(*columns).alias("row"), F.col("text").cast("string"))
    scored = keep(numbered.mapInArrow(score, f"row {docs.select(F.struct(*columns).alias('row')).schema['row'].dataType.simpleString()}, n_tokens long, known long, "
                                             "frequent double, model double, tokens array<binary>, times array<int>")
                  .withColumn("id", F.monotonically_increasing_id()), "scored-texts")
    rare = scored.select("id", F.explode(F.arrays_zip("tokens", "times")).alias("t")).select("id", F.col("t.tokens").alias("token"), F.col("t.times").alias("times"))
    joined = (rare.join(counts, "token", "left").groupBy("id")
              .agg(F.sum(F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare"), F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("met")))
    rare_score = F.coalesce("rare", F.lit(0.0))
    # An end that training never saw is no word of a shared class, but its frequency still counts for the baseline.
    return (scored.drop("tokens", "times").join(joined, "id", "left")
            .select("row.*", "n_tokens", (F.col("known") + F.coalesce("met", F.lit(0))).alias("n_known"), F.lit(int(total)).cast("long").alias("train_tokens"),
                    (F.col("frequent") + rare_score - F.col("n_tokens") * float(np.log10(total + SMOOTHING * (distinct + 1)))).alias("base_score"),
                    (F.col("model") + rare_score).alias("score")))


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents under a model of four fifths of them; the rest are marked as held out."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    held = held_out(fold=1)
    return (score_texts(docs.withColumn("held_out", held), docs.filter(~held))
            .select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"))
