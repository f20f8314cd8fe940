"""Finding credentials in texts with format rules and a character convolutional network.

The rules find credentials whose surroundings or form give them away.  The network reads every run of
characters that could be a credential, with the text on both sides, and adds those that look like one.  It learns
from every document, in numpy, from the rules' findings and from generated keys and lookalikes, such as dates and paths.
Each of them is also shown in the surroundings of another run, so that the network learns the form of a key and not only
the words before it.  Each task trains a copy on its share of the runs, and the copies are averaged after every round.  The
threshold keeps a required share of all held-out findings.
"""

from __future__ import annotations

import copy
import pickle
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starsift.llm.tables import boxed, read, unboxed
from starsift.operators.staging import stage

# Kind, pattern, the group whose length counts and its least length; kinds are listed in this order.
RULES = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    ("hex", re.compile(r"[0-9a-f]{16,}"), 0, 16),
)
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
MODEL_KIND = "model"
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
BEFORE, INSIDE, AFTER, WIDTH = 24, 40, 12, 5
WINDOW = BEFORE + INSIDE + AFTER
FILTERS = 16
#: Bytes of text whose runs one task learns from.
SHARE = 1 << 28
#: How often the tasks' networks are averaged, and the least number of steps between, over all tasks.
ROUNDS, STEPS = 6, 200
#: Credentials and other runs in one step.
BATCH = (64, 192)
#: Generated keys, and as many lookalikes, that join each task's runs.
GENERATED = 4000
#: Logits are counted in steps of this size to set the threshold.
GRAIN = 1e-3
LETTERS = "abcdefghijklmnopqrstuvwxyz"
ALPHABETS = tuple(letters + "0123456789" for letters in (LETTERS, LETTERS.upper(), LETTERS + LETTERS.upper(), LETTERS + LETTERS.upper() + "+/", LETTERS + LETTERS.upper() + "_-"))
#: Ordinary parts of names, paths and addresses.
PARTS = ("account archive article business chapter company config content data department development document download example file final general group history "
         "image index information international language library local management market message number order package page people person product profile program "
         "project public python question report research review section service settings site source state story system table template test today user version "
         "website world www com org html json txt png").split()
#: Share of held-out findings that the threshold must keep.
RECALL = 0.95
SEED = 42
FINDINGS = "array<struct<kind: string, start: int, end: int>>"


def rule_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end (code points) of all rule findings, by start and then in the order of the rules."""
    found, folded = [], text.lower()
    for place, (kind, pattern, group, least) in enumerate(RULES):
        if kind != "assign" or any(name in folded for name in NAMES):
            found += [(m.start(), place, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(RULES[place][0], start, end) for start, place, end in sorted(found)]


def candidates(text: str) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray]:
    """Runs that could be credentials, and windows of characters over them: codes and the run each belongs to.

    A window holds a stretch of the run and the text before and after it; a long run has several.
    """
    runs = [m.span() for m in CANDIDATE.finditer(text)]
    starts = [(n, at) for n, (start, end) in enumerate(runs) for at in range(start, end, INSIDE)]
    ends = [min(at + INSIDE, runs[n][1]) for n, at in starts]
    windows = "".join([text[max(0, at - BEFORE):at].rjust(BEFORE) + text[at:end].ljust(INSIDE) + text[end:end + AFTER].ljust(AFTER) for (_, at), end in zip(starts, ends)])
    codes = np.frombuffer(windows.encode("ascii", "replace"), np.uint8).reshape(-1, WINDOW)
    return runs, codes, np.array([n for n, _ in starts], np.int64)


def generated_runs(rng: np.random.Generator, n: int) -> tuple[list[str], list[str]]:
    """``n`` random keys, and ``n`` runs that look like keys but are dates, numbers with separators, names, paths and rules."""
    keys = ["".join(rng.choice(list(ALPHABETS[rng.integers(len(ALPHABETS))]), rng.integers(16, 49))) for _ in range(n)]
    others = []
    while len(others) < n:
        numbers, mark = rng.choice([0.0, 0.25, 1.0]), str(rng.choice(["/", ".", "_", "-", "=", ""]))
        style = (str.lower, str.upper, str.title)[rng.integers(3)]
        parts = [str(rng.integers(10 ** rng.integers(1, 5))).zfill(2) if rng.random() < numbers else style(str(rng.choice(PARTS))) for _ in range(rng.integers(2, 8))]
        run = mark.join(parts)
        if numbers == 1:  # a date with a time, a telephone number or a ruler
            dated, ruler = re.sub(r"^(\d+\D\d+\D\d+)\D", r"\1T", run), str(rng.choice(list("=-_./"))) * int(rng.integers(12, 41))
            run = (dated, run, "+" + run, ruler)[rng.integers(4)] if mark else ruler
        if len(run) >= 12:
            others.append(run)
    return keys, others


def generated_windows(generated: int = GENERATED) -> tuple[np.ndarray, np.ndarray]:
    """Windows over generated keys and lookalikes in turn, with nothing around them, and which of them hold keys."""
    keys, others = generated_runs(np.random.default_rng(SEED), generated)
    runs = [run for pair in zip(keys, others) for run in pair]
    made = np.full((2 * generated, WINDOW), 32, np.uint8)
    made[:, BEFORE:BEFORE + INSIDE] = np.frombuffer("".join(x[:INSIDE].ljust(INSIDE) for x in runs).encode(), np.uint8).reshape(-1, INSIDE)
    return made, np.arange(2 * generated) % 2 == 0


def training_windows(codes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given windows, some without a credential, and all again in the surroundings of others; and which of them hold credentials."""
    rng = np.random.default_rng(SEED)
    moved, plain = codes.copy(), np.flatnonzero(~labels)
    around = codes[plain[rng.integers(len(plain), size=len(codes))]]
    moved[:, :BEFORE], moved[:, BEFORE + INSIDE:] = around[:, :BEFORE], around[:, BEFORE + INSIDE:]
    inside = moved[:, BEFORE:BEFORE + INSIDE]
    capitals = (~labels & (rng.random(len(labels)) < 0.25))[:, None] & (inside >= ord("a")) & (inside <= ord("z"))
    inside[capitals] -= 32  # words in capitals are no keys
    return np.concatenate([codes, moved]), np.concatenate([labels, labels])


class CharacterNetwork:
    """Convolution over one-hot characters, the maximum of each filter before, inside and after the run, and a logistic unit."""

    def __init__(self, filters: int = FILTERS):
        rng = np.random.default_rng(SEED)
        self.kernel = rng.normal(0, 0.3, (WIDTH, 128, filters)).astype(np.float32)
        self.output = rng.normal(0, 0.3, 3 * filters).astype(np.float32)
        self.bias = np.zeros(1, np.float32)
        self.mean, self.power = [[np.zeros_like(w) for w in self.weights()] for _ in range(2)]
        self.steps = 0
        self.slope, self.shift, self.threshold = 1.0, 0.0, 0.5

    def weights(self) -> list[np.ndarray]:
        return [self.kernel, self.output, self.bias]

    def _features(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Filter maxima over the three regions, and where they lie."""
        span = codes.shape[1] - WIDTH + 1
        maps = self.kernel[0][codes[:, :span]]
        for k in range(1, WIDTH):
            maps += self.kernel[k][codes[:, k:k + span]]
        cuts = (0, BEFORE - WIDTH + 1, BEFORE + INSIDE - WIDTH + 1, span)
        regions = [(start, maps[:, start:end]) for start, end in zip(cuts, cuts[1:])]
        return np.hstack([x.max(axis=1) for _, x in regions]), np.hstack([x.argmax(axis=1) + start for start, x in regions])

    def logits(self, codes: np.ndarray) -> np.ndarray:
        parts = [np.maximum(self._features(codes[at:at + 1024])[0], 0) @ self.output + self.bias for at in range(0, len(codes), 1024)]
        return np.concatenate(parts) if parts else np.zeros(0, np.float32)

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """Calibrated probabilities of a credential."""
        return 1 / (1 + np.exp(-(self.slope * self.logits(codes).astype(np.float64) + self.shift)))

    def train(self, codes: np.ndarray, labels: np.ndarray, steps: int, turn: int = 0) -> None:
        """``steps`` more steps of Adam, which go through the findings and through the other runs in a random order, from where the turn before ended."""
        rng, rate = np.random.default_rng(SEED), 0.01
        sides = [rng.permutation(np.flatnonzero(side)) for side in (labels, ~labels)]
        weights, mean, power, filters = self.weights(), self.mean, self.power, self.kernel.shape[2]
        column = np.tile(np.arange(filters), 3)
        for step in range(self.steps + 1, self.steps + steps + 1):
            at = turn * steps + step - self.steps - 1
            rows = np.concatenate([np.take(side, np.arange(at * n, (at + 1) * n), mode="wrap") for side, n in zip(sides, BATCH)])
            raw, places = self._features(codes[rows])
            active = np.maximum(raw, 0)
            error = (1 / (1 + np.exp(-(active @ self.output + self.bias))) - labels[rows]) / len(rows)
            back = error[:, None] * self.output * (raw > 0)
            kernel = np.zeros_like(self.kernel)
            for k in range(WIDTH):
                np.add.at(kernel[k], (np.take_along_axis(codes[rows], places + k, 1), column), back)
            for i, gradient in enumerate((kernel, active.T @ error, error.sum(keepdims=True))):
                mean[i] = 0.9 * mean[i] + 0.1 * gradient
                power[i] = 0.999 * power[i] + 0.001 * gradient ** 2
                weights[i] -= rate * (mean[i] / (1 - 0.9 ** step)) / (np.sqrt(power[i] / (1 - 0.999 ** step)) + 1e-8)
        self.steps += steps

    def become_mean(self, others: list[CharacterNetwork]) -> None:
        """Take the mean weights and the mean state of the learner of ``others``."""
        for own, *theirs in zip(*[x.weights() + x.mean + x.power for x in (self, *others)]):
            own[...] = np.mean(theirs, axis=0)
        self.steps = max(x.steps for x in others)

    def calibrate(self, logit: np.ndarray, labels: np.ndarray, n: np.ndarray, recall: float) -> None:
        """Fit the slope and shift of the logistic curve on held-out runs, ``n`` of each logit and label; set the threshold.

        The threshold keeps ``recall`` of the findings.  Where a gap parts the least of those from the next
        lower run that isn't one, it lies in the middle of the gap, but not below an even chance.
        """
        slope, shift = 1.0, 0.0
        for _ in range(50):
            p = 1 / (1 + np.exp(-(slope * logit + shift)))
            w, miss = n * (p * (1 - p) + 1e-6), n * (p - labels)
            hessian = np.array([[(w * logit * logit).sum() + 1e-3, (w * logit).sum()], [(w * logit).sum(), w.sum() + 1e-3]])
            slope, shift = np.array([slope, shift]) - np.clip(np.linalg.solve(hessian, [(miss * logit).sum(), miss.sum()]), -1, 1)
        self.slope, self.shift = slope, shift
        level = slope * logit + shift
        order = np.argsort(level[labels])
        reached = np.cumsum(n[labels][order])
        least = level[labels][order][np.searchsorted(reached, int((1 - recall) * reached[-1]), "right")]
        below = level[~labels & (level < least)].max(initial=-np.inf)
        self.threshold = float(1 / (1 + np.exp(-min(least, max(0.0, (least + below) / 2)))))


def labelled_windows(docs: DataFrame) -> DataFrame:
    """Every different window over the runs of ``docs`` (text), and whether its run overlaps a rule finding; a quarter is ``held`` out.

    They are dealt by their hash over tasks, whose number grows with the text.
    """

    def label(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[bytes, bool] = {}
            for text in batch["text"].dropna():
                runs, codes, run = candidates(text)
                spans = rule_spans(text)
                hit = [any(s < end and start < e for _, s, e in spans) for start, end in runs]
                found.update((window.tobytes(), hit[n]) for window, n in zip(codes, run))
            yield pd.DataFrame({"codes": list(found), "label": list(found.values())})

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = docs.select("text").mapInPandas(label, "codes binary, label boolean").repartition(size // SHARE + 1, "codes").distinct()
    order = F.xxhash64("codes")
    return stage(found.withColumn("held", F.pmod(order, F.lit(4)) == 0).sortWithinPartitions(order, "codes", "label"))


def per_task(windows: DataFrame, work: Callable[[np.ndarray, np.ndarray], pd.DataFrame], schema: str) -> DataFrame:
    """What ``work`` returns for the codes and labels that each task holds."""

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = [(b"".join(batch["codes"]), batch["label"].to_numpy(bool)) for batch in batches if len(batch)]
        if held:
            yield work(np.frombuffer(b"".join(x for x, _ in held), np.uint8).reshape(-1, WINDOW), np.concatenate([x for _, x in held]))

    return windows.select("codes", "label").mapInPandas(whole, schema)


def fit(docs: DataFrame, recall: float = RECALL) -> CharacterNetwork:
    """Train on all documents of ``docs`` (text).

    Runs that overlap a rule finding are the labelled findings; other runs are not credentials.  Generated runs
    join them, so there is something to learn from even if the documents hold no finding, or nothing at all.
    The driver receives one network per task and round, and one count per step of the held-out logits.
    """
    windows, network, context = labelled_windows(docs), CharacterNetwork(), docs.sparkSession.sparkContext
    train, held = windows.filter("NOT held"), windows.filter("held")
    total = train.count()
    made, keys = generated_windows()
    kept = np.arange(len(made)) % 8 < 2  # a quarter of the generated runs is held out, too
    made = context.broadcast({False: (made[~kept], keys[~kept]), True: (made[kept], keys[kept])})

    def joined(codes: np.ndarray, labels: np.ndarray, held: bool) -> tuple[np.ndarray, np.ndarray]:
        more, keys = made.value[held]
        return training_windows(np.concatenate([codes, more]), np.concatenate([labels, keys]))

    def learner(shared, turn: int) -> Callable[[np.ndarray, np.ndarray], pd.DataFrame]:
        def learn(codes: np.ndarray, labels: np.ndarray) -> pd.DataFrame:
            share, own = len(codes) / total if total else 1.0, copy.deepcopy(shared.value)
            codes, labels = joined(codes, labels, False)
            whole = max(-(-np.count_nonzero(side) // n) for side, n in zip((labels, ~labels), BATCH))  # steps to see every run
            own.train(codes, labels, max(-(-whole // ROUNDS), round(STEPS * share)), turn)
            return pd.DataFrame({"network": [pickle.dumps(own)]})
        return learn

    def count(codes: np.ndarray, labels: np.ndarray) -> pd.DataFrame:
        codes, labels = joined(codes, labels, True)
        return pd.DataFrame({"grain": np.floor(trained.value.logits(codes) / GRAIN).astype(np.int64), "label": labels}).value_counts().reset_index(name="n")

    nothing = np.zeros((0, WINDOW), np.uint8), np.zeros(0, bool)
    for turn in range(ROUNDS):
        learn = learner(context.broadcast(network), turn)
        found = per_task(train, learn, "network binary").toPandas()
        network.become_mean([pickle.loads(x) for x in (found if len(found) else learn(*nothing))["network"]])
    trained = context.broadcast(network)
    levels = per_task(held, count, "grain long, label boolean, n long").groupBy("grain", "label").agg(F.sum("n").alias("n")).toPandas()
    levels = levels if len(levels) else count(*nothing)
    network.calibrate(levels["grain"].to_numpy() * GRAIN, levels["label"].to_numpy(bool), levels["n"].to_numpy(), recall)
    return network


def find_secrets(docs: DataFrame, network: CharacterNetwork | None) -> DataFrame:
    """``docs`` with ``findings`` added: kind, start and end of every span, by start and then kind.

    The network's spans have the kind ``model`` and never overlap a rule's.  A null text has no findings.
    """

    def scan(text: str | None) -> list[tuple[str, int, int]]:
        spans = rule_spans(text or "")
        if network is not None and text:
            runs, codes, run = candidates(text)
            if len(runs):
                best = np.zeros(len(runs))
                np.maximum.at(best, run, network.scores(codes))
                new = [runs[n] for n in np.flatnonzero(best >= network.threshold)]
                spans += [(MODEL_KIND, start, end) for start, end in new if not any(s < end and start < e for _, s, e in spans)]
        return sorted(spans, key=lambda x: x[1])

    @F.pandas_udf(FINDINGS)
    def findings(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([[{"kind": k, "start": s, "end": e} for k, s, e in scan(text)] for text in batch])

    return docs.withColumn("findings", findings(F.col("text").cast("string")))


def redact(docs: DataFrame, network: CharacterNetwork | None, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every found span replaced by ``mark``; other texts are unchanged.  ``n_chars`` follows the text."""
    state = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def replace(s: F.Column, f: F.Column) -> F.Column:
        between = F.concat(F.substring("text", s["at"] + 1, f["start"] - s["at"]), F.lit(mark))
        return F.struct(F.when(f["start"] >= s["at"], F.concat(s["out"], between)).otherwise(s["out"]).alias("out"), F.greatest(s["at"], f["end"]).alias("at"))

    rest = lambda s: F.concat(s["out"], F.substring("text", s["at"] + 1, F.length("text")))
    found = find_secrets(boxed(docs, "text"), network)
    clean = F.when(F.size("findings") > 0, F.aggregate("findings", state, replace, rest)).otherwise(F.col("text"))
    return unboxed(found.withColumn("clean", clean), docs, "clean")


def secrets_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Findings per document: counts by rule, all spans, and a checksum of the rules' spans to compare runs by."""
    docs = read(spark, folder, "documents", "doc_id", "text")
    found = find_secrets(docs, fit(docs)).drop("text")
    listed = lambda spans: F.array_join(F.transform(spans, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind, *_ in RULES],
                        F.sha2(listed(F.filter("findings", lambda f: f["kind"] != MODEL_KIND)), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))
