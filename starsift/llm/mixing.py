"""Mixing the sources of a corpus to target weights, with DataFrame operations alone.

Each source's words are laid end to end and cut into blocks of fixed length.  The mix is a list of output
shards of equally many slots.  Each shard draws how many of its slots go to each source from a multinomial
distribution; a source's slots are numbered over all shards, and a pseudorandom permutation of its block
numbers, anew for each pass over the source, says which block a slot takes.  Documents then join the taken
blocks by number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starsift.llm.tables import WORD, boxed, keep, read, unboxed

BLOCK_WORDS = 64
SHARD_SLOTS = 16384
#: Slots that one task makes, on average.
TASK_SLOTS = 262_144
MAX_REPEATS = 3
SEED = 42
# Primes beyond any block count: multiplying by one permutes the numbers below every smaller modulus.
PRIMES = (2305843009213693951, 2305843009213693921)
UNIFORM = 2.0 ** 53


def source_key(column: str = "source") -> F.Column:
    """A join key for sources that keeps null apart from every name."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit("-"))


def cycle_weights(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``key`` and ``weight`` per source: the given weights in turn, by the code points of the names, null last."""
    by_name = Window.orderBy(F.col("key").startswith("-"), "key")
    place = (F.row_number().over(by_name) - 1) % len(weights)
    return docs.select(source_key().alias("key")).distinct().withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place + 1))


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to ``sizes`` (one row per source: key, source_size, weight).

    Targets share the sum of all sizes by weight; a target stops at ``max_repeats`` times its source's size
    and the others share the excess by weight.  In order of the level at which sources fill up, a source is
    full if filling all to its level takes no more than there is.
    """
    rank = Window.orderBy(max_repeats * F.col("source_size") / F.col("weight"), "key")
    before, after = rank.rowsBetween(Window.unboundedPreceding, -1), rank.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    limit = F.col("source_size") * max_repeats
    full = F.coalesce(F.sum(limit).over(before), F.lit(0)) + limit / F.col("weight") * F.sum("weight").over(after) <= F.sum("source_size").over(everything)
    levelled = sizes.withColumn("full", full)
    rest = F.sum("source_size").over(everything) - F.sum(F.when(F.col("full"), limit).otherwise(0)).over(everything)
    share = F.col("weight") / F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(everything)
    return levelled.withColumn("target", F.when(F.col("full"), limit.cast("double")).otherwise(rest * share)).drop("full")


def place_documents(docs: DataFrame, texts: bool = True) -> DataFrame:
    """Add ``key``, ``size`` (words), ``row`` and ``start`` (words before the document in its source) to ``docs``.

    Running sums are formed in two levels, within about sqrt(n) chunks of a source and over their totals, so
    no task sorts a whole source.  Without ``texts``, the sizes are kept apart from the texts, whose words are then counted only once.
    """
    sized = docs.withColumns({"key": source_key(), "size": F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long"), "_tie": F.xxhash64("text")})
    if not texts:
        sized = keep(sized.drop("text"), "sizes")
    chunks = max(1, round(docs.count() ** 0.5))
    sized = sized.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "_tie"), F.lit(chunks)))
    totals = sized.groupBy("key", "chunk").agg(F.sum("size").alias("held"))
    before = Window.partitionBy("key").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("key", "chunk", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("base"))
    own = Window.partitionBy("key", "chunk").orderBy("doc_id", "_tie")
    inside = F.sum("size").over(own.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = sized.withColumns({"row": F.row_number().over(own), "inside": inside}).join(totals, ["key", "chunk"])
    return placed.withColumn("start", F.col("base") + F.col("inside")).drop("base", "inside", "_tie")


def draw_slots(sources: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS, max_repeats: int = MAX_REPEATS,
               seed: int = SEED) -> DataFrame:
    """The mix as rows ``shard``, ``key``, ``slot``, ``block``, from ``sources`` (key, source_size, target).

    A shard gives each source the whole part of its expected slots and draws the remaining few from the
    multinomial distribution of the fractions left.  ``slot`` numbers a source's slots over all shards.  No
    block is taken more than ``max_repeats`` times.  The number of sources should be that of a mixing recipe
    (up to thousands); shards and slots grow with the corpus.
    """
    everything, by_name = Window.partitionBy(), Window.orderBy("key").rowsBetween(Window.unboundedPreceding, 0)
    blocks = F.ceil(F.col("source_size") / block_words)
    s = sources.filter("source_size > 0").withColumn("blocks", blocks)
    s = s.withColumn("expected", F.col("target") / F.col("source_size") * F.col("blocks"))
    s = s.withColumn("all", F.ceil(F.sum("expected").over(everything))).withColumn("shards", F.ceil(F.col("all") / shard_slots))
    s = s.withColumn("slots", F.col("all") / F.col("shards"))  # in each shard, on average
    s = s.withColumn("mean", F.col("expected") / F.sum("expected").over(everything) * F.col("slots"))
    s = s.withColumns({"whole": F.floor("mean"), "part": F.col("mean") - F.floor("mean")})
    s = s.withColumns({"to": F.sum("part").over(by_name), "parts": F.sum("part").over(everything)})
    s = s.withColumn("draws", F.round("parts").cast("int"))

    def uniform(draw: F.Column) -> F.Column:
        return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "shard", draw), 11) / F.lit(UNIFORM) * F.col("parts")

    drawn = F.when(F.col("draws") > 0, F.size(F.filter(F.sequence(F.lit(1), F.greatest("draws", F.lit(1))),
                                                       lambda d: (uniform(d) >= F.col("to") - F.col("part")) & (uniform(d) < F.col("to"))))).otherwise(0)
    counts = s.withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shards") - 1))).withColumn("n", F.col("whole") + drawn)
    first = F.sum("n").over(Window.partitionBy("key").orderBy("shard").rowsBetween(Window.unboundedPreceding, 0)) - F.col("n")
    total = sources.agg(F.sum(F.col("target") / block_words)).first()[0] or 0
    slots = (counts.withColumn("first", first).filter("n > 0")
             .repartition(int(total // TASK_SLOTS) + 1, "key", "shard")  # else each source's slots would be made in one task
             .select("shard", "key", "blocks", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("n") - 1)).alias("slot"))
             .filter(F.col("slot") < F.col("blocks") * max_repeats))
    turn = F.floor(F.col("slot") / F.col("blocks"))
    step = F.when(F.xxhash64(F.lit(seed), "key", turn) % 2 == 0, F.lit(PRIMES[0])).otherwise(F.lit(PRIMES[1])) % F.col("blocks")
    shift = F.pmod(F.xxhash64(F.lit(seed + 1), "key", turn), F.col("blocks"))
    wide = lambda c: c.cast("decimal(18,0)")
    block = (wide(step) * wide(F.col("slot") % F.col("blocks")) + wide(shift)) % wide(F.col("blocks"))
    return slots.select("shard", "key", "slot", block.cast("long").alias("block"))


def mix(docs: DataFrame, weights: DataFrame | None = None, block_words: int = BLOCK_WORDS, max_repeats: int = MAX_REPEATS,
        seed: int = SEED, texts: bool = True) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs`` (doc_id, text, source and any others) to ``weights`` (key of ``source_key``, weight).

    Returns the placed documents, with ``key``, ``chunk``, ``row``, ``size``, ``start``, ``source_size`` and
    ``target``, and the words taken: rows ``key``, ``chunk``, ``row``, ``first``, ``words``, ``times``, one for each part of
    a document in a taken block.  Without ``weights``, sources weigh 1, 2, 3 in turn.  Without ``texts``, the placed
    documents have no text, which takes less work.

    Documents without words are never taken.  Repeated rows are separate documents.  A null source is a
    source.  Sources that ``weights`` lacks are left out.  The same input gives the same mix.
    """
    placed = place_documents(docs, texts)
    sizes = placed.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = keep(source_targets(sizes.join(weights if weights is not None else cycle_weights(docs), "key"), max_repeats), "sources")
    placed = placed.join(sources.select("key", "source_size", "target"), "key")
    taken = draw_slots(sources, block_words, max_repeats=max_repeats, seed=seed).groupBy("key", "block").agg(F.count(F.lit(1)).alias("times"))
    end = F.col("start") + F.col("size")
    parts = (placed.filter("size > 0").select("key", "chunk", "row", "start", end.alias("end"),
                                              F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((end - 1) / block_words))).alias("block"))
             .join(taken.hint("merge"), ["key", "block"]))  # Spark takes the drawn slots for as few as the sources
    first = F.greatest("start", F.col("block") * block_words)
    words = F.least("end", (F.col("block") + 1) * block_words) - first
    return placed, parts.select("key", "chunk", "row", (first - F.col("start")).alias("first"), words.alias("words"), "times")


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix as text, with the columns of ``docs``: each pass over a document gives its taken stretches.

    A document taken whole keeps its text as it is.  ``n_chars`` is set to the length of the new text.
    """
    placed, parts = mix(boxed(docs, "doc_id", "text", "source"), **options)
    passes = parts.withColumn("turn", F.explode(F.sequence(F.lit(1), F.col("times").cast("int"))))
    order = Window.partitionBy("key", "chunk", "row", "turn").orderBy("first")
    joined = F.coalesce(F.lag(F.col("first") + F.col("words")).over(order) == F.col("first"), F.lit(False))
    runs = (passes.withColumn("run", F.sum(F.when(joined, 0).otherwise(1)).over(order))
            .groupBy("key", "chunk", "row", "turn", "run").agg(F.min("first").alias("first"), F.sum("words").alias("words"))
            .groupBy("key", "chunk", "row").agg(F.collect_list(F.struct("first", "words")).alias("runs")))
    # A word and the space after it; space before the first word stands alone.
    pieces = F.split("text", r"(?<=[\x20\x09-\x0D])(?=[^\x20\x09-\x0D])")
    partly = F.exists("runs", lambda run: run["words"] < F.col("size"))
    lead = F.when(F.col("text").rlike(r"^[\x20\x09-\x0D]"), 1).otherwise(0)
    # As the one element of an array, the split text is computed once for all runs of a document.
    split = F.array(F.struct(F.when(partly, pieces).alias("pieces"), lead.alias("lead")))

    def taken(of: F.Column, run: F.Column) -> F.Column:
        stretch = F.array_join(F.slice(of["pieces"], run["first"].cast("int") + 1 + of["lead"], run["words"].cast("int")), "")
        return F.when(run["words"] == F.col("size"), F.col("text")).otherwise(stretch)

    texts = F.flatten(F.transform(split, lambda of: F.transform("runs", lambda run: taken(of, run))))
    bare = F.col("doc").withField("text", F.lit(None).cast("string"))  # else each run would carry the whole text along
    out = placed.join(runs, ["key", "chunk", "row"]).select(bare.alias("doc"), F.explode(texts).alias("taken"))
    return unboxed(out, docs, "taken")


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document, with its source's size and target."""
    placed, parts = mix(read(spark, folder, "documents", "doc_id", "text", "source"), texts=False)
    taken = parts.groupBy("key", "chunk", "row").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    return (placed.join(taken, ["key", "chunk", "row"], "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))
