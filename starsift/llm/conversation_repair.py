"""Repairing damaged conversations at the least cost.

A sound conversation is empty, or an optional system turn and then pairs of user and assistant turns.  Turns can be kept, given
another role, deleted or inserted.  The cheapest edits are found by depth-first branch-and-bound over an explicit stack:
a lower bound for every remaining suffix cuts branches that can't beat the best repair found, and a table per place and state
drops prefixes that are no better than an earlier one.  Branches are taken in alphabetical order of their letters, so of equally
cheap repairs the first one found has the least audit string.

Texts never gather in memory.  Turns are first reduced to a role's initial and a fault; the edits found are then applied to
the texts as they stream by, in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starsift.llm.tables import in_batches, rows_in

WHITE_SPACE = " \t\n\x0b\f\r"
SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
REROLE, DELETE, INSERT, UNFINISHED = 3, 4, 3, 3

# What the conversation ends with so far, and the state after one more user or assistant turn, whichever may follow.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}
LEGAL = {"su", "ua", "au"}

REPORT = pa.schema([*[(name, pa.int64()) for name in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")], ("audit", pa.string())])
REPAIRED = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])
DIGESTS = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])


def after_keeping(state: int, initial: str) -> int | None:
    """The state after a kept turn, or None where it may not stand."""
    if initial == "s":
        return SYSTEM if state == START else None
    if initial == "u":
        return USER if state != USER else None
    return ASSISTANT if initial == "a" and state == USER else None


def suffix_bounds(initials: str, faults: list[int]) -> list[list[int]]:
    """For each place and state, a cost that no repair of the remaining turns undercuts: the least if the conversation may end anywhere."""
    after = [0] * 4
    bounds = [after]
    for initial, fault in zip(reversed(initials), reversed(faults)):
        costs = [DELETE + after[state] for state in range(4)]
        if fault in (SOUND, TRUNCATED):
            extra = UNFINISHED if fault == TRUNCATED else 0
            for state in range(4):
                costs[state] = min(costs[state], REROLE + extra + after[NEXT[state]])
                if (kept := after_keeping(state, initial)) is not None:
                    costs[state] = min(costs[state], extra + after[kept])
        for _ in range(2):
            costs = [min(costs[state], INSERT + costs[NEXT[state]]) for state in range(4)]
        after = costs
        bounds.append(after)
    return bounds[::-1]


def cheapest_repair(initials: str, faults: list[int]) -> tuple[int, str]:
    """Cost and edits (K keep, R other role, D delete, I insert, in order) of the cheapest repair; ties go to the least string.

    ``initials`` holds a character per turn: the first one of its role.  Each place and state is entered at most once for
    each of the few costs between its bound and the limit, so the work grows with the number of turns.
    """
    size, bounds = len(initials), suffix_bounds(initials, faults)
    limit, audit = bounds[0][START] + 2 * INSERT + 1, ""  # two more turns close any conversation
    cheapest = [limit] * (4 * size + 4)
    path: list[str] = []
    stack = [(0, "", 0, START, 0)]
    while stack:
        depth, letter, at, state, cost = stack.pop()
        if cost + bounds[at][state] >= limit or cost >= cheapest[4 * at + state]:
            continue
        cheapest[4 * at + state] = cost
        path[depth:] = [letter]
        if at == size and state in (START, ASSISTANT):
            limit, audit = cost, "".join(path)
            continue
        inserted = (depth + 1, "I", at, NEXT[state], cost + INSERT)
        if at == size:
            stack.append(inserted)
            continue
        fault = faults[at]
        if fault in (SOUND, TRUNCATED):
            extra = UNFINISHED if fault == TRUNCATED else 0
            stack.append((depth + 1, "R", at + 1, NEXT[state], cost + REROLE + extra))
            if (kept := after_keeping(state, initials[at])) is not None:
                stack.append((depth + 1, "K", at + 1, kept, cost + extra))
        stack += [inserted, (depth + 1, "D", at + 1, state, cost + DELETE)]
    return limit, audit


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with nulls as empty strings, and a digest of the text that orders turns of the same number and role."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                        F.md5(text).alias("digest"), text.alias("text"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of each conversation in ``turns`` (conv_id, turn, role, text; other columns are ignored).

    Turns are taken by number, those without one first; equal numbers by role and a digest of the text.  Each has at most one fault,
    the first that holds: blank, duplicate (role and text seen earlier) or truncated (no final ``.``, ``!`` or ``?``).  ``gaps`` counts the
    numbers missing between the least and the largest, ``illegal`` the adjacent roles that can't follow each other.  ``cost`` and
    ``audit`` are those of ``cheapest_repair``.

    A null role fits nowhere, and a null text is blank.  A null conv_id is a conversation like any other.  Repeated rows are duplicates.
    An empty table gives no rows.  A task holds two numbers and a few costs per turn of one conversation.
    """
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))) > 1
    fault = F.when(F.col("last") == "", BLANK).when(F.col("again"), DUPLICATE).when(~F.col("last").isin(".", "!", "?"), TRUNCATED).otherwise(SOUND)
    coded = _ordered(turns).select("conv_id", "turn", "role", "digest", last.alias("last")).withColumn("again", again).withColumn("fault", fault)
    ordered = coded.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "digest") \
        .select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "fault")

    def reports(batches):
        for conv_id, rows in groupby(rows_in(batches), key=lambda row: row[0]):
            numbers, initials, faults = [], [], []
            for _, turn, initial, fault in rows:
                if turn is not None and (not numbers or numbers[-1] != turn):
                    numbers.append(turn)
                initials.append(initial or "-")
                faults.append(fault)
            illegal = sum(a + b not in LEGAL for a, b in zip(initials, initials[1:]))
            gaps = numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0
            yield (conv_id, gaps, *[faults.count(f) for f in (BLANK, DUPLICATE, TRUNCATED)], illegal, *cheapest_repair("".join(initials), faults))

    return ordered.mapInArrow(lambda batches: in_batches(reports(batches), REPORT), from_arrow_schema(REPORT))


def apply_repairs(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: conv_id, position from 0, role, text, and the edit that each came by.

    ``plans`` holds conv_id and audit, as ``plan_repairs`` finds them for the same ``turns``.  Inserted turns have an empty text.  The turns
    of a conversation lie together and in order, in one partition.  A conversation whose turns are all deleted has no rows.
    """
    heads = plans.select("conv_id", F.lit(True).alias("head"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("digest"),
                         F.col("audit").alias("text"))
    rows = _ordered(turns).withColumn("head", F.lit(False)).select(*heads.columns)
    stream = heads.unionByName(rows).repartition("conv_id").sortWithinPartitions("conv_id", F.desc("head"), "turn", "role", "digest") \
        .select("conv_id", "head", "role", "text")

    def repaired(batches):
        for conv_id, found in groupby(rows_in(batches), key=lambda row: row[0]):
            edits, state, position = iter(next(found)[3]), START, 0
            for edit in edits:
                role, text = "", ""
                if edit != "I":
                    _, _, role, text = next(found)
                if edit == "D":
                    continue
                state = after_keeping(state, role[:1]) if edit == "K" else NEXT[state]
                yield conv_id, position, role if edit == "K" else ROLES[state], text, edit
                position += 1

    return stream.mapInArrow(lambda batches: in_batches(repaired(batches), REPAIRED), from_arrow_schema(REPAIRED))


def digest_conversations(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines; ``repaired`` is the result of ``apply_repairs``, unshuffled."""

    def digests(batches):
        for conv_id, turns in groupby(rows_in(batches), key=lambda row: row[0]):
            found, between = hashlib.sha256(), ""
            for _, role, text in turns:
                found.update(f"{between}{role}:{text}".encode("utf-8", "surrogatepass"))
                between = "\n"
            yield conv_id, found.hexdigest()

    return repaired.select("conv_id", "role", "text").mapInArrow(lambda batches: in_batches(digests(batches), DIGESTS), from_arrow_schema(DIGESTS))


def repair_report(turns: DataFrame) -> DataFrame:
    """The report of ``plan_repairs`` with the digest of each repaired conversation."""
    plans = plan_repairs(turns)
    digests = digest_conversations(apply_repairs(turns, plans)).withColumnRenamed("conv_id", "_id")
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id") \
        .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
