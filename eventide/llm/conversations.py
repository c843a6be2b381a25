"""Repair of damaged conversations at the least cost of edits.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Turns can be kept, given another role, deleted,
or inserted empty. A turn is one symbol: the initial of its role and whether it
is broken. Equal symbols in a row form a run, and a run of any length is
crossed with the binary powers of the symbol's min-plus transition matrix,
which are computed once. Going through the runs from the last to the first gives the
least cost of every suffix; the edits then follow from the first turn on.

A conversation's turns are handled in parts of ``PART_TURNS`` turn numbers, so a
very long conversation is spread over many tasks; only its symbols, one letter
a turn, come together to choose the edits.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import run_folder

PART_TURNS = 1024
RETYPE, DELETE, INSERT, TRUNCATED = 2, 3, 2, 1
FAR = 1 << 60
FIRST = -(1 << 62)  # sorts before any turn number

# States of the repaired conversation: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
EITHER = NEXT["u"] | NEXT["a"]
END = (0, 2 * INSERT, INSERT, 0)

BLANK = r"^[\x20\x09-\x0D]*$"
WHOLE = r"[.!?][\x20\x09-\x0D]*$"
RUN = re.compile(r"(.)\1*", re.DOTALL)

Matrix = tuple[tuple[int, ...], ...]


def _moves(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """What can be done with a turn, in the order of the edits' letters: edit, cost, next state."""
    yield "D", DELETE, state
    if symbol != "x":
        extra = TRUNCATED * symbol.isupper()
        after = NEXT.get(symbol.lower(), {})
        if state in after:
            yield "K", extra, after[state]
        yield "R", RETYPE + extra, EITHER[state]


def _times(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(x + b[k][j] for k, x in enumerate(row)) for j in range(4)) for row in a)


@lru_cache(None)
def transition(symbol: str, power: int = 0) -> Matrix:
    """Least cost from state to state over ``2 ** power`` turns of one symbol, with insertions before each."""
    if power:
        half = transition(symbol, power - 1)
        return _times(half, half)
    turn, insert = [[FAR] * 4 for _ in range(4)], [[FAR] * 4 for _ in range(4)]
    for state in range(4):
        for _, cost, after in _moves(symbol, state):
            turn[state][after] = min(turn[state][after], cost)
        insert[state][state] = 0
        once = EITHER[state]
        insert[state][once], insert[state][EITHER[once]] = INSERT, min(2 * INSERT, insert[state][EITHER[once]])
    return _times(tuple(map(tuple, insert)), tuple(map(tuple, turn)))


@lru_cache(100_000)
def cross(symbol: str, length: int, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost to the end from each state before a run, given that behind it."""
    power = 0
    while length:
        if length & 1:
            after = tuple(min(x + y for x, y in zip(row, after)) for row in transition(symbol, power))
        length, power = length >> 1, power + 1
    return after


@lru_cache(100_000)
def unroll(symbol: str, length: int, state: int, after: tuple[int, ...]) -> tuple[str, int]:
    """The first of the cheapest edits over a run, and the state behind it."""
    if length > 1:
        half = length // 2
        middle = cross(symbol, length - half, after)
        first, state = unroll(symbol, half, state, _level(middle)[0])
        second, state = unroll(symbol, length - half, state, after)
        return first + second, state
    best, edits = cross(symbol, 1, after), ""
    while True:
        options = [*_moves(symbol, state)]
        options.insert(1, ("I", INSERT, EITHER[state]))
        for edit, cost, to in options:
            if best[state] == cost + (best[to] if edit == "I" else after[to]):
                edits, state = edits + edit, to
                break
        if edits[-1] != "I":
            return edits, state


def _level(costs: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Costs above the least of them, and the least: few different tuples, so that results are found again."""
    least = min(costs)
    return tuple(c - least for c in costs), least


def cheapest_edits(symbols: list[str]) -> tuple[list[str], list[int], int]:
    """Edits for each part of a conversation, the state before each part, and the cost of all edits.

    A symbol is ``s``, ``u``, ``a`` or ``o`` (any other role), upper case for a
    truncated turn, or ``x`` for a turn that has to go. Of equally cheap edits,
    those that come first in ASCII order are taken.
    """
    runs = [(part, m[1], len(m[0])) for part, text in enumerate(symbols) for m in RUN.finditer(text)]
    ends, after, total = [], END, 0
    for _, symbol, length in reversed(runs):
        ends.append(after)
        after, least = _level(cross(symbol, length, after))
        total += least
    edits, states, state = [[] for _ in symbols], [START] * len(symbols), START
    last = -1
    for (part, symbol, length), later in zip(runs, reversed(ends)):
        if part != last:
            states[part], last = state, part
        done, state = unroll(symbol, length, state, later)
        edits[part].append(done)
    edits[-1].append("I" * (END[state] // INSERT))
    return ["".join(e) for e in edits], states, total + after[START]


PLANNED = pa.schema([("conv", pa.int64()), ("part", pa.int64()), ("edits", pa.string()), ("user_next", pa.bool_()),
                     ("cost", pa.int64()), ("illegal", pa.int64())])


def _plan_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parts' symbols and roles, sorted by conversation and part, to each part's edits."""
    def planned(parts: list[dict]) -> list[dict]:
        edits, states, cost = cheapest_edits([p["symbols"] for p in parts])
        kinds = "".join(p["kinds"] for p in parts)
        illegal = len(kinds) - 1 - sum(map(kinds.count, ("su", "ua", "au")))
        return [{"conv": p["conv"], "part": p["part"], "edits": e, "user_next": s != USER, "cost": cost, "illegal": illegal}
                for p, e, s in zip(parts, edits, states)]

    held: list[dict] = []
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if held and row["conv"] != held[0]["conv"]:
                done += planned(held)
                held = []
            held.append(row)
        if done:
            yield pa.RecordBatch.from_pylist(done, PLANNED)
    if held:
        yield pa.RecordBatch.from_pylist(planned(held), PLANNED)


REPAIRED = pa.schema([("conv", pa.int64()), ("part", pa.int64()), ("place", pa.int64()), ("edit", pa.string()),
                      ("role", pa.string()), ("text", pa.string())])


def _apply_edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each part's edits, followed by its turns, to the turns of the repaired conversation."""
    key, edits, at, user_next = (), "", 0, True
    for batch in batches:
        out: list[tuple] = []

        def put(role: str | None, text: str) -> None:
            nonlocal at, user_next
            role = role or ("user" if user_next else "assistant")
            user_next = role[0] != "u"
            out.append((*key, at, edits[at], role, text))
            at += 1

        for row in batch.to_pylist():
            if row["edits"] is not None:
                key, edits, at, user_next = (row["conv"], row["part"]), row["edits"], 0, row["user_next"]
            elif edits[at] == "D":
                at += 1
            else:
                put(row["role"] if edits[at] == "K" else None, row["text"])
            while edits[at:at + 1] == "I":
                put(None, "")
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), REPAIRED)], schema=REPAIRED)


class RepairedConversations(NamedTuple):
    """What a repair found and did.

    ``conversations`` has one row per conversation: ``conv_id``, ``gaps`` (missing turn
    numbers), ``blank``, ``duplicate``, ``truncated`` (turns by their first fault),
    ``illegal`` (neighbours whose roles can't follow each other), ``cost`` and
    ``audit``, the edits' initials in order. ``turns`` has the repaired turns:
    ``conv_id``, ``part`` and ``place`` (their order), ``edit``, ``role`` and ``text``.
    """

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame) -> RepairedConversations:
    """Find the faults of conversations and repair them with the cheapest edits.

    ``turns`` has ``conv_id`` and ``turn`` (integers), ``role`` and ``text``; other columns
    are left out. Turns are ordered by ``turn``, NULL first, then role and text. A NULL role
    or text counts as one space. Rows with a NULL ``conv_id`` are one conversation. Repeated
    rows are duplicates, which are deleted like blank turns. An empty table gives no rows.
    """
    spark = turns.sparkSession
    folder = run_folder(spark, "conversations")
    turn = F.col("turn").cast("long")
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv"), turn.alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"),
        F.coalesce("text", F.lit(" ")).alias("text")).select(
        "conv", F.coalesce(F.floor(F.col("turn") / PART_TURNS), F.lit(FIRST)).alias("part"), "turn",
        F.coalesce("turn", F.lit(FIRST)).alias("at"), "role", F.substring("text", 1, 32).alias("head"),
        F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")).alias("digest"), "text")
    order = ["at", "role", "head", "digest"]

    # Equal turns once, with their number; all but the very first row of one role and text are duplicates.
    rows.select("conv", "part", "turn", *order, F.col("text").rlike(BLANK).alias("blank"), F.col("text").rlike(WHOLE).alias("whole")) \
        .groupBy("conv", "part", "turn", *order, "blank", "whole").agg(F.count("*").alias("n")).write.parquet(f"{folder}/rows")
    distinct = spark.read.parquet(f"{folder}/rows")
    repeated = (distinct.groupBy(F.col("conv").alias("c"), F.col("digest").alias("d"))
                .agg(F.min("at").alias("first"), F.count("*").alias("places")).where("places > 1").drop("places"))
    later = F.coalesce(F.col("at") > F.col("first"), F.lit(False))
    new = ~F.col("blank") & ~later
    kind = F.when(F.substring("role", 1, 1).isin("s", "u", "a"), F.substring("role", 1, 1)).otherwise("o")
    more = (F.col("n") - 1).cast("int")
    marked = distinct.join(repeated, F.col("conv").eqNullSafe(F.col("c")) & (F.col("digest") == F.col("d")), "left").select(
        "conv", "part", "turn", F.when(F.col("blank"), F.col("n")).otherwise(0).alias("blank"),
        F.when(F.col("blank"), 0).otherwise(F.col("n") - new.cast("int")).alias("duplicate"),
        (new & ~F.col("whole")).cast("int").alias("truncated"),
        F.struct(*order, F.concat(F.when(~new, "x").when(F.col("whole"), kind).otherwise(F.upper(kind)),
                                  F.repeat(F.lit("x"), more)).alias("symbols"),
                 F.repeat(kind, more + 1).alias("kinds")).alias("row"))
    marked.groupBy("conv", "part").agg(
        F.array_sort(F.collect_list("row")).alias("rows"), F.min("turn").alias("low"), F.max("turn").alias("high"),
        F.size(F.collect_set("turn")).alias("numbers"), *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")]) \
        .withColumns({c: F.array_join(f"rows.{c}", "") for c in ("symbols", "kinds")}).drop("rows").write.parquet(f"{folder}/parts")
    parts = spark.read.parquet(f"{folder}/parts")
    parts.select("conv", "part", "symbols", "kinds").repartition("conv").sortWithinPartitions("conv", "part").mapInArrow(
        _plan_edits, "conv long, part long, edits string, user_next boolean, cost long, illegal long").write.parquet(f"{folder}/edits")
    edits = spark.read.parquet(f"{folder}/edits")

    found = parts.groupBy("conv").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("numbers"), F.lit(0)).alias("gaps"),
        *[F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")])
    chosen = edits.groupBy(F.col("conv").alias("c")).agg(
        F.first("illegal").alias("illegal"), F.first("cost").alias("cost"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("part", "edits"))), lambda p: p["edits"]), "").alias("audit"))
    conversations = found.join(chosen, F.col("conv").eqNullSafe(F.col("c"))).drop("c").withColumnRenamed("conv", "conv_id")
    repaired = (rows.drop("turn").unionByName(edits.drop("cost", "illegal"), allowMissingColumns=True)
                .repartition("conv", "part").sortWithinPartitions("conv", "part", F.col("edits").desc_nulls_last(), *order)
                .select("conv", "part", "edits", "user_next", "role", "text")
                .mapInArrow(_apply_edits, "conv long, part long, place long, edit string, role string, text string"))
    return RepairedConversations(conversations, repaired.withColumnRenamed("conv", "conv_id"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each conversation's ``role:text`` lines, read as a stream in order."""
    key, sha = None, None
    for batch in batches:
        done = []
        for conv, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
            if sha is None or conv != key:
                if sha:
                    done.append((key, sha.hexdigest()))
                key, sha = conv, hashlib.sha256()
            else:
                sha.update(b"\n")
            sha.update(f"{role}:{text}".encode())
        if done:
            yield _digest_batch(done)
    if sha:
        yield _digest_batch([(key, sha.hexdigest())])


def _digest_batch(rows: list[tuple]) -> pa.RecordBatch:
    keys, digests = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(digests)], names=["c", "repaired_sha256"])


def audit_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the edits that repair it, and a digest of the repaired turns.

    The digest covers all of a conversation's text in order, so a conversation's repaired text is
    read by one task, as a stream. It is that of an empty text where nothing is left.
    """
    repaired = repair_conversations(turns)
    digests = (repaired.turns.repartition("conv_id").sortWithinPartitions("conv_id", "part", "place")
               .select("conv_id", "role", "text").mapInArrow(_digests, "c long, repaired_sha256 string"))
    return (repaired.conversations.join(digests, F.col("conv_id").eqNullSafe(F.col("c")), "left").drop("c")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))))
