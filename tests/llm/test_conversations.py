"""Conversation repair against a search over all edits, on turns made up for the test."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from collections import defaultdict

import pytest

from eventide.llm.conversations import audit_conversations, repair_conversations

DDL = "conv_id long, turn long, role string, text string, cost string, part int"


def made_up_turns() -> list[tuple]:
    rng = random.Random(3)
    texts = ["Hello there.", "What now?", "It stops in the mid", "", " \t\n", "Yes!", "no end", "Fine. ", "é 中 \U0001f600.", None]
    rows = []
    for conv in range(120):
        for turn in range(rng.randrange(9)):
            rows.append((conv, rng.choice([turn, turn, turn, turn + 2, None]), rng.choice(
                ["user", "assistant", "user", "assistant", "system", "tool", "", None]), rng.choice(texts)))
    rows += [(None, t, "user", f"{t}.") for t in range(3)] + [(500, 1, "user", "Same."), (500, 1, "user", "Same.")]
    rows += [(501, t, "assistant" if t % 7 else "user", f"Turn {t}" + "." * (t % 11 > 0)) for t in range(2600)]
    rows += [(502, 0, "user", "long word. " * 20_000), (502, 1, "assistant", "x" * 300_000)]
    return rows


def legal(state: str, role: str) -> bool:
    return role == "u" and state in ("", "s", "a") or role == "a" and state == "u" or role == "s" and state == ""


def cheapest(turns: list[tuple[str, str, str]]) -> tuple[int, str, list]:
    """Least cost, then least edits, by a best-first search over all of them."""
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, at, state, out = heapq.heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in ("", "a"):
            turns_out = []
            while out:
                out, last = out
                turns_out.append(last)
            return cost, edits, turns_out[::-1]
        for role in ("user", "assistant"):
            if legal(state, role[0]):
                heapq.heappush(heap, (cost + 2, edits + "I", at, role[0], (out, (role, ""))))
        if at == len(turns):
            continue
        fault, own, text = turns[at]
        heapq.heappush(heap, (cost + 3, edits + "D", at + 1, state, out))
        if fault not in ("blank", "duplicate"):
            extra = fault == "truncated"
            if own and legal(state, own[0]):
                heapq.heappush(heap, (cost + extra, edits + "K", at + 1, own[0], (out, (own, text))))
            for role in ("user", "assistant"):
                if legal(state, role[0]):
                    heapq.heappush(heap, (cost + 2 + extra, edits + "R", at + 1, role[0], (out, (role, text))))


def expected(rows: list[tuple]) -> dict:
    convs, out = defaultdict(list), {}
    for conv, turn, role, text in rows:
        convs[conv].append((turn, " " if role is None else role, " " if text is None else text))
    for conv, turns in convs.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
        seen, marked = set(), []
        for _, role, text in turns:
            end = re.sub(r"[\x20\x09-\x0D]+", "", text[-100:])[-1:]
            marked.append(("blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated", role, text))
            seen.add((role, text))
        numbers = {t for t, _, _ in turns if t is not None}
        faults = [m[0] for m in marked]
        cost, edits, repaired = cheapest(marked)
        out[conv] = (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                     *map(faults.count, ("blank", "duplicate", "truncated")),
                     sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in zip(turns, turns[1:])), cost, edits,
                     hashlib.sha256("\n".join(f"{r}:{t}" for r, t in repaired).encode()).hexdigest())
    return out


@pytest.fixture(scope="module")
def turns(spark):
    return spark.createDataFrame([(*r, "clash", 1) for r in made_up_turns()], DDL).repartition(5)


def test_repairs_are_the_cheapest(turns):
    got = {r.conv_id: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit, r.repaired_sha256)
           for r in audit_conversations(turns).collect()}
    assert got == expected(made_up_turns())


def test_long_conversations_are_repaired_in_parts(turns):
    repaired = repair_conversations(turns).turns.where("conv_id = 501").orderBy("part", "place").collect()
    assert {r.part for r in repaired} == {0, 1, 2}
    assert [r.role for r in repaired] == ["user", "assistant"] * (len(repaired) // 2)


def test_no_turns_give_no_conversations(spark):
    assert audit_conversations(spark.createDataFrame([], DDL)).collect() == []
