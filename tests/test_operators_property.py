"""Blocked operators against plain-Python models on random sequences.

Small random tables with hot keys, ties and NULL kinds are run with many
blocks, so matches and totals must cross block boundaries.
"""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from eventide.operators.scans import running_aggregate
from eventide.operators.sequences import next_match


def _table(seed: int, n: int = 300):
    rnd = random.Random(seed)
    rows = []
    for seq in range(n):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 6)
        t = rnd.randint(0, 60)
        kind = rnd.choice(["A", "B", "C", None, " C"])
        rows.append((seq, key, t, kind, rnd.choice([None, 1, 2, 5])))
    return rows


def _ordered(rows):
    return sorted(rows, key=lambda r: (r[1], r[2], r[0]))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_next_match_equals_model(spark, seed):
    rows = _table(seed)
    df = spark.createDataFrame(rows, "seq long, k long, t long, kind string, v long")
    got = {r.seq: (r.m.seq if r.m else None) for r in next_match(
        df, ["k"], [F.col("t"), F.col("seq")], ["seq"], when=F.col("kind") == "C", into="m",
        n_blocks=7).collect()}
    nxt = {r.seq: (r.nx.seq if r.nx else None) for r in next_match(
        df, ["k"], [F.col("t"), F.col("seq")], ["seq"], into="nx", n_blocks=5).collect()}
    want, want_next = {}, {}
    ordered = _ordered(rows)
    for i, r in enumerate(ordered):
        later = [x for x in ordered[i + 1:] if x[1] == r[1]]
        want[r[0]] = next((x[0] for x in later if x[3] == "C"), None)
        want_next[r[0]] = later[0][0] if later else None
    assert got == want
    assert nxt == want_next


@pytest.mark.parametrize("seed", [4, 5])
def test_running_aggregate_equals_model(spark, seed):
    rows = _table(seed)
    df = spark.createDataFrame(rows, "seq long, k long, t long, kind string, v long")
    out = running_aggregate(df, ["k"], [F.col("t"), F.col("seq")],
                            {"s": ("sum", F.col("v")), "c": ("count", F.col("v")),
                             "mx": ("max", F.col("t"))}, inclusive=False, n_blocks=6)
    got = {r.seq: (r.s, r.c, r.mx) for r in out.collect()}
    want = {}
    ordered = _ordered(rows)
    for i, r in enumerate(ordered):
        before = [x for x in ordered[:i] if x[1] == r[1]]
        vals = [x[4] for x in before if x[4] is not None]
        want[r[0]] = (sum(vals) if vals else None, len(vals),
                      max((x[2] for x in before), default=None))
    assert got == want


def test_global_running_max(spark):
    rows = _table(9)
    df = spark.createDataFrame(rows, "seq long, k long, t long, kind string, v long")
    out = running_aggregate(df, [], [F.col("seq")], {"m": ("max", F.col("t"))},
                            inclusive=False, n_blocks=11)
    got = {r.seq: r.m for r in out.collect()}
    want = {r[0]: max((x[2] for x in rows if x[0] < r[0]), default=None) for r in rows}
    assert got == want
