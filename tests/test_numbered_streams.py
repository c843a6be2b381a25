"""Running totals and sliding count windows on streams cut at any row, against plain Python."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from eventide.streaming.numbered import RunningCountSink, SlidingCountSink
from eventide.streaming.runner import drain, file_stream

DDL = "key long, arrival_ts timestamp, task int, value long"


def pairs() -> list[tuple]:
    rng = random.Random(6)
    from datetime import datetime, timezone
    rows = [(rng.choice([1, 1, 1, 2, rng.randrange(9)]), datetime.fromtimestamp(1_772_000_000 + rng.randrange(25), timezone.utc),
             rng.randrange(3), rng.choice([None, 1, 1, 5, -2])) for _ in range(260)]
    rows += [(50, rows[0][1], 0, None)] * 4 + [(51, rows[0][1], 0, 9)] * 3
    return sorted(rows, key=lambda r: r[1])  # arrival order; rows of one instant in any order


def order():
    return [F.col("task"), F.col("value").asc_nulls_first()]


def in_order(rows):
    per_key = defaultdict(list)
    for key, at, task, value in sorted(rows, key=lambda r: (r[1], r[2], r[3] is not None, r[3] or 0)):
        per_key[key].append((at, task, value))
    return per_key


def run_in_parts(spark, folder, sink, cuts) -> None:
    """Deliver the rows between the cuts one part at a time, with a restart before each."""
    rows = pairs()
    for part, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)])):
        spark.createDataFrame(rows[a:b], DDL).coalesce(1).write.parquet(f"{folder}/in/part-{part}")
        stream = file_stream(spark, f"{folder}/in", spark.createDataFrame([], DDL).schema, pattern=f"{folder}/in/part-*")
        drain(stream, sink(), f"{folder}/checkpoint")


@pytest.mark.parametrize("cuts", [[], [1, 2, 90, 101], [133]])
def test_sliding_count_windows_match_a_plain_model(spark, tmp_path, cuts):
    sink = lambda: SlidingCountSink(f"{tmp_path}/sink", ["key"], "arrival_ts", order(), "value", 12, 4)
    run_in_parts(spark, tmp_path, sink, cuts)
    sink().close(spark)
    want = []
    for key, rows in in_order(pairs()).items():
        for k in range(4, len(rows) + 1, 4):
            values = [v for _, _, v in rows[max(0, k - 12):k] if v is not None]
            want.append((key, k, sum(values) if values else None))
    assert sorted(map(tuple, sink().read(spark).select("key", "ordinal", "total").collect())) == sorted(want)


def test_every_row_gets_its_number_once(spark, tmp_path):
    sink = lambda: RunningCountSink(f"{tmp_path}/sink", ["key"], "arrival_ts", order())
    run_in_parts(spark, tmp_path, sink, [77, 150])
    sink().close(spark)
    sink().close(spark)  # closing again changes nothing
    got = defaultdict(list)
    for r in sink().read(spark).orderBy("number").collect():
        got[r.key].append((r.number, r.task, r.value))
    want = {k: [(i + 1, t, v) for i, (_, t, v) in enumerate(rows)] for k, rows in in_order(pairs()).items()}
    assert got == want
