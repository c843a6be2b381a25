"""Matches by a condition on both rows, and callers' own aggregates, on hand-made rows."""

from __future__ import annotations

import math
import os
import random
import time
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from eventide.operators.aggregates import aggregate_by
from eventide.operators.pairs import first_later_match
from eventide.operators.sequences import stages_reached
from eventide.plans import sensors
from tests.conftest import duck, write_tables

READINGS = "seq long, sensor_id string, ts_ms long, temperature double, arrival_ts timestamp"


def test_rows_that_fail_the_condition_are_skipped(spark):
    rows = [(1, "a", 0, 1.0), (2, "a", 10, 3.0), (3, "a", 20, 9.0), (4, "a", 20, 50.0), (5, "b", 15, 99.0),
            (6, "a", 100, 99.0), (7, None, 1, 1.0), (8, None, 2, 9.0), (9, "a", 99, 8.0), (10, "a", -1, 0.0), (10, "a", 98, 0.0)]
    df = spark.createDataFrame(rows, "seq long, k string, t long, v double")
    found = first_later_match(df, ["k"], "t", "seq", 100, lambda a, b: b["v"] >= a["v"] + 5).collect()
    # 1 skips 2, which is too cool; 10 at -1 meets 3 across a span border; 3 and 4 share an instant; 6 is too late for 1.
    assert sorted((r["first"].seq, r["first"].t, r["then"].seq) for r in found) == [
        (1, 0, 3), (2, 10, 3), (3, 20, 4), (4, 20, 6), (9, 99, 6), (10, -1, 3), (10, 98, 9)]


@pytest.mark.parametrize("rising", [None, "v"])
def test_any_condition_finds_the_first_row_that_fits(spark, rising):
    rng = random.Random(4)
    rows = [(i, f"k{rng.randrange(3)}", rng.randrange(-900, 900), rng.choice([None, "x", "y"]), float(rng.randrange(40))) for i in range(1500)]
    df = spark.createDataFrame(rows + rows[:40], "seq long, k string, t long, kind string, v double")  # some rows come twice
    other = (lambda a, b: b["v"] > a["v"] + 15) if rising else (lambda a, b: (a["kind"] != b["kind"]) & (b["v"] % 7 == a["v"] % 7))
    got = [(r["first"].seq, r["then"].seq) for r in first_later_match(df, ["k"], "t", "seq", 60, other, rising).collect()]
    want = {}
    for seq, key, t, kind, v in rows:
        later = sorted((u, s, n, w) for s, k, u, n, w in rows if k == key and (u, s) > (t, seq) and u < t + 60)
        fits = [s for _, s, n, w in later if (w > v + 15 if rising else None not in (n, kind) and n != kind and w % 7 == v % 7)]
        if fits:
            want[seq] = fits[0]
    assert sorted(got) == sorted(want.items()) and len(want) > 300


def test_rises_of_a_busy_sensor_write_no_pairs(spark, tmp_path):
    # 30,000 readings in one minute have hundreds of millions of pairs with a rise.
    rows = spark.range(30_000).selectExpr("id as seq", "'busy' as sensor_id", "id * 2 as ts_ms", "double(id * 7919 % 100) as temperature",
                                          "timestamp_millis(id) as arrival_ts")
    rows.write.parquet(f"{tmp_path}/readings.parquet")
    began = time.monotonic()
    found = sensors.sensor_sudden_rises(spark, str(tmp_path))
    assert "Join" not in found._jdf.queryExecution().executedPlan().toString()
    assert found.where("rise < 5").count() == 0 and found.count() > 28_000 and time.monotonic() - began < 60


class Mean:
    """A caller's mean, which merges sums and counts."""

    state, result = "n long, total double", "mean double"

    def create(self):
        return 0, 0.0

    def add(self, acc, rows):
        return acc[0] + int(rows["v"].count()), acc[1] + float(rows["v"].sum())

    def merge(self, a, b):
        return a[0] + b[0], a[1] + b[1]

    def finish(self, acc):
        return (acc[1] / acc[0] if acc[0] else None,)


@pytest.mark.parametrize("parts", [1, 7])
def test_a_callers_mean_equals_the_built_in_one(spark, parts):
    rows = [(None if i % 9 == 0 else f"k{i % 4}", i % 3, None if i % 11 == 0 else float(i)) for i in range(2000)] + [("gap", 0, None)]
    df = spark.createDataFrame(rows, "k string, g int, v double").repartition(parts)
    got = {(r.k, r.g): r.mean for r in aggregate_by(df, ["k", "g"], Mean()).collect()}
    want = {(r.k, r.g): r["avg(v)"] for r in df.groupBy("k", "g").avg("v").collect()}
    assert got.keys() == want.keys() and all(
        got[k] == want[k] if want[k] is None else math.isclose(got[k], want[k]) for k in want)
    assert aggregate_by(df.limit(0), ["k"], Mean()).collect() == []


def test_trend_of_a_sensor(spark, tmp_path):
    hour = 3_600_000
    rows = [(1, "up", 0, 10.0, None), (2, "up", hour // 2, 11.0, None), (3, "up", hour - 1, None, None), (4, "up", hour, 7.0, None),
            (5, "flat", 5, 4.0, None), (6, "flat", 9, 4.0, None), (7, "once", 5, 1.0, None), (8, "once", 5, 2.0, None),
            (9, "nan", 1, math.nan, None), (10, "up", -1, math.inf, None), (11, "up", -2, 3.0, None)]
    folder = write_tables(spark, tmp_path, {"readings": (rows, READINGS)})
    got = {(r.sensor_id, r.hour_start.timestamp() / 3600): (r.n_readings, r.mean_temp, r.trend)
           for r in sensors.sensor_hourly_trend(spark, folder).collect()}
    assert got == {("up", 0): (2, 10.5, pytest.approx(2)), ("up", 1): (1, 7, None), ("up", -1): (1, 3, None),
                   ("flat", 0): (2, 4, 0), ("once", 0): (2, 1.5, None)}


@pytest.mark.parametrize("table_set", ["sf0.001", "odd"])
def test_trends_match_sql(spark, data_root, table_set):
    folder = os.path.join(data_root, table_set)
    got = {(r[0], r[1].timestamp()): r[2:] for r in sensors.sensor_hourly_trend(spark, folder).collect()}
    sql = f"SELECT sensor_id, epoch(hour_start), n_readings, mean_temp, trend FROM ({sensors.HOURLY_TREND_SQL})"
    want = {(r[0], r[1]): r[2:] for r in duck(folder).execute(sql).fetchall()}
    assert got.keys() == want.keys()
    near = lambda a, b: a == b if a is None or b is None else math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    assert all(near(a, b) for k in want for a, b in zip(got[k], want[k]))


def test_how_far_a_start_gets(spark):
    rng = random.Random(9)
    rows = [(i, rng.randrange(3), rng.choice(["A", "A", "B", "C", "D", "b", None]), datetime.fromtimestamp(rng.randrange(40), timezone.utc))
            for i in range(160)]
    df = spark.createDataFrame(rows, "seq long, id long, kind string, ts timestamp")
    got = {r.seq: r.reached for r in stages_reached(df, ["id"], [F.col("ts"), F.col("seq")], [F.col("kind") == k for k in "ABCD"],
                                                    "ts", 5_000_000).collect()}
    want = {}
    for seq, key, kind, ts in rows:
        if kind == "A":
            rest, left = sorted((t, s, k) for s, i, k, t in rows if i == key and (t, s) > (ts, seq) and (t - ts).seconds < 5 and k), list("BCD")
            for _, _, k in rest:
                if left and k == left[0]:
                    left.pop(0)
            want[seq] = 3 - len(left)
    assert got == want and set(want.values()) == {0, 1, 2, 3}
