"""Small hand-built inputs with known results, odd rows included."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from eventide.operators.scans import running_aggregate
from eventide.operators.watermarks import with_watermark_ms
from eventide.plans import sensors, signals, tallies, trips, words
from tests.conftest import write_tables

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


SIGNALS_DDL = "seq bigint, id bigint, kind string, value string, ts timestamp, arrival_ts timestamp"


def signal_rows(events):
    """events: (id, kind, value, second) in arrival order."""
    return [(i + 1, k, kind, v, at(s), at(s)) for i, (k, kind, v, s) in enumerate(events)]


def test_keyed_events_a_then_c(spark, tmp_path):
    events = [(4, "A", "p", 1), (9, "A", "q", 2), (4, "B", "p", 3), (4, "C", "r", 4),
              (4, "D", "s", 5), (9, "D", "q", 5), (9, "C", "t", 6), (4, "A", "u", 8),
              (4, "C", "v", 9), (9, "B", "w", 9)]
    folder = write_tables(spark, tmp_path, {"signals": (signal_rows(events), SIGNALS_DDL)})
    got = {(r.id, r.matched) for r in signals.followed_by(spark, folder).collect()}
    assert got == {(4, "p => r"), (9, "q => t"), (4, "u => v")}


def test_sequence_boundaries(spark, tmp_path):
    # One key per case; (kind, second).
    cases = {
        10: [("A", 0), ("B", 1), ("C", 2)],
        20: [("A", 0), ("A", 1), ("C", 2)],
        30: [("A", 0), ("C", 1), ("C", 2)],
        40: [("A", 0), ("C", 5)],
        50: [("C", 0), ("A", 1)],
        60: [(" A", 0), ("a", 1), (None, 2), ("", 3), ("C ", 4)],
    }
    events = [(key, kind, f"{key}:{s}", s) for key, rows in cases.items() for kind, s in rows]
    folder = write_tables(spark, tmp_path, {"signals": (signal_rows(events), SIGNALS_DDL)})
    by_seq = {seq: (k, v) for seq, k, _, v, _, _ in signal_rows(events)}

    def named(pairs):
        return {(by_seq[a][1], by_seq[b][1] if b else None) for a, b in pairs}

    fb = signals.followed_by(spark, folder).collect()
    assert named((r.start_seq, r.end_seq) for r in fb) == {
        ("10:0", "10:2"), ("20:0", "20:2"), ("20:1", "20:2"), ("30:0", "30:1")}
    nf = signals.next_follows(spark, folder).collect()
    assert named((r.start_seq, r.end_seq) for r in nf) == {("20:1", "20:2"), ("30:0", "30:1")}
    nn = signals.not_next(spark, folder).collect()
    assert named((r.start_seq, r.next_seq) for r in nn) == {("10:0", "10:1"), ("20:0", "20:1")}
    to = signals.timed_out_starts(spark, folder).collect()
    assert {by_seq[r.start_seq][1] for r in to} == {"40:0", "50:1"}


READINGS_DDL = "seq bigint, sensor_id string, ts_ms bigint, temperature double, arrival_ts timestamp"


def test_sensor_windows(spark, tmp_path):
    pts = [(0, 60.0), (4999, 70.0), (5000, 50.0), (14999, 80.0), (15000, 65.0)]
    rows = [(i + 1, "sensor_1", ms, t, at(ms / 1000)) for i, (ms, t) in enumerate(pts)]
    rows.append((9, "SENSOR_1", 1, None, at(0.5)))
    folder = write_tables(spark, tmp_path, {"readings": (rows, READINGS_DDL)})
    mm = {(r.sensor_id, r.min_temp, r.max_temp, r.end_ms)
          for r in sensors.sensor_min_max_5s(spark, folder).collect()}
    assert mm == {("sensor_1", 60.0, 70.0, 5000), ("sensor_1", 50.0, 50.0, 10000),
                  ("sensor_1", 80.0, 80.0, 15000), ("sensor_1", 65.0, 65.0, 20000),
                  ("SENSOR_1", None, None, 5000)}
    stats = {(r.sensor_id, r.min_temp, r.mean_temp, r.n_readings, r.window_end)
             for r in sensors.sensor_window_stats_15s(spark, folder).collect()}
    assert ("sensor_1", 50.0, 65.0, 4, datetime(1970, 1, 1, 0, 0, 15)) in {
        (a, b, c, d, e.replace(tzinfo=None)) for a, b, c, d, e in stats}
    proc = {(r.sensor_id, r.end_ms, r.n_rows) for r in
            sensors.sensor_window_process(spark, folder).collect()}
    assert ("sensor_1", 5000, 2) in proc and ("SENSOR_1", 5000, 1) in proc


def test_nan_ranks_above_numbers(spark, tmp_path):
    nan = float("nan")
    rows = [(1, "s", 0, nan, at(0)), (2, "s", 1, 3.0, at(1)), (3, "t", 0, nan, at(2)),
            (4, "u", 0, None, at(3))]
    folder = write_tables(spark, tmp_path, {"readings": (rows, READINGS_DDL)})
    for fn in (sensors.sensor_min_max_5s, sensors.sensor_window_process):
        got = {r.sensor_id: (r.min_temp, r.max_temp) for r in fn(spark, folder).collect()}
        assert got["s"][0] == 3.0 and got["s"][1] != got["s"][1]
        assert got["t"][0] != got["t"][0]
        assert got["u"] == (None, None)


def test_watermarks_and_late_rows(spark, tmp_path):
    pts = [("sensor_1", 1), ("sensor_2", 12), ("sensor_2", 6), ("sensor_2", 3),
           ("sensor_1", 20), ("sensor_2", 9)]
    rows = [(i + 1, s, t * 1000, 1.0, at(i)) for i, (s, t) in enumerate(pts)]
    df = spark.createDataFrame(rows, READINGS_DDL)
    order = [F.col("arrival_ts"), F.col("seq")]
    wm = {r.seq: r.watermark_ms for r in
          with_watermark_ms(df, F.col("ts_ms"), order, 5000).collect()}
    assert wm == {1: None, 2: -4000, 3: 7000, 4: 7000, 5: 7000, 6: 15000}
    marker = F.col("sensor_id") == "sensor_1"
    mk = {r.seq: r.watermark_ms for r in
          with_watermark_ms(df, F.col("ts_ms"), order, 5000, marker=marker).collect()}
    assert mk == {1: None, 2: -4000, 3: -4000, 4: -4000, 5: -4000, 6: 15000}
    folder = write_tables(spark, tmp_path, {"readings": (rows, READINGS_DDL)})
    late = {r.seq for r in sensors.late_readings(spark, folder).collect()}
    assert late == {4, 6}


MARKS_DDL = "seq bigint, ride_id bigint, kind string, local_time string, arrival_ts timestamp"


def test_short_trips_and_labels(spark, tmp_path):
    # Limits of the rule: 120 minutes are long, arrivals 5 s apart are too far, and only the very next mark counts.
    marks = [(0, 70, "S", "06:00:00"), (1, 70, "E", "07:59:59"), (2, 71, "S", "06:00:00"), (3, 71, "E", "08:00:00"),
             (10, 72, "S", "07:00:00"), (15, 72, "E", "07:10:00"), (20, 73, "S", "09:00:00"), (21, 73, "E", "08:57:30"),
             (30, 74, "S", "10:00:00"), (31, 74, "S", "10:01:00"), (32, 74, "E", "10:04:00"), (40, 75, "e", "11:00:00")]
    rows = [(i + 1, r, k, f"2026-03-03 {t}", at(sec)) for i, (sec, r, k, t) in enumerate(marks)]
    folder = write_tables(spark, tmp_path, {"trip_marks": (rows, MARKS_DDL)})
    short = {(r.start_seq, r.label) for r in trips.short_trips(spark, folder).collect()}
    assert short == {(1, "short 119"), (7, "short -2"), (10, "short 3")}
    labels = {(r.start_seq, r.label) for r in trips.trip_duration_labels(spark, folder).collect()}
    assert labels == short | {(3, "long 120"), (5, "short 10")}
    timeouts = {r.ride_id for r in trips.trip_timeouts(spark, folder).collect()}
    assert timeouts == {71, 73}
    rejects = {(r.ride_id, r.reason) for r in trips.trip_mark_rejects(spark, folder).collect()}
    assert rejects == {(75, "kind")}
    times = {r.seq: r.event_time for r in trips.trip_mark_times(spark, folder).collect()}
    assert times[1].replace(tzinfo=None) == datetime(2026, 3, 3, 5, 0, 0)  # the fleet's zone is an hour ahead
    export = {r.line for r in trips.trip_mark_export(spark, folder).collect()}
    assert "[73 E 2026-03-03 08:57:30]" in export


TALLIES_DDL = "key bigint, value bigint, task int, arrival_ts timestamp"


def test_sliding_windows_and_running_sums(spark, tmp_path):
    rows = [(7, 1, 0, at(10)), (7, None, 1, at(10)), (7, 5, 0, at(11)), (8, None, 0, at(11)),
            (7, 1, 0, at(10))]
    folder = write_tables(spark, tmp_path, {"tallies": (rows, TALLIES_DDL)})
    sums = tallies.sliding_sums(spark.read.parquet(f"{folder}/tallies.parquet")).collect()
    starts = sorted((r.window_start - at(0).replace(tzinfo=None)).total_seconds()
                    if r.window_start.tzinfo is None else (r.window_start - at(0)).total_seconds()
                    for r in sums if r.key == 7 and r.total == 2)
    assert starts == [8.0, 8.5]
    assert {r.total for r in sums if r.key == 8} == {None}
    run = {(r.key, r.total, r.n_rows) for r in tallies.key_running_sum(spark, folder).collect()}
    assert run == {(7, 2, 3), (7, 7, 4), (8, 0, 1)}


def test_running_aggregate_over_many_blocks(spark):
    rows = [(1, i, i + 1) for i in range(5)] + [(2, i, 10) for i in range(3)]
    df = spark.createDataFrame(rows, "k int, pos int, v int")
    out = running_aggregate(df, ["k"], [F.col("pos")], {"s": ("sum", F.col("v"))}, n_blocks=4)
    assert sorted((r.k, r.pos, r.s) for r in out.collect()) == [
        (1, 0, 1), (1, 1, 3), (1, 2, 6), (1, 3, 10), (1, 4, 15), (2, 0, 10), (2, 1, 20),
        (2, 2, 30)]


TEXT_DDL = "line_id bigint, source string, arrival_ts timestamp, line string"


def test_tokenisers(spark, tmp_path):
    lines = ["a b,", "a  b ", ",a", "", "  ", "é x", "Don't\tstop-me"]
    rows = [(i + 1, "f", at(i), s) for i, s in enumerate(lines)]
    folder = write_tables(spark, tmp_path, {"text_lines": (rows, TEXT_DDL)})

    def tokens(fn):
        got: dict[int, list] = {}
        for r in sorted(fn(spark, folder).collect(), key=lambda r: (r.line_id, r.pos)):
            got.setdefault(r.line_id, []).append(r.token)
        return [got.get(i + 1, []) for i in range(len(lines))]

    assert tokens(words.whitespace_tokens) == [
        ["a", "b,"], ["a", "", "b"], [",a"], [""], [], ["é", "x"], ["Don't", "stop-me"]]
    assert tokens(words.normalised_tokens) == [
        ["a", "b"], ["a", "b"], ["", "a"], [""], [], ["", "x"], ["don", "t", "stop", "me"]]


def test_count_windows(spark, tmp_path):
    rows = [(i + 1, "f", at(i), "the the the") for i in range(9)]
    folder = write_tables(spark, tmp_path, {"text_lines": (rows, TEXT_DDL)})
    full = sorted((r.word, r.window_no, r["count"]) for r in
                  words.window_word_count(spark, folder).collect())
    assert full == [("the", 1, 12), ("the", 2, 12)]
    sliding = sorted((r.ordinal, r["count"]) for r in
                     words.sliding_word_count_windows(spark, folder).collect())
    assert sliding == [(4, 4), (8, 8), (12, 12), (16, 12), (20, 12), (24, 12)]
    running = max(r["count"] for r in words.word_running_totals(spark, folder).collect())
    assert running == 27


def test_count_window_sums_over_values(spark):
    from eventide.operators.windows import count_window_sums

    rows = [(1, i, i) for i in range(1, 6)] + [(2, i, 10) for i in range(1, 3)]
    df = spark.createDataFrame(rows, "k int, pos int, v int")
    tumbling = sorted((r.k, r.window_no, r["sum"]) for r in
                      count_window_sums(df, ["k"], [F.col("pos")], "v", 2).collect())
    assert tumbling == [(1, 1, 3), (1, 2, 7), (2, 1, 20)]
    sliding = sorted((r.k, r.ordinal, r["sum"]) for r in
                     count_window_sums(df, ["k"], [F.col("pos")], "v", 3, slide=2).collect())
    assert sliding == [(1, 2, 3), (1, 4, 9), (2, 2, 20)]
    running = sorted(r.s for r in running_aggregate(
        df.where("k = 1"), ["k"], [F.col("pos")], {"s": ("sum", F.col("v"))}).collect())
    assert running == [1, 3, 6, 10, 15]


def test_range_expansion_crosses_chunks(spark):
    from eventide.operators.expand import explode_range

    df = spark.createDataFrame([("a", 1, 23), ("b", 5, 4), ("c", -2, -2), ("d", None, 3)], "k string, lo int, hi int")
    for spread in (False, True):
        got = explode_range(df, F.col("lo"), F.col("hi"), "n", step=2, spread=spread, chunk=3).select("k", "n").collect()
        assert sorted(map(tuple, got)) == [("a", n) for n in range(1, 24, 2)] + [("c", -2)]


def test_busy_hours_count_overlaps_once(spark, tmp_path):
    from eventide.plans import rides

    def line(ride, kind, start, end, taxi=7):
        return f"{ride},{kind},2026-03-02 {start},2026-03-02 {end},1.5,2.5,3.5,4.5,1,{taxi},9"

    # Made-up rides: 1 and 2 overlap across an hour's end, 3 has no END, 4 ends before it starts.
    lines = [line(1, "START", "08:50:00", "08:50:00"), line(1, "END", "08:50:00", "09:10:00"),
             line(2, "START", "08:55:00", "08:55:00"), line(2, "END", "08:55:00", "09:05:00"),
             line(3, "START", "10:00:00", "10:00:00"), line(4, "START", "11:00:00", "11:00:00"),
             line(4, "END", "11:00:00", "10:30:00")]
    folder = write_tables(spark, tmp_path, {"ride_log": (
        [("day.csv", i + 1, text) for i, text in enumerate(lines)], "file_name string, line_no bigint, line string")})
    busy = rides.taxi_busy_hours(spark, folder).selectExpr("taxi_id", "hour(hour_start)", "busy_seconds", "rides")
    assert sorted(map(tuple, busy.collect())) == [(7, 8, 600, 2), (7, 9, 600, 2)]
    status = rides.ride_ledger(spark, folder).select("ride_id", "status").collect()
    assert sorted(map(tuple, status)) == [(1, "complete"), (2, "complete"), (3, "no_end"), (4, "backwards")]
