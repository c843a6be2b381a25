"""Streaming jobs on small file streams built here, split across a restart."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

import pytest

from eventide.streaming.runner import drain, file_stream, start
from eventide.streaming.sequences import SLOTS, alarm_stream, followed_by_stream, short_trip_stream
from eventide.streaming.sinks import BatchFolderSink
from eventide.streaming.words import CountWindowSink, normalised_word_totals

T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
SIGNALS_DDL = "seq bigint, id bigint, kind string, value string, ts timestamp, arrival_ts timestamp"


def _deliver(spark, source, part, rows, ddl):
    spark.createDataFrame(rows, ddl).coalesce(1).write.parquet(f"{source}/part-{part:05d}")


def test_followed_by_stream_across_restart(spark, tmp_path):
    # (id, kind, second); ids 40 and 50 time out, id 20 has two starts sharing one end.
    events = [(10, "A", 0), (10, "B", 1), (10, "C", 2), (20, "A", 0), (20, "A", 1),
              (20, "C", 2), (30, "A", 0), (30, "C", 1), (30, "C", 2), (40, "A", 0),
              (40, "C", 5), (50, "C", 0), (50, "A", 1)]
    rows = [(i, k, kind, f"{k}:{s}", T0 + timedelta(seconds=s), T0 + timedelta(seconds=i))
            for i, (k, kind, s) in enumerate(events)]
    # The C of id 20 arrives in the second run, after the restart.
    first = [r for r in rows if r[0] != 5]
    second = [r for r in rows if r[0] == 5]
    source, sink = str(tmp_path / "source"), BatchFolderSink(str(tmp_path / "out"))
    schema = spark.createDataFrame([], SIGNALS_DDL).schema

    def run():
        stream = file_stream(spark, source, schema, files_per_batch=1, pattern=f"{source}/part-*")
        drain(followed_by_stream(stream), sink, str(tmp_path / "checkpoint"))

    _deliver(spark, source, 0, first, SIGNALS_DDL)
    run()
    _deliver(spark, source, 1, second, SIGNALS_DDL)
    far = datetime(2200, 1, 1, tzinfo=timezone.utc)
    _deliver(spark, source, 2, [(-1, -1, None, None, far, far)], SIGNALS_DDL)
    run()
    got = sorted((r.id, r.matched) for r in sink.read(spark).collect())
    assert got == [(10, "10:0 => 10:2"), (20, "20:0 => 20:2"), (20, "20:1 => 20:2"),
                   (30, "30:0 => 30:1")]


MARKS_DDL = ("seq bigint, ride_id bigint, kind string, event_time timestamp, "
             "arrival_ts timestamp")


def test_short_trip_stream(spark, tmp_path):
    # (ride, kind, event minutes, arrival seconds)
    marks = [(1, "S", 0, 0), (1, "E", 50, 1), (2, "S", 0, 2), (2, "E", 130, 3),
             (3, "S", 0, 4), (3, "E", 10, 20), (4, "S", 0, 21), (4, "X", 5, 22),
             (4, "E", 6, 23)]
    rows = [(i, r, k, T0 + timedelta(minutes=m), T0 + timedelta(seconds=a))
            for i, (r, k, m, a) in enumerate(marks)]
    source, sink = str(tmp_path / "source"), BatchFolderSink(str(tmp_path / "out"))
    schema = spark.createDataFrame([], MARKS_DDL).schema
    _deliver(spark, source, 0, rows[:5], MARKS_DDL)
    _deliver(spark, source, 1, rows[5:], MARKS_DDL)
    stream = file_stream(spark, source, schema, files_per_batch=1, pattern=f"{source}/part-*")
    drain(short_trip_stream(stream), sink, str(tmp_path / "checkpoint"))
    assert sorted((r.ride_id, r.label) for r in sink.read(spark).collect()) == [(1, "short 50")]


TEXT_DDL = "line_id bigint, source string, arrival_ts timestamp, line string"


def test_count_windows_across_restart(spark, tmp_path):
    source = str(tmp_path / "source")
    sink = CountWindowSink(str(tmp_path / "sink"), 12)
    schema = spark.createDataFrame([], TEXT_DDL).schema

    def run():
        stream = file_stream(spark, source, schema, files_per_batch=1, pattern=f"{source}/part-*")
        drain(normalised_word_totals(stream), sink, str(tmp_path / "checkpoint"), mode="update")

    _deliver(spark, source, 0, [(1, "f", T0, "the " * 7)], TEXT_DDL)
    _deliver(spark, source, 1, [(2, "f", T0, "the " * 7 + "a")], TEXT_DDL)
    run()
    _deliver(spark, source, 2, [(3, "f", T0, "The the, the; the THE the the the the the")],
             TEXT_DDL)
    run()
    got = sorted((r.word, r.window_no, r["count"]) for r in sink.read(spark).collect())
    assert got == [("the", 1, 12), ("the", 2, 12)]


LOG_DDL = "file_name string, line_no bigint, line string"


def test_ride_outcomes_across_restart(spark, tmp_path):
    from eventide.sources.rides import parse_ride_lines, valid_rides
    from eventide.streaming.rides import RideOutcomeSink, rides_with_ends

    # Made-up rides: two STARTs of ride 12 share an END, ride 13 ends a second before the limit, ride 14 at the limit.
    lines = [f"{ride},{kind},2026-03-02 {start},2026-03-02 {end},0,0,0,0,1,1,1" for ride, kind, start, end in [
        (14, "START", "08:00:00", "10:00:00"), (12, "START", "08:30:00", "09:30:00"), (13, "START", "08:40:00", "10:39:59"),
        (12, "START", "08:45:00", "09:30:00"), (12, "END", "08:45:00", "09:30:00"), (14, "END", "08:00:00", "10:00:00"),
        (13, "END", "08:40:00", "10:39:59")]]
    rows = [("log.csv", i + 1, s) for i, s in enumerate(lines)]
    source, sink = str(tmp_path / "source"), RideOutcomeSink(str(tmp_path / "out"))
    schema = spark.createDataFrame([], LOG_DDL).schema

    def run():
        stream = file_stream(spark, source, schema, files_per_batch=1, pattern=f"{source}/part-*")
        drain(rides_with_ends(valid_rides(parse_ride_lines(spark, stream))), sink, str(tmp_path / "checkpoint"))

    _deliver(spark, source, 0, rows[:3], LOG_DDL)
    run()
    _deliver(spark, source, 1, rows[3:], LOG_DDL)
    # Far-future events of other rides end the input.
    far = "2200-01-01 00:00:00"
    _deliver(spark, source, 2, [("end.csv", 1, f"-1,START,{far},{far},0,0,0,0,0,0,0"),
                                ("end.csv", 2, f"-2,END,{far},{far},0,0,0,0,0,0,0")], LOG_DDL)
    run()
    assert sorted((r.ride_id, r.outcome, r.minutes) for r in sink.outcomes(spark).collect()) == [
        (12, "completed", 45), (12, "completed", 60), (13, "completed", 119), (14, "timeout", None)]


def test_ride_events_count_however_late_they_come(spark, tmp_path):
    from eventide.sources.rides import parse_ride_lines, valid_rides
    from eventide.streaming.rides import RideEventSink

    # Made-up rides: those of January come after one of June.
    parts = [["41,START,2026-06-04 06:10:00,2026-06-04 06:55:00,0,0,0,0,1,8,72"],
             ["57,START,2026-01-04 06:12:30,2026-01-04 07:40:00,0,0,0,0,4,9,15"],
             ["57,END,2026-01-04 06:12:30,2026-01-04 07:40:00,0,0,0,0,4,9,15",
              "41,END,2026-06-04 06:10:00,2026-06-04 06:55:00,0,0,0,0,1,8,72",
              "63,START,2026-01-05 09:20:15,2026-01-05 09:40:45,0,0,0,0,2,5,33"]]
    source, sink = str(tmp_path / "source"), RideEventSink(str(tmp_path / "out"))
    schema = spark.createDataFrame([], LOG_DDL).schema
    for part, lines in enumerate(parts):
        _deliver(spark, source, part, [(f"{part}.csv", i + 1, s) for i, s in enumerate(lines)], LOG_DDL)
        stream = file_stream(spark, source, schema, pattern=f"{source}/part-*")
        drain(valid_rides(parse_ride_lines(spark, stream)), sink, str(tmp_path / "checkpoint"))
    assert sorted((r.ride_id, r.outcome, r.minutes) for r in sink.outcomes(spark).collect()) == [
        (41, "completed", 45), (57, "completed", 87), (63, "timeout", None)]


def test_live_sensor_job_gives_the_batch_windows(spark, data_root, tmp_path):
    from eventide.plans import sensors
    from eventide.streaming.sensors import SensorWindowJob
    from eventide.tables import read_table_stream

    folder = f"{data_root}/sf0.001"
    job = SensorWindowJob(str(tmp_path / "job"))
    query = job.start(read_table_stream(spark, folder, "readings"), str(tmp_path / "checkpoint"))
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    job.flush(spark)
    assert sorted(map(repr, job.read(spark).collect())) == sorted(
        map(repr, sensors.sensor_min_max_5s_batch(spark, folder).collect()))


def test_alarms_are_raised_when_time_is_up(spark, tmp_path):
    from datetime import datetime, timedelta, timezone

    from eventide.streaming.sequences import AlarmSink, alarm_stream

    ddl = "seq long, id long, kind string, arrival_ts timestamp"
    at = lambda s: datetime(2026, 3, 2, 8, tzinfo=timezone.utc) + timedelta(seconds=s)
    rows = [(1, 7, "A", at(0)), (2, 7, "A", at(2)), (3, 8, "C", at(3)), (4, 7, "C", at(5)), (5, 7, "a", at(6)),
            (6, 7, "A", at(7)), (7, 7, "A", at(7)), (8, 7, "C", at(7)), (9, 8, "A", at(8)), (10, 8, "C", at(13))]
    source, sink = str(tmp_path / "source"), AlarmSink(str(tmp_path / "out"))

    def run():
        stream = file_stream(spark, source, spark.createDataFrame([], ddl).schema, files_per_batch=1, pattern=f"{source}/part-*")
        drain(alarm_stream(stream), sink, str(tmp_path / "checkpoint"))

    for part, (a, b) in enumerate([(0, 3), (3, 7), (7, 10)]):
        _deliver(spark, source, part, rows[a:b], ddl)
        run()
    _deliver(spark, source, 9, [(None, None, None, at(60))], ddl)  # time goes on without a signal
    run()
    matched = {(r.start_seq, r.end_seq) for r in sink.matches.read(spark).collect()}
    alarms = {(r.start_seq, r.id, r.end_seq, r.decided_at.replace(tzinfo=timezone.utc)) for r in sink.alarms.read(spark).collect()}
    assert matched == {(2, 4), (6, 8), (7, 8)} and alarms == {(1, 7, None, at(5)), (9, 8, None, at(13))}


@pytest.mark.parametrize("job", [followed_by_stream, alarm_stream, short_trip_stream])
def test_many_keys_share_few_states(spark, tmp_path, job):
    # Made-up starts of 3,000 keys within a minute; none has ended yet.
    rows = spark.range(3000).selectExpr(
        "id as seq", "id", "id as ride_id", "if({}, 'S', 'A') as kind".format(str(job is short_trip_stream).lower()), "'v' as value",
        "timestamp_millis(1772400000000 + id * 20) as ts", "ts as event_time", "ts as arrival_ts")
    rows.write.parquet(f"{tmp_path}/in/part-0")
    stream = file_stream(spark, "", rows.schema, pattern=f"{tmp_path}/in/part-*")
    query = start(job(stream), BatchFolderSink(f"{tmp_path}/out"), f"{tmp_path}/checkpoint")
    query.awaitTermination()
    states = [p["stateOperators"][0]["numRowsTotal"] for p in query.recentProgress]
    assert query.exception() is None and 0 < max(states) <= 2 * SLOTS
