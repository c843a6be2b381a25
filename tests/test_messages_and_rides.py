"""Message decoding against a plain-Python decoder; ride export round trip."""

from __future__ import annotations

import datetime as dt
import json
import os
import re


from eventide.plans import messages, rides
from eventide.sources.rides import parse_ride_lines
from tests.conftest import write_tables

TIME = re.compile(r"^(.{16})(?::(\d{2})(?:\.(\d{1,9}))?)?(Z|[+-]\d{2}:\d{2})\Z")
DATE_TIME = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}")


def _int(x):
    return type(x) is int and -2 ** 31 <= x < 2 ** 31


def _time(s):
    if not isinstance(s, str) or not DATE_TIME.match(s):
        return None
    m = TIME.match(s)
    if not m:
        return None
    base, sec, frac, off = m.groups()
    try:
        t = dt.datetime.fromisoformat(
            f"{base}:{sec or '00'}.{(frac or '')[:6].ljust(6, '0')}{'+00:00' if off == 'Z' else off}")
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None), "Z" if off[1:] == "00:00" else off


def _reject_constant(name):
    raise ValueError(name)


def decode(value):
    """Plain-Python decoder: a tuple of decoded fields, or the reject reason."""
    try:
        doc = json.loads(value, parse_constant=_reject_constant)
    except ValueError:
        return "json"
    if not isinstance(doc, dict):
        return "json"
    tag = doc.get("type")
    if tag not in ("SampleBean", "SampleBean2", "SampleBean3"):
        return "tag"
    if tag == "SampleBean3":
        return (tag, None, doc["first"], None, None, None, None) if _int(doc.get("first")) else "field"
    tm = _time(doc.get("third"))
    ok = (isinstance(doc.get("first"), str) and _int(doc.get("second")) and tm is not None
          and (tag == "SampleBean" or _int(doc.get("fourth"))))
    if not ok:
        return "field"
    return (tag, doc["first"], None, doc["second"], tm[0], tm[1],
            doc["fourth"] if tag == "SampleBean2" else None)


def _decoded_by_spark(spark, folder):
    got = {}
    for r in messages.message_decode(spark, folder).collect():
        third = r.third.replace(tzinfo=None) if r.third is not None else None
        got[(r.topic, r.msg_partition, r.msg_offset)] = (
            r.type, r.first_str, r.first_int, r.second, third, r.third_offset, r.fourth)
    for r in messages.message_rejects(spark, folder).collect():
        got[(r.topic, r.msg_partition, r.msg_offset)] = r.reason
    return got


def test_messages_match_python_decoder(spark, data_root):
    folder = os.path.join(data_root, "odd")
    rows = (spark.read.parquet(f"{folder}/messages.parquet")
            .where("topic = 'beans' AND value IS NOT NULL AND value <> ''")
            .dropDuplicates(["topic", "msg_partition", "msg_offset"]).collect())
    want = {(r.topic, r.msg_partition, r.msg_offset): decode(r.value) for r in rows}
    assert _decoded_by_spark(spark, folder) == want


MSG_DDL = ("topic string, msg_partition int, msg_offset bigint, msg_key string, value string, "
           "msg_ts timestamp")


def test_message_cases(spark, tmp_path):
    # Message values made up for the test.
    values = [
        '{"type":"SampleBean","first":"x","second":1,"third":"2020-01-01T10:00+03:00"}',
        '{"type":"SampleBean2","first":"y","second":2,"third":"2020-01-01T10:00:05.123456789Z","fourth":4}',
        '{"type":"SampleBean3","first":-7}',
        '  {"first":"z","type":"SampleBean","second":3,"third":"2020-01-01T10:00:00Z","extra":[1]}  ',
        '{"type":"SampleBean3","first":"7"}',
        '{"type":"SampleBean","first":"x","second":"1","third":"2020-01-01T10:00Z"}',
        '{"type":"SampleBean","first":"x","second":1}',
        '{"type":"Other","first":1}',
        '{"type":"SampleBean3","first":1} trailing',
        '{"type":"SampleBean3","first":',
        '{"type":"SampleBean3","first":1.0}',
        '{"type":"SampleBean3","first":3000000000}',
        '', None,
    ]
    now = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    rows = [("beans", 0, i, None, v, now) for i, v in enumerate(values)]
    rows.append(("beans", 0, 0, None, values[0], now))
    rows.append(("other", 0, 99, None, values[0], now))
    folder = write_tables(spark, tmp_path, {"messages": (rows, MSG_DDL)})
    got = _decoded_by_spark(spark, folder)
    by_offset = {k[2]: v for k, v in got.items()}
    assert by_offset[0][4] == dt.datetime(2020, 1, 1, 7, 0) and by_offset[0][5] == "+03:00"
    assert by_offset[1][4] == dt.datetime(2020, 1, 1, 10, 0, 5, 123456)
    assert by_offset[2][2] == -7 and by_offset[3][1] == "z"
    assert [by_offset[i] for i in range(4, 12)] == [
        "field", "field", "field", "tag", "json", "json", "field", "field"]
    assert 12 not in by_offset and 13 not in by_offset and len(got) == 12
    firsts = {r.msg_offset: r.first for r in messages.message_first(spark, folder).collect()}
    assert firsts == {0: "x", 1: "y", 2: "-7", 3: "z"}


LOG_DDL = "file_name string, line_no bigint, line string"


def test_ride_lines_accepted_and_rejected(spark, tmp_path):
    good = "1,START,2026-03-05 10:00:30,2026-03-05 10:45:10,0,0,0,0,2,1,101"
    lines = [
        good,
        "2,END,2026-03-05 10:02:00,2026-03-05 11:20:05,-73.98,,0,0,3,2,654,",
        "3,START,2026-03-05 10:00:30,2026-03-05 10:45:10,0,0,0,0,2,1",
        "4,START,2026-03-05 10:00:30,2026-03-05 10:45:10,0,0,0,0,2,1,101,7",
        "5,start,2026-03-05 10:00:30,2026-03-05 10:45:10,0,0,0,0,2,1,101",
        "6,START,2026-03-05 10:00:30,2026-03-05 10:45:10,0,0,0,0,40000,1,101",
        " 7,START,2026-03-05 10:00:30,2026-03-05 10:45:10,0,0,0,0,2,1,101",
        "8,START,2026/03/05 10:00:30,2026-03-05 10:45:10,0,0,0,0,2,1,101",
        "9,END,2026-03-05 10:00:30,2026-02-30 10:45:10,0,0,0,0,2,1,101",
        "10,END,2026-03-05 10:00:30,2026-03-05 10:45:10,0,0,0,0,2,1,1x1",
    ]
    rows = [("rides/a.csv", i + 1, s) for i, s in enumerate(lines)]
    rows.append(("rides/.a.csv.inprogress", 1, good))
    rows.append(("rides/_b.csv", 1, good))
    folder = write_tables(spark, tmp_path, {"ride_log": (rows, LOG_DDL)})
    valid = {r.ride_id: r for r in rides.ride_log_ingest(spark, folder).collect()}
    assert set(valid) == {1, 2}
    assert valid[2].start_lon == -73.9800033569336 and valid[2].start_lat == 0.0
    reasons = {r.line_no: r.reason for r in rides.ride_log_rejects(spark, folder).collect()}
    assert reasons == {3: "fields", 4: "fields", 5: "kind", 6: "passenger_cnt", 7: "ride_id",
                       8: "start_time", 9: "end_time", 10: "driver_id"}
    export = {r.line_no: r.line for r in rides.ride_export(spark, folder).collect()}
    assert export[2] == ("2,END,2026-03-05 10:02:00,2026-03-05 11:20:05,"
                         "-73.9800033569336,0.0,0.0,0.0,3,2,654")


def test_ride_export_round_trip(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    exported = rides.ride_export(spark, folder)
    again = rides.valid_rides(parse_ride_lines(spark, exported))
    original = rides.ride_log_ingest(spark, folder)
    assert again.exceptAll(original).count() == 0
    assert original.exceptAll(again).count() == 0


def test_ride_order_ties(spark, tmp_path):
    # Ride 3 ends 120 minutes after its start, ride 5 a second earlier; ride 7 starts as ride 3 ends.
    day = "2026-03-02"
    lines = [f"3,END,{day} 10:00:00,{day} 12:00:00,0,0,0,0,1,1,1", f"7,START,{day} 12:00:00,{day} 12:00:00,0,0,0,0,2,2,2",
             f"5,START,{day} 10:10:00,{day} 12:09:59,0,0,0,0,1,3,3", f"3,START,{day} 10:00:00,{day} 12:00:00,0,0,0,0,1,1,1",
             f"5,END,{day} 10:10:00,{day} 12:09:59,0,0,0,0,1,3,3"]
    folder = write_tables(spark, tmp_path, {"ride_log": ([("a.csv", i + 1, s) for i, s in enumerate(lines)], LOG_DDL)})
    order = sorted((r["rank"], r.ride_id, r.is_start) for r in rides.ride_event_order(spark, folder).collect())
    assert [o[1:] for o in order] == [(3, True), (5, True), (7, True), (3, False), (5, False)]
    assert {r.ride_id for r in rides.long_ride_timeouts(spark, folder).collect()} == {3, 7}
    assert {r.ride_id for r in rides.ride_starts(spark, folder).collect()} == {3, 5, 7}
